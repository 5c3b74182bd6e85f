"""SuperMinHash signatures of word-shingle sets.

Each element visits the registers in an order of its own, a random permutation,
and offers its rank in that order plus a random fraction.  Ranks of one element
are all different, which lowers the variance against plain MinHash, and an
element can stop once every register holds less than its next rank.
"""

from __future__ import annotations

import numpy as np

from opsight.llm.words import LOWER, mix, range_hashes, split_words

REGISTERS = 128
BANDS = 32
SHINGLE = 5
_FRACTION_BITS = 24
_ROUND = 0xD1342543DE82EF95


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted inside the row, and the rows' bounds in them.

    Words are lower-cased (A-Z).  A row of fewer than five words has its whole
    word sequence as its only shingle; a row without words has none.
    """
    words = split_words(LOWER[data], offsets)
    hashes = words.hashes()
    shingles, at = words.shingles(hashes, SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    row = np.concatenate([words.row[at], short])
    values = np.concatenate([shingles, range_hashes(hashes, words.first[short], words.first[short + 1])])
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(row[new], np.arange(len(offsets)))


def signatures(values: np.ndarray, bounds: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """One row of registers for each set; sets are slices of ``values`` and an empty set has no signature."""
    sets = len(bounds) - 1
    sizes = np.diff(bounds)
    out = np.full((sets, registers), np.iinfo(np.uint32).max, np.uint32)
    flat = out.reshape(-1)
    owner, state, order = np.repeat(np.arange(sets), sizes), values, None
    for rank in range(registers):
        if rank:  # sets with a register that this rank can still lower
            unfinished = out.max(axis=1) >= (rank << _FRACTION_BITS)
            going = unfinished[owner]
            owner, state = owner[going], state[going]
            if order is None:
                order = np.tile(np.arange(registers, dtype=np.uint8), (len(owner), 1))
                order[:, 0], order[np.arange(len(owner)), first[going]] = first[going], 0
            else:
                order = order[going]
            if not len(owner):
                break
        draw = mix(state + np.uint64((rank + 1) * _ROUND % 2**64))
        swap = rank + ((draw >> np.uint64(32)) % np.uint64(registers - rank)).astype(np.int64)
        if order is None:
            first = place = swap
        else:  # one step of a Fisher-Yates shuffle in every element's order
            element = np.arange(len(owner))
            place = order[element, swap].astype(np.int64)
            order[element, swap] = order[:, rank]
        offer = np.uint32(rank << _FRACTION_BITS) + (draw & np.uint64((1 << _FRACTION_BITS) - 1)).astype(np.uint32)
        np.minimum.at(flat, owner * registers + place, offer)
    return out


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """A 64-bit key for each band of each signature; bands never share keys by construction of their start value."""
    parts = signature.reshape(len(signature), bands, -1).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64) * np.uint64(_ROUND), parts.shape[:2]).copy()
    for i in range(parts.shape[2]):
        keys = mix(keys ^ parts[:, :, i])
    return keys
