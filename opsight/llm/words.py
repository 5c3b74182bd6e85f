"""Words, word hashes and shingles of whole Arrow text batches, computed with numpy.

Texts stay the UTF-8 bytes that Arrow delivers.  Word bounds, 64-bit word hashes
and rolling combinations of them are array operations over about a megabyte of
text at a time, so memory does not depend on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# White space of ``[^\x20\x09-\x0D]+`` words.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Everything but ASCII letters, ASCII digits and non-ASCII characters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_rng = np.random.default_rng(20240301)
_BYTE = _rng.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _rng.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _both_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(21, n.bit_length())
    return _powers(_BASE, size), _powers(_INVERSE, size)


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[s:e]`` for every pair of ``start`` and ``end``; equal ranges get equal hashes."""
    power, inverse = _both_powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


@dataclass
class Words:
    """The words of some rows.

    ``first[r]`` to ``first[r + 1]`` are the words of row ``r``; ``start`` and
    ``end`` are byte offsets into ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return range_hashes(_BYTE[self.data], self.start, self.end)

    def shingles(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside a row, and the word at which each starts."""
        n = max(len(hashes) - size + 1, 0)
        out = np.zeros(n, np.uint64)
        for j in range(size):
            out += hashes[j : j + n] * _STEP[j]
        start = np.flatnonzero(np.arange(n) + size <= np.repeat(self.first[1:], self.counts)[:n])
        return mix(out[start]), start


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole rows of about ``max_bytes``.

    Yields the first row, the bytes and the rows' offsets into them.  Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        to = min(to, len(texts))
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANKS) -> Words:
    """The words of a run of rows from :func:`text_slices`."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    new_row = np.zeros(len(data) + 1, bool)
    new_row[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | new_row))
    end = np.flatnonzero(before & (~inside | new_row))
    return Words(data, start, end, np.searchsorted(start, offsets))
