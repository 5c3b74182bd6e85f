"""Periodic runs of words: passages that repeat one phrase twice or more in a row.

The first phase of Baier's suffix sorter groups the suffixes of a text by the
longest Lyndon word at their start.  Done under an order of the words and under
the opposite order, it yields a root of every run; longest common extensions to
both sides turn roots into whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from opsight.llm.words import SLICE_BYTES, Words, range_hashes, split_words, text_slices

LEAST_WORDS = 12


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at every place of ``symbols`` (whole numbers).

    Suffixes start in groups of equal first symbols.  From the last group to the
    first, every member lengthens the nearest suffix before it that stands in a
    lower group.  Suffixes that grow alike form the next higher group together.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.diff(symbols[order], prepend=symbols[order[:1]] - 1))
    last = np.append(first[1:], n)
    start = np.zeros(n, np.int64)
    start[order] = np.repeat(first, last - first)
    place = np.zeros(n, np.int64)
    place[order] = np.arange(n)
    order, place, group = order.tolist(), place.tolist(), start.tolist()
    end = dict(zip(first.tolist(), last.tolist()))
    length, before = [1] * n, [-1] * n

    stop = n
    while stop:
        low = group[order[stop - 1]]
        members = order[low:stop]
        if len(members) > 1:
            members.sort()
        grown: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = before[j]
            before[i] = j
            if j >= 0:
                grown[j] = grown.get(j, 0) + 1
        size, stop = length[members[0]], low
        alike: dict[tuple[int, int], list[int]] = {}
        for j, times in grown.items():
            alike.setdefault((-times, group[j]), []).append(j)
        for times, old in sorted(alike) if len(alike) > 1 else alike:
            moved = alike[times, old]
            top = end[old]
            new = top - len(moved)
            if new > old:
                end[old], end[new] = new, top
            for j in moved:
                top -= 1
                other, at = order[top], place[j]
                order[at], place[other] = other, at
                order[top], place[j] = j, top
                group[j] = new
                length[j] -= times * size
    return np.array(length, np.int64)


def common_extension(hashed: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How far the values from ``a`` and ``b`` on agree, at most ``room``; ``step`` -1 looks to the left, places included."""
    found = np.zeros(len(a), np.int64)
    for bit in range(int(room.max(initial=0)).bit_length() - 1, -1, -1):
        open_ = np.flatnonzero(found + (1 << bit) <= room)
        x, y = (side[open_] + step * found[open_] + (step < 0) for side in (a, b))
        low = 0 if step > 0 else 1 << bit
        same = range_hashes(hashed, x - low, x - low + (1 << bit)) == range_hashes(hashed, y - low, y - low + (1 << bit))
        found[open_[same]] += 1 << bit
    return found


def repeated_stretches(words: Words, hashes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches in which every word belongs to a phrase that its row repeats.

    At least half of a run's words stand once more a period later.  So phrases of
    half the ``least`` length recur all along a run, and no run leaves a stretch.
    """
    size = least // 2
    phrase, start = words.shingles(hashes, size)
    row = words.row[start]
    order = np.lexsort((phrase, row))
    same = (np.diff(phrase[order]) == 0) & (np.diff(row[order]) == 0)
    again = np.zeros(len(order), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, start[again], 1)
    np.add.at(edge, start[again] + size, -1)
    inside = np.cumsum(edge[:-1]) > 0
    bounds = np.unique(np.concatenate([np.flatnonzero(np.diff(inside)) + 1, words.first]))
    covered = inside[bounds[:-1]]
    return bounds[:-1][covered], bounds[1:][covered]


def find_runs(words: Words, hashes: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all maximal runs of ``least`` words or more, by start, then period."""
    begin, stop = repeated_stretches(words, hashes, least)
    long = stop - begin >= least
    begin, stop = begin[long], stop[long]
    if not len(begin):
        return (np.zeros(0, np.int64),) * 3
    sizes = stop - begin
    # The stretches side by side, each closed by a mark below all words.
    first = np.cumsum(sizes + 1) - sizes - 1
    at = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
    place = np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)
    ranks = np.unique(hashes[at], return_inverse=True)[1] + 1
    symbols = np.zeros(place[-1] + 2, np.int64)
    symbols[place] = ranks
    opposite = symbols.copy()
    opposite[place] = ranks.max() + 1 - ranks
    found = []
    for each in (symbols, opposite):
        period = lyndon_lengths(each)[place]
        low, high = np.repeat(begin, sizes), np.repeat(stop, sizes)
        fits = np.flatnonzero(at + period < high)
        i, p, low, high = at[fits], period[fits], low[fits], high[fits]
        right = common_extension(hashes, i, i + p, high - i - p, 1)
        left = common_extension(hashes, i - 1, i + p - 1, i - low, -1)
        length = left + right + p
        good = (length >= 2 * p) & (length >= least)
        found.append(np.stack([i - left, p, length])[:, good])
    start, period, length = np.unique(np.concatenate(found, axis=1), axis=1)
    return start, length, period


def _collapse(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        for at, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            words = split_words(data, offsets)
            n, rows = len(words.start), len(offsets) - 1
            start, length, period = find_runs(words, words.hashes(), least)
            edge = np.zeros(n + 1, np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, start + length, -1)
            kept = np.flatnonzero(np.cumsum(edge[:n]) == 0)
            row = words.row[kept]
            # A kept word brings the blank behind it along, except the last of its row.
            more = np.append(row[1:] == row[:-1], False)[: len(kept)]
            bytes_ = np.append(data, np.uint8(0))
            bytes_[words.end[kept[more]]] = 0x20
            cover = np.zeros(len(bytes_) + 1, np.int8)
            np.add.at(cover, words.start[kept], 1)
            np.add.at(cover, words.end[kept] + more, -1)
            text = bytes_[np.cumsum(cover[:-1], dtype=np.int8) > 0]
            ends = np.cumsum(words.end[kept] + more - words.start[kept])
            cuts = np.append(0, ends)[np.searchsorted(row, np.arange(rows + 1))]
            owner = np.searchsorted(words.first, start, "right") - 1
            runs = pa.StructArray.from_arrays(
                [pa.array(start - words.first[owner], pa.int64()), pa.array(length, pa.int64()), pa.array(period, pa.int64())],
                fields=list(run))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, rows), pa.array(words.counts, pa.int64()),
                 pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32), runs),
                 pa.LargeStringArray.from_buffers(rows, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(text)).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed_text"])


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (``start``, ``length``, ``period``) and ``collapsed_text`` of every row.

    Words are parted by white space and numbered from 0.  A run is a stretch of
    at least ``least`` words and two periods whose words all equal those one
    period on, and which no neighbouring word continues; its period is the
    smallest possible.  The collapsed text keeps each run's first period, and
    joins the kept words by one space.  Null texts are empty: no runs, empty text.
    Every row is worked on alone, so repeated or missing ids do not matter.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _collapse(batches, least),
        f"doc_id {key}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
