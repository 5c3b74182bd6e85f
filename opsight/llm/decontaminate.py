"""Benchmark decontamination: rare n-grams find passages, Smith-Waterman alignment scores them.

An n-gram is common when many other items, or many documents that are no copies of
the item, hold it.  Such n-grams lead nowhere and start no alignment.  Copies of an
item, exact or edited, do not make its n-grams common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.words import LOWER, PUNCTUATION, Words, split_words, text_slices

SEED_WORDS = 3
# Other items and unrelated documents that may hold an n-gram before it counts as common.
COMMON = 100
# Documents with this share of an item's n-grams are copies of it.
_COPY_SHARE = 0.25
# Words of benchmark items that one pass over the documents looks for; this bounds the broadcast index.
_PASS_WORDS = 2_000_000
_FILTER_BITS = 22
_MATCH, _MISS, _GAP = 2, -1, -1


class SeedIndex:
    """Where the rare n-grams of some benchmark items stand, for lookups by hash."""

    def __init__(self, items: list[np.ndarray], strays: tuple[np.ndarray, np.ndarray] | None = None):
        """``items`` holds each item's word hashes, ``strays`` n-grams and the number of unrelated documents with them.

        Each item keeps at least the rarer half of its n-grams.
        """
        first = np.concatenate([[0], np.cumsum([len(i) for i in items])]).astype(np.int64)
        words = Words(np.zeros(0, np.uint8), np.zeros(first[-1], np.int64), np.zeros(first[-1], np.int64), first)
        grams, at = words.shingles(np.concatenate([*items, np.zeros(0, np.uint64)]), SEED_WORDS)
        item = words.row[at]
        self.items, self.length = items, np.diff(first)
        self.size = np.bincount(item, minlength=len(items))

        known: dict[bytes, int] = {}
        text = np.array([known.setdefault(i.tobytes(), len(known)) for i in items], np.int64)[item]
        kind, gram = np.unique(grams, return_inverse=True)
        order = np.lexsort((text, gram))
        new = (np.diff(gram[order], prepend=-1) != 0) | (np.diff(text[order], prepend=-1) != 0)
        held = np.bincount(gram[order][new], minlength=len(kind)) - 1
        if strays is not None and len(kind):
            place = np.minimum(np.searchsorted(kind, strays[0]), len(kind) - 1)
            held[place] += np.where(kind[place] == strays[0], strays[1], 0)
        order = np.lexsort((at, held[gram], item))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        rare = (held[gram] <= COMMON) | (2 * rank < self.size[item])

        grams, at, item = grams[rare], at[rare], item[rare]
        order = np.argsort(grams, kind="stable")
        self.grams, self.item = grams[order], item[order]
        self.place = at[order] - first[self.item]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[grams >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an index into ``grams`` and an entry of this index with the same n-gram."""
        maybe = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.grams, grams[maybe], "left")
        times = np.searchsorted(self.grams, grams[maybe], "right") - low
        entry = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        return np.repeat(maybe, times), entry


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and where it ends in ``passage`` (exclusive)."""
    slope = np.arange(len(passage) + 1) * -_GAP
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        step = np.maximum(row + _GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, _MATCH, _MISS))
        row = np.maximum.accumulate(step + slope) - slope
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def _passages(index: SeedIndex, grams: np.ndarray, at: np.ndarray, words: Words) -> Iterator[tuple[int, int, int, int]]:
    """Row, item, first and last word (exclusive) of every stretch of a row that shares n-grams with an item."""
    gram, entry = index.hits(grams)
    if not len(gram):
        return
    place, item = at[gram], index.item[entry]
    row = words.row[place]
    order = np.lexsort((place, item, row))
    place, item, row, entry = place[order], item[order], row[order], entry[order]
    new = (np.diff(row, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0)
    new |= np.diff(place, prepend=0) > index.length[item]
    for hits in np.split(np.arange(len(place)), np.flatnonzero(new)[1:]):
        r, i = int(row[hits[0]]), int(item[hits[0]])
        lead = int((index.place[entry[hits]]).max()) + 10
        yield (r, i, max(int(place[hits[0]]) - lead, int(words.first[r])),
               min(int(place[hits[-1]]) + int(index.length[i]) + 10, int(words.first[r + 1])))


def _stray_grams(docs: DataFrame, index: SeedIndex) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of the index that more than ``COMMON`` documents hold which are no copies of the item, and how many."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                words = split_words(LOWER[data], offsets, PUNCTUATION)
                grams, at = words.shingles(words.hashes(), SEED_WORDS)
                gram, entry = index.hits(grams)
                row, item = words.row[at[gram]], index.item[entry]
                pair, own = np.unique(row * len(index.items) + item, return_inverse=True)
                first = np.unique(own * np.int64(len(index.grams)) + entry)
                held = np.bincount(first // max(len(index.grams), 1), minlength=len(pair))
                stray = held < _COPY_SHARE * index.size[pair % max(len(index.items), 1)]
                # Once per document and n-gram, also where it stands for several items.
                found = np.unique(np.stack([row, np.searchsorted(index.grams, grams[gram])])[:, stray[own]], axis=1)[1]
                found, times = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(index.grams[found].view(np.int64)), pa.array(times, pa.int64())], ["gram", "n"])

    found = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(
        F.col("n") > COMMON).toArrow()
    return found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy()


def find_contamination(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item, exactly or edited: ``doc_id``, ``item_id``, ``score`` and the
    words (``start``, ``end``, counted from 0 without punctuation) where the copy stands.

    ``score`` is the alignment score against that of a full copy, at least
    ``least``.  Every passage that holds a rare n-gram of an item is aligned with
    it, unless the words they share are too few for that score.  Null and empty
    texts, and items of fewer than three words, match nothing.
    """
    words_of = benchmark.where("text is not null and item_id is not null").select("item_id", "text")
    passes = (words_of.agg(F.sum(F.length("text"))).first()[0] or 0) // (4 * _PASS_WORDS) + 1
    found = [_one_pass(docs, words_of.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k), least)
             for k in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _one_pass(docs: DataFrame, benchmark: DataFrame, least: float) -> DataFrame:
    table = benchmark.distinct().toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    items = []
    for _, data, offsets in text_slices(table["text"]):
        words = split_words(LOWER[data], offsets, PUNCTUATION)
        items += np.split(words.hashes(), words.first[1:-1])
    ids = table["item_id"].to_pylist()
    shared = docs.sparkSession.sparkContext.broadcast(SeedIndex(items, _stray_grams(docs, SeedIndex(items))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            out = []
            for first_row, data, offsets in text_slices(batch.column("text")):
                words = split_words(LOWER[data], offsets, PUNCTUATION)
                hashes = words.hashes()
                for r, i, a, b in _passages(index, *words.shingles(hashes, SEED_WORDS), words):
                    target, passage = index.items[i], hashes[a:b]
                    # No alignment matches more words of the item than stand in the passage.
                    if np.isin(target, passage).sum() < least * len(target):
                        continue
                    best, end = align(target, passage)
                    if best >= least * _MATCH * len(target):
                        _, back = align(target[::-1], passage[:end][::-1])
                        start = a - int(words.first[r])
                        out.append((first_row + r, ids[i], best / (_MATCH * len(target)), start + end - back, start + end))
            if out:
                row, item, value, first, last = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(item, table["item_id"].type),
                     pa.array(value), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                    ["doc_id", "item_id", "score", "start", "end"])

    key = docs.schema["doc_id"].dataType.simpleString()
    kind = benchmark.schema["item_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {key}, item_id {kind}, score double, start long, end long").groupBy("doc_id", "item_id").agg(
        F.max(F.struct("score", "start", "end")).alias("best")).select("doc_id", "item_id", "best.*")
