"""Removal of passages that stand earlier in the corpus, by relative factoring of documents.

The corpus is its own reference.  It is cut into blocks: runs of windows of 20
words that share one anchor, the smallest of the five-word hashes inside them.
Equal windows choose equal anchors, so a document needs comparing only with the
indexed blocks of its own anchors.  Inside such a block every window is looked
up, which settles the ends of a factor, where two blocks agree only in part.
Consecutive windows found earlier make up one factor, and its words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from opsight.llm.words import Words, range_hashes, split_words, text_slices

WINDOW = 20
_ANCHOR = 5
_SPREAD = WINDOW - _ANCHOR + 1


def blocks(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, anchor word, first window and number of windows of every block."""
    empty = np.zeros(0, np.int64)
    start = np.flatnonzero(np.arange(len(hashes)) + WINDOW <= np.repeat(words.first[1:], words.counts))
    if not len(start):
        return empty.view(np.uint64), empty, empty, empty
    grams = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    values, at = words.shingles(hashes, _ANCHOR)
    grams[at] = values
    anchor = start + np.lib.stride_tricks.sliding_window_view(grams, _SPREAD)[start].argmin(axis=1)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    return grams[anchor[first]], anchor[first], start[first], np.diff(first, append=len(start))


def _lists(cuts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(values))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data, offsets in text_slices(batch.column("text")):
            words = split_words(data, offsets)
            anchor, _, start, _ = blocks(words, words.hashes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(offsets) - 1),
                 _lists(np.searchsorted(start, words.first), anchor.view(np.int64))], ["doc_id", "anchors"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks whose anchor occurs more than once, with a hash of each of their windows."""
    for batch in batches:
        for at, data, offsets in text_slices(batch.column("text")):
            part = batch.slice(at, len(offsets) - 1)
            words = split_words(data, offsets)
            hashes = words.hashes()
            anchor, _, start, size = blocks(words, hashes)
            row = words.row[start]
            wanted = part.column("repeated")
            keys = np.concatenate([wanted.flatten().to_numpy().view(np.uint64), np.zeros(0, np.uint64)])
            owner = np.repeat(np.arange(len(part)), wanted.value_lengths().to_numpy())
            kept = np.zeros(len(anchor), bool)
            bounds, cuts = np.searchsorted(owner, np.arange(len(part) + 1)), np.searchsorted(row, np.arange(len(part) + 1))
            for r in range(len(part)):
                own = slice(cuts[r], cuts[r + 1])
                kept[own] = np.isin(anchor[own], keys[bounds[r] : bounds[r + 1]])
            anchor, start, size, row = anchor[kept], start[kept], size[kept], row[kept]
            ends = np.append(0, np.cumsum(size))
            each = np.arange(ends[-1]) - np.repeat(ends[:-1], size) + np.repeat(start, size)
            found = range_hashes(hashes, each, each + WINDOW).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(anchor.view(np.int64)),
                 pa.array(start - words.first[row], pa.int64()), _lists(ends, found)],
                ["doc_id", "anchor", "start", "windows"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cover the words of repeated windows and join the others."""
    for batch in batches:
        texts, found, out = batch.column("text"), batch.column("found"), []
        for text, starts in zip(texts, found):
            raw = (text.as_py() or "").encode()
            words = split_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
            n = len(words.start)
            edge = np.zeros(n + 1, np.int64)
            for start in starts.as_py() or []:
                for window in start["windows"]:
                    edge[start["start"] + window] += 1
                    edge[min(start["start"] + window + WINDOW, n)] -= 1
            gone = np.cumsum(edge)[:n] > 0
            turn = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            rest = b" ".join(raw[a:b] for a, b in zip(words.start[~gone], words.end[~gone]))
            out.append((n, [{"start": int(a), "end": int(b)} for a, b in turn.reshape(-1, 2)], rest.decode()))
        count, spans, kept = zip(*out) if out else ((), (), ())
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``removed`` (word spans, end exclusive) and ``kept_text`` of every row.

    A word goes when a window of 20 words around it also starts earlier: in a
    document with a smaller ``doc_id``, or before it in its own.  Words are parted
    by white space and compared as they are.  Null texts are empty.  Rows without
    a ``doc_id`` lose nothing and remove nothing; rows that repeat one are taken
    for copies of one document.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id is not null")
    anchors = named.mapInArrow(_anchors, f"doc_id {key}, anchors array<long>").select(
        "doc_id", F.explode("anchors").alias("anchor"))
    often = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor")
    repeated = anchors.join(often, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("repeated"))

    windows = named.join(repeated, "doc_id").select("doc_id", "text", "repeated").mapInArrow(
        _windows, f"doc_id {key}, anchor long, start long, windows array<long>")
    each = windows.repartition("anchor").select("doc_id", "anchor", "start", F.posexplode("windows").alias("window", "hash"))
    order = Window.partitionBy("anchor", "hash").orderBy("doc_id", F.col("start") + F.col("window"))
    later = each.withColumn("rank", F.rank().over(order)).where("rank > 1")
    found = (later.groupBy("anchor", "doc_id", "start").agg(F.collect_set("window").alias("windows"))
             .groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "windows")).alias("found")))
    # Both joins read the same rows by the same key, so the texts are shuffled once.
    joined = named.join(found, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "found")
    rest = texts.where("doc_id is null").select("*", F.lit(None).cast(found.schema["found"].dataType).alias("found"))
    return joined.unionByName(rest).mapInArrow(
        _cut, f"doc_id {key}, n_words long, removed array<struct<start: long, end: long>>, kept_text string")
