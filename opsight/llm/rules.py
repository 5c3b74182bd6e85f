"""Quality rules: repetition inside a text, and lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.tables import written
from opsight.llm.words import BLANKS, LOWER, mix, range_hashes, split_words, text_slices

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])


def _by_row(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of a row and a hash."""
    return mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], pa.ListArray, pa.ListArray]:
    """The measures of each row, its distinct normalised lines (hashes) and the words in each of them."""
    rows = len(offsets) - 1
    words = split_words(data, offsets)
    out = {"n_words": words.counts,
           "word_chars": _sums(~BLANKS[data] & ((data & 0xC0) != 0x80), offsets),
           "n_symbols": _sums(_SYMBOL[data], offsets)}

    windows, at = words.shingles(words.hashes(), 3)
    _, index, times = np.unique(_by_row(words.row[at], windows), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words.start), bool)
    for j in range(3):
        repeated[at[times[index] > 1] + j] = True
    out["n_repeat_words"] = _sums(repeated, words.first)

    breaks = np.flatnonzero(data == 10)
    start = np.union1d(offsets[:-1], breaks + 1)
    start = start[start < len(data)]
    end = np.minimum(np.append(start[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, start)])
    row = np.searchsorted(offsets, start, "right") - 1
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    used = last > first
    row, first, last = row[used], first[used], last[used]
    exact = _by_row(row, range_hashes(data.astype(np.uint64) + np.uint64(1), start[used], end[used]))
    _, kept = np.unique(exact, return_index=True)
    out["n_dup_lines"] = np.bincount(row, minlength=rows) - np.bincount(row[kept], minlength=rows)

    folded = split_words(LOWER[data], offsets).hashes()
    lines = range_hashes(folded, first, last)
    _, kept, index = np.unique(_by_row(row, lines), return_index=True, return_inverse=True)
    size = np.bincount(index, last - first, len(kept)).astype(np.int64)
    order = np.argsort(row[kept], kind="stable")
    bounds = np.searchsorted(row[kept][order], np.arange(rows + 1)).astype(np.int32)
    return (out, pa.ListArray.from_arrays(bounds, pa.array(lines[kept][order].view(np.int64))),
            pa.ListArray.from_arrays(bounds, pa.array(size[order])))


def apply_rules(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeated: float = 0.5,
                max_share: float = 0.05, min_documents: int = 10, max_removed: float = 0.5,
                many_documents: int = 100) -> DataFrame:
    """Measures and verdict of every row.

    A line is boilerplate when more than ``max_share`` of its host's distinct
    documents, and at least ``min_documents`` of them, hold it after lower-casing
    and with any white space between its words.  On a host of any size,
    ``many_documents`` of them are enough.  Exact copies count as one
    document.  ``n_removed`` are the words in such lines; a document is kept when
    it passes the base rules (``base_failed`` is false) and at most
    ``max_removed`` of its words are removed.  Null texts have no words and fail;
    rows without a host form one host.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column("text")):
                found, lines, sizes = measure(data, offsets)
                words = split_words(data, offsets)
                key = range_hashes(words.hashes(), words.first[:-1], words.first[1:]).view(np.int64)
                part = batch.slice(at, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("host"), pa.array(key),
                     *[pa.array(found[m], pa.int64()) for m in _MEASURES], lines, sizes],
                    ["doc_id", "host", "text_key", *_MEASURES, "lines", "line_words"])

    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64(F.col(host), F.col(host).isNull()).alias("host"), "text")
    measured = written(rows.mapInArrow(
        scan, f"doc_id {key}, host long, text_key long, {', '.join(f'{m} long' for m in _MEASURES)}, "
              "lines array<long>, line_words array<long>")
        # Copies have the same words in the same lines.
        .withColumn("text_key", F.xxhash64("text_key", "lines")), "measured")

    texts = measured.groupBy("host", "text_key").agg(F.first("lines").alias("lines"), F.first("line_words").alias("n"))
    lines = texts.select("host", "text_key", F.explode(F.arrays_zip("lines", "n")).alias("line")).select(
        "host", "text_key", F.col("line.lines").alias("line"), F.col("line.n").alias("n"))
    hosts = texts.groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    common = (lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("seen")).where(F.col("seen") >= min_documents)
              .join(hosts, "host")
              .where((F.col("seen") > max_share * F.col("texts")) | (F.col("seen") >= many_documents)).select("host", "line"))
    removed = lines.join(common, ["host", "line"]).groupBy("host", "text_key").agg(F.sum("n").alias("n_removed"))

    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (measured.drop("lines", "line_words").join(removed, ["host", "text_key"], "left")
            .fillna(0, ["n_removed"]).withColumn("base_failed", failed)
            .select("doc_id", *_MEASURES, "base_failed",
                    (~F.col("base_failed") & (F.col("n_removed") <= max_removed * F.col("n_words"))).alias("kept"),
                    "n_removed"))
