"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BUCKETS = 1 << 15
ORDERS = (2, 3)
NO_LANGUAGE = "und"
_CHUNK_CHARS = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case form of every letter by code point; a space for anything else."""
    chars = map(chr, range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in chars], np.uint32)


def _text_runs(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    at, chars = 0, 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= _CHUNK_CHARS or i == len(texts) - 1:
            yield at, i + 1
            at, chars = i + 1, 0


def ngram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse counts of hashed letter n-grams: rows, buckets and counts, ordered by row.

    Letters are lower-cased and every run of other characters is one space, so
    a text without a letter has no n-gram and no entry.
    """
    lengths = np.array([len(t or "") + 2 for t in texts])
    codes = np.frombuffer("".join(f" {t or ''} " for t in texts).encode("utf-32-le", "replace"), np.uint32)
    codes = _letters()[codes]
    row = np.repeat(np.arange(len(texts)), lengths)
    blank = codes == 32
    keep = np.ones(len(codes), bool)
    keep[1:] = ~(blank[1:] & blank[:-1] & (row[1:] == row[:-1]))
    codes, row = codes[keep], row[keep]
    keys = []
    for n in ORDERS:
        size = max(len(codes) - n + 1, 0)
        h = np.full(size, 2166136261 + n, np.uint32)
        for j in range(n):
            h = (h ^ codes[j : j + size]) * np.uint32(16777619)
            h ^= h >> np.uint32(15)
        inside = row[:size] == row[n - 1 :]
        keys.append((row[:size] * BUCKETS + (h % np.uint32(BUCKETS)))[inside])
    keys = np.concatenate(keys)
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(first, append=len(keys))
    keys = keys[first]
    return keys // BUCKETS, keys % BUCKETS, counts


@dataclass
class LanguageModel:
    """Languages with their log priors and log n-gram probabilities (buckets x languages)."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Most likely language and its posterior; ``und`` and 0 for texts without a letter."""
        names, scores = [NO_LANGUAGE] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, scores
        for at, to in _text_runs(texts):
            row, bucket, count = ngram_counts(texts[at:to])
            if not len(row):
                continue
            first = np.flatnonzero(np.diff(row, prepend=-1))
            total = np.add.reduceat(count[:, None] * self.log_prob[bucket], first) + self.log_prior
            best = total.argmax(axis=1)
            posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            for r, b, p in zip(row[first] + at, best, posterior):
                names[r], scores[r] = self.languages[b], p
        return names, scores


def fit_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                       max_rows: int = 20_000, max_languages: int = 500, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on about ``max_rows`` labelled rows (rows without text or label teach nothing).

    Every language gets an even part of them, or all of its rows if there are
    fewer, so a rare language is learned as well; priors count all rows.  The model
    is a table of at most ``BUCKETS`` x ``max_languages`` numbers; with more
    languages than that, the most frequent ones are learned.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    priors = (rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc("n"), "lang").limit(max_languages).collect())
    if not priors:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    languages = sorted(r["lang"] for r in priors)
    index = {name: i for i, name in enumerate(languages)}
    steps = 1 << 30
    part = F.create_map(*[x for r in priors for x in (F.lit(r["lang"]), F.lit(min(steps, steps * max_rows // len(priors) // r["n"])))])
    rows = rows.where(F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(steps)) < F.coalesce(F.try_element_at(part, F.col("lang")), F.lit(0)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index) * BUCKETS)
        for batch in batches:
            texts, labels = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for at, to in _text_runs(texts):
                row, bucket, n = ngram_counts(texts[at:to])
                label = np.array([index.get(x, -1) for x in labels[at:to]], np.int64)[row]
                sums = np.bincount((label * BUCKETS + bucket)[label >= 0], n[label >= 0])
                total[: len(sums)] += sums
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    cells = rows.mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(languages) * BUCKETS)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    counts = counts.reshape(len(languages), BUCKETS).T + smoothing
    seen = np.array([{r["lang"]: r["n"] for r in priors}[name] for name in languages], float)
    return LanguageModel(languages, np.log(seen / seen.sum()), np.log(counts / counts.sum(axis=0)))


def language_column(df: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` for the text column of ``df``; the model is broadcast."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return predict(F.col(text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row.

    Texts that are null, empty or without a letter are ``und`` with score 0, as
    is every text when the model has learned no language.
    """
    found = docs.select("doc_id", language_column(docs, model).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
