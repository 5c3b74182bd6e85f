"""Quality classification by nearest-neighbour voting in a latent-semantic space.

Documents become TF-IDF vectors over hashed words, word shapes and repetition
marks; a truncated singular value decomposition of the labelled rows gives the
latent space.  Every document is compared with every labelled vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.tables import bounded_sample
from opsight.llm.words import split_words, text_slices

BUCKETS = 1 << 12
DIMENSIONS = 64
_BLOCK = 512

# Byte classes of a word's shape: lower-case (and non-ASCII) letters, capitals, digits, else the character itself.
_SHAPE = np.array([ord("a") if b > 127 or chr(b).islower() else ord("A") if chr(b).isupper()
                   else ord("9") if chr(b).isdigit() else b for b in range(256)], np.uint8)


def term_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse counts of hashed terms: rows, buckets and counts, ordered by row.

    Terms are the words, their shapes (``Word!!`` is ``Aa!``), pairs of
    neighbouring shapes, and a mark on each word that repeats one of the three
    before it.  A row without words has one term of its own.
    """
    words = split_words(data, offsets)
    row, hashes = words.row, words.hashes()
    shape = _SHAPE[data]
    change = np.ones(len(data), bool)
    change[1:] = shape[1:] != shape[:-1]
    change[words.start] = True
    place = np.zeros(len(data) + 1, np.int64)
    np.cumsum(change, out=place[1:])
    shapes = type(words)(shape[change], place[words.start], place[words.end], words.first).hashes()
    terms = [(row, hashes), (row, shapes + np.uint64(1))]
    same = row[1:] == row[:-1]
    terms.append((row[1:][same], (shapes[1:] * np.uint64(3) + shapes[:-1])[same]))
    repeated = np.zeros(len(row), bool)
    for back in (1, 2, 3):
        repeated[back:] |= (hashes[back:] == hashes[:-back]) & (row[back:] == row[:-back])
    terms.append((row[repeated], np.full(repeated.sum(), 7, np.uint64)))
    blank = np.flatnonzero(words.counts == 0)
    terms.append((blank, np.full(len(blank), 11, np.uint64)))
    keys = np.concatenate([r * BUCKETS + (t % np.uint64(BUCKETS)).astype(np.int64) for r, t in terms])
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] // BUCKETS, keys[first] % BUCKETS, np.diff(first, append=len(keys))


def _sums_by_row(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over runs of equal ``row``; every row from 0 on occurs."""
    return np.add.reduceat(values, np.flatnonzero(np.diff(row, prepend=-1)), axis=0)


@dataclass
class NeighbourModel:
    """Projection of weighted terms into the latent space, and the labelled vectors there."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row, bucket, count = term_counts(data, offsets)
        latent = _sums_by_row(row, np.log1p(count)[:, None].astype(np.float32) * self.projection[bucket])
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled rows, weighted by cosine similarity."""
        vectors, out = self.embed(data, offsets), []
        k = min(self.neighbours, len(self.labels))
        for at in range(0, len(vectors), _BLOCK):
            similarity = vectors[at : at + _BLOCK] @ self.vectors.T
            near = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(similarity, near, axis=1), 1e-6).astype(float)
            out.append((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1))
        return np.concatenate(out)


def fit_neighbour_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label",
                        max_rows: int = 6_000, neighbours: int = 15, seed: int = 7) -> NeighbourModel | None:
    """Fit on about ``max_rows`` rows with a 0/1 label; ``None`` when no row has a label.

    The model holds one short vector per fitted row, which bounds its broadcast.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    rows = bounded_sample(rows.where("label is not null"), "key", max_rows)

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column("text")):
                row, bucket, count = term_counts(data, offsets)
                cut = np.flatnonzero(np.diff(row, prepend=-1)).astype(np.int32)
                cut = np.append(cut, len(row)).astype(np.int32)
                part = batch.slice(at, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("label"), pa.ListArray.from_arrays(cut, pa.array(bucket, pa.int32())),
                     pa.ListArray.from_arrays(cut, pa.array(count, pa.int32()))], ["key", "label", "bucket", "count"])

    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(vectorise, f"key {kind}, label int, bucket array<int>, count array<int>").toArrow()
    if not len(found):
        return None
    found = found.sort_by("key").combine_chunks()
    terms = np.zeros((len(found), BUCKETS), np.float32)
    buckets, counts = (found[name].combine_chunks() for name in ("bucket", "count"))
    row = np.repeat(np.arange(len(found)), buckets.value_lengths().to_numpy())
    terms[row, buckets.flatten().to_numpy()] = np.log1p(counts.flatten().to_numpy())
    weight = np.log((1 + len(found)) / (1 + np.count_nonzero(terms, axis=0))).astype(np.float32) + 0.1
    terms *= weight
    terms /= np.linalg.norm(terms, axis=1, keepdims=True)
    guess = np.random.default_rng(seed).standard_normal((BUCKETS, DIMENSIONS + 16)).astype(np.float32)
    for _ in range(4):  # subspace iteration for the leading right singular vectors
        guess, _ = np.linalg.qr(terms.T @ (terms @ guess))
    _, _, turn = np.linalg.svd(terms @ guess, full_matrices=False)
    axes = (guess @ turn.T)[:, :DIMENSIONS]
    vectors = terms @ axes
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return NeighbourModel(weight[:, None] * axes, vectors, found["label"].to_numpy().astype(float), neighbours)


def score_quality(docs: DataFrame, model: NeighbourModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for label 1) of every row.

    Null and empty texts are one kind of document with neighbours of its own.
    Without a model nothing is known and every score is 0.5.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(data, offsets) for _, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.select("doc_id", score("text").alias("score"))
