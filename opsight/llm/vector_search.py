"""Exact top-k search by inner product, pruned with segment means and deviations.

Vectors are cut into 1, 4, 16, ... equal segments.  The means and deviations of
two vectors' segments bound their distance from below, and so their inner product
from above.  Each finer level looks only at pairs that the coarser one has left,
and the pairs that pass the last level are scored exactly.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

QUERY_BLOCK = 2_048
CANDIDATE_BLOCK = 16_384
_CHUNK = 512


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that hold a null, NaN or infinity."""
    whole = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, filled up with zeros to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def segment_levels(vectors: np.ndarray) -> list[np.ndarray]:
    """Per level, segment means and deviations as one row per vector, coarse to fine.

    The width must be a power of two.  Rows are scaled so that the inner product
    of two of them is an upper bound of the vectors' inner product.
    """
    levels, n, width = [], *vectors.shape
    parts = 1
    while parts < width:
        cut = vectors.reshape(n, parts, -1).astype(float)
        size = cut.shape[2]
        levels.append(np.hstack([cut.mean(axis=2), cut.std(axis=2)]) * np.sqrt(size))
        parts *= 4
    return levels


def _products(left: np.ndarray, right: np.ndarray, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products of the pairs of rows ``q`` and ``c``; many of them come from one matrix product."""
    if len(q) * 16 > len(left) * len(right):
        return (left @ right.T)[q, c]
    return np.einsum("ij,ij->i", left[q], right[c])


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, candidate row and score of the best ``k`` candidates of every query, ties to smaller ids.

    Rows with the query's own id don't count.
    """
    of_queries = segment_levels(queries)
    reach = np.linalg.norm(queries.astype(float), axis=1)
    least = np.full(len(queries), -np.inf)
    found = tuple(np.zeros(0, np.int64) for _ in range(3))
    for at in range(0, len(ids), _CHUNK):
        chunk = vectors[at : at + _CHUNK]
        # Rounding errors of the bounds stay far below this share of the norms.
        slack = 1e-9 * (1 + reach.max(initial=0) * np.linalg.norm(chunk.astype(float), axis=1).max(initial=0))
        q, c = np.nonzero(query_ids[:, None] != ids[None, at : at + _CHUNK])
        for left, right in zip(of_queries, segment_levels(chunk)):
            stay = _products(left, right, q, c) + slack >= least[q]
            q, c = q[stay], c[stay]
        score = _products(queries, chunk, q, c)
        stay = score >= least[q]
        q, c, score = (np.concatenate(pair) for pair in zip(found, (q[stay], c[stay] + at, score[stay])))
        order = np.lexsort((ids[c], -score, q))
        q, c, score = q[order], c[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found = q[rank < k], c[rank < k], score[rank < k]
        full = rank == k - 1
        least[q[full]] = score[full]
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best rows of ``vectors`` for each query.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; the
    score is the integer inner product and must fit into 64 bits.  A row isn't
    compared with rows of its own ``vec_id``.  Ties go to the smaller ``vec_id``.
    Rows without an id or a vector take no part; a shorter vector counts as
    filled up with zeros.  Repeated ids are found once each.

    Blocks of queries meet blocks of candidates, each pair of blocks in its own
    task, and only the best ``k`` of a block travel on.
    """
    present = "vec_id IS NOT NULL AND vector IS NOT NULL"
    vectors, queries = (d.select("vec_id", "vector").where(present).dropDuplicates(["vec_id"]) for d in (vectors, queries))
    sizes = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    widest = max(sizes[1] or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1, 2)
    width = 1 << (widest - 1).bit_length()
    parts = sizes[0] // CANDIDATE_BLOCK + 1
    groups = queries.count() // QUERY_BLOCK + 1

    def spread(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.schema([(name, pa.int64()) for name in ("query_id", "vec_id", "score")]).empty_table()
        ids, other = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        q, c, score = best_in_block(ids, _matrix(left["vector"], width), other, _matrix(right["vector"], width), k)
        return pa.table({"query_id": ids[q], "vec_id": other[c], "score": score})

    best = (spread(queries, "query_block", groups, "block", parts).groupBy("query_block", "block")
            .cogroup(spread(vectors, "block", parts, "query_block", groups).groupBy("query_block", "block"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
