"""Mixing sources to target weights by balanced sampling (the cube method).

Every document starts with the expected number of copies that gives its source
the target size.  Whole copies are certain; the fractional rest moves through
the null space of two constraints, words and documents, which therefore keep
their totals, until at most two documents of a source are undecided.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from opsight.llm.tables import written

WEIGHTS = (1, 2, 3)
_BLOCK_ROWS = 5_000
_EPS = 1e-9


def fly(sizes: list[int], chances: list[float], rng: random.Random) -> list[float]:
    """Move ``chances`` to 0 or 1, keeping their sum and their sum weighted by size; at most two stay between."""
    chances = list(chances)
    rest: Iterator[int] = iter(i for i, c in enumerate(chances) if _EPS < c < 1 - _EPS)
    trio = [i for _, i in zip(range(3), rest)]
    while len(trio) == 3:
        a, b, c = (sizes[i] for i in trio)
        move = (b - c, c - a, a - b) if (a, b) != (b, c) else (1, -1, 0)
        up = min((1 - chances[i]) / m if m > 0 else chances[i] / -m for i, m in zip(trio, move) if m)
        down = min(chances[i] / m if m > 0 else (1 - chances[i]) / -m for i, m in zip(trio, move) if m)
        step = up if rng.random() * (up + down) < down else -down
        for i, m in zip(trio, move):
            chances[i] += step * m
        trio = [i for i in trio if _EPS < chances[i] < 1 - _EPS]
        trio += [i for _, i in zip(range(3 - len(trio)), rest)]
    return [c if i in trio else float(round(c)) for i, c in enumerate(chances)]


def land(sizes: list[int], chances: list[float], helpers: int = 10) -> list[float]:
    """Decide the last documents so that the words taken stay nearest to the words expected.

    A few settled documents of all sizes may change sides where that brings the
    total nearer; without them one long document could decide a small source.
    """
    open_ = [i for i, c in enumerate(chances) if _EPS < c < 1 - _EPS]
    if not open_:
        return chances
    settled = sorted((i for i, c in enumerate(chances) if i not in open_ and sizes[i]), key=lambda i: sizes[i])
    free = open_ + settled[:: len(settled) // helpers + 1]
    options = [(sum(sizes[i] * -chances[i] for i in open_), 0, ())]  # miss, changes, decisions so far
    for i in free:
        options = [(miss + sizes[i] * (x if i in open_ else x - chances[i]), n + (i not in open_ and x != chances[i]), (*xs, x))
                   for miss, n, xs in options for x in (0.0, 1.0)]
    best = dict(zip(free, min(options, key=lambda o: (abs(round(o[0], 6)), o[1], o[2]))[2]))
    return [best.get(i, c) for i, c in enumerate(chances)]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """Target words of each source, from one row per source with its ``source_size``.

    Sources in the order of their names (nulls last) have ``weights`` in turn
    and share the total.  A target stops at ``most`` times its source's size,
    and the others share the excess by weight.
    """
    cap, w = most * F.col("source_size"), F.col("weight")
    order = Window.orderBy(F.col("source").isNull(), "source")
    weighted = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")))
    # By cap per weight, a source is capped when an even share among it and all later ones exceeds its cap.
    rank = Window.orderBy(cap / w, F.col("source").isNull(), "source")
    before, everyone = rank.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
             / (F.sum(w).over(everyone) - F.coalesce(F.sum(w).over(before), F.lit(0))))
    shared = weighted.withColumn("level", level).withColumn("level", F.when(F.col("level") * w <= cap, F.col("level")))
    return shared.select("source", "source_size", F.least(
        cap.cast("double"), F.coalesce(F.max("level").over(everyone) * w, cap.cast("double"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3, seed: int = 11) -> DataFrame:
    """``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``copies`` of every row.

    Null texts have no words.  Rows without a source form one source.  A source
    of any size is worked on in blocks, each leaving two undecided documents at
    most, which the next level takes up.  Results depend on ids, sizes and
    ``seed`` only.
    """
    rows = written(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    blocks = (sizes.agg(F.max("rows")).first()[0] or 0) // _BLOCK_ROWS + 1
    targets = source_targets(sizes.drop("rows"), weights, most)
    expected = F.round(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0), 12)
    rows = (rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .select("doc_id", F.xxhash64("source", F.col("source").isNull()).alias("part"), "size", "source_size", "target",
                    F.floor(expected).alias("whole"), (expected - F.floor(expected)).alias("chance")))

    def settle(last: bool):
        def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values(["doc_id", "size"], ignore_index=True)
            sizes, rng = block["size"].tolist(), random.Random(f"{seed}:{key}")
            chances = fly(sizes, block["chance"].tolist(), rng)
            return block.assign(chance=land(sizes, chances) if last else chances)
        return run

    settled, is_open = [], F.col("chance").between(_EPS, 1 - _EPS)
    while True:
        block = F.pmod(F.xxhash64("doc_id", "size", F.lit(blocks)), F.lit(blocks))
        moved = written(rows.groupBy("part", block.alias("block")).applyInPandas(settle(blocks == 1), rows.schema), "mix")
        settled.append(moved.where(~is_open))
        if blocks == 1:
            break
        rows, blocks = moved.where(is_open), 2 * blocks // _BLOCK_ROWS + 1
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "size", "source_size", "target",
                      (F.col("whole") + F.round("chance")).cast("long").alias("copies"))
