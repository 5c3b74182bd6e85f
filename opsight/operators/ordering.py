"""Global ranks, running sums and top-k without a single-task window.

An unpartitioned window sends every row to one task.  These helpers sort the rows
into ranges, one per partition, number or sum them inside their range and add what
the ranges before hold: a table with one row per range.  Rows with equal keys are
told apart by the other sort columns, so they may fall into different ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.session import cut_lineage

# Numbers from monotonically_increasing_id: the partition, then this many bits for the row inside it.
_ROW_BITS = 33


def _sort_col(name: str, ascending: bool) -> Column:
    return F.col(name).asc_nulls_first() if ascending else F.col(name).desc_nulls_last()


def _in_ranges(df: DataFrame, order: Sequence[Column], n_ranges: int | None) -> DataFrame:
    """``df`` sorted over its partitions, with ``_rng`` (the partition) and ``_local`` (the row's place in it, from 0).

    The result is written once: ranges come from a sample, and every later step must see the same ones.
    """
    n = n_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.coalesce(1) if n == 1 else df.repartitionByRange(n, *order)
    place = cut_lineage(ranged.sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    return place.select(*df.columns, F.shiftright("_at", _ROW_BITS).alias("_rng"),
                        F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1).alias("_local"))


def global_row_number(df: DataFrame, key: str, ascending: bool = True,
                      tiebreak: Sequence[str] = (), out: str = "row_number",
                      n_ranges: int | None = None) -> DataFrame:
    """1-based position of each row in the order (key, *tiebreak ascending).

    Nulls go first when ascending and last when descending.  There are as many
    ranges as shuffle partitions unless ``n_ranges`` says otherwise.
    """
    rows = _in_ranges(df, [_sort_col(key, ascending), *[F.col(t).asc_nulls_first() for t in tiebreak]], n_ranges)
    before = Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_rng").agg(F.count(F.lit(1)).alias("_n")).select(
        "_rng", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return rows.join(F.broadcast(offsets), "_rng").select(*df.columns, (F.col("_local") + F.col("_off") + 1).alias(out))


def running_sums(df: DataFrame, key: str, value_cols: Sequence[str], ascending: bool = True,
                 group_cols: Sequence[str] = (), prefix: str = "cum_",
                 n_ranges: int | None = None) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ``key`` order per group.

    ``key`` must be unique within a group (sum duplicates first).  Offsets come
    from a table of (group, range) totals, so a hot group is still spread over
    many ranges.
    """
    g = list(group_cols)
    rows = _in_ranges(df, [*[F.col(c).asc_nulls_first() for c in g], _sort_col(key, ascending)], n_ranges)
    inside = Window.partitionBy(*g, "_rng").orderBy("_local").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*g).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*g, "_rng").agg(*[F.sum(v).alias(v) for v in value_cols])
    offsets = totals.select(
        *[F.col(c).alias(f"_of_{c}") for c in g], F.col("_rng").alias("_of"),
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols])
    same = F.col("_rng") == F.col("_of")
    for c in g:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return rows.select("*", *[F.sum(v).over(inside).alias(f"_loc_{v}") for v in value_cols]).join(offsets, same).select(
        *df.columns, *[(F.col(f"_loc_{v}") + F.col(f"_off_{v}")).alias(prefix + v) for v in value_cols])


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    salt_col: str | None = None, salts: int | None = None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank.

    Two phases keep a hot group from landing on one task: rows are first
    ranked inside (group, salt) sub-groups, where salt is a hash of
    ``salt_col``, and only each sub-group's first ``k`` rows move on to the
    final per-group ranking.  There are as many salts as shuffle partitions
    unless ``salts`` says otherwise.
    """
    g = list(group_cols)
    salts = salts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if salt_col is not None and salts > 1:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)))
        w1 = Window.partitionBy(*(g + ["_salt"])).orderBy(*order)
        df = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w = Window.partitionBy(*g).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
