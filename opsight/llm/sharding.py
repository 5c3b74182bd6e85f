"""Sharding by a minimax contiguous partition of ordered, atomic groups of equal texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Groups are ordered by a hash of their text and cut into this many cells, which are never divided.
CELLS = 1 << 16
_BLOCK_ROWS = 100_000


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _size() -> Column:
    return F.octet_length(_text()).cast("long") + 1


def _cell() -> Column:
    return F.pmod(F.xxhash64(_text()), F.lit(CELLS))


def cut_evenly(sizes: list[int], shards: int) -> list[int]:
    """Start of every shard but the first in the ordered ``sizes``, with the smallest possible largest shard.

    The smallest feasible capacity comes from a binary search with a greedy
    check.  Each cut then lies as near to an even share of the rest as that
    capacity allows, so one huge group does not leave other shards empty.
    """
    ends = [0, *accumulate(sizes)]
    total, n = ends[-1], len(sizes)

    def starts_backwards(capacity: int) -> list[int]:
        """Least start of the last 1, 2, ... shards when all of them are filled from the end."""
        at, out = n, []
        for _ in range(shards):
            at = bisect_left(ends, ends[at] - capacity)
            out.append(at)
        return out

    low, high = max(sizes, default=0), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if starts_backwards(middle)[-1] == 0 else (middle + 1, high)
    least, at, cuts = starts_backwards(low), 0, []
    for left in range(shards - 1, 0, -1):
        even = ends[at] + (total - ends[at]) / (left + 1)
        to = bisect_left(ends, even)
        if to > at + 1 and even - ends[to - 1] < ends[min(to, n)] - even:
            to -= 1
        at = max(min(to, bisect_right(ends, ends[at] + low) - 1), least[left - 1], at)
        cuts.append(at)
    return cuts


def shard_column(docs: DataFrame, shards: int = 8) -> Column:
    """Shard number of each row; only the cells' total sizes reach the driver.

    Rows with equal texts share a shard.  Null texts are empty texts.
    """
    cells = docs.groupBy(_cell().alias("cell")).agg(F.sum(_size()).alias("size")).orderBy("cell").collect()
    cuts = cut_evenly([c["size"] for c in cells], shards)
    starts = [cells[i]["cell"] if i < len(cells) else CELLS for i in cuts]
    return sum((F.when(_cell() >= s, 1).otherwise(0) for s in starts), F.lit(0)).cast("int")


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot`` of every row.

    Slots number the rows of a shard from 0 without gaps.  Blocks of rows are
    numbered side by side and shifted by the sizes of the blocks before them.
    """
    blocks = docs.count() // _BLOCK_ROWS + 1
    rows = docs.select("doc_id", _size().alias("size"), F.crc32(_text().cast("binary")).alias("text_crc32"),
                       shard_column(docs, shards).alias("shard"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(inside) - 1).join(shift, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot")))
