"""Per-server ordered windows that stay parallel when one server is huge.

A plain ``Window.partitionBy("server_id")`` puts each server on one task, so a
server that holds a third of the table would hold a third of the work.  Here a
server's readings are numbered in server order (timestamp, then reading_id)
from per-(server, day) windows plus a small table of day offsets, and then cut
into chunks of ``chunk_rows`` consecutive readings:

* forward fill runs inside each chunk, and a chunk whose first rows are still
  empty takes the last value of an earlier chunk from a table with one row per
  chunk (that table also gives the server's first value for back fill);
* windows that look back at most ``lookback`` rows run per chunk on the chunk
  plus a halo copy of the previous chunk's last ``lookback`` rows, and the
  halo rows are dropped afterwards.

All windows are partitioned by (server, chunk), so the largest task holds
``chunk_rows`` readings however skewed the servers are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "server_id"
ORDER = ("timestamp", "reading_id")
POS = "_pos"
CHUNK = "_chunk"
HALO = "_halo"
DEFAULT_CHUNK_ROWS = 50_000
DEFAULT_BUCKET = "day"


def with_positions(df: DataFrame, key: str = KEY, order: Sequence[str] = ORDER,
                   bucket: str = DEFAULT_BUCKET, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add the zero-based position of each row within its key, and its chunk."""
    ts = order[0]
    d = df.withColumn("_tb", F.date_trunc(bucket, F.col(ts)))
    w = Window.partitionBy(key, "_tb").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    d = d.withColumn("_ti", F.row_number().over(w) - 1)
    counts = d.groupBy(key, "_tb").agg(F.count(F.lit(1)).alias("_tn"))
    wo = Window.partitionBy(key).orderBy(F.col("_tb").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_tb", F.coalesce(F.sum("_tn").over(wo), F.lit(0)).alias("_toff"))
    d = d.join(offsets, [key, "_tb"], "inner")
    d = d.withColumn(POS, (F.col("_ti") + F.col("_toff")).cast("long"))
    d = d.withColumn(CHUNK, F.floor(F.col(POS) / F.lit(chunk_rows)).cast("long"))
    return d.drop("_tb", "_ti", "_toff")


def chunk_window(key: str = KEY) -> Window:
    return Window.partitionBy(key, CHUNK).orderBy(POS)


def forward_back_fill(df: DataFrame, cols: Sequence[str], key: str = KEY) -> DataFrame:
    """Fill nulls with the last earlier value, else the key's first value.

    ``df`` must carry positions (:func:`with_positions`).  Exact for any chunk
    size; a key with no value in a column keeps nulls.
    """
    cols = list(cols)
    w_run = chunk_window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = df.groupBy(key, CHUNK).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(POS))).alias(f"_last_{c}") for c in cols],
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(POS))).alias(f"_first_{c}") for c in cols],
    )
    w_prev = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    carry = summary.select(key, CHUNK, *[
        F.coalesce(F.last(f"_last_{c}", ignorenulls=True).over(w_prev),
                   F.first(f"_first_{c}", ignorenulls=True).over(w_all)).alias(f"_carry_{c}")
        for c in cols])
    out = df.select("*", *[F.last(F.col(c), ignorenulls=True).over(w_run).alias(f"_ff_{c}") for c in cols])
    out = out.join(carry, [key, CHUNK], "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_ff_{c}"), F.col(f"_carry_{c}")))
    return out.drop(*[f"_ff_{c}" for c in cols], *[f"_carry_{c}" for c in cols])


def with_halo(df: DataFrame, lookback: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Copy each chunk's last ``lookback`` rows into the next chunk as halo rows."""
    if lookback >= chunk_rows:
        raise ValueError("chunk_rows must exceed the look-back")
    # One pass: a union of both kinds of rows would compute ``df`` twice.
    last = F.pmod(F.col(POS), F.lit(chunk_rows)) >= chunk_rows - lookback
    copies = df.select("*", F.explode(F.when(last, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias(HALO))
    return copies.withColumn(CHUNK, F.col(CHUNK) + F.col(HALO).cast("long"))


def drop_halo(df: DataFrame) -> DataFrame:
    return df.where(~F.col(HALO)).drop(HALO)


def last_rows_per_key(df: DataFrame, n: int, key: str = KEY) -> DataFrame:
    """The last ``n`` rows of each key, from positions and a per-key count."""
    counts = df.groupBy(key).agg(F.max(POS).alias("_maxpos"))
    return (df.join(counts, key).where(F.col(POS) > F.col("_maxpos") - n).drop("_maxpos"))
