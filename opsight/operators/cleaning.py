"""Fit-time cleaning of telemetry: missing-rate gate, dictionaries, labels, scaling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsight.operators import sequence as seq
from opsight.sources.tables import GAUGES, TELEMETRY_SCHEMA

MAX_NULL_SHARE = 0.25
NULL_VALUE = "None"
DICTIONARY_COLUMNS = ["server_type", "os_version", "datacenter_region", "client_id"]
FAILURE_HORIZON_HOURS = 6
FIT_BEFORE = dt.datetime(2024, 3, 11)
WINDOW_ROWS = 24
INPUT_COLUMNS = [f.name for f in TELEMETRY_SCHEMA.fields]


class MissingRateError(RuntimeError):
    """Raised when a column's null share is above the fitting limit."""


def missing_rate_report(clean: DataFrame, columns: Sequence[str] = INPUT_COLUMNS,
                        limit: float = MAX_NULL_SHARE) -> DataFrame:
    """column_name, null_count, null_share, passes, gate_passes (one aggregate pass)."""
    counts = clean.agg(F.count(F.lit(1)).alias("_n"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.select("_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])).alias("s"))
    r = long.select("s.column_name", F.col("s.null_count").cast("long").alias("null_count"),
                    F.try_divide(F.col("s.null_count"), F.col("_n")).cast("double").alias("null_share"))
    r = r.withColumn("passes", F.coalesce(F.col("null_share") <= limit, F.lit(True)))
    gate = F.min(F.col("passes").cast("int")).over(Window.partitionBy(F.lit(1))) == 1
    return r.withColumn("gate_passes", gate)


def enforce_missing_rate(report: DataFrame) -> None:
    """Raise naming the worst column when any column's null share is over the limit."""
    worst = report.orderBy(F.col("null_share").desc_nulls_last(), "column_name").first()
    if worst is not None and not worst["gate_passes"]:
        raise MissingRateError(
            f"missing-rate gate failed: {worst['column_name']} is {worst['null_share']:.1%} null "
            f"(limit {MAX_NULL_SHARE:.0%})")


def category_dictionary(df: DataFrame, columns: Sequence[str] = DICTIONARY_COLUMNS) -> DataFrame:
    """column_name, value, code: distinct values (null is 'None') coded in code-point order."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c).cast("string"), F.lit(NULL_VALUE)).alias("value"))
        for c in columns])).alias("s")).select("s.*").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return long.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def encode(df: DataFrame, dictionary: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add code columns (``columns`` maps source column -> code column); unseen -> 0."""
    out = df
    for src, code in columns.items():
        d = dictionary.where(F.col("column_name") == src).select(
            F.col("value").alias(f"_v_{code}"), F.col("code").alias(code))
        out = (out.join(d, F.coalesce(F.col(src).cast("string"), F.lit(NULL_VALUE)) == F.col(f"_v_{code}"), "left")
               .withColumn(code, F.coalesce(F.col(code), F.lit(0)).cast("int")).drop(f"_v_{code}"))
    return out


def failure_labels(readings: DataFrame, failures: DataFrame, hours: int = FAILURE_HORIZON_HOURS) -> DataFrame:
    """label 1 when the server fails in [timestamp, timestamp + hours].

    An equi-join on (server, hour) plus a range filter: each failure is copied
    to the hour buckets of readings that can see it, so a busy server spreads
    over many join keys and no pair outside the horizon is formed.
    """
    f = failures.select("server_id", "failed_at").dropDuplicates()
    f_hour = F.floor(F.unix_micros(F.col("failed_at").cast("timestamp")) / 3_600_000_000)
    fx = f.select("server_id", "failed_at",
                  F.explode(F.sequence(f_hour - hours - 1, f_hour)).alias("_hb"))
    r_hour = F.floor(F.unix_micros(F.col("timestamp").cast("timestamp")) / 3_600_000_000)
    r = readings.select("reading_id", "server_id", "timestamp").withColumn("_hb", r_hour)
    hit = ((F.col("failed_at") >= F.col("timestamp")) &
           (F.col("failed_at") <= F.timestamp_add("HOUR", F.lit(hours), F.col("timestamp"))))
    matched = r.join(fx, ["server_id", "_hb"]).where(hit).select("reading_id").distinct()
    return (readings.select("reading_id", "server_id", "timestamp")
            .join(matched.withColumn("label", F.lit(1)), "reading_id", "left")
            .select("reading_id", "server_id", "timestamp", F.coalesce("label", F.lit(0)).cast("int").alias("label")))


def class_weights(labels: DataFrame) -> DataFrame:
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("readings"))
    tot = counts.agg(F.sum("readings").alias("n"), F.count(F.lit(1)).alias("k"),
                     F.sum(F.when(F.col("label") == 0, F.col("readings")).otherwise(0)).alias("neg"),
                     F.sum(F.when(F.col("label") == 1, F.col("readings")).otherwise(0)).alias("pos")).first()
    n, k, neg, pos = tot["n"] or 0, tot["k"] or 0, tot["neg"] or 0, tot["pos"] or 0
    return counts.select(
        F.col("label").cast("int").alias("label"), F.col("readings").cast("long").alias("readings"),
        (F.lit(float(n)) / (F.lit(float(k)) * F.col("readings"))).alias("class_weight"),
        F.lit(float(neg) / max(pos, 1)).alias("pos_weight"))


def dataset_profile(clean: DataFrame, labels: DataFrame, columns: Sequence[str] = INPUT_COLUMNS) -> DataFrame:
    nulls = sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0))
    prof = clean.agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("server_id").alias("servers"),
                     F.sum(nulls).alias("_nulls"))
    rate = labels.agg(F.avg("label").cast("double")).first()[0]
    return prof.select(
        F.col("readings").cast("long"), F.col("servers").cast("long"),
        F.lit(rate).cast("double").alias("failure_rate"),
        F.try_divide(F.col("_nulls"), F.col("readings") * len(columns)).cast("double").alias("missing_share"))


# ---------------------------------------------------------------- scaling


def fit_scaler(filled: DataFrame, cols: Sequence[str] = GAUGES, group_col: str | None = None) -> DataFrame:
    """Mean and population std per column (and group); zero std acts as 1."""
    g = [group_col] if group_col else []
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    stats = filled.groupBy(*g).agg(*aggs)
    for c in cols:
        stats = stats.withColumn(f"{c}__std", F.when(F.col(f"{c}__std") == 0, F.lit(1.0))
                                 .otherwise(F.col(f"{c}__std")))
    return stats


def global_scaler(filled: DataFrame, cols: Sequence[str] = GAUGES) -> dict[str, tuple]:
    """Bounded fitted statistics as a dict: column -> (mean, std)."""
    row = fit_scaler(filled, cols).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__std"]) for c in cols}


def standardize(df: DataFrame, stats: dict[str, tuple], cols: Sequence[str] = GAUGES) -> DataFrame:
    z = [((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(f"{c}_z") for c in cols]
    return df.select("*", *z)


def client_standardize(df: DataFrame, fit_rows: DataFrame, cols: Sequence[str] = GAUGES,
                       group_col: str = "client_id") -> DataFrame:
    """Per-client statistics; a client or gauge without fitting values uses the global ones."""
    glob = global_scaler(fit_rows, cols)
    per = fit_scaler(fit_rows, cols, group_col)
    j = df.join(per, group_col, "left")
    out = []
    for c in cols:
        mean = F.coalesce(F.col(f"{c}__mean"), F.lit(glob[c][0]))
        std = F.when(F.col(f"{c}__mean").isNotNull(), F.col(f"{c}__std")).otherwise(F.lit(glob[c][1]))
        out.append(((F.col(c) - mean) / std).alias(f"{c}_z"))
    return j.select(*[x for x in df.columns], *out)


def sequence_windows(positioned_z: DataFrame, z_cols: Sequence[str], rows: int = WINDOW_ROWS,
                     chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The ``rows`` z-vectors before each reading, oldest first, zero-padded at the front."""
    d = seq.with_halo(positioned_z, rows, chunk_rows)
    vec = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in z_cols])
    w = seq.chunk_window().rowsBetween(-rows, -1)
    d = d.withColumn("_hist", F.collect_list(vec).over(w))
    zeros = F.array(*[F.lit(0.0)] * len(z_cols))
    pad = F.array_repeat(zeros, F.lit(rows) - F.size("_hist"))
    return seq.drop_halo(d.withColumn("window", F.concat(pad, F.col("_hist"))).drop("_hist"))
