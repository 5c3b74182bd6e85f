"""Telemetry features: gap fill, rolling statistics, rates and log indicators.

All row-count windows run through :mod:`opsight.operators.sequence`, so they
share one positional numbering per server and stay parallel on hot servers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from opsight.functions.times import local_micros
from opsight.operators import sequence as seq
from opsight.operators.rolling import column_names, rolling_columns
from opsight.sources.tables import GAUGES

# The nine core metrics of the rolling, rate and sequence features, in order.
CORE_METRICS = [
    "cpu_usage_pct", "memory_usage_pct", "disk_io_read_mbps", "disk_io_write_mbps",
    "network_latency_ms", "temperature_celsius", "load_avg_5m",
    "error_log_count_1h", "crash_log_count_1h",
]
ROLLING_ROWS = (1, 6, 24)
ROLLING_STATS = ("mean", "std", "max", "range")
MAX_LOOKBACK = 24

DEFAULT_AGE_DAYS = 365.0
UNREADABLE_MAINTENANCE_DAYS = 999.0
MAINTENANCE_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def rolling_feature_names() -> list[str]:
    return [f"{m}_{s}_{n}h" for m in CORE_METRICS for n in ROLLING_ROWS for s in ROLLING_STATS]


def change_feature_names() -> list[str]:
    return [f"{m}_{k}" for m in CORE_METRICS for k in ("velocity", "acceleration")]


LOG_FEATURES = ["error_ratio", "crash_density_24h", "restart_spike"]
MAINTENANCE_FEATURES = ["days_since_maintenance", "failure_rate_norm"]


def feature_names() -> list[str]:
    """The 131 model features in their fixed order (the anomaly score is 132nd)."""
    return rolling_feature_names() + change_feature_names() + LOG_FEATURES + MAINTENANCE_FEATURES


# ---------------------------------------------------------------- gap fill


def positioned(df: DataFrame, chunk_rows: int = seq.DEFAULT_CHUNK_ROWS,
               bucket: str = seq.DEFAULT_BUCKET) -> DataFrame:
    return seq.with_positions(df, bucket=bucket, chunk_rows=chunk_rows)


def gap_fill(clean: DataFrame, cols: Sequence[str] = GAUGES,
             chunk_rows: int = seq.DEFAULT_CHUNK_ROWS, bucket: str = seq.DEFAULT_BUCKET,
             keep_positions: bool = False) -> DataFrame:
    """Forward then backward fill each gauge per server in server order."""
    out = seq.forward_back_fill(positioned(clean, chunk_rows, bucket), cols)
    return out if keep_positions else out.drop(seq.POS, seq.CHUNK)


# ---------------------------------------------------------- per-row ratios


def error_ratio(e: Column, w: Column) -> Column:
    total = e + w
    return (e.cast("double") / F.when(total == 0, F.lit(1)).otherwise(total)).cast("double")


def parse_maintenance_date(c: Column) -> Column:
    """'YYYY-MM-DD', 'YYYY-MM-DDTHH:MM:SS' or 'YYYY-MM-DD HH:MM:SS'; else null."""
    return F.when(c.rlike(MAINTENANCE_DATE), c.try_cast("timestamp_ntz"))


def days_since(ts: Column, when_col: Column) -> Column:
    return local_micros(ts, when_col).cast("double") / F.lit(86_400_000_000.0)


def days_since_maintenance(ts: Column, maintenance_text: Column) -> Column:
    m = parse_maintenance_date(maintenance_text)
    return F.coalesce(days_since(ts, m), F.lit(UNREADABLE_MAINTENANCE_DAYS))


def failure_rate_norm(df: DataFrame) -> Column:
    age = F.col("server_age_days") if "server_age_days" in df.columns else F.lit(DEFAULT_AGE_DAYS)
    return F.try_divide(F.col("historical_failure_count").cast("double"), age.cast("double") + 1.0)


def percentile_cutoff(df: DataFrame, col: str, q: float = 0.95) -> float | None:
    """Exact interpolated percentile (a value -> count map per task; small for counts)."""
    return df.agg(F.percentile(F.col(col).cast("double"), q).alias("p")).first()["p"]


def restart_spike(c: Column, cutoff: float | None) -> Column:
    if cutoff is None:
        return F.lit(0)
    return F.when(c > F.lit(cutoff), 1).otherwise(0)


# --------------------------------------------------------- window features


def window_features(positioned_df: DataFrame, rolling: bool = True, changes: bool = True,
                    crash: bool = True, chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Rolling stats (1/6/24 rows), velocity/acceleration and 24-row crash sum."""
    crashes = "crash_log_count_1h"
    metrics = CORE_METRICS if rolling or changes else [crashes]
    wanted = (metrics, ROLLING_ROWS if rolling else (), changes, {"crash_density_24h": (crashes, MAX_LOOKBACK)} if crash else {})
    d = seq.with_halo(positioned_df, MAX_LOOKBACK, chunk_rows)
    group = [seq.KEY, seq.CHUNK]
    schema = StructType([*d.schema.fields, *[StructField(c, DoubleType()) for c in column_names(*wanted)]])
    # A set number of partitions: few bytes go in but many columns come out, so they must not be put together by size.
    parts = int(d.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return seq.drop_halo(d.repartition(parts, *group).sortWithinPartitions(*group, seq.POS)
                         .mapInArrow(rolling_columns(*wanted, group, MAX_LOOKBACK), schema))


def log_and_maintenance_features(df: DataFrame, restart_cutoff: float | None) -> DataFrame:
    return df.select(
        "*",
        error_ratio(F.col("error_log_count_1h"), F.col("warning_log_count_1h")).alias("error_ratio"),
        restart_spike(F.col("app_restart_count_1h"), restart_cutoff).cast("double").alias("restart_spike"),
        days_since_maintenance(F.col("timestamp"), F.col("last_maintenance_date")).alias("days_since_maintenance"),
        failure_rate_norm(df).alias("failure_rate_norm"),
    )


def feature_matrix(imputed: DataFrame, restart_cutoff: float | None,
                   chunk_rows: int = seq.DEFAULT_CHUNK_ROWS,
                   keep: Sequence[str] = ("reading_id", "server_id", "timestamp")) -> DataFrame:
    """131 named DOUBLE features per reading, nulls as 0.

    ``imputed`` is cleaned, gap-filled telemetry that still carries
    ``last_maintenance_date``, and its positions if they are to be used again;
    ``restart_cutoff`` is the fitted 95th percentile of restarts.
    """
    p = imputed if seq.POS in imputed.columns else positioned(imputed, chunk_rows)
    wf = window_features(p, chunk_rows=chunk_rows)
    lf = log_and_maintenance_features(wf, restart_cutoff)
    names = feature_names()
    return lf.select(*keep, *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in names])
