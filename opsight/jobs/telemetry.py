"""Telemetry jobs over a folder of input tables (telemetry, failures)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import cleaning as cl
from opsight.operators import features as fe
from opsight.operators import impute, risk
from opsight.operators.sequence import CHUNK, POS
from opsight.session import cut_lineage, published, run_id, work_dir
from opsight.sources.tables import GAUGES, MEASURES, read_table
from opsight.sources.telemetry import append_readings, clean_telemetry, read_clean_table


def load_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_telemetry(read_table(spark, base_dir, "telemetry"))


def telemetry_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, de-duplicated readings with NaN as null and stamped timestamps, appended to a new clean table."""
    table = f"{work_dir(spark)}/published/clean_telemetry/{run_id()}"
    append_readings(spark, read_table(spark, base_dir, "telemetry"), table, 0)
    return read_clean_table(spark, table)


def gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-server forward then backward fill of the 12 gauges."""
    clean = load_clean(spark, base_dir).select("reading_id", "server_id", "timestamp", *GAUGES)
    return fe.gap_fill(clean).select(clean.columns)


def error_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_clean(spark, base_dir)
    return t.select("reading_id", fe.error_ratio(F.col("error_log_count_1h"),
                                                 F.col("warning_log_count_1h")).alias("error_ratio"))


def days_since_maintenance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_clean(spark, base_dir)
    return t.select("reading_id", fe.days_since_maintenance(
        F.col("timestamp"), F.col("last_maintenance_date")).alias("days_since_maintenance"))


def failure_rate_norm(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_clean(spark, base_dir)
    return t.select("reading_id", fe.failure_rate_norm(t).alias("failure_rate_norm"))


def restart_spike(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_clean(spark, base_dir)
    cutoff = fe.percentile_cutoff(t, "app_restart_count_1h", 0.95)
    return t.select("reading_id", fe.restart_spike(F.col("app_restart_count_1h"), cutoff).cast("int")
                    .alias("restart_spike"), F.lit(cutoff).cast("double").alias("cutoff"))


def rate_of_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Velocity and acceleration of the nine core metrics on gap-filled gauges."""
    clean = load_clean(spark, base_dir).select("reading_id", "server_id", "timestamp", *GAUGES,
                                               "error_log_count_1h", "crash_log_count_1h")
    filled = fe.gap_fill(clean, keep_positions=True)
    out = fe.window_features(filled, rolling=False, changes=True, crash=False)
    return out.select("reading_id", *fe.change_feature_names())


def rolling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, deviation, maximum and range of the core metrics over each server's last 1, 6 and 24 readings."""
    clean = load_clean(spark, base_dir).select("reading_id", "server_id", "timestamp", *GAUGES,
                                               "error_log_count_1h", "crash_log_count_1h")
    out = fe.window_features(fe.gap_fill(clean, keep_positions=True), changes=False, crash=False)
    return out.select("reading_id", *[f"{m}_{stat}_{n}h" for m in fe.CORE_METRICS for n in fe.ROLLING_ROWS
                                      for stat in ("mean", "std", "max", "range")])


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 131 model features of every reading, from gap-filled gauges; nulls as 0."""
    clean = load_clean(spark, base_dir)
    cutoff = fe.percentile_cutoff(clean, "app_restart_count_1h")
    return fe.feature_matrix(fe.gap_fill(clean, keep_positions=True), cutoff, keep=["reading_id"])


def crash_density(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = load_clean(spark, base_dir).select("reading_id", "server_id", "timestamp", "crash_log_count_1h")
    p = fe.positioned(clean)
    out = fe.window_features(p, rolling=False, changes=False, crash=True)
    return out.select("reading_id", "crash_density_24h")


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last reading per server by (timestamp, reading_id), via a partial aggregate."""
    t = load_clean(spark, base_dir)
    last = F.max_by(F.struct("reading_id", "timestamp", "client_id", "cpu_usage_pct"),
                    F.struct("timestamp", "reading_id"))
    return t.groupBy("server_id").agg(last.alias("r")).select("server_id", "r.*")


def risk_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.tiered(risk.stand_in_scores(load_clean(spark, base_dir)))


def risk_blend(spark: SparkSession, base_dir: str) -> DataFrame:
    m = risk.recent_means(load_clean(spark, base_dir), {"cpu_usage_pct": 1, "temperature_celsius": 24})
    scores = m.where(F.col("cpu_usage_pct").isNotNull()).select(
        "server_id", F.col("cpu_usage_pct").alias("tabular"), F.col("temperature_celsius").alias("sequence"))
    return risk.risk_blend(scores).select("server_id", "tabular", "sequence", "blend")


def maintenance_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.maintenance_window(risk.stand_in_scores(load_clean(spark, base_dir)))


def maintenance_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.maintenance_schedule(maintenance_window(spark, base_dir))


def top_risk_servers(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.top_risk_servers(maintenance_schedule(spark, base_dir))


def fleet_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.fleet_summary(maintenance_schedule(spark, base_dir))


def result_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The schedule as JSON records, one per server; written as JSON lines and, row by row, as Parquet."""
    out = f"{work_dir(spark)}/published/schedule_export/{run_id()}"
    schedule = published(maintenance_schedule(spark, base_dir), "schedule")
    risk.write_export(risk.export_records(schedule), schedule, out)
    return risk.export_records(schedule)


# ------------------------------------------------------------ fit-time cleaning


def load_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "failures").dropDuplicates(["failure_id"])


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.failure_labels(load_clean(spark, base_dir), load_failures(spark, base_dir))


def missing_rate_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.missing_rate_report(load_clean(spark, base_dir))


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = load_clean(spark, base_dir)
    return cl.dataset_profile(clean, cl.failure_labels(clean, load_failures(spark, base_dir)))


def category_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.category_dictionary(load_clean(spark, base_dir))


def category_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = load_clean(spark, base_dir)
    fit = clean.where(F.col("timestamp") < F.lit(str(cl.FIT_BEFORE)).cast("timestamp_ntz"))
    d = cl.category_dictionary(fit)
    codes = {"server_type": "type_code", "os_version": "os_code", "datacenter_region": "region_code",
             "client_id": "client_code"}
    return cl.encode(clean, d, codes).select("reading_id", *codes.values())


def failure_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled(spark, base_dir)


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.class_weights(labelled(spark, base_dir))


def _filled(spark: SparkSession, base_dir: str, keep_positions: bool = False) -> DataFrame:
    """Gap-filled gauges, written once: the statistics and the scaled rows both read them."""
    clean = load_clean(spark, base_dir).select("reading_id", "server_id", "timestamp", "client_id", *GAUGES)
    return cut_lineage(fe.gap_fill(clean, keep_positions=keep_positions))


def _fit_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("timestamp") < F.lit(str(cl.FIT_BEFORE)).cast("timestamp_ntz"))


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    filled = _filled(spark, base_dir)
    stats = cl.global_scaler(_fit_rows(filled))
    return cl.standardize(filled, stats).select("reading_id", *[f"{g}_z" for g in GAUGES])


def client_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    filled = _filled(spark, base_dir)
    z = cl.client_standardize(filled, _fit_rows(filled))
    return z.select("reading_id", "client_id", *[f"{g}_z" for g in GAUGES])


def scaled_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading's scaled gauges and failure label, with its position in the server's history.

    A window is many times as large as its reading, so labels are joined before
    windows are made, and no later step moves them.
    """
    filled = _filled(spark, base_dir, keep_positions=True)
    z = cl.standardize(filled, cl.global_scaler(_fit_rows(filled)))
    labels = cl.failure_labels(filled, load_failures(spark, base_dir)).select("reading_id", "label")
    return z.select("reading_id", "server_id", POS, CHUNK, *[f"{g}_z" for g in GAUGES]).join(labels, "reading_id")


def sequence_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scaled gauges of the 24 readings before each reading, with its failure label."""
    windows = cl.sequence_windows(scaled_readings(spark, base_dir), [f"{g}_z" for g in GAUGES])
    return windows.select("reading_id", "window", "label")


def _measures_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.gap_fill(load_clean(spark, base_dir).select(
        "reading_id", "server_id", "timestamp", "client_id", *[F.col(m).cast("double").alias(m) for m in MEASURES]))


def knn_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact neighbour fill of the 19 measures after gap fill (donors: the whole table)."""
    t = _measures_table(spark, base_dir)
    return impute.knn_fill(t, MEASURES).select("reading_id", *MEASURES)


def knn_impute_blocked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbour fill with donors from the same client, at most 10,000 per client and measure."""
    t = _measures_table(spark, base_dir)
    return impute.knn_fill(t, MEASURES, block_col="client_id", donor_cap=impute.BLOCKED_DONOR_CAP
                           ).select("reading_id", *MEASURES)
