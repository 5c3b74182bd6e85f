"""Declared schemas of the input tables and a reader that applies them.

Schemas are declared rather than inferred so a malformed file fails loudly
and column pruning / filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()

GAUGES = [
    "cpu_usage_pct", "memory_usage_pct", "disk_io_read_mbps", "disk_io_write_mbps",
    "network_latency_ms", "network_packet_loss_pct", "disk_usage_pct", "swap_usage_pct",
    "load_avg_1m", "load_avg_5m", "load_avg_15m", "temperature_celsius",
]
COUNTS = [
    "error_log_count_1h", "warning_log_count_1h", "crash_log_count_1h",
    "app_restart_count_1h", "kernel_panic_count_24h",
]
# The 19 numeric measures used for neighbour filling.
MEASURES = GAUGES + COUNTS + ["historical_failure_count", "server_age_days"]
CATEGORICALS = ["datacenter_region", "server_type", "os_version"]

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("server_id", T.StringType()),
        T.StructField("timestamp", TS),
        T.StructField("received_at", TS),
        T.StructField("client_id", T.StringType()),
        T.StructField("datacenter_region", T.StringType()),
        T.StructField("server_type", T.StringType()),
        T.StructField("os_version", T.StringType()),
    ]
    + [T.StructField(g, T.DoubleType()) for g in GAUGES]
    + [T.StructField(c, T.LongType()) for c in COUNTS]
    + [
        T.StructField("last_maintenance_date", T.StringType()),
        T.StructField("historical_failure_count", T.LongType()),
        T.StructField("server_age_days", T.DoubleType()),
    ]
)

FAILURES_SCHEMA = T.StructType([
    T.StructField("failure_id", T.LongType()),
    T.StructField("server_id", T.StringType()),
    T.StructField("failed_at", TS),
    T.StructField("reported_at", TS),
    T.StructField("failure_kind", T.StringType()),
    T.StructField("detected_by", T.StringType()),
])

FEEDBACK_SCHEMA = T.StructType([
    T.StructField("feedback_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("server_id", T.StringType()),
    T.StructField("reading_id", T.LongType()),
    T.StructField("scored_at", TS),
    T.StructField("received_at", TS),
    T.StructField("y_pred_prob", T.DoubleType()),
    T.StructField("y_true", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

TICKETS_SCHEMA = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("ticket_id", T.StringType()),
    T.StructField("submitted_at", TS),
    T.StructField("client_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("has_screenshot", T.BooleanType()),
    T.StructField("screenshot_path", T.StringType()),
    T.StructField("category", T.StringType()),
])

SCREENSHOT_TEXT_SCHEMA = T.StructType([
    T.StructField("screenshot_path", T.StringType()),
    T.StructField("extracted_at", TS),
    T.StructField("ocr_text", T.StringType()),
    T.StructField("error", T.StringType()),
])

KB_ARTICLES_SCHEMA = T.StructType([
    T.StructField("article_id", T.StringType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("problem", T.StringType()),
    T.StructField("solution", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("updated_at", TS),
])

EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS = {
    "telemetry": TELEMETRY_SCHEMA,
    "failures": FAILURES_SCHEMA,
    "feedback": FEEDBACK_SCHEMA,
    "tickets": TICKETS_SCHEMA,
    "screenshot_text": SCREENSHOT_TEXT_SCHEMA,
    "kb_articles": KB_ARTICLES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table of ``base_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
