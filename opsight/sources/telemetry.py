"""Telemetry ingest: raw agent readings to the clean, typed reading table.

Clean telemetry has one row per ``reading_id`` (a reading delivered twice is
identical, so any copy serves), NaN gauges turned into NULL (in Spark a NaN
sorts above every number and ``NaN >= x`` is true, so NaN must not leak into
scores), and a missing ``timestamp`` stamped with ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsight.session import latest_attempts, path_exists, run_id
from opsight.sources.tables import TELEMETRY_SCHEMA

SERVER_ORDER = ("timestamp", "reading_id")


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clean_telemetry(raw: DataFrame) -> DataFrame:
    """Typed, de-duplicated readings; NaN -> NULL; stamped timestamps."""
    cols = []
    for f in TELEMETRY_SCHEMA.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = nan_to_null(c)
        if f.name == "timestamp":
            c = F.coalesce(F.col("timestamp").cast(f.dataType), F.col("received_at").cast(f.dataType))
        cols.append(c.alias(f.name))
    cols.append(F.col("timestamp").isNull().alias("ts_imputed"))
    return raw.select(*cols).dropDuplicates(["reading_id"])


def append_readings(spark: SparkSession, new_raw: DataFrame, table_dir: str,
                    batch_id: int) -> int:
    """Append new arrivals to a clean telemetry table without duplicates.

    Each batch lands in a new ``batch_id=<n>/attempt=<run id>`` folder, and
    readers keep only the newest attempt of each batch, so re-running a batch
    after a stop neither duplicates readings nor deletes earlier files.
    Readings already in other batches are dropped with an anti-join on
    ``reading_id``.  A reading that is delivered again keeps its ``received_at``,
    so only stored readings of the new ones' arrival times are read back.
    """
    fresh = clean_telemetry(new_raw)
    if path_exists(spark, table_dir):
        arrived = F.col("received_at").cast("timestamp_ntz")
        first, last = (F.lit(None if t is None else str(t)).cast("timestamp_ntz")
                       for t in new_raw.agg(F.min(arrived), F.max(arrived)).first())
        others = latest_attempts(spark.read.parquet(table_dir).where(F.col("batch_id") != batch_id))
        fresh = fresh.join(others.where(F.col("received_at").between(first, last)).select("reading_id"), "reading_id", "left_anti")
    fresh.write.parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}/attempt={run_id()}")
    return batch_id


def read_clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read a table written by :func:`append_readings` (batch column dropped)."""
    return latest_attempts(spark.read.parquet(table_dir)).drop("batch_id", "attempt")


def stream_ingest(spark: SparkSession, source_dir: str, table_dir: str,
                  checkpoint_dir: str, max_files_per_trigger: int = 1):
    """Load raw telemetry files as they arrive into the clean table.

    Structured Streaming tracks which files were processed in the checkpoint,
    and :func:`append_readings` makes each micro-batch write idempotent, so a
    restart resumes without loss or duplicates.  Returns the started query.
    """
    stream = (spark.readStream.schema(TELEMETRY_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))

    def _write(batch: DataFrame, batch_id: int) -> None:
        append_readings(spark, batch, table_dir, batch_id)

    return (stream.writeStream.foreachBatch(_write)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())
