"""Continuous drift detection on feedback as it arrives.

Every micro-batch takes up the detector states that the batch before it wrote,
feeds them the new rows in arrival order and writes the changes it found together
with the new states.  A batch that is replayed after a stop starts from the same
states and writes a new attempt; readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsight.operators import drift
from opsight.session import batch_name, latest_complete, newest_attempts, run_id
from opsight.sources.tables import FEEDBACK_SCHEMA


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1):
    """Start (or resume) the detection over feedback files in ``source_dir``; it ends when all are read.

    Batches follow each other in arrival order (``received_at``, then
    ``feedback_id``); rows within a batch may be in any order, and copies of a row
    count once.
    """
    stream = (spark.readStream.schema(FEEDBACK_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))

    def follow(batch: DataFrame, batch_id: int) -> None:
        before = latest_complete(spark, f"{out_dir}/batches", "rows", before=batch_name(batch_id))
        if before is None and batch_id > 0:
            raise RuntimeError(f"the states of the batch before {batch_id} are missing in {out_dir}")
        signal = drift.correctness(batch.dropDuplicates(["feedback_id"]))
        states = None if before is None else spark.read.parquet(f"{before}/rows")
        drift.watch(signal, states).write.parquet(f"{out_dir}/batches/{batch_name(batch_id)}-{run_id()}/rows")

    return (stream.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def drift_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per client, the feedback seen so far and the changes found in it."""
    return drift.drift_totals(spark.read.parquet(f"{latest_complete(spark, f'{out_dir}/batches', 'rows')}/rows"))


def drift_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """All changes found so far, from the newest complete attempt of every batch."""
    return drift.events(spark.read.schema(drift.WATCH_SCHEMA).parquet(
        *[f"{path}/rows" for path in newest_attempts(spark, f"{out_dir}/batches", "rows")]))
