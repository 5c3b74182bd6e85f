"""Continuous ticket resolution with an answer memo that expires after 24 hours.

Each micro-batch splits accepted from rejected tickets, decides for every ticket
whether the memo answers it, scores the other texts once each, and writes
rejected tickets (``quarantine``), ``resolutions`` and the next ``memo``, in this
order, to a folder named by batch and attempt.  A batch reads the memo of the batch
before it, and readers take the newest complete attempt of each batch, so a batch
that is replayed after a stop gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.times import local_micros
from opsight.operators.memo import MEMO_CAPACITY
from opsight.operators.ordering import global_row_number
from opsight.plans import tickets as tp
from opsight.plans.answers import Answer, answered
from opsight.session import batch_name, keep, latest_complete, newest_attempts, releasing, run_id
from opsight.sources.tables import TICKETS_SCHEMA

MEMO_TTL_MICROS = 24 * 3600 * 1_000_000


def _reuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each text's tickets in order; rows without a ``request_seq`` are entries of the memo."""
    key = created = None
    for batch in batches:
        out = []
        for text, number, at in zip(*(c.to_pylist() for c in batch.columns)):
            if text != key:
                key, created = text, None
            if number is None:
                created = at
                continue
            cached = created is not None and at - created < MEMO_TTL_MICROS
            created = created if cached else at
            out.append((text, number, cached, created))
        keys, numbers, flags, times = zip(*out) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array(numbers, pa.int64()), pa.array(flags, pa.bool_()), pa.array(times, pa.int64())],
            ["content_key", "request_seq", "from_cache", "created_us"])


def reuse_answers(tickets: DataFrame, memo: DataFrame | None = None) -> DataFrame:
    """Per ticket, ``from_cache`` and the time ``created_us`` of the memo entry that answers it.

    A ticket without an entry younger than 24 hours creates one.  A text's tickets
    pass through one task in ``request_seq`` order, a batch of them at a time.
    """
    rows = tickets.select("content_key", "request_seq", local_micros(F.col("submitted_at")).alias("at"))
    if memo is not None:
        rows = rows.unionByName(memo.select("content_key", F.lit(None).cast("long").alias("request_seq"), F.col("created_us").alias("at")))
    return (rows.repartition("content_key").sortWithinPartitions("content_key", F.col("request_seq").asc_nulls_first())
            .mapInArrow(_reuse, "content_key string, request_seq long, from_cache boolean, created_us long"))


def resolve_batch(accepted: DataFrame, answer: Answer, memo: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Resolutions of prepared tickets, and the memo after them (``content_key``, ``created_us``, ``answer``)."""
    flags = keep(reuse_answers(accepted, memo))
    created = flags.where("NOT from_cache").groupBy("content_key").agg(F.max_by("created_us", "request_seq").alias("created_us"))
    texts = accepted.groupBy("content_key").agg(F.any_value("normalized").alias("normalized")).join(created, "content_key")
    entries = keep(answered(texts, answer))
    if memo is not None:
        entries = entries.unionByName(memo.join(created, "content_key", "left_anti"))
    resolutions = (accepted.select("request_seq", "ticket_id").join(flags.drop("created_us"), "request_seq")
                   .join(entries.select("content_key", "answer"), "content_key")
                   .select("request_seq", "ticket_id", "answer.*", "from_cache"))
    return resolutions, entries


def live_entries(entries: DataFrame, now_us: int | None, capacity: int = MEMO_CAPACITY) -> DataFrame:
    """The ``capacity`` newest entries that have not expired at ``now_us`` (None: no time has passed)."""
    live = entries if now_us is None else entries.where(F.col("created_us") > now_us - MEMO_TTL_MICROS)
    ranked = global_row_number(live.select("content_key", "created_us"), "created_us", ascending=False, tiebreak=["content_key"], out="_r")
    return live.join(ranked.where(F.col("_r") <= capacity).select("content_key"), "content_key", "left_semi")


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, answer: Answer,
          screenshot_text: DataFrame, files_per_batch: int = 1):
    """Start (or resume) the stream over ticket files in ``source_dir``; it ends when all are read.

    ``answer`` scores texts (``text_id``, ``normalized``) and returns one row for each ``text_id``.
    """
    stream = (spark.readStream.schema(TICKETS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))

    def resolve(batch: DataFrame, batch_id: int) -> None:
        before = latest_complete(spark, f"{out_dir}/batches", "memo", before=batch_name(batch_id))
        if before is None and batch_id > 0:
            raise RuntimeError(f"the memo of the batch before {batch_id} is missing in {out_dir}")
        place = f"{out_dir}/batches/{batch_name(batch_id)}-{run_id()}"
        with releasing():
            prepared = tp.prepare(batch, screenshot_text)
            prepared.where("NOT accepted").select("request_seq", "ticket_id", "submitted_at", "rejected_reason").write.parquet(
                f"{place}/quarantine")
            resolutions, entries = resolve_batch(
                prepared.where("accepted"), answer, spark.read.parquet(f"{before}/memo") if before else None)
            resolutions.write.parquet(f"{place}/resolutions")
            now = prepared.agg(F.max(local_micros(F.col("submitted_at")))).first()[0]
            live_entries(entries, now).write.parquet(f"{place}/memo")

    return (stream.writeStream.foreachBatch(resolve).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def _written(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(*[f"{path}/{table}" for path in newest_attempts(spark, f"{out_dir}/batches", "memo")])


def final_resolutions(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per accepted ticket so far."""
    return _written(spark, out_dir, "resolutions")


def rejected_tickets(spark: SparkSession, out_dir: str) -> DataFrame:
    """The tickets that were turned away so far."""
    return _written(spark, out_dir, "quarantine")
