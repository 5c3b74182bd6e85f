"""Daily ticket runs that share a stored memo of answers.

Every calendar day of tickets is one run.  A run reads the memo that the run
before it stored, answers the texts that the memo lacks, and writes its
resolutions and the next memo under ``<folder>/<day>/<run id>``.  The memo is
written last, so a day with a complete memo is done and a stopped job resumes
with the day after it.  Days that are resolved together are scored together:
each text that the memo lacks at the start once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.operators import memo
from opsight.session import keep, latest_complete, run_id


def _resolve_day(tickets: DataFrame, day: dt.date, remembered: DataFrame, answers: DataFrame, path: str,
                 capacity: int) -> None:
    """Resolve one day's tickets; write ``resolutions`` and the next ``memo`` under ``path``."""
    fresh = keep(tickets.join(remembered, "content_key", "left_anti").groupBy("content_key").agg(
        F.min("submitted_at").alias("inserted_at"), F.min("request_seq").alias("scored_seq"))
        .join(answers, "content_key").withColumn("answered_on", F.lit(day)))
    entries = fresh.unionByName(remembered, allowMissingColumns=True)
    scored = F.coalesce(F.col("request_seq") == F.col("scored_seq"), F.lit(False))
    tickets.join(entries, "content_key").select(
        "request_seq", "ticket_id", "answered_on", (~scored).alias("from_cache"), "answer.*").write.parquet(
        f"{path}/resolutions")
    kept = memo.retain(remembered, fresh, capacity).select("content_key")
    entries.drop("scored_seq").join(kept, "content_key", "left_semi").write.parquet(f"{path}/memo")
    fresh.unpersist()


def resolve_daily(accepted: DataFrame, answer: Callable[[DataFrame], DataFrame], folder: str,
                  capacity: int = memo.MEMO_CAPACITY) -> DataFrame:
    """One row per accepted ticket with its answer, the day of the answer and ``from_cache``.

    ``answer`` scores texts (``text_id``, ``normalized``) and returns one row for
    each ``text_id``.  The memo keeps the ``capacity`` latest entries; reuse does
    not refresh an entry, and a text whose entry was dropped is answered anew.
    A finished day is not run again.
    """
    spark = accepted.sparkSession
    tickets = accepted.withColumn("day", F.to_date("submitted_at"))
    days = [r["day"] for r in tickets.select("day").distinct().orderBy("day").collect()]
    runs = [latest_complete(spark, f"{folder}/{day}", "memo") for day in days]
    done = [run for run in runs if run]
    open_days = [day for day, run in zip(days, runs) if not run]

    remembered = spark.read.parquet(f"{done[-1]}/memo") if done else None
    waiting = tickets.where(F.col("day").isin(open_days))
    texts = waiting.groupBy(F.col("content_key").alias("text_id")).agg(F.any_value("normalized").alias("normalized"))
    if done:
        texts = texts.join(remembered.select(F.col("content_key").alias("text_id")), "text_id", "left_anti")
    found = answer(texts)
    place = f"{folder}/answers/{run_id()}"
    found.select(F.col("text_id").alias("content_key"), F.struct(
        *[c for c in found.columns if c != "text_id"]).alias("answer")).write.parquet(place)
    answers = spark.read.parquet(place)
    if done:
        answers = answers.unionByName(remembered.select("content_key", "answer"))
    else:
        remembered = answers.limit(0).select("content_key", F.lit(None).cast("timestamp_ntz").alias("inserted_at"),
                                             F.lit(None).cast("date").alias("answered_on"), "answer")

    waiting = keep(waiting.select("request_seq", "ticket_id", "content_key", "submitted_at", "day"))
    for day in open_days:
        path = f"{folder}/{day}/{run_id()}"
        _resolve_day(waiting.where(F.col("day") == F.lit(day)), day, remembered, answers, path, capacity)
        remembered = spark.read.parquet(f"{path}/memo")
        done.append(path)
    waiting.unpersist()
    if not done:
        return waiting.join(answers, "content_key").select(
            "request_seq", "ticket_id", F.col("day").alias("answered_on"), F.lit(False).alias("from_cache"), "answer.*")
    return spark.read.parquet(*[f"{path}/resolutions" for path in done])
