"""Answers of earlier runs, stored and used again.

A memo folder holds one version per run: ``<folder>/<run id>/memo`` with a row per
text (``content_key``, ``inserted_at``, ``answer``).  A run reads the newest complete
version, scores only the texts that it lacks, and writes the next one.  Answers come
from the model that scored them, so start a new folder after a refit that should
change them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.operators import memo
from opsight.session import latest_complete, run_id

Answer = Callable[[DataFrame], DataFrame]


def answered(texts: DataFrame, answer: Answer) -> DataFrame:
    """``texts`` (``content_key``, ``normalized`` and others) with ``answer``: a struct of what ``answer`` returns per text."""
    found = answer(texts.select(F.col("content_key").alias("text_id"), "normalized"))
    packed = found.select(F.col("text_id").alias("content_key"), F.struct(*[c for c in found.columns if c != "text_id"]).alias("answer"))
    return texts.drop("normalized").join(packed, "content_key")


def answers_for(tickets: DataFrame, answer: Answer, folder: str, capacity: int = memo.MEMO_CAPACITY) -> DataFrame:
    """``content_key`` and ``answer`` of all texts in ``tickets`` and in the memo in ``folder``, one row each.

    Texts that the memo has are not scored again.  New answers enter the memo with their text's earliest ``submitted_at``; the
    ``capacity`` latest entries stay, and reuse does not refresh an entry.
    """
    spark = tickets.sparkSession
    texts = tickets.groupBy("content_key").agg(F.min("submitted_at").alias("inserted_at"), F.any_value("normalized").alias("normalized"))
    stored = latest_complete(spark, folder, "memo")
    place = f"{folder}/{run_id()}"
    if stored is None:
        answered(texts, answer).write.parquet(f"{place}/new")
        entries = new = spark.read.parquet(f"{place}/new")
        remembered = new.limit(0)
    else:
        remembered = spark.read.parquet(f"{stored}/memo")
        answered(texts.join(remembered, "content_key", "left_anti"), answer).write.parquet(f"{place}/new")
        new = spark.read.schema(remembered.schema).parquet(f"{place}/new")
        entries = remembered.unionByName(new)
    kept = memo.retain(remembered, new, capacity).select("content_key")
    entries.join(kept, "content_key", "left_semi").write.parquet(f"{place}/memo")
    return entries.select("content_key", "answer")
