"""Answer reuse: in-batch dedup, memo lookup, bounded memo retention, repeat rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.functions.times import local_micros
from opsight.operators.ordering import global_row_number

MEMO_CAPACITY = 50_000


def first_per_key(tickets: DataFrame, key: str = "content_key", seq: str = "request_seq") -> DataFrame:
    """(key, first_request_seq): a partial aggregate, so popular texts do not pile up."""
    return tickets.groupBy(key).agg(F.min(seq).alias("first_request_seq"))


def dedup(tickets: DataFrame) -> DataFrame:
    firsts = first_per_key(tickets)
    return (tickets.join(firsts, "content_key")
            .select("request_seq", "content_key", "first_request_seq",
                    (F.col("request_seq") != F.col("first_request_seq")).alias("from_cache")))


def build_memo(tickets: DataFrame) -> DataFrame:
    """(content_key, inserted_at, memo_request_seq) from the earliest ticket per key."""
    first = F.min(F.struct("submitted_at", "request_seq"))
    return tickets.groupBy("content_key").agg(first.alias("f")).select(
        "content_key", F.col("f.submitted_at").alias("inserted_at"),
        F.col("f.request_seq").alias("memo_request_seq"))


def lookup(new_tickets: DataFrame, memo: DataFrame) -> DataFrame:
    j = new_tickets.join(memo.select("content_key", "memo_request_seq"), "content_key", "left")
    return j.select("request_seq", "content_key", F.col("memo_request_seq").isNotNull().alias("hit"),
                    "memo_request_seq")


def retain(old_memo: DataFrame, new_entries: DataFrame, capacity: int = MEMO_CAPACITY) -> DataFrame:
    """Old entries plus unseen new keys, keeping the ``capacity`` latest inserted.

    A key already in the memo keeps its original insertion time.  The cut uses
    a global rank by (inserted_at desc, content_key), computed per time range.
    """
    fresh = new_entries.join(old_memo.select("content_key"), "content_key", "left_anti")
    allm = old_memo.select("content_key", "inserted_at").unionByName(fresh.select("content_key", "inserted_at"))
    ranked = global_row_number(allm.withColumn("_t", local_micros(F.col("inserted_at"))),
                               "_t", ascending=False, tiebreak=["content_key"], out="_r")
    return ranked.where(F.col("_r") <= capacity).select("content_key", "inserted_at")


def split_by_time(tickets: DataFrame, cut: dt.datetime):
    c = F.lit(str(cut)).cast("timestamp_ntz")
    return tickets.where(F.col("submitted_at") < c), tickets.where(F.col("submitted_at") >= c)


def repeat_rate_daily(keyed: DataFrame) -> DataFrame:
    d = dedup(keyed).join(keyed.select("request_seq", "submitted_at"), "request_seq")
    return (d.groupBy(F.to_date("submitted_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.count_if("from_cache").alias("repeats"))
            .select("day", "tickets", "repeats", (F.col("repeats") / F.col("tickets")).alias("repeat_rate")))
