"""Daily ticket runs reuse remembered answers, forget the oldest, and resume where they stopped."""

import datetime as dt

from pyspark.sql import functions as F

from opsight.plans.daily import resolve_daily

# Made-up tickets: number, text key, time.
TICKETS = [
    (1, "a", dt.datetime(2024, 3, 1, 9)), (2, "a", dt.datetime(2024, 3, 1, 8)), (3, "b", dt.datetime(2024, 3, 1, 10)),
    (4, "a", dt.datetime(2024, 3, 2, 9)), (5, "c", dt.datetime(2024, 3, 2, 7)),
    (6, "a", dt.datetime(2024, 3, 4, 9)), (7, "b", dt.datetime(2024, 3, 4, 9)), (8, "c", dt.datetime(2024, 3, 4, 9)),
]
# With room for two answers, "a" is dropped after the second day and scored again on the third.
EXPECTED = {1: (1, False), 2: (1, True), 3: (1, False), 4: (1, True), 5: (2, False), 6: (4, False), 7: (1, True), 8: (2, True)}


def tickets(spark, rows):
    return spark.createDataFrame(
        [(n, f"T{n}", key, f"text {key}", at) for n, key, at in rows],
        "request_seq long, ticket_id string, content_key string, normalized string, submitted_at timestamp_ntz")


def outcome(df):
    return {r["request_seq"]: (r["answered_on"].day, r["from_cache"]) for r in df.collect()}


def answer(texts):
    return texts.select("text_id", F.upper("normalized").alias("reply"))


def test_runs_share_a_memo(spark, tmp_path):
    found = resolve_daily(tickets(spark, TICKETS), answer, str(tmp_path), capacity=2)
    assert outcome(found) == EXPECTED
    assert {(r["request_seq"], r["ticket_id"], r["reply"]) for r in found.collect()} == {
        (n, f"T{n}", f"TEXT {key.upper()}") for n, key, _ in TICKETS}


def test_resumed_runs_score_only_what_is_new(spark, tmp_path):
    resolve_daily(tickets(spark, TICKETS[:5]), answer, str(tmp_path), capacity=2)
    scored = []

    def watched(texts):
        scored.extend(r["text_id"] for r in texts.collect())
        return answer(texts)

    assert outcome(resolve_daily(tickets(spark, TICKETS), watched, str(tmp_path), capacity=2)) == EXPECTED
    assert scored == ["a"]


def test_no_tickets(spark, tmp_path):
    found = resolve_daily(tickets(spark, []), answer, str(tmp_path))
    assert found.columns == ["request_seq", "ticket_id", "answered_on", "from_cache", "reply"]
    assert found.count() == 0
