"""Jobs write the tables that later steps read; details of single jobs on small made-up folders."""

import datetime as dt
import json

import pytest

from opsight.jobs import feedback, telemetry, tickets
from opsight.session import latest_complete, work_dir
from opsight.sources.tables import FAILURES_SCHEMA, FEEDBACK_SCHEMA


def newest(spark, name, part=""):
    """The newest version of a written table."""
    return f"{latest_complete(spark, f'{work_dir(spark)}/published/{name}', part)}/{part}"


def test_ticket_tables(spark, sf001):
    found = tickets.ticket_ingest(spark, sf001)
    rejected = spark.read.parquet(newest(spark, "rejected_tickets"))
    accepted = spark.read.parquet(newest(spark, "accepted_tickets"))
    assert rejected.count() > 0 and {r[0] for r in rejected.select("rejected_reason").distinct().collect()} == {"empty ticket text"}
    assert accepted.count() + rejected.count() == found.count() and accepted.where("NOT accepted").isEmpty()
    assert tickets.kb_build(spark, sf001).count() == spark.read.parquet(newest(spark, "kb_terms")).count() > 0
    assert spark.read.parquet(newest(spark, "kb_articles")).groupBy("article_id").count().where("count > 1").isEmpty()
    kept = {tuple(r) for r in tickets.memo_retention(spark, sf001).collect()}
    assert kept == {tuple(r) for r in spark.read.parquet(newest(spark, "answer_memo")).collect()}


def test_schedule_export(spark, sf001):
    records = {r["server_id"]: json.loads(r["record"]) for r in telemetry.result_export(spark, sf001).collect()}
    lines = [json.loads(r[0]) for r in spark.read.text(newest(spark, "schedule_export", "json")).collect()]
    assert {r["server_id"]: r for r in lines} == records
    assert spark.read.parquet(newest(spark, "schedule_export", "parquet")).count() == len(records)


def test_clean_telemetry_is_appended_once(spark, sf001):
    clean = telemetry.telemetry_ingest(spark, sf001)
    assert clean.count() == clean.select("reading_id").distinct().count() == telemetry.load_clean(spark, sf001).count()


@pytest.mark.parametrize("micros, outages", [(0, 1), (1, 2), (500_000, 2)])
def test_reports_over_thirty_minutes_apart_are_two_outages(spark, tmp_path, micros, outages):
    first = dt.datetime(2024, 3, 5, 10, 0, 0, 250_000)
    second = first + dt.timedelta(minutes=30, microseconds=micros)
    reports = [(1, "SRV-1", first, first, None, "monitoring"), (2, "SRV-1", second, second, None, "on_call")]
    spark.createDataFrame(reports, FAILURES_SCHEMA).write.parquet(f"{tmp_path}/failures.parquet")
    spark.createDataFrame([], FEEDBACK_SCHEMA).write.parquet(f"{tmp_path}/feedback.parquet")
    assert feedback.outage_warnings(spark, str(tmp_path)).count() == outages
