"""Outage warnings and label audit on small made-up tables; results under another session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from opsight.jobs import feedback, telemetry, tickets
from opsight.sources.tables import FAILURES_SCHEMA, FEEDBACK_SCHEMA, SCREENSHOT_TEXT_SCHEMA, TICKETS_SCHEMA

NOON = dt.datetime(2024, 3, 10, 12)


def at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


def test_outages_and_their_warnings(spark, tmp_path):
    reports = [(1, "s1", at(0)), (2, "s1", at(20)), (2, "s1", at(20)), (3, "s1", at(51)), (4, "s2", at(0))]
    spark.createDataFrame([(i, s, t, t, None, "vendor") for i, s, t in reports], FAILURES_SCHEMA).write.parquet(
        f"{tmp_path}/failures.parquet")
    scores = [(1, "s1", at(-361), 0.9), (2, "s1", at(-90), 0.35), (3, "s1", at(-30), 0.2)]
    spark.createDataFrame([(i, "c", s, i, t, t, p, 0, [0.0]) for i, s, t, p in scores], FEEDBACK_SCHEMA).write.parquet(
        f"{tmp_path}/feedback.parquet")
    got = sorted(map(tuple, feedback.outage_warnings(spark, str(tmp_path)).collect()))
    assert got == [("s1", at(0), 2, 2, 0.35, True, 1.5), ("s1", at(51), 1, 2, 0.35, True, 2.35),
                   ("s2", at(0), 1, 0, None, False, None)]


def test_label_audit_names_the_majority(spark, tmp_path):
    rows = [("Printer down", "a"), ("printer  DOWN", "b"), ("printer down", "b"), ("vpn", "a"), ("vpn", None), ("x", "b"), ("x", "a")]
    spark.createDataFrame([(i, f"T{i}", NOON, "c", text, None, False, None, label) for i, (text, label) in enumerate(rows)],
                          TICKETS_SCHEMA).write.parquet(f"{tmp_path}/tickets.parquet")
    spark.createDataFrame([], SCREENSHOT_TEXT_SCHEMA).write.parquet(f"{tmp_path}/screenshot_text.parquet")
    got = {r.request_seq: (r.majority_category, round(r.agreement, 3), r.suspect)
           for r in tickets.ticket_label_audit(spark, str(tmp_path)).collect()}
    assert got == {0: ("b", 0.667, True), 1: ("b", 0.667, False), 2: ("b", 0.667, False), 5: ("a", 0.5, True), 6: ("a", 0.5, False)}


def test_schedule_and_ages_do_not_depend_on_the_time_zone(spark, sf001):
    def results():
        days = telemetry.days_since_maintenance(spark, sf001).agg(F.sum("days_since_maintenance"))
        return sorted(map(str, telemetry.maintenance_schedule(spark, sf001).collect())), round(days.first()[0], 3)

    expected = results()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert results() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
