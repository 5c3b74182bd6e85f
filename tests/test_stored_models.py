"""Stored tree model, feature table and knowledge-base coverage on small made-up tables."""

import datetime as dt
import math

import pytest

from opsight.jobs import failure, telemetry, tickets
from opsight.sources.tables import KB_ARTICLES_SCHEMA, SCREENSHOT_TEXT_SCHEMA, TELEMETRY_SCHEMA, TICKETS_SCHEMA

NOON = dt.datetime(2024, 3, 10, 12)
NODES = "tree_id long, node_id long, feature string, value double"
TREES = [(7, 3, "leaf", 2.0), (7, 1, "cpu_usage_pct_mean_6h", 50.0), (7, 2, "leaf", -1.0),
         (9, 1, "crash_density_24h", 3.0), (9, 2, "leaf", 0.25), (9, 3, "cpu_usage_pct_velocity", 0.0),
         (9, 6, "leaf", 0.5), (9, 7, "leaf", -4.0)]


def write_telemetry(spark, folder, readings):
    """Readings as (id, server, hours after noon, cpu, crash log lines); all else is null."""
    rows = []
    for i, server, hour, cpu, crashes in readings:
        at = NOON + dt.timedelta(hours=hour)
        known = {"reading_id": i, "server_id": server, "timestamp": at, "received_at": at, "client_id": "c",
                 "cpu_usage_pct": cpu, "crash_log_count_1h": crashes}
        rows.append(tuple(known.get(name) for name in TELEMETRY_SCHEMA.names))
    spark.createDataFrame(rows, TELEMETRY_SCHEMA).write.parquet(f"{folder}/telemetry.parquet")


READINGS = [(1, "a", 0, 40.0, 1), (2, "a", 1, None, 1), (3, "a", 2, 70.0, 1), (4, "b", 0, None, None), (5, "c", 1, 90.0, 2)]


def test_latest_readings_walk_the_stored_trees(spark, tmp_path):
    write_telemetry(spark, tmp_path, READINGS)
    spark.createDataFrame(TREES, NODES).write.parquet(f"{tmp_path}/failure_trees.parquet")
    got = {r.server_id: r for r in failure.failure_predict_latest(spark, str(tmp_path)).collect()}
    # a: mean of 40, 40, 70 is 50, at the split, so right; 3 crashes, velocity 30: right twice.
    odds = {"a": 2.0 - 4.0, "b": -1.0 + 0.25, "c": 2.0 + 0.25}
    assert {s: r.reading_id for s, r in got.items()} == {"a": 3, "b": 4, "c": 5}
    for server, log_odds in odds.items():
        prob = 1 / (1 + math.exp(-log_odds))
        assert got[server].prob == pytest.approx(prob, abs=1e-12)
        assert got[server].failure_prob == pytest.approx(0.6 * prob + 0.2, abs=5.1e-5)
    assert [(got[s].alert, got[s].risk_tier) for s in "abc"] == [(False, "LOW"), (True, "MEDIUM"), (True, "CRITICAL")]


def test_feature_table_by_hand(spark, tmp_path):
    write_telemetry(spark, tmp_path, READINGS)
    table = telemetry.feature_matrix(spark, str(tmp_path))
    assert len(table.columns) == 132
    got = {r.reading_id: r for r in table.collect()}
    last = got[3]
    assert (last.cpu_usage_pct_mean_6h, last.cpu_usage_pct_max_24h, last.cpu_usage_pct_range_6h) == (50.0, 70.0, 30.0)
    assert last.cpu_usage_pct_std_6h == pytest.approx(math.sqrt(300))
    assert (last.cpu_usage_pct_velocity, last.cpu_usage_pct_acceleration, last.crash_density_24h) == (30.0, 30.0, 3.0)
    assert (last.days_since_maintenance, last.error_ratio) == (999.0, 0.0)
    assert got[4].cpu_usage_pct_mean_1h == 0.0


def test_coverage_of_categories(spark, tmp_path):
    def ticket(i, text, label):
        return (i, f"T{i}", NOON, "c", text, None, False, None, label)

    spark.createDataFrame(
        [ticket(1, "printer jam", "print"), ticket(2, "printer jam", "print"), ticket(3, "printer jam", "mail"),
         ticket(4, "zzz", "mail"), ticket(5, "printer jam", None), ticket(6, " ", "mail")],
        TICKETS_SCHEMA).write.parquet(f"{tmp_path}/tickets.parquet")
    spark.createDataFrame([], SCREENSHOT_TEXT_SCHEMA).write.parquet(f"{tmp_path}/screenshot_text.parquet")
    articles = [("K1", 1, "old", "router", NOON), ("K1", 2, "net", "router", NOON), ("K2", 1, "net", "switch", NOON),
                ("K3", 1, "net", "cable", NOON), ("K4", 1, "print", "printer jam", NOON)]
    spark.createDataFrame([(i, n, c, p, "do it", None, at) for i, n, c, p, at in articles],
                          KB_ARTICLES_SCHEMA).write.parquet(f"{tmp_path}/kb_articles.parquet")
    got = {r.category: r for r in tickets.kb_coverage(spark, str(tmp_path)).collect()}
    assert {c: (r.tickets, r.articles, r.top1_share, r.top3_share) for c, r in got.items()} == {
        "print": (2, 1, 1.0, 1.0), "mail": (2, 0, 0.0, 0.0), "net": (0, 3, None, None)}
    assert got["net"].mean_score is None
    assert got["mail"].mean_score == pytest.approx(got["print"].mean_score / 2)
