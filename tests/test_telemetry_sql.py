"""Telemetry jobs agree with their reference SQL at sf0.01 and on the odd tables."""

import os

import pytest

from opsight.jobs import telemetry as tj
from opsight.jobs import telemetry_sql as ts
from tests.oracle import assert_same, run_sql

# Rounded outputs may differ by one unit in the last place at a rounding boundary.
ROUNDED = {"failure_prob": 1.0001e-4, "failure_probability": 1.0001e-4,
           "estimated_downtime_prevented_h": 0.0101, "total_downtime_prevented_h": 0.1001}

CASES = [
    ("telemetry_ingest", ts.TELEMETRY_INGEST_SQL, ["reading_id"]),
    ("gap_fill", ts.GAP_FILL_SQL, ["reading_id"]),
    ("error_ratio", ts.ERROR_RATIO_SQL, ["reading_id"]),
    ("days_since_maintenance", ts.DAYS_SINCE_MAINTENANCE_SQL, ["reading_id"]),
    ("failure_rate_norm", ts.FAILURE_RATE_NORM_SQL, ["reading_id"]),
    ("restart_spike", ts.RESTART_SPIKE_SQL, ["reading_id"]),
    ("rate_of_change", ts.RATE_OF_CHANGE_SQL, ["reading_id"]),
    ("crash_density", ts.CRASH_DENSITY_SQL, ["reading_id"]),
    ("latest_snapshot", ts.LATEST_SNAPSHOT_SQL, ["server_id"]),
    ("risk_tier", ts.RISK_TIER_SQL, ["server_id"]),
    ("risk_blend", ts.RISK_BLEND_SQL, ["server_id"]),
    ("maintenance_window", ts.MAINTENANCE_WINDOW_SQL, ["server_id"]),
    ("maintenance_schedule", ts.MAINTENANCE_SCHEDULE_SQL, ["server_id"]),
    ("top_risk_servers", ts.TOP_RISK_SERVERS_SQL, ["rank"]),
    ("fleet_summary", ts.FLEET_SUMMARY_SQL, []),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql, key):
    base = os.path.join(data_root, folder)
    got = getattr(tj, name)(spark, base)
    assert_same(got, run_sql(base, sql), key, rel=1e-9, abs_=1e-9, tol=ROUNDED)
