"""Risk scores of a telemetry stream do not depend on how it is split, and follow a plain reading-by-reading count."""

import datetime as dt
import random

import pytest

from opsight.sources.tables import TELEMETRY_SCHEMA
from opsight.streaming import telemetry

START = dt.datetime(2024, 3, 9, 20)


def made_up_readings():
    """Two servers over three days: gaps, late readings, repeats, equal arrival times and missing timestamps."""
    rng = random.Random(5)
    rows = []
    for i in range(160):
        received = START + dt.timedelta(minutes=25 * (i // 2))
        stamped = None if i % 13 == 0 else received - dt.timedelta(minutes=rng.choice([0, 5, 90]))
        cpu = rng.choice([None, float("nan"), rng.uniform(0, 100), rng.uniform(0, 100)])
        rows.append({"reading_id": i, "server_id": "busy" if i % 5 else "quiet", "client_id": "c", "timestamp": stamped,
                     "received_at": received, "cpu_usage_pct": cpu})
    rows += [{"reading_id": 500 + i, "server_id": "silent", "client_id": "c", "timestamp": START,
              "received_at": START + dt.timedelta(hours=i), "cpu_usage_pct": None} for i in range(3)]
    return sorted(rows, key=lambda r: (r["received_at"], r["reading_id"]))


def one_by_one(rows):
    top, values, late = {}, {}, {}
    for r in rows:
        server, at, cpu = r["server_id"], r["timestamp"] or r["received_at"], r["cpu_usage_pct"]
        late.setdefault(server, set())
        if server in top and at < top[server]:
            late[server].add(r["reading_id"])
            continue
        top[server] = at
        kept = values.setdefault(server, [])
        missing = cpu is None or cpu != cpu
        kept.append((kept[-1] if kept else None) if missing else cpu)
    out = {}
    for server, kept in values.items():
        last = [v for v in kept[-6:] if v is not None]
        out[server] = top[server], sum(last) / len(last) / 100 if last else None, len(late[server])
    return out, set().union(*late.values())


@pytest.mark.parametrize("cuts", [[], [1, 70, 71, 130]])
def test_scores_follow_every_reading(spark, tmp_path, cuts):
    rows = made_up_readings()
    expected, late = one_by_one(rows)
    assert len(late) > 5
    names = [f.name for f in TELEMETRY_SCHEMA]
    bounds = [0, *cuts, len(rows)]
    for begin, end in zip(bounds, bounds[1:]):
        # The last arrivals come again with the next batch.
        part = rows[max(begin - 1, 0):end] + rows[begin:begin + 1]
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in part], TELEMETRY_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/in")
        telemetry.start(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    got = {r["server_id"]: r for r in telemetry.final_scores(spark, f"{tmp_path}/out").collect()}
    assert set(got) == set(expected)
    for server, (at, score, n_late) in expected.items():
        assert (got[server]["last_timestamp"], got[server]["late_readings"]) == (at, n_late)
        assert got[server]["score"] == (None if score is None else pytest.approx(score, abs=1e-4))
    assert sorted(r["reading_id"] for r in telemetry.late_readings(spark, f"{tmp_path}/out").collect()) == sorted(late)
