"""ADWIN signals a step change and stays quiet on a constant signal; the forest finds planted outliers."""

import datetime as dt

import numpy as np

from opsight.operators import drift


def _signal(spark, values, client="C1"):
    t0 = dt.datetime(2024, 3, 1)
    rows = [(i, client, t0 + dt.timedelta(minutes=i), int(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "feedback_id long, client_id string, received_at timestamp_ntz, correct int")


def test_adwin_detects_step_and_not_constant(spark):
    rng = np.random.default_rng(0)
    step = list((rng.random(600) < 0.9).astype(int)) + list((rng.random(600) < 0.4).astype(int))
    ev = drift.drift_events(_signal(spark, step, "STEP").unionByName(_signal(spark, [1] * 1200, "FLAT")))
    got = ev.groupBy("client_id").count().collect()
    counts = {r["client_id"]: r["count"] for r in got}
    assert counts.get("STEP", 0) >= 1
    assert counts.get("FLAT", 0) == 0
    first = ev.where("client_id = 'STEP'").agg({"position": "min"}).first()[0]
    assert 600 < first < 800


def test_detectors_go_on_across_batches(spark):
    rng = np.random.default_rng(3)
    signal = _signal(spark, (rng.random(900) < np.repeat([0.9, 0.3, 0.8], 300)).astype(int))
    whole = drift.watch(signal)
    first = drift.watch(signal.where("feedback_id < 431"))
    # The rows around the cut arrive once more with the second batch.
    second = drift.watch(signal.where("feedback_id >= 430"), first)
    assert drift.drift_totals(second).collect() == drift.drift_totals(whole).collect()
    assert drift.events(first).collect() + drift.events(second).collect() == drift.events(whole).collect()
    assert drift.drift_totals(whole).first()["drift_signals"] >= 2
    # A client without new rows keeps its state.
    assert drift.drift_totals(drift.watch(signal.limit(0), whole)).collect() == drift.drift_totals(whole).collect()


def test_adwin_state_round_trip():
    a = drift.Adwin()
    for x in [1, 0, 1, 1] * 50:
        a.update(x)
    b = drift.Adwin.from_state(a.state())
    assert b.width == a.width and b.total == a.total
