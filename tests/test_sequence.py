"""Chunked per-server windows give the same answers for any chunk size."""

import os

import pytest
from pyspark.sql import functions as F

from opsight.jobs.telemetry import load_clean
from opsight.operators import cleaning, features
from opsight.sources.tables import GAUGES


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return load_clean(spark, os.path.join(data_root, "sf0.01")).cache()


def _rows(df, key="reading_id"):
    return {r[key]: r for r in df.collect()}


def _same(a, b, cols):
    for k, ra in a.items():
        rb = b[k]
        for c in cols:
            x, y = ra[c], rb[c]
            if x is None or y is None:
                assert x is None and y is None, (k, c, x, y)
            elif isinstance(x, list):
                assert x == y, (k, c)
            else:
                assert abs(x - y) <= 1e-9 * max(1.0, abs(x)), (k, c, x, y)


def test_gap_fill_independent_of_chunks(clean):
    small = features.gap_fill(clean, chunk_rows=7, bucket="hour")
    big = features.gap_fill(clean)
    _same(_rows(small), _rows(big), GAUGES)


def test_window_features_independent_of_chunks(clean):
    cols = features.rolling_feature_names() + features.change_feature_names() + ["crash_density_24h"]
    a = features.window_features(features.positioned(clean, chunk_rows=30, bucket="hour"), chunk_rows=30)
    b = features.window_features(features.positioned(clean))
    _same(_rows(a.select("reading_id", *cols)), _rows(b.select("reading_id", *cols)), cols)


def test_sequence_windows_independent_of_chunks(clean):
    p_small = features.gap_fill(clean, chunk_rows=25, bucket="hour", keep_positions=True)
    p_big = features.gap_fill(clean, keep_positions=True)
    stats = cleaning.global_scaler(features.gap_fill(clean))
    z = [f"{g}_z" for g in GAUGES]
    a = cleaning.sequence_windows(cleaning.standardize(p_small, stats), z, chunk_rows=25)
    b = cleaning.sequence_windows(cleaning.standardize(p_big, stats), z)
    ra, rb = _rows(a.select("reading_id", "window")), _rows(b.select("reading_id", "window"))
    assert ra.keys() == rb.keys()
    for k in ra:
        wa, wb = ra[k]["window"], rb[k]["window"]
        assert len(wa) == 24 and len(wb) == 24
        for va, vb in zip(wa, wb):
            assert all(abs(x - y) < 1e-9 for x, y in zip(va, vb))


def test_positions_are_dense_per_server(clean):
    p = features.positioned(clean, chunk_rows=11, bucket="hour")
    agg = p.groupBy("server_id").agg(F.count("*").alias("n"), F.min("_pos").alias("lo"), F.max("_pos").alias("hi"),
                                     F.count_distinct("_pos").alias("d")).collect()
    for r in agg:
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["d"] == r["n"]
