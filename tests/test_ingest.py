"""Telemetry appends are idempotent per batch and never duplicate readings."""

import os
import tempfile

from pyspark.sql import functions as F

from opsight.sources.tables import read_table
from opsight.sources.telemetry import append_readings, clean_telemetry, read_clean_table


def test_append_replay_and_overlap(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "odd"), "telemetry").limit(300).cache()
    first = raw.where(F.col("reading_id") % 2 == 0)
    table = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "clean")
    append_readings(spark, first, table, 0)
    append_readings(spark, first, table, 0)  # replay of batch 0 after a stop
    append_readings(spark, raw, table, 1)    # overlaps batch 0
    got = read_clean_table(spark, table)
    ids = [r["reading_id"] for r in got.select("reading_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r["reading_id"] for r in clean_telemetry(raw).select("reading_id").collect()}


def test_appends_that_repeat_some_rows_of_earlier_ones(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "telemetry").cache()
    middle = raw.agg(F.expr("percentile_approx(unix_micros(cast(received_at AS timestamp)), 0.5)")).first()[0]
    late = F.expr(f"unix_micros(cast(received_at AS timestamp)) > {middle}")
    again = raw.where(~late).orderBy(F.desc("received_at")).limit(5)
    for number, part in enumerate([raw.where(~late), raw.where(late).unionByName(again), raw.limit(0), again]):
        append_readings(spark, part, f"{tmp_path}/clean", number)
    got = read_clean_table(spark, f"{tmp_path}/clean")
    assert got.count() == got.select("reading_id").distinct().count() == raw.select("reading_id").distinct().count()
