"""Answers are scored once per text and shared: between runs, and between the batches of a stream."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opsight.plans.answers import answers_for
from opsight.sources.tables import SCREENSHOT_TEXT_SCHEMA, TICKETS_SCHEMA
from opsight.streaming import tickets as stream

DAY = dt.datetime(2024, 3, 10)


def answer(texts, seen=None):
    if seen is not None:
        seen.append(sorted(r["normalized"] for r in texts.collect()))
    return texts.select("text_id", F.upper("normalized").alias("reply"))


def test_next_run_scores_only_new_texts(spark, tmp_path):
    def run(keys, capacity=10):
        seen = []
        rows = [(key, f"text {key}", DAY + dt.timedelta(hours=i)) for i, key in enumerate(keys)]
        df = spark.createDataFrame(rows, "content_key string, normalized string, submitted_at timestamp_ntz")
        found = answers_for(df, lambda texts: answer(texts, seen), str(tmp_path), capacity)
        return seen[0], {r["content_key"]: r["answer"]["reply"] for r in found.collect()}

    assert run("aba") == (["text a", "text b"], {"a": "TEXT A", "b": "TEXT B"})
    # Room for two entries: the later ones, c and then b, stay.
    assert run("bbc", capacity=2) == (["text c"], {"a": "TEXT A", "b": "TEXT B", "c": "TEXT C"})
    scored, found = run("abc")
    assert scored == ["text a"] and set(found) == {"a", "b", "c"}
    assert run("") == ([], {"a": "TEXT A", "b": "TEXT B", "c": "TEXT C"})


# Made-up tickets: number, text, hours after the first.
TICKETS = [(1, "printer jam", 0), (2, "Printer  jam", 1), (3, "no network", 2), (4, None, 3), (5, "printer jam", 23),
           (6, "printer jam", 24), (7, "no network", 25), (8, "printer jam", 47), (9, "no network", 60)]
CACHED = {1: False, 2: True, 3: False, 5: True, 6: False, 7: True, 8: True, 9: False}


@pytest.mark.parametrize("cuts", [[], [1, 4, 6]])
def test_stream_reuses_answers_for_a_day(spark, tmp_path, cuts):
    shots = spark.createDataFrame([], SCREENSHOT_TEXT_SCHEMA)
    names = [f.name for f in TICKETS_SCHEMA]
    seen = []
    bounds = [0, *cuts, len(TICKETS)]
    for begin, end in zip(bounds, bounds[1:]):
        rows = [{"request_seq": n, "ticket_id": f"T{n}", "client_id": "c", "description": text,
                 "submitted_at": DAY + dt.timedelta(hours=hours)} for n, text, hours in TICKETS[begin:end]]
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TICKETS_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/in")
        stream.start(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state",
                     lambda texts: answer(texts, seen), shots).awaitTermination()
    got = {r["request_seq"]: r for r in stream.final_resolutions(spark, f"{tmp_path}/out").collect()}
    assert {n: r["from_cache"] for n, r in got.items()} == CACHED
    assert {r["reply"] for n, r in got.items() if n in (1, 2, 5, 6, 8)} == {"PRINTER JAM"}
    assert [r["request_seq"] for r in stream.rejected_tickets(spark, f"{tmp_path}/out").collect()] == [4]
    if cuts:
        # A batch scores only the texts that got a new entry in it.
        assert seen == [["printer jam"], ["no network"], ["printer jam"], ["no network"]]
