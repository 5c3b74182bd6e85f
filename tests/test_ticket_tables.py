"""Ticket operators on small tables whose results are worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from opsight.operators import memo, retrieval, tfidf
from opsight.sources.tickets import merge_screenshot_text

DAY = dt.datetime(2024, 3, 10)


def test_term_weights(spark):
    docs = spark.createDataFrame([(1, ["aa", "bb"]), (2, ["aa"]), (3, ["aa", "cc", "cc", "bb"]), (4, [])], "id long, terms array<string>")
    post = tfidf.postings(docs, "id", "terms")
    vocab = tfidf.vocabulary(post, "id", 3, min_df=2)
    assert {r["term"]: (r["df"], r["total_count"], round(r["idf"], 6)) for r in vocab.collect()} == {
        "aa": (3, 3, 1.0), "bb": (2, 2, round(math.log(4 / 3) + 1, 6))}
    # Counts decide which terms stay, then the alphabet.
    assert [r["term"] for r in tfidf.vocabulary(post, "id", 3, max_terms=2).orderBy("term").collect()] == ["aa", "bb"]
    weights = {(r["id"], r["term"]): r["weight"] for r in tfidf.weights(post, tfidf.vocabulary(post, "id", 3), "id").collect()}
    assert weights[1, "aa"] == pytest.approx(0.6134, abs=5e-5) and weights[1, "bb"] == pytest.approx(0.7898, abs=5e-5)
    assert sum(w * w for (n, _), w in weights.items() if n == 3) == pytest.approx(1)
    assert weights[3, "cc"] / weights[3, "aa"] == pytest.approx((1 + math.log(2)) * (math.log(2) + 1))


def test_repeated_texts_and_remembered_ones(spark):
    rows = [(5, "a", DAY), (2, "a", DAY + dt.timedelta(hours=1)), (3, "b", DAY), (9, "a", DAY + dt.timedelta(days=1)),
            (10, "c", DAY + dt.timedelta(days=1))]
    tickets = spark.createDataFrame(rows, "request_seq long, content_key string, submitted_at timestamp_ntz")
    assert {tuple(r) for r in memo.dedup(tickets).select("request_seq", "first_request_seq", "from_cache").collect()} == {
        (5, 2, True), (2, 2, False), (3, 3, False), (9, 2, True), (10, 10, False)}
    assert {tuple(r) for r in memo.repeat_rate_daily(tickets).collect()} == {
        (DAY.date(), 3, 1, 1 / 3), (DAY.date() + dt.timedelta(days=1), 2, 1, 0.5)}
    old, new = memo.split_by_time(tickets, DAY + dt.timedelta(days=1))
    # The earliest ticket of a text made its entry, whatever its number.
    assert {tuple(r) for r in memo.lookup(new, memo.build_memo(old)).collect()} == {(9, "a", True, 5), (10, "c", False, None)}
    kept = memo.retain(memo.build_memo(old), memo.build_memo(new), capacity=2)
    assert {tuple(r) for r in kept.collect()} == {("c", DAY + dt.timedelta(days=1)), ("a", DAY)}


def test_screenshot_text_and_markers(spark):
    shots = spark.createDataFrame(
        [("p1", DAY, "old", None), ("p1", DAY + dt.timedelta(hours=1), "  new ", None), ("p2", DAY, None, "timeout"),
         ("p3", DAY, "  ", None), ("p4", DAY, None, None), ("p4", DAY, "text wins", None)],
        "screenshot_path string, extracted_at timestamp_ntz, ocr_text string, error string")
    tickets = spark.createDataFrame(
        [(1, "t", True, "p1"), (2, "t", True, "p2"), (3, "t", True, "p3"), (4, "", True, "p4"), (5, "t", True, "nowhere"),
         (6, " t ", False, "p1"), (7, " t ", None, "p1"), (8, " t ", True, ""), (9, " t ", True, None)],
        "request_seq long, source_text string, has_screenshot boolean, screenshot_path string")
    merged = merge_screenshot_text(tickets, shots)
    assert {r["request_seq"]: r["merged_text"] for r in merged.select("request_seq", "merged_text").collect()} == {
        1: "t new", 2: "t [OCR_ERROR: timeout]", 3: "t [OCR_EMPTY]", 4: "text wins", 5: "t [OCR_UNAVAILABLE]",
        6: " t ", 7: " t ", 8: " t ", 9: " t "}


def test_newest_revision_of_an_article_counts(spark):
    rows = [("k1", 1, "mail", "old problem", "old"), ("k1", 2, "mail", "new problem", "new"), ("k2", 1, "disk", "disk full", "clean")]
    articles = spark.createDataFrame(rows, "article_id string, revision int, category string, problem string, solution string").select(
        "*", F.lit(DAY).cast("timestamp_ntz").alias("updated_at"), F.array(F.lit("t")).alias("tags"))
    current = retrieval.current_articles(articles)
    assert {(r["article_id"], r["solution"]) for r in current.collect()} == {("k1", "new"), ("k2", "clean")}
