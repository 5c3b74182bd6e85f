"""Ticket jobs over a folder of input tables (tickets, screenshot_text, kb_articles)."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions import text as tx
from opsight.operators import classify, evaluation, memo, retrieval
from opsight.plans import answers, daily
from opsight.plans import tickets as tp
from opsight.session import folder_key, latest_complete, published, releasing, run_id, work_dir
from opsight.sources.tables import read_table
from opsight.sources.tickets import ingest_tickets, merge_screenshot_text

MEMO_CUT = dt.datetime(2024, 3, 11)


def _prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return tp.prepare(read_table(spark, base_dir, "tickets"), read_table(spark, base_dir, "screenshot_text"))


def _accepted(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prepared(spark, base_dir).where(F.col("accepted"))


def _merged(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_screenshot_text(ingest_tickets(read_table(spark, base_dir, "tickets")),
                                 read_table(spark, base_dir, "screenshot_text"))


def ticket_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """All tickets with defaults filled in; accepted and rejected ones are written to tables of their own."""
    tickets = ingest_tickets(read_table(spark, base_dir, "tickets"))
    return published(tickets.where("accepted"), "accepted_tickets").unionByName(published(tickets.where("NOT accepted"), "rejected_tickets"))


def ticket_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each ticket has any text; those without are written to a table of rejected tickets."""
    tickets = ingest_tickets(read_table(spark, base_dir, "tickets"))
    published(tickets.where("NOT accepted"), "rejected_tickets")
    return tickets.select("request_seq", "accepted", F.col("rejected_reason").alias("reason"))


def ticket_text_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_tickets(read_table(spark, base_dir, "tickets")).select("request_seq", "source_text")


def screenshot_text_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return _merged(spark, base_dir).select("request_seq", "merged_text")


def text_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    return _merged(spark, base_dir).select("request_seq", tx.text_repair(F.col("merged_text")).alias("repaired"))


def mask_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    c = tx.mask_entities(tx.text_repair(F.col("merged_text")))
    return _merged(spark, base_dir).select("request_seq", c.alias("masked"))


def mask_stacktraces(spark: SparkSession, base_dir: str) -> DataFrame:
    c = tx.mask_stacktraces(tx.mask_entities(tx.text_repair(F.col("merged_text"))))
    return _merged(spark, base_dir).select("request_seq", c.alias("masked"))


def collapse_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    c = tx.collapse_repeats(tx.mask_stacktraces(tx.mask_entities(tx.text_repair(F.col("merged_text")))))
    return _merged(spark, base_dir).select("request_seq", c.alias("collapsed"))


def expand_abbreviations(spark: SparkSession, base_dir: str) -> DataFrame:
    c = tx.expand_abbreviations(tx.collapse_repeats(tx.mask_stacktraces(tx.mask_entities(
        tx.text_repair(F.col("merged_text"))))))
    return _merged(spark, base_dir).select("request_seq", c.alias("expanded"))


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prepared(spark, base_dir).select("request_seq", "normalized")


def content_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prepared(spark, base_dir).select("request_seq", "content_key")


def tokenize_ngrams(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prepared(spark, base_dir).select("request_seq", tx.classifier_terms(F.col("normalized")).alias("terms"))


def ordered_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return tp.ordered_split(_accepted(spark, base_dir)).select("request_seq", "split")


def _train(spark: SparkSession, base_dir: str) -> DataFrame:
    return tp.ordered_split(_accepted(spark, base_dir)).where(F.col("split") == "train")


def tfidf_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return tp.classifier_vocabulary(_train(spark, base_dir))


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    acc = _accepted(spark, base_dir)
    vocab = tp.classifier_vocabulary(_train(spark, base_dir))
    tw = tp.text_weights(tp.distinct_texts(acc), vocab)
    return tp.per_ticket(acc, tw).select("request_seq", "term", "weight")


def kb_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term index of the current articles; the articles and the index are written."""
    articles, _, index = tp.fit_kb(read_table(spark, base_dir, "kb_articles"))
    published(articles, "kb_articles")
    return published(index.select("article_id", "term", "weight"), "kb_terms")


def stored_model(spark: SparkSession, base_dir: str, kind: str, prepared: DataFrame | None = None,
                 refit: bool = False) -> tp.TicketModel:
    """The ticket scorer of ``kind`` ('fixed' or 'linear') for this input folder.

    Fitted and written under the work folder on first use, then loaded, so
    every job that scores tickets shares one fit.  Each fit adds its seconds to
    the table ``ticket_fits``.
    """
    root = f"{work_dir(spark)}/ticket_model/{kind}/{folder_key(base_dir)}"
    path = None if refit else latest_complete(spark, root)
    if path is None:
        started = time.monotonic()
        prepared = prepared if prepared is not None else _prepared(spark, base_dir)
        kb = read_table(spark, base_dir, "kb_articles")
        model = tp.fit_fixed_scorer(prepared, kb) if kind == "fixed" else tp.fit_linear_scorer(prepared, kb)
        path = f"{root}/{run_id()}"
        tp.save_model(model, path)
        published(spark.createDataFrame([(path, time.monotonic() - started)], "model string, fit_seconds double"), "ticket_fits")
    return tp.load_model(spark, path)


def _fixed(spark: SparkSession, base_dir: str):
    prepared = _prepared(spark, base_dir)
    model = tp.fit_fixed_scorer(prepared, read_table(spark, base_dir, "kb_articles"))
    acc = prepared.where(F.col("accepted"))
    return acc, model, tp.score_texts(tp.distinct_texts(acc), model)


def kb_search_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    acc = _accepted(spark, base_dir)
    articles, kb_vocab, kb_index = tp.fit_kb(read_table(spark, base_dir, "kb_articles"))
    texts = tp.distinct_texts(acc)
    hits = retrieval.search_tfidf(texts, "text_id", "normalized", kb_vocab, kb_index, articles)
    return tp.per_ticket(acc, hits).select("request_seq", "rank", "article_id", "score")


def kb_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: tickets, articles, and how often a ticket's best matches belong to its category.

    Tickets are counted per text and category before the matches are joined, so
    a text that recurs endlessly is one row.
    """
    labelled = _accepted(spark, base_dir).where("category is not null")
    articles, kb_vocab, kb_index = tp.fit_kb(read_table(spark, base_dir, "kb_articles"))
    hits = retrieval.search_tfidf(tp.distinct_texts(labelled), "text_id", "normalized", kb_vocab, kb_index, articles)
    best = F.col("rank") == 1
    matches = hits.join(articles.select("article_id", F.col("category").alias("found")), "article_id").groupBy("text_id").agg(
        F.max(F.when(best, F.col("found"))).alias("first"), F.max(F.when(best, F.col("score"))).alias("score"),
        F.collect_set("found").alias("found"))
    counts = labelled.groupBy("text_id", "category").agg(F.count(F.lit(1)).alias("n")).join(matches, "text_id", "left")

    def share(holds):
        return F.sum(F.when(holds, F.col("n")).otherwise(0)) / F.sum("n")

    tickets = counts.groupBy("category").agg(
        F.sum("n").alias("tickets"), share(F.col("first") == F.col("category")).alias("top1_share"),
        share(F.array_contains("found", F.col("category"))).alias("top3_share"),
        (F.sum(F.coalesce("score", F.lit(0.0)) * F.col("n")) / F.sum("n")).alias("mean_score"))
    sizes = articles.groupBy("category").agg(F.count(F.lit(1)).alias("articles"))
    return tickets.join(sizes, "category", "full").fillna(0, ["tickets", "articles"]).select(
        "category", "tickets", "articles", "top1_share", "top3_share", "mean_score")


def suggested_solutions(spark: SparkSession, base_dir: str) -> DataFrame:
    acc = _accepted(spark, base_dir)
    articles, kb_vocab, kb_index = tp.fit_kb(read_table(spark, base_dir, "kb_articles"))
    texts = tp.distinct_texts(acc)
    hits = retrieval.search_tfidf(texts, "text_id", "normalized", kb_vocab, kb_index, articles)
    sols = retrieval.suggested_solutions(texts, "text_id", hits, articles)
    return tp.per_ticket(acc, sols)


def class_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    acc, model, r = _fixed(spark, base_dir)
    return classify.by_class(tp.per_ticket(acc, r["margins"]), model.classes, "margins", "margin").select("request_seq", "category", "margin")


def softmax_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    acc, model, r = _fixed(spark, base_dir)
    return classify.by_class(tp.per_ticket(acc, r["probs"]), model.classes, "probs", "prob").select("request_seq", "category", "prob")


def soft_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    acc, model, r = _fixed(spark, base_dir)
    return classify.by_class(tp.per_ticket(acc, r["votes"]), model.classes, "votes", "vote").select("request_seq", "category", "vote")


def top_class(spark: SparkSession, base_dir: str) -> DataFrame:
    acc, _, r = _fixed(spark, base_dir)
    return tp.per_ticket(acc, r["top"]).select("request_seq", "predicted_category", "confidence")


def ticket_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    acc, _, r = _fixed(spark, base_dir)
    return tp.per_ticket(acc, r["routes"]).select("request_seq", "needs_human_review", "auto_resolvable", "route")


def ticket_resolve_fixed_scorer(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`ticket_resolve`, with class means of the term weights instead of a trained classifier."""
    with releasing():
        prepared = _prepared(spark, base_dir)
        model = tp.fit_fixed_scorer(prepared, read_table(spark, base_dir, "kb_articles"))
        return _resolved(spark, prepared.where(F.col("accepted")), model, None)


def ticket_resolve_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolutions of all tickets from one run per day, each scoring only texts without a remembered answer."""
    prepared = _prepared(spark, base_dir)
    model = tp.fit_fixed_scorer(prepared, read_table(spark, base_dir, "kb_articles"))
    return daily.resolve_daily(
        prepared.where(F.col("accepted")), lambda texts: tp.answer_texts(texts, model),
        f"{work_dir(spark)}/ticket_runs/{run_id()}").select(
        "request_seq", "ticket_id", "answered_on", "from_cache", "predicted_category", "confidence",
        "needs_human_review", "suggested_solutions", "auto_resolvable")


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    acc, _, r = _fixed(spark, base_dir)
    test = tp.ordered_split(acc).where(F.col("split") == "test")
    pred = tp.per_ticket(test, r["top"]).join(test.select("request_seq", "category"), "request_seq")
    return evaluation.classification_report(pred, truth="category", predicted="predicted_category")


def ticket_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return memo.dedup(_accepted(spark, base_dir).select("request_seq", "content_key"))


def memo_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    acc = _accepted(spark, base_dir).select("request_seq", "content_key", "submitted_at")
    old, new = memo.split_by_time(acc, MEMO_CUT)
    return memo.lookup(new, memo.build_memo(old))


def memo_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    acc = _accepted(spark, base_dir).select("request_seq", "content_key", "submitted_at")
    old, new = memo.split_by_time(acc, MEMO_CUT)
    return published(memo.retain(memo.build_memo(old), memo.build_memo(new)), "answer_memo")


def repeat_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    acc = _accepted(spark, base_dir).select("request_seq", "content_key", "submitted_at")
    return memo.repeat_rate_daily(acc)


def _trained(spark: SparkSession, base_dir: str):
    prepared = _prepared(spark, base_dir)
    model = stored_model(spark, base_dir, "linear", prepared)
    return prepared.where(F.col("accepted")), model


def ticket_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trained linear classifier: predicted category and its margin per test-split ticket."""
    acc, model = _trained(spark, base_dir)
    test = tp.ordered_split(acc).where(F.col("split") == "test")
    texts = tp.distinct_texts(test)
    best = classify.best_class(tp.class_margins_for(texts, model), model.classes, "margins", "text_id")
    return tp.per_ticket(test, best.withColumnRenamed("best", "margin"))


def ticket_system_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit (and store) the linear scorer and the KB; per training category its count and class weight."""
    prepared = _prepared(spark, base_dir)
    model = stored_model(spark, base_dir, "linear", prepared, refit=True)
    acc = prepared.where(F.col("accepted"))
    train = tp.ordered_split(acc).where(F.col("split") == "train")
    counts = train.groupBy("category").agg(F.count(F.lit(1)).alias("train_count"))
    n = train.count()
    k = len(model.classes)
    return counts.select("category", F.col("train_count").cast("long"),
                         (F.lit(float(n)) / (F.lit(float(k)) * F.col("train_count"))).alias("class_weight"))


def _resolved(spark: SparkSession, accepted: DataFrame, model: tp.TicketModel, memo_dir: str | None) -> DataFrame:
    found = answers.answers_for(accepted, lambda texts: tp.answer_texts(texts, model),
                                memo_dir or f"{work_dir(spark)}/answers/{run_id()}")
    return published(tp.resolve(accepted, found), "resolutions")


def ticket_resolve(spark: SparkSession, base_dir: str, memo_dir: str | None = None) -> DataFrame:
    """Resolutions of all accepted tickets, written as a table.

    Runs that name the same ``memo_dir`` share an answer memo, and each scores only
    texts that it lacks.  Otherwise the run starts a memo of its own.
    """
    with releasing():
        acc, model = _trained(spark, base_dir)
        return _resolved(spark, acc, model, memo_dir)


def ticket_classifier_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    acc, model = _trained(spark, base_dir)
    test = tp.ordered_split(acc).where(F.col("split") == "test")
    r = tp.score_texts(tp.distinct_texts(test), model)
    pred = tp.per_ticket(test, r["top"]).join(test.select("request_seq", "category"), "request_seq")
    return evaluation.classification_report(pred, truth="category", predicted="predicted_category")


def ticket_label_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets whose text also occurs under another category, with the category that most of them carry.

    Texts are counted per category before anything is joined back, so a text
    that recurs endlessly is one small group.
    """
    tickets = _accepted(spark, base_dir).where("category is not null").select("request_seq", "content_key", "category")
    counts = tickets.groupBy("content_key", "category").agg(F.count(F.lit(1)).alias("n"))
    texts = counts.groupBy("content_key").agg(
        F.count(F.lit(1)).alias("categories"), F.sum("n").alias("tickets"),
        F.min(F.struct((-F.col("n")).alias("order"), "category")).alias("most")).where("categories > 1")
    return tickets.join(texts, "content_key").select(
        "request_seq", "content_key", "category", F.col("most.category").alias("majority_category"),
        (-F.col("most.order") / F.col("tickets")).alias("agreement"),
        (F.col("category") != F.col("most.category")).alias("suspect"))
