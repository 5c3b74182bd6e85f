"""Ticket resolution: prepare text, fit the scorer and KB, resolve tickets.

Answers depend only on a ticket's normalised text, so scoring runs once per
distinct text (``text_id`` = SHA-256 of the normalised text) and the answers
are joined back to every ticket.  Popular texts therefore cost one scoring,
and the join back is many-to-one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.functions.text import classifier_terms, content_key, normalize_text
from opsight.operators import classify, margin_classifier, memo, retrieval, tfidf
from opsight.operators.ordering import global_row_number
from opsight.session import cut_lineage, keep
from opsight.sources.tickets import ingest_tickets, merge_screenshot_text

TRAIN_SHARE = 0.8
CLASSIFIER_MIN_DF = 2
CLASSIFIER_MAX_TERMS = 150_000


def prepare(tickets: DataFrame, screenshot_text: DataFrame) -> DataFrame:
    """Ingested tickets with merged_text, normalized, content_key and text_id."""
    t = merge_screenshot_text(ingest_tickets(tickets), screenshot_text)
    t = t.withColumn("normalized", normalize_text(F.col("merged_text")))
    return keep(t.withColumn("content_key", content_key(F.col("normalized")))
                .withColumn("text_id", F.sha2(F.col("normalized"), 256)))


def ordered_split(accepted: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Labelled accepted tickets with split 'train' for the first floor(share n) by request_seq."""
    labelled = keep(accepted.where(F.col("category").isNotNull()))
    n = labelled.count()
    cut = int(n * train_share)
    ranked = global_row_number(labelled, "request_seq", ascending=True, out="_r")
    return keep(ranked.withColumn("split", F.when(F.col("_r") <= cut, "train").otherwise("test")).drop("_r"))


def distinct_texts(tickets: DataFrame) -> DataFrame:
    return tickets.groupBy("text_id").agg(F.any_value("normalized").alias("normalized"))


def text_postings(texts: DataFrame) -> DataFrame:
    docs = texts.select("text_id", classifier_terms(F.col("normalized")).alias("terms"))
    return tfidf.postings(docs, "text_id", "terms")


def classifier_vocabulary(train: DataFrame) -> DataFrame:
    """Vocabulary over training tickets (duplicates count, as separate documents)."""
    n = train.count()
    post_text = text_postings(distinct_texts(train))
    post = train.select("request_seq", "text_id").join(post_text, "text_id").drop("text_id")
    return keep(tfidf.vocabulary(post, "request_seq", n, min_df=CLASSIFIER_MIN_DF,
                                 max_terms=CLASSIFIER_MAX_TERMS))


def text_weights(texts: DataFrame, vocab: DataFrame) -> DataFrame:
    """(text_id, term, weight) over the classifier vocabulary."""
    return tfidf.weights(text_postings(texts), vocab, "text_id")


@dataclass
class TicketModel:
    """Fitted ticket state: classifier vocabulary, coefficients and the KB index."""

    vocab: DataFrame
    coefs: DataFrame
    classes: list[str]
    intercepts: dict[str, float] | None
    articles: DataFrame
    kb_vocab: DataFrame
    kb_index: DataFrame


def fit_kb(kb_articles: DataFrame):
    articles = keep(retrieval.current_articles(kb_articles))
    kb_vocab, kb_index = retrieval.build_index(articles)
    return articles, keep(kb_vocab), keep(kb_index)


def fit_fixed_scorer(prepared: DataFrame, kb_articles: DataFrame) -> TicketModel:
    """Stand-in scorer: 10 x class-mean TF-IDF weight per term, no intercept."""
    acc = prepared.where(F.col("accepted"))
    split = ordered_split(acc)
    train = split.where(F.col("split") == "train")
    vocab = classifier_vocabulary(train)
    tw = text_weights(distinct_texts(train), vocab)
    train_w = train.select("request_seq", "text_id").join(tw, "text_id").drop("text_id")
    classes = sorted(r["category"] for r in train.select("category").distinct().collect())
    coefs = keep(classify.coefficient_arrays(
        classify.mean_weight_coefficients(train_w, train.select("request_seq", "category"), "request_seq"), classes))
    articles, kb_vocab, kb_index = fit_kb(kb_articles)
    return TicketModel(vocab, coefs, classes, None, articles, kb_vocab, kb_index)


def term_index(vocab: DataFrame) -> DataFrame:
    """(term, idx): zero-based position of each vocabulary term in term order."""
    ranked = global_row_number(vocab.select("term", F.xxhash64("term").alias("_k")), "_k", tiebreak=["term"],
                               out="_r")
    return ranked.select("term", (F.col("_r") - 1).cast("int").alias("idx"))


def fit_linear_scorer(prepared: DataFrame, kb_articles: DataFrame) -> TicketModel:
    """Trained scorer: class-balanced one-vs-rest max-margin planes over the classifier's TF-IDF terms."""
    acc = prepared.where(F.col("accepted"))
    train = ordered_split(acc).where(F.col("split") == "train")
    vocab = classifier_vocabulary(train)
    idx = keep(term_index(vocab))
    size = vocab.count()
    features = (text_weights(distinct_texts(train), vocab).join(idx, "term").groupBy("text_id")
                .agg(F.sort_array(F.collect_list(F.struct("idx", "weight"))).alias("features")))
    rows = train.select("request_seq", "text_id", "category").join(features, "text_id")
    classes = sorted(r["category"] for r in train.select("category").distinct().collect())
    planes = cut_lineage(margin_classifier.fit_planes(rows, classes, size, "request_seq"))
    intercepts = {r["category"]: r["coef"] for r in planes.where(F.col("idx") == size).collect()}
    coefs = keep(classify.coefficient_arrays(planes.join(idx, "idx").select("category", "term", "coef"), classes))
    articles, kb_vocab, kb_index = fit_kb(kb_articles)
    return TicketModel(vocab, coefs, classes, intercepts, articles, kb_vocab, kb_index)


def score_texts(texts: DataFrame, model: TicketModel) -> dict[str, DataFrame]:
    """All per-text intermediate results, keyed by name (text_id based)."""
    texts = keep(texts)
    tw = keep(text_weights(texts, model.vocab))
    margins = classify.class_margins(tw, model.coefs, texts.select("text_id"), model.classes, "text_id",
                                     model.intercepts)
    probs = classify.softmax(margins, "text_id")
    hits = keep(retrieval.search_tfidf(texts, "text_id", "normalized", model.kb_vocab, model.kb_index,
                                       model.articles))
    second = classify.second_opinion_from_search(hits, model.articles, "text_id")
    votes = classify.soft_vote(probs, second, model.classes, "text_id")
    top = keep(classify.top_class(votes, model.classes, "text_id"))
    sols = retrieval.suggested_solutions(texts, "text_id", hits, model.articles)
    routes = classify.routing(top, sols, "text_id")
    return {"weights": tw, "margins": margins, "probs": probs, "hits": hits, "votes": votes,
            "top": top, "solutions": sols, "routes": routes}


def per_ticket(tickets: DataFrame, per_text: DataFrame) -> DataFrame:
    """Join per-text results back to tickets (many-to-one on text_id)."""
    return tickets.select("request_seq", "text_id").join(per_text, "text_id").drop("text_id")


def answer_texts(texts: DataFrame, model: TicketModel) -> DataFrame:
    """One row per text: category, confidence, solutions and routing."""
    r = score_texts(texts, model)
    return (r["top"].select("text_id", "predicted_category", "confidence")
            .join(r["routes"], "text_id").join(r["solutions"], "text_id")
            .select("text_id", "predicted_category", "confidence", "needs_human_review", "suggested_solutions", "auto_resolvable"))


def resolve(accepted: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per accepted ticket: its text's answer (``content_key``, ``answer``) and from_cache."""
    firsts = memo.first_per_key(accepted)
    return (accepted.select("request_seq", "ticket_id", "content_key").join(firsts, "content_key").join(answers, "content_key")
            .select("request_seq", "ticket_id", "answer.*", (F.col("request_seq") != F.col("first_request_seq")).alias("from_cache")))


def class_margins_for(texts: DataFrame, model: TicketModel) -> DataFrame:
    tw = text_weights(texts, model.vocab)
    return classify.class_margins(tw, model.coefs, texts.select("text_id"), model.classes, "text_id",
                                  model.intercepts)


def save_model(model: TicketModel, path: str) -> None:
    """Persist vocabulary, coefficients, intercepts and the KB index as Parquet."""
    import json

    spark = model.vocab.sparkSession
    model.vocab.write.parquet(f"{path}/vocabulary")
    model.coefs.write.parquet(f"{path}/coefficients")
    model.articles.write.parquet(f"{path}/articles")
    model.kb_vocab.write.parquet(f"{path}/kb_vocabulary")
    model.kb_index.write.parquet(f"{path}/kb_index")
    meta = json.dumps({"classes": model.classes, "intercepts": model.intercepts})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.text(f"{path}/meta")


def model_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/meta")
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def load_model(spark, path: str) -> TicketModel:
    import json

    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    return TicketModel(spark.read.parquet(f"{path}/vocabulary"), spark.read.parquet(f"{path}/coefficients"),
                       meta["classes"], meta["intercepts"], spark.read.parquet(f"{path}/articles"),
                       spark.read.parquet(f"{path}/kb_vocabulary"), spark.read.parquet(f"{path}/kb_index"))
