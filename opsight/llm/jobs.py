"""Corpus jobs: each reads its tables from one folder and returns the result for all documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm import (decontaminate, language, licenses, mixing, neardup, pii, quality, rules, sharding,
                         substrings, vector_search)
from opsight.llm.tables import fold
from opsight.sources.tables import table_path


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language and posterior of every document, learned from the labelled rows outside fold 0."""
    docs = _documents(spark, base_dir)
    model = language.fit_language_model(docs.where(fold(F.col("doc_id")) != 0))
    return language.identify_languages(docs, model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score")


def classify_quality(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the labels outside fold 0."""
    docs = _documents(spark, base_dir)
    labels = spark.read.parquet(table_path(base_dir, "labels")).where(fold(F.col("doc_id")) != 0)
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    scored = quality.score_quality(docs, quality.fit_neighbour_model(labelled))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def apply_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition and shared-line measures of every document, with the verdict."""
    return rules.apply_rules(_documents(spark, base_dir))


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts of the four common kinds, their digest, and all spans."""
    kinds = ("email", "ip", "card", "phone")
    found = pii.find_personal_data(_documents(spark, base_dir))
    common = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) AS bigint)").alias(f"n_{k}") for k in kinds],
        F.sha2(pii.spans_text(common), 256).alias("base_sha256"), pii.spans_text(F.col("spans")).alias("spans"))


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document, from common phrases and from the signature rules."""
    found = licenses.scan_licenses(_documents(spark, base_dir))
    base = F.array_distinct(F.col("places.label"))
    every = F.array_union(base, F.col("detections.label"))
    rank = F.array_max(F.concat(F.col("detections.priority"), F.when(F.size("places") > 0, F.array(F.lit(3)))
                                .otherwise(F.array(F.lit(0)))))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"), F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"), (rank / 9).alias("score"))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mixture takes from every document."""
    return mixing.mix_sources(_documents(spark, base_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def assign_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document; shards are nearly equal in bytes."""
    return sharding.assign_shards(_documents(spark, base_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one that stays."""
    return neardup.group_near_duplicates(_documents(spark, base_dir))


def find_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, the place and how closely it is copied."""
    benchmark = spark.read.parquet(table_path(base_dir, "benchmark"))
    return decontaminate.find_contamination(_documents(spark, base_dir), benchmark)


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat earlier passages, and a digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return substrings.remove_repeated_passages(_documents(spark, base_dir)).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def search_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth vector, among all other vectors."""
    vectors = spark.read.parquet(table_path(base_dir, "embeddings")).select(
        "vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))
