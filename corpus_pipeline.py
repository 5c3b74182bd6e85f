"""Corpus pipeline: from raw documents to mixed, sharded training data.

``run(spark, folder)`` reads ``documents`` and ``benchmark`` from a folder.  Each
stage takes the rows that the stage before it kept, written as Parquet, and all
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm import decontaminate, language, mixing, neardup, sharding
from opsight.llm.tables import written
from opsight.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str, least: float = 0.5) -> DataFrame:
    """Drop texts without a letter (null and empty ones too) and those of no clear language.

    Where no row has a ``lang`` there is nothing to learn from, and every text with a letter stays.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_column(docs, model)
    return docs.where((found["lang"] != language.NO_LANGUAGE) & (found["score"] >= least))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates.

    Rows that repeat a ``doc_id`` stay or go together; rows without one stay.
    """
    dropped = neardup.group_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``; rows without a ``doc_id`` stay."""
    benchmark = spark.read.parquet(table_path(base_dir, "benchmark"))
    found = decontaminate.find_contamination(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of the words.

    Rows that repeat a ``doc_id``, or have none, all get the most copies drawn for one of them.
    """
    copies = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.col("doc_id").alias("key"), F.struct("*").alias("doc"))
    return (rows.join(copies.where("copies > 0"), F.col("key").eqNullSafe(F.col("id")))
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*"))


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add ``shard``: eight shards of nearly equal bytes, with equal texts together."""
    return docs.withColumn("shard", sharding.shard_column(docs))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
