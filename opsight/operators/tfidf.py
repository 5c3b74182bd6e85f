"""TF-IDF vocabularies and weights as grouped aggregations over term postings.

weight = (1 + ln count) x idf, idf = ln((1 + N) / (1 + df)) + 1, then each
document's weights are scaled to unit length.  MLlib's IDF has no "+ 1" and
CountVectorizer has no sublinear tf, so these are plain SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsight.operators.ordering import global_row_number


def postings(docs: DataFrame, id_col: str, terms_col: str) -> DataFrame:
    """(id, term, count) from an array-of-terms column."""
    return (docs.select(id_col, F.explode(terms_col).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("count")))


def vocabulary(post: DataFrame, id_col: str, n_docs: int, min_df: int = 1,
               max_terms: int | None = None) -> DataFrame:
    """term, df, total_count, idf: terms with df >= min_df, the ``max_terms``
    with the highest total count (ties by term)."""
    v = post.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("total_count"))
    v = v.where(F.col("df") >= min_df)
    if max_terms is not None:
        v = global_row_number(v, "total_count", ascending=False, tiebreak=["term"], out="_r")
        v = v.where(F.col("_r") <= max_terms).drop("_r")
    idf = F.log((1.0 + F.lit(float(n_docs))) / (1.0 + F.col("df"))) + 1.0
    return v.select("term", F.col("df").cast("long").alias("df"),
                    F.col("total_count").cast("long").alias("total_count"), idf.alias("idf"))


def weights(post: DataFrame, vocab: DataFrame, id_col: str) -> DataFrame:
    """(id, term, weight): sublinear tf x idf over vocabulary terms, unit length per id."""
    raw = (post.join(vocab.select("term", "idf"), "term")
           .select(id_col, "term", ((1.0 + F.log(F.col("count"))) * F.col("idf")).alias("raw")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("raw") / norm).alias("weight"))
