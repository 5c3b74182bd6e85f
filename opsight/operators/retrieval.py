"""Knowledge-base index and top-k search (sparse TF-IDF and dense vectors)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.functions.text import kb_terms, normalize_text
from opsight.operators import tfidf
from opsight.operators.ordering import top_k_per_group

KB_MAX_TERMS = 50_000
TOP_K = 3
# Queries, and articles, of a cell that meet in one task.
BLOCK_ROWS = 50_000
_QUERY_STEP = 256


def current_articles(kb_articles: DataFrame) -> DataFrame:
    """Highest revision per article (a partial aggregate, so revisions upsert)."""
    latest = F.max_by(F.struct("revision", "category", "problem", "solution", "tags", "updated_at"),
                      F.col("revision"))
    return kb_articles.groupBy("article_id").agg(latest.alias("a")).select("article_id", "a.*")


def indexed_text(articles: DataFrame, normalize: bool = True) -> Column:
    txt = F.concat_ws(" ", F.col("category"), F.col("problem"))
    return normalize_text(txt) if normalize else txt


def build_index(articles: DataFrame, normalize: bool = True, max_terms: int = KB_MAX_TERMS):
    """(vocabulary, postings) of the current articles.

    ``vocabulary``: term, df, total_count, idf; ``index``: article_id, term, weight.
    """
    docs = articles.select("article_id", kb_terms(indexed_text(articles, normalize)).alias("terms"))
    post = tfidf.postings(docs, "article_id", "terms")
    n = articles.count()
    vocab = tfidf.vocabulary(post, "article_id", n, min_df=1, max_terms=max_terms)
    return vocab, tfidf.weights(post, vocab, "article_id")


def query_weights(queries: DataFrame, id_col: str, normalized_col: str, vocab: DataFrame) -> DataFrame:
    docs = queries.select(id_col, kb_terms(F.col(normalized_col)).alias("terms"))
    return tfidf.weights(tfidf.postings(docs, id_col, "terms"), vocab, id_col)


def search_tfidf(queries: DataFrame, id_col: str, normalized_col: str, vocab: DataFrame,
                 index: DataFrame, articles: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k articles per query by cosine; zero scores fill up to min(k, articles).

    Scores come from an equi-join of query and article postings on term.  To
    keep zero-score articles, each query also gets the k lowest article ids at
    score 0 before summing (those win every zero-score tie).
    """
    qw = query_weights(queries, id_col, normalized_col, vocab)
    hits = (qw.join(index.withColumnRenamed("weight", "aw"), "term")
            .select(id_col, "article_id", (F.col("weight") * F.col("aw")).alias("s")))
    lowest = articles.select("article_id").orderBy("article_id").limit(k)
    pad_ids = F.array(*[F.lit(r["article_id"]) for r in lowest.collect()])
    pads = queries.select(id_col, F.explode(pad_ids).alias("article_id"), F.lit(0.0).alias("s"))
    scored = hits.unionByName(pads).groupBy(id_col, "article_id").agg(F.sum("s").alias("score"))
    top = top_k_per_group(scored, [id_col], [F.round("score", 9).desc(), F.col("article_id").asc()], k)
    return top.select(id_col, F.col("rank").cast("int").alias("rank"), "article_id", "score")


def suggested_solutions(tickets: DataFrame, id_col: str, hits: DataFrame, articles: DataFrame) -> DataFrame:
    """Per ticket, [(rank, solution, tags)] in rank order; [] without articles."""
    sol = (hits.join(articles.select("article_id", "solution", "tags"), "article_id")
           .select(id_col, F.struct(F.col("rank").cast("int").alias("rank"), F.col("solution"),
                                    F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags")
                                    ).alias("s")))
    lists = sol.groupBy(id_col).agg(F.array_sort(F.collect_list("s")).alias("suggested_solutions"))
    empty = F.array().cast("array<struct<rank:int,solution:string,tags:array<string>>>")
    return (tickets.select(id_col).join(lists, id_col, "left")
            .select(id_col, F.coalesce(F.col("suggested_solutions"), empty).alias("suggested_solutions")))


# ------------------------------------------------------------------ dense


def as_double_vector(c: Column) -> Column:
    return F.transform(c, lambda x: x.cast("double"))


def sq_dist(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)


def train_cells(articles: DataFrame, n_cells: int, seed: int = 42, vec_col: str = "av",
                max_iter: int = 20):
    """MLlib k-means cells over article vectors; returns the fitted model."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    feats = articles.select(array_to_vector(F.col(vec_col)).alias("features"))
    km = KMeans(k=max(1, n_cells), seed=seed, maxIter=max_iter, featuresCol="features")
    return km.fit(feats)


def assign_cells(model, df: DataFrame, vec_col: str, out: str = "cell") -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    tmp = df.withColumn("_features", array_to_vector(F.col(vec_col)))
    return model.setFeaturesCol("_features").setPredictionCol(out).transform(tmp).drop("_features")


def best_matches(queries: np.ndarray, articles: np.ndarray, ids: np.ndarray, k: int, squared: bool = False
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, article id and score of every query's ``k`` best articles, ties to the smaller id.

    The score is the inner product, or with ``squared`` the negative squared distance.
    Products in single precision find the candidates, with room for their rounding
    errors; only these are scored in full.  Vectors that hold a null or no finite number are left out.
    """
    scored, asked = (np.flatnonzero(np.isfinite(x).all(axis=1)) for x in (articles, queries))
    if len(scored) < len(articles) or len(asked) < len(queries):
        row, *best = best_matches(queries[asked], articles[scored], ids[scored], k, squared)
        return asked[row], *best
    if not len(scored) or not len(asked):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    kind = np.unique(articles, axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort((ids, kind))
    # More than k copies of one vector cannot all be among the best.
    order = order[np.arange(len(order)) - np.searchsorted(kind[order], kind[order]) < k]
    articles, ids = articles[np.sort(order)], ids[np.sort(order)]
    left, right, shift = queries, articles, np.zeros(len(queries))
    if squared:
        left = np.column_stack([2 * queries, np.ones(len(queries))])
        right, shift = np.column_stack([articles, -(articles ** 2).sum(axis=1)]), (queries ** 2).sum(axis=1)
    slack = 2.4e-7 * (left.shape[1] + 4) * np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max(initial=0)
    left, right = left.astype(np.float32), right.astype(np.float32)
    edges = [0, *(1024 << i for i in range(40) if 1024 << i < len(ids)), len(ids)]
    found = []
    for at in range(0, len(queries), _QUERY_STEP):
        part = slice(at, at + _QUERY_STEP)
        bar = np.full(len(left[part]), -np.inf)
        row, best, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        for first, last in zip(edges, edges[1:]):
            near = left[part] @ right[first:last].T
            if not first and last > k:
                bar = np.partition(near, last - k, axis=1)[:, last - k]
            r, a = np.nonzero(near >= (bar - slack[part]).astype(np.float32)[:, None])
            exact = np.zeros(len(r))
            for x, y in zip(queries[part].T, articles[first:last].T):
                exact += -(x[r] - y[a]) ** 2 if squared else x[r] * y[a]
            row, best, score = np.append(row, r), np.append(best, a + first), np.append(score, exact)
            order = np.lexsort((ids[best], -score, row))
            order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
            row, best, score = row[order], best[order], score[order]
            last_one = np.arange(len(row)) - np.searchsorted(row, row) == k - 1
            bar = np.full(len(bar), -np.inf)
            bar[row[last_one]] = score[last_one] + shift[part][row[last_one]]
        found.append((row + at, ids[best], score))
    return tuple(np.concatenate(column) for column in zip(*found))


def _search_blocks(queries: DataFrame, articles: DataFrame, k: int, squared: bool) -> DataFrame:
    """``query_id``, ``rank``, ``article_id`` and ``score`` of the best articles in each query's ``cell``.

    Every block of a cell's queries meets every block of its articles in one task.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.floor(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    sizes = blocks(queries, "_qs").join(blocks(articles, "_as"), "cell")
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def spread(rows: DataFrame, key: str, vector: str, own: str, other: str):
        # A set number of partitions: blocks are small but take long, so they must not be put together by size.
        place = F.pmod(F.xxhash64(key), F.col(own) + 1).cast("int").alias(f"{own}_at")
        return rows.join(F.broadcast(sizes), "cell").select(
            "cell", key, vector, place, F.explode(F.sequence(F.lit(0), F.col(other))).alias(f"{other}_at")
        ).repartition(tasks, "cell", "_qs_at", "_as_at").groupBy("cell", "_qs_at", "_as_at")

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"query_id": pa.array([], pa.int64()), "article_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        row, article, score = best_matches(matrix(left["qv"]), matrix(right["av"]), right["article_id"].to_numpy(), k, squared)
        return pa.table({"query_id": left["query_id"].to_numpy()[row], "article_id": article, "score": score})

    found = (spread(queries, "query_id", "qv", "_qs", "_as").cogroup(spread(articles, "article_id", "av", "_as", "_qs"))
             .applyInArrow(search, "query_id long, article_id long, score double"))
    top = top_k_per_group(found, ["query_id"], [F.col("score").desc(), F.col("article_id").asc()], k)
    return top.select("query_id", F.col("rank").cast("int").alias("rank"), "article_id", "score")


def search_dense(queries: DataFrame, articles: DataFrame, k: int = TOP_K) -> DataFrame:
    """Exact top-k inner product of queries (query_id, qv) and articles (article_id, av), ties by article_id."""
    return _search_blocks(queries.withColumn("cell", F.lit(0)), articles.withColumn("cell", F.lit(0)), k, squared=False)


def nearest_centroid(points: DataFrame, id_col: str, vec_col: str, centroids: list[tuple[int, list[float]]],
                     out: str = "cell") -> DataFrame:
    """Cell of each point: nearest centroid by Euclidean distance, ties to lower id.

    ``centroids`` is a bounded list (at most a few thousand) inlined as a
    literal array, so assignment is a projection with no join.
    """
    cents = F.array(*[F.struct(F.lit(cid).cast("long").alias("cid"),
                               F.array(*[F.lit(float(x)) for x in vec]).alias("cv"))
                      for cid, vec in centroids])
    dists = F.transform(cents, lambda c: F.struct(sq_dist(F.col(vec_col), c["cv"]).alias("d"),
                                                  c["cid"].alias("cid")))
    return points.withColumn(out, F.array_min(dists)["cid"])


def search_cells(queries: DataFrame, articles: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k by squared distance within the query's cell."""
    return _search_blocks(queries, articles, k, squared=True).select(
        "query_id", "rank", "article_id", F.abs("score").alias("dist2"))
