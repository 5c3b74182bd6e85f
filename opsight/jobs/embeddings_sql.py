"""Reference SQL (DuckDB dialect) for the embedding searches."""

_SPLIT = """
WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) > 0),
q AS (SELECT vec_id AS query_id, v AS qv FROM e WHERE vec_id % 10 = 0),
a AS (SELECT vec_id AS article_id, v AS av FROM e WHERE vec_id % 10 <> 0)"""

KB_SEARCH_DENSE_SQL = _SPLIT + """
SELECT query_id, rank::INT AS rank, article_id, score FROM (
  SELECT query_id, article_id, list_dot_product(qv, av) AS score,
    row_number() OVER (PARTITION BY query_id ORDER BY list_dot_product(qv, av) DESC, article_id) AS rank
  FROM q, a) WHERE rank <= 3"""

KB_SEARCH_IVF_SQL = _SPLIT + """
, c AS (SELECT article_id AS cid, av AS cv FROM a ORDER BY article_id LIMIT 8),
ac AS (SELECT article_id, av, arg_min(cid, [list_distance(av, cv), cid]) AS cell FROM a, c GROUP BY article_id, av),
qc AS (SELECT query_id, qv, arg_min(cid, [list_distance(qv, cv), cid]) AS cell FROM q, c GROUP BY query_id, qv)
SELECT query_id, rank::INT AS rank, article_id, dist2 FROM (
  SELECT query_id, article_id, list_sum(list_transform(list_zip(qv, av), lambda x: (x[1] - x[2]) * (x[1] - x[2]))) AS dist2,
    row_number() OVER (PARTITION BY query_id ORDER BY
      list_sum(list_transform(list_zip(qv, av), lambda x: (x[1] - x[2]) * (x[1] - x[2]))), article_id) AS rank
  FROM qc JOIN ac USING (cell)) WHERE rank <= 3"""
