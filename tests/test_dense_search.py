import numpy as np
import pytest

from opsight.operators import retrieval


@pytest.mark.parametrize("squared", [False, True])
def test_best_matches_equal_brute_force(squared):
    rng = np.random.default_rng(1)
    articles = rng.normal(size=(3_000, 8))
    articles[1::3] = articles[0]
    articles[5, 2] = np.nan
    queries = np.concatenate([rng.normal(size=(300, 8)), articles[:1]])
    ids = rng.permutation(3_000)
    row, best, score = retrieval.best_matches(queries, articles, ids, 3, squared)
    every = -((queries[:, None] - articles) ** 2).sum(axis=2) if squared else queries @ articles.T
    every = np.where(np.isnan(every), -np.inf, every.round(9))
    for i, scores in enumerate(every):
        first = np.lexsort((ids, -scores))[:3]
        assert best[row == i].tolist() == ids[first].tolist()
        assert np.allclose(score[row == i], scores[first])


def test_search_in_many_blocks_finds_the_same(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(120, 4)).tolist()
    queries = spark.createDataFrame([(i, v, i % 2) for i, v in enumerate(vectors[:20])], "query_id long, qv array<double>, cell int")
    articles = spark.createDataFrame([(i, v, i % 2) for i, v in enumerate(vectors)], "article_id long, av array<double>, cell int")

    def found():
        return [sorted(map(tuple, df.collect())) for df in (
            retrieval.search_dense(queries.drop("cell"), articles.drop("cell")), retrieval.search_cells(queries, articles))]

    whole = found()
    monkeypatch.setattr(retrieval, "BLOCK_ROWS", 7)
    assert found() == whole
    assert [len(rows) for rows in whole] == [60, 60]
    assert all(article == query and dist == 0 for query, rank, article, dist in whole[1] if rank == 1)
