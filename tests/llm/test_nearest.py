"""Exact top-k search against all scores."""

import numpy as np

from pickpack.llm.nearest import top_k


def test_all_scores_with_ties_and_repeated_vectors(spark):
    vectors = np.random.default_rng(6).integers(-9, 9, (400, 6)).astype(float)
    vectors[300:] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = {}
    for r in top_k(table, table.where("vec_id % 20 = 0"), 7).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    for query in range(0, 400, 20):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:7]
        assert found.pop(query) == {k: (i, scores[i]) for k, i in enumerate(best, 1)}
    assert not found


def test_fewer_rows_than_asked_for(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, vector array<double>")
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in top_k(table, table, 5).collect()) == [(1, 1, 2), (2, 1, 1)]
    assert top_k(table.limit(0), table.limit(0), 5).collect() == []
