"""Hard negatives against all inner products."""

import numpy as np

from pickpack.llm import hard_negatives as hn


def test_scores_from_bit_planes():
    rng = np.random.default_rng(2)
    for width, top in ((1, 1), (7, 300), (8, 1), (20, 2**20), (64, 256)):
        a, b = rng.integers(-top, top + 1, (33, width)), rng.integers(-top, top + 1, (9, width))
        assert (hn.scores(hn.bit_planes(a), hn.subset_sums(b)) == a @ b.T).all()
    assert hn.scores(hn.bit_planes(np.zeros((2, 3), int)), hn.subset_sums(np.zeros((0, 3), int))).shape == (2, 0)


def brute(rows, anchors):
    out = set()
    for a in anchors:
        label, vector = rows[a]
        scored = sorted((-int(np.dot(vector, v)), i) for i, (_, v) in rows.items() if i != a)
        for p, positive in [x for x in scored if rows[x[1]][0] == label][:5]:
            fit = [x for x in scored if rows[x[1]][0] != label and 30 * -p <= 100 * -x[0] <= 90 * -p]
            out |= {(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(fit[:10], 1)}
    return out


def test_all_pairs_with_ties_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "GROUP_ANCHORS", 7)
    rng = np.random.default_rng(4)
    rows = {i: (int(rng.integers(3)), rng.integers(-4, 6, 10)) for i in range(600)}
    # A third of all rows are one vector; one label has a single row.
    rows |= {i: (i % 2, rows[0][1]) for i in range(200)} | {600: (9, rng.integers(-4, 6, 10))}
    data = [(i, label, v.tolist(), "x", 1) for i, (label, v) in rows.items()]
    table = spark.createDataFrame(data + data[:50], "vec_id long, label long, vector array<long>, wanted string, grp int").repartition(3)
    got = [tuple(r) for r in hn.hard_negatives(table, table.where("vec_id % 20 = 0")).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows, range(0, 601, 20))


def test_embeddings_with_missing_values(spark, tmp_path):
    rows = [(i, i % 10, [1.0, i / 700, None if i == 5 else 0.5]) for i in range(700)]
    rows += [(700, 1, None), (800, None, [1.0, 1.0, 1.0]), (900, 1, [float("nan"), 1.0, 1.0])]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    used = {i: ((k + 1) % 10 if i % 7 == 0 else k, np.floor(np.float32(v).astype(float) * 256).astype(int)) for i, k, v in rows[:700] if i != 5}
    want = brute(used, range(0, 700, 100))
    got = {tuple(r) for r in hn.embedding_hard_negatives(spark, str(tmp_path)).collect()}
    assert got == want


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, label long, vector array<long>")
    assert hn.hard_negatives(table, table).collect() == []
