import numpy as np
from pyspark.sql import functions as F

from tessera.llm.vector_search import block_top_k, search, segment_statistics


def test_statistics_bound_the_inner_product():
    v = np.random.default_rng(0).normal(size=(60, 13))
    for segments in (1, 4, 16):
        s = segment_statistics(v, segments)
        assert (s @ s.T >= v @ v.T - 1e-9).all()


def test_block_search_is_exact_with_ties():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, size=(300, 6))
    ids = rng.permutation(300)
    row, found, score = block_top_k(ids[:40], vectors[:40], ids, vectors, 5)
    for q in range(40):
        all_scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((ids, -all_scores)) if i != q][:5]
        assert found[row == q].tolist() == ids[order].tolist()
        assert score[row == q].tolist() == all_scores[order].tolist()


def test_search_with_unusable_vectors(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [0.5, 0.5]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0])]
    rows += [(5, [float("inf"), 1.0]), (6, [0.5, 0.5]), (7, [3.0]), (None, [9.0, 9.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    got = [tuple(r) for r in search(df, F.col("vec_id") == 0, k=5).orderBy("rank").collect()]
    one = 256
    assert got == [(0, 1, 7, 3 * one * one), (0, 2, 1, 3 * one * one // 2), (0, 3, 6, 3 * one * one // 2)]
    assert search(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_empty_vectors_score_nothing(spark):
    df = spark.createDataFrame([(0, []), (1, []), (2, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in search(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0)]


def test_many_blocks_equal_comparing_all(spark, monkeypatch):
    monkeypatch.setattr("tessera.llm.vector_search._QUERY_ROWS", 7)
    monkeypatch.setattr("tessera.llm.vector_search._CANDIDATE_ROWS", 11)
    vectors = np.random.default_rng(6).integers(-4, 5, size=(400, 5)) / 256
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    scores = np.rint(vectors * 256).astype(int) @ np.rint(vectors * 256).astype(int).T
    want = set()
    for q in range(0, 400, 10):
        order = [i for i in np.lexsort((np.arange(400), -scores[q])) if i != q][:5]
        want |= {(q, rank, int(i), int(scores[q, i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in search(df.repartition(5), F.col("vec_id") % 10 == 0).collect()} == want
