import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.whitening import bidiagonalise, whiten


def by_products(x):
    return lambda w: np.append(x.T @ (x @ w), ((x @ w) ** 2).sum())


@pytest.mark.parametrize("spectrum", ["flat", "steep", "repeated", "deficient"])
def test_components_equal_a_direct_decomposition(spectrum):
    draw = np.random.default_rng(2)
    scale = {
        "flat": np.linspace(1, 1.5, 40),
        "steep": 10.0 ** -np.arange(0, 10, 0.25),
        "repeated": np.repeat([5.0, 3.0, 1.0, 0.2], 10),
        "deficient": np.r_[np.linspace(1, 3, 12), np.zeros(28)],
    }[spectrum]
    left, right = np.linalg.qr(draw.normal(size=(500, 40)))[0], np.linalg.qr(draw.normal(size=(40, 40)))[0]
    x = left * scale @ right.T
    found, singular = bidiagonalise(by_products(x), 40, 16, (x**2).sum()).components(16)
    true = np.linalg.svd(x)[1][: len(singular)]
    assert len(singular) == (12 if spectrum == "deficient" else 16)
    assert np.allclose(singular, true, rtol=1e-7, atol=1e-13 * true[0])
    assert np.allclose(found.T @ found, np.eye(len(true)), atol=1e-12)
    # Unit eigenvectors: X'X turns each into itself, but for its length.
    assert np.abs(x.T @ (x @ found) - found * true**2).max() < 1e-12 * true[0] ** 2


def test_a_steep_spectrum_needs_few_passes():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(300, 60)) * np.r_[50.0, 30.0, 20.0, np.full(57, 1e-3)]
    passes = []
    product = by_products(x)
    bidiagonalise(lambda w: passes.append(1) or product(w), 60, 3, (x**2).sum())
    assert len(passes) < 12


def test_whitened_rows(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(900, 5)) @ draw.normal(size=(5, 5)) + 7
    vectors[1] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 5), (1003, [float("inf")] * 5), (1004, [1.0, 2.0]), (None, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("component", F.lit("x"))
    got = whiten(df.repartition(3), most=4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * np.vstack([vectors, [1, 2, 0, 0, 0], np.zeros(5)])).astype(int)
    n = len(x)
    assert len(got) == 4 * n and set(got["component"]) == {1, 2, 3, 4} and (got["n"] == n).all()
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(r, x.sum(axis=0), strict=True)) for r in x]
    assert [int(d) for d in got["deviation"][::4]] == exact
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ basis[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(n, 4)), np.abs(white), atol=1e-9)
    assert np.allclose(got["explained"][:4], values[:0:-1] / values.sum())
    assert got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-10


def test_nothing_to_whiten(spark):
    df = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0]), (3, None)], "vec_id int, embedding array<float>")
    assert whiten(df).count() == whiten(df.where("vec_id = 3")).count() == whiten(df.limit(0)).count() == 0
    empty = spark.createDataFrame([(1, [])], "vec_id int, embedding array<float>")
    assert whiten(empty).count() == 0
