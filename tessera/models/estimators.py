"""MLlib estimators configured as the jobs need them.

Training is distributed by MLlib: each iteration broadcasts the current model
and aggregates statistics across partitions.  Every randomised estimator takes
an explicit seed, because PySpark's default seed is derived from a Python
string hash that may differ between processes.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SEED = 2018


def linear_regression(max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8) -> LinearRegression:
    """Elastic-net least squares with intercept on standardised features."""
    return LinearRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=elastic_net,
        standardization=True,
        fitIntercept=True,
    )


def decision_tree_regressor(max_depth: int = 5, max_bins: int = 32, seed: int = DEFAULT_SEED) -> DecisionTreeRegressor:
    """One regression tree, variance impurity; a leaf predicts its mean label."""
    return DecisionTreeRegressor(maxDepth=max_depth, maxBins=max_bins, impurity="variance", seed=seed)


def random_forest_regressor(
    trees: int = 20, max_depth: int = 4, max_bins: int = 32, seed: int = DEFAULT_SEED
) -> RandomForestRegressor:
    """Mean of bootstrap-sampled trees with a random feature subset per split."""
    return RandomForestRegressor(
        numTrees=trees, maxDepth=max_depth, maxBins=max_bins, bootstrap=True, featureSubsetStrategy="auto", seed=seed
    )


def gbt_regressor(rounds: int = 10, max_depth: int = 5, step: float = 0.1, seed: int = DEFAULT_SEED) -> GBTRegressor:
    """Gradient-boosted trees under squared loss."""
    return GBTRegressor(maxIter=rounds, maxDepth=max_depth, stepSize=step, lossType="squared", maxBins=32, seed=seed)


def logistic_regression(max_iter: int = 10, threshold: float = 0.5) -> LogisticRegression:
    """Unpenalised logistic regression with intercept."""
    return LogisticRegression(maxIter=max_iter, regParam=0.0, fitIntercept=True, threshold=threshold)


def decision_tree_classifier(max_depth: int = 3, max_bins: int = 32, seed: int = DEFAULT_SEED) -> DecisionTreeClassifier:
    """One classification tree under Gini impurity."""
    return DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=seed)


def random_forest_classifier(
    trees: int = 20, max_depth: int = 5, max_bins: int = 32, seed: int = DEFAULT_SEED
) -> RandomForestClassifier:
    """Bootstrap-sampled Gini trees with a random feature subset per split."""
    return RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        bootstrap=True,
        featureSubsetStrategy="auto",
        seed=seed,
    )


def gbt_classifier(
    rounds: int = 10, max_depth: int = 5, max_bins: int = 32, step: float = 0.1, seed: int = DEFAULT_SEED
) -> GBTClassifier:
    """Gradient-boosted trees under logistic loss."""
    return GBTClassifier(maxIter=rounds, maxDepth=max_depth, maxBins=max_bins, stepSize=step, lossType="logistic", seed=seed)


def kmeans(k: int = 4, seed: int = 1, max_iter: int = 20, tol: float = 1e-4, weight: str | None = None) -> KMeans:
    """k-means with the parallel k-means++ start; ``weight`` names the column of point weights, if any."""
    found = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initMode="k-means||", predictionCol="cluster")
    return found if weight is None else found.setWeightCol(weight)


def bisecting_kmeans(k: int = 2, seed: int = 1, max_iter: int = 20) -> BisectingKMeans:
    """Top-down bisecting k-means."""
    return BisectingKMeans(k=k, seed=seed, maxIter=max_iter, predictionCol="cluster")


def coefficient_table(
    spark: SparkSession, names: Sequence[str], weights: Sequence[float], intercept: float | None = None
) -> DataFrame:
    """(feature, coefficient) rows for a linear model, the intercept last when given."""
    rows = [(n, float(w)) for n, w in zip(names, weights)]
    if intercept is not None:
        rows.append(("intercept", float(intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def training_trace(spark: SparkSession, history: Sequence[float]) -> DataFrame:
    """(iteration, objective) per recorded step, from 0."""
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, objective double")


FITS_AT_ONCE = 4


def fit_parallel(fits: dict) -> dict:
    """Run independent fits from driver threads, four at a time.

    Each fit is itself distributed; a few at once keep the cluster busy between
    the many small jobs an iterative fit submits, and bound how often the
    training rows are cached.
    """
    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        futures = {name: pool.submit(fit) for name, fit in fits.items()}
        return {name: f.result() for name, f in futures.items()}
