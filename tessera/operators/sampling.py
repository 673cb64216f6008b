"""Repeatable samples, splits and folds, and ordered previews.

Draws come from :func:`tessera.functions.keyed_uniform`, a function of the
row key and a seed, so the same seed selects the same rows however the data
is partitioned or ordered, and retried tasks draw the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import keyed_uniform

SAMPLE_SALT = "sample/"
SPLIT_SALT = "split/"
FOLD_SALT = "fold/"


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, without replacement."""
    return df.where(keyed_uniform(key, seed, SAMPLE_SALT) < F.lit(fraction))


def split_label(key: str, weights: Sequence[float], names: Sequence[str], seed: int) -> Column:
    """A column naming each row's part of a weighted split."""
    total = float(sum(weights))
    u = keyed_uniform(key, seed, SPLIT_SALT)
    bound = 0.0
    expr = None
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = F.when(u < F.lit(bound), F.lit(name)) if expr is None else expr.when(u < F.lit(bound), F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def keyed_split(df: DataFrame, key: str, weights: Sequence[float], seed: int) -> list[DataFrame]:
    """Disjoint, complete split into ``len(weights)`` parts (like ``randomSplit``)."""
    names = [str(i) for i in range(len(weights))]
    labelled = df.withColumn("_part", split_label(key, weights, names, seed))
    return [labelled.where(F.col("_part") == n).drop("_part") for n in names]


def fold_column(key: str, folds: int, seed: int) -> Column:
    """Fold number in 0..folds-1, drawn independently of samples and splits."""
    return F.least(
        F.floor(keyed_uniform(key, seed, FOLD_SALT) * F.lit(folds)), F.lit(folds - 1)
    ).cast("int")


def head_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a stated order: a distributed top-n, the same on any partitioning."""
    return df.orderBy(*order_by).limit(n)
