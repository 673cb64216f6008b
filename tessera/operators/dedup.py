"""Keeping one row per key: exact repeats and newest versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The row with the greatest ``version`` for each key, all columns kept.

    Planned as ``max_by`` with partial aggregation: each partition reduces its
    own rows to one per key before the shuffle, so a key with a huge number of
    versions never gathers them in one task.  Rows that tie on the greatest
    version must be equal (the callers' data promises this).
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(version)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse rows that repeat a key; for copies any one of them is kept."""
    return df.dropDuplicates(list(keys))
