"""Keyed and global aggregates.

All of these are single ``groupBy().agg()`` plans: Spark aggregates each
partition first (partial aggregation) and shuffles only one row per key and
partition, so a hot key that holds a large share of the rows costs no more
shuffle than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def reduce_product(df: DataFrame, column: str, name: str = "product") -> DataFrame:
    """Product of all values of ``column`` as a double (exact up to 2^53)."""
    return df.agg(F.product(F.col(column)).alias(name))


def count_by_value(df: DataFrame, column: str | Column, value_name: str = "value", name: str = "n") -> DataFrame:
    """Exact frequency of each distinct value; null is its own value."""
    c = F.col(column) if isinstance(column, str) else column
    return df.groupBy(c.alias(value_name)).agg(F.count(F.lit(1)).alias(name))


def count_sum_by_key(df: DataFrame, key: str, value: str, count_name: str = "n", sum_name: str = "total") -> DataFrame:
    """Count and sum of ``value`` per ``key`` (the combiner pair of a keyed average)."""
    return df.groupBy(key).agg(
        F.count(F.col(value)).alias(count_name), F.sum(F.col(value)).alias(sum_name)
    )


def average_by_key(df: DataFrame, key: str, value: str, name: str = "avg") -> DataFrame:
    """Sum divided by count of ``value`` per ``key``; the key keeps its type."""
    return df.groupBy(key).agg((F.sum(F.col(value)) / F.count(F.col(value))).alias(name))


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its best ``k``), so only ``k`` rows per partition move; the rank window then
    runs over those ``k`` rows alone.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
