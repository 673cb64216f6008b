"""Feature encoding: category indexes, one-hot layouts and feature arrays.

Indexing counts every value with one partial-aggregated ``groupBy`` and
numbers the distinct values of each column by descending frequency, ties by
value in code-point order (the order MLlib's ``StringIndexer`` uses).  The
one-hot layout gives a column with k indexed values a block of k-1 slots: the
least frequent value (last among ties) and null or unseen values encode as all
zeros.

A fitted layout is small (one row per category value) and is the only thing
that reaches the driver; rows are encoded with literal comparisons inside
the JVM, so encoding adds no shuffle, no join and no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.profiling import category_counts


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n, idx): values by descending count, ties by value, from 0.
    Nulls get no index."""
    counts = category_counts(df, columns).where(F.col("value").isNotNull())
    # One window partition per column over its distinct values (category lists are small).
    order = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def one_hot_layout(index: DataFrame) -> DataFrame:
    """(column_name, value, idx, slot, width): block width k-1; the value with
    idx k-1 has no slot."""
    k = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    with_k = index.withColumn("_k", k.cast("int"))
    return with_k.select(
        "column_name",
        "value",
        "idx",
        F.when(F.col("idx") < F.col("_k") - 1, F.col("idx")).cast("int").alias("slot"),
        (F.col("_k") - 1).cast("int").alias("width"),
    )


@dataclass(frozen=True)
class OneHotLayout:
    """A fitted one-hot layout: for each column, its values in slot order."""

    columns: tuple[str, ...]
    slots: dict[str, tuple[str, ...]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> OneHotLayout:
        return cls.from_table(one_hot_layout(category_index(df, columns)), columns)

    @classmethod
    def from_table(cls, layout: DataFrame, columns: Sequence[str]) -> OneHotLayout:
        rows = layout.where(F.col("slot").isNotNull()).select("column_name", "value", "slot").collect()
        slots: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
        for r in rows:
            slots[r["column_name"]].append((r["slot"], r["value"]))
        return cls(tuple(columns), {c: tuple(v for _, v in sorted(s)) for c, s in slots.items()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(c, v, i) for c in self.columns for i, v in enumerate(self.slots[c])]
        return spark.createDataFrame(rows, "column_name string, value string, slot int")

    def block(self, column: str) -> Column:
        """One-hot block of ``column`` as array<double>."""
        values = self.slots[column]
        if not values:
            return F.array().cast("array<double>")
        c = F.col(column)
        return F.array(*[F.when(c == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in values])

    def names(self) -> list[str]:
        return [f"{c}={v}" for c in self.columns for v in self.slots[c]]


def feature_array(layout: OneHotLayout | None, numeric: Sequence[str]) -> Column:
    """The one-hot blocks in layout order, then the numeric columns as doubles."""
    parts = [layout.block(c) for c in layout.columns] if layout else []
    parts.append(F.array(*[F.col(c).cast("double") for c in numeric]) if numeric else F.array().cast("array<double>"))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def feature_names(layout: OneHotLayout | None, numeric: Sequence[str]) -> list[str]:
    return (layout.names() if layout else []) + list(numeric)


def as_vector(features: Column | str) -> Column:
    """An array<double> feature column as an MLlib dense vector."""
    return array_to_vector(F.col(features) if isinstance(features, str) else features)


def frequency_labels(df: DataFrame, column: str) -> dict[str, float]:
    """Label per value: 0.0 for the most frequent, then 1.0, ... ; ties by value.
    For a two-valued answer this makes the rarer value the positive class."""
    rows = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(column).asc())
        .collect()
    )
    return {r[column]: float(i) for i, r in enumerate(rows)}


def map_labels(column: str, labels: dict[str, float]) -> Column:
    """Replace values by their labels; values without a label become null."""
    expr = None
    for v, lab in labels.items():
        cond = F.col(column) == F.lit(v)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr if expr is not None else F.lit(None).cast("double")
