"""Running totals in a global order, without a task that sees a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import save_table


def with_total_before(df: DataFrame, group: str, order: str | list[str], value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the rows before it in its group as the new column ``name``.

    Rows are sorted by ranges of (``group``, ``order``) over many tasks; each range
    adds up its own rows, and one total per range and group is carried over to
    the ranges after it.
    """
    order = [order] if isinstance(order, str) else order
    keys = [F.col(group), *map(F.col, order)]
    sorted_rows = df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id())
    ranges = save_table(sorted_rows, df.sparkSession, "ranges")
    earlier = Window.unboundedPreceding, -1
    within = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(*earlier)
    totals = ranges.groupBy(group, "_range").agg(F.sum(value).alias("_total"))
    across = Window.partitionBy(group).orderBy("_range").rowsBetween(*earlier)
    carried = totals.select(group, "_range", F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_carried"))
    own = F.coalesce(F.sum(value).over(within), F.lit(0))
    joined = ranges.withColumn("_own", own).join(carried, [group, "_range"])
    return joined.select(*df.columns, (F.col("_own") + F.col("_carried")).alias(name))
