"""Gapless positions in a total order, without one task that sees every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import save_table


def with_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with its place (from 0) in ``order`` as the new bigint column ``name``.

    Rows are sorted by ranges and stored; the rows before each range are counted
    afterwards, and only those counts (one per range) are broadcast.  Rows that
    ``order`` cannot tell apart get neighbouring positions.
    """
    spark = df.sparkSession
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = save_table(ordered.withColumn("_place", F.monotonically_increasing_id()), spark, "ordered")
    part, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = stored.groupBy(part.alias("part")).count().collect()
    before, starts = 0, []
    for r in sorted(sizes):
        starts.append((r["part"], before))
        before += r["count"]
    offsets = spark.createDataFrame(starts, "_part long, _before long")
    placed = stored.join(F.broadcast(offsets), part == F.col("_part"))
    return placed.withColumn(name, F.col("_before") + row).drop("_place", "_part", "_before")


def with_group_position(
    df: DataFrame, group: str, order: list[str], tree: str, place: str, total: str
) -> DataFrame:
    """``df`` with bigint columns for its group's rank, its place in the group and the group's rows.

    Groups rank from 0 by the column ``group``, null first; places count from 0
    in ``order``.  Rows are sorted by ranges across all groups, so a group of any
    size is spread over many tasks; only a row per range and group is gathered
    per group to add up the places.
    """
    spark = df.sparkSession
    columns = [F.col(group).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order]]
    ordered = df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    stored = save_table(ordered.withColumn("_row", F.monotonically_increasing_id()), spark, "ordered")
    part = F.shiftright("_row", 33)
    stretches = stored.groupBy(part.alias("_part"), F.col(group).alias("_stretch")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_rows")
    )
    stretches = save_table(stretches, spark, "stretches")
    whole = Window.partitionBy("_stretch")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counted = stretches.withColumns(
        {"_before": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)), "_all": F.sum("_rows").over(whole)}
    )
    ranks = with_position(stretches.select("_stretch").distinct(), [F.col("_stretch").asc_nulls_first()], "_rank")
    ranks = ranks.withColumnRenamed("_stretch", "_name")
    counted = counted.join(ranks, F.col("_stretch").eqNullSafe(F.col("_name")))
    placed = stored.join(counted, (part == F.col("_part")) & F.col(group).eqNullSafe(F.col("_stretch")))
    return placed.select(
        *df.columns,
        F.col("_rank").alias(tree),
        (F.col("_row") - F.col("_first") + F.col("_before")).alias(place),
        F.col("_all").alias(total),
    )
