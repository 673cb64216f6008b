"""As-of join: the latest earlier row of another table, per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    left: DataFrame, right: DataFrame, key: str, time: str, bucket: int, order: list[str], found: str = "found"
) -> DataFrame:
    """``left`` with the struct column ``found``: the row of ``right`` with the same
    ``key`` and the greatest ``time`` strictly before its own, on a tie the greatest ``order``.

    ``time`` is a whole number in both tables.  It is null in ``found`` if there is no
    such row or a left key or time is null; every left row stays once.

    Time is cut into stretches of ``bucket``.  A row looks back within its key's
    stretch; what came before that is found once per key and stretch.  So a key
    that holds most of the rows is spread over as many tasks as it has stretches.
    """
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    at = F.floor(F.col(time) / bucket)
    own = F.struct(*[F.col(f"`{c}`") for c in left.columns])
    pick = F.struct(F.col(time).alias("_time"), *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)], F.struct(*right.columns).alias("row"))
    asked = left.where(known).select(
        F.col(key).alias("_key"), at.alias("_at"), F.col(time).alias("_time"), own.alias("_own"), F.lit(None).cast(_type(right, pick)).alias("_pick")
    )
    given = right.where(known).select(
        F.col(key).alias("_key"), at.alias("_at"), F.col(time).alias("_time"), F.lit(None).cast(_type(left, own)).alias("_own"), pick.alias("_pick")
    )
    both = asked.unionByName(given)
    # Left rows sort before right ones of the same time (nulls first), as only earlier rows count.
    within = Window.partitionBy("_key", "_at").orderBy("_time", F.col("_pick").asc_nulls_first())
    near = F.last("_pick", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    looked = both.withColumn("_near", near).where(F.col("_own").isNotNull())
    stretches = both.groupBy("_key", "_at").agg(F.max("_pick").alias("_last"))
    before = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = stretches.select("_key", "_at", F.last("_last", ignorenulls=True).over(before).alias("_far"))
    joined = looked.join(earlier, ["_key", "_at"]).select("_own.*", F.coalesce("_near", "_far")["row"].alias(found))
    unknown = left.where(~known).withColumn(found, F.lit(None).cast(joined.schema[found].dataType))
    return joined.unionByName(unknown)


def _type(df: DataFrame, column: Column):
    return df.select(column.alias("c")).schema["c"].dataType
