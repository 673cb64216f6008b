"""How many intervals cover a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_by_bucket(intervals: DataFrame, start: str, end: str, bucket: int) -> DataFrame:
    """The most intervals open at the same moment of every stretch of time.

    ``start`` (included) and ``end`` (excluded) are whole numbers; stretch b holds
    the moments from b * ``bucket`` on.  Returns bucket and peak for every stretch
    in which an interval is open at some moment.  Intervals that are not longer
    than nothing, or lack an end, count nowhere.

    Openings and closings are added up per moment, the running sum of a stretch
    starts from 0, and the few stretch totals are then added up in order; no
    interval is copied to the stretches it spans.
    """
    real = intervals.where(F.col(start) < F.col(end))
    changes = real.select(F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("by")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("by"))
    )).alias("c")).groupBy("c.at").agg(F.sum("c.by").alias("by"))
    bucketed = changes.withColumn("bucket", F.floor(F.col("at") / bucket))
    running = F.sum("by").over(Window.partitionBy("bucket").orderBy("at"))
    stretches = bucketed.withColumn("open", running).groupBy("bucket").agg(
        F.max("open").alias("most"), F.sum("by").alias("net"), F.min("at").alias("first")
    )
    # One row per stretch from here on.
    order = Window.orderBy("bucket")
    opened = F.coalesce(F.sum("net").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carried = stretches.withColumn("before", opened).withColumn("next", F.lead("bucket").over(order))
    # What was open before the stretch still is, unless the first change falls on its first moment.
    held = F.when(F.col("first") > F.col("bucket") * bucket, F.col("before")).otherwise(F.lit(0))
    own = F.struct("bucket", F.greatest(F.col("before") + F.col("most"), held).alias("peak"))
    after = F.col("before") + F.col("net")
    quiet = F.when(F.col("next") > F.col("bucket") + 1, F.sequence(F.col("bucket") + 1, F.col("next") - 1))
    rest = F.transform(F.coalesce(quiet, F.array().cast("array<bigint>")), lambda b: F.struct(b.alias("bucket"), after.alias("peak")))
    return carried.select(F.explode(F.concat(F.array(own), rest)).alias("r")).select("r.*").where("peak > 0")
