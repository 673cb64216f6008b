"""How far the features of the calls move from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.bank import NUMERIC_FEATURES, ONE_HOT_COLUMNS, latest, normalise, raw_calls, utc_date
from tessera.workspace import save_table


def deposit_feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per month and feature, how far the month's calls are from all earlier ones."""
    return feature_drift(normalise(latest(raw_calls(spark, base))), ONE_HOT_COLUMNS, NUMERIC_FEATURES)


def feature_drift(calls: DataFrame, categories: tuple[str, ...], numbers: tuple[str, ...]) -> DataFrame:
    """(month_start, column_name, calls, drift) for every month of contacted_at but the first.

    For a category, drift is half the sum of the differences of its values' shares, null
    being a value; for a number, the largest difference of the shares of calls up to a value.

    Calls are counted per month and value first; all else works on these counts.
    """
    spark = calls.sparkSession
    named = [F.struct(F.lit(c).alias("name"), F.col(c).alias("text"), F.lit(None).cast("double").alias("number")) for c in categories]
    named += [F.struct(F.lit(c).alias("name"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number")) for c in numbers]
    month = F.trunc(utc_date("contacted_at"), "month").alias("month")
    counts = calls.select(month, F.explode(F.array(*named)).alias("v")).where("month is not null").groupBy("month", "v").agg(F.count("*").alias("n"))
    counts = save_table(counts.select("month", "v.*", "n"), spark, "value-counts")
    # As many as there are months.
    sizes = dict(sorted((r[0], r[1]) for r in counts.where(F.col("name") == categories[0]).groupBy("month").agg(F.sum("n")).collect()))
    months, totals = list(sizes), list(sizes.values())
    if len(months) < 2:
        return spark.createDataFrame([], "month_start date, column_name string, calls long, drift double")
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "n")))
    values = counts.groupBy("name", "text", "number").agg(by_month.alias("by"))
    n = F.transform(F.array(*map(F.lit, months)), lambda m: F.coalesce(F.try_element_at("by", m), F.lit(0)))
    steps = []
    for i in range(1, len(months)):
        own = F.get("n", F.lit(i)) / totals[i]
        earlier = F.aggregate(F.slice("n", 1, i), F.lit(0).cast("long"), lambda a, b: a + b) / sum(totals[:i])
        steps.append(F.struct(F.lit(months[i]).alias("month_start"), F.lit(totals[i]).cast("long").alias("calls"), (own - earlier).alias("apart")))
    apart = values.withColumn("n", n).select("name", "number", F.explode(F.array(*steps)).alias("s")).select("name", "number", "s.*")
    upto = Window.partitionBy("name", "month_start").orderBy("number")
    moved = apart.where(F.col("name").isin(*numbers)).withColumn("apart", F.sum("apart").over(upto))
    key = ["month_start", F.col("name").alias("column_name"), "calls"]
    return (
        apart.where(F.col("name").isin(*categories)).groupBy(*key).agg((F.sum(F.abs("apart")) / 2).alias("drift"))
        .unionByName(moved.groupBy(*key).agg(F.max(F.abs("apart")).alias("drift")))
    )
