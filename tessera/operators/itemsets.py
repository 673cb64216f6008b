"""Sets of items that many baskets hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import save_table


def frequent_sets(members: DataFrame, basket: str, item: str, least: int) -> DataFrame:
    """``items`` (array) and ``freq`` of every set of items that at least ``least`` baskets hold.

    ``members`` has a row per basket and item.  Sets grow by one item at a time, and
    only frequent ones grow on, since no set is in more baskets than a part of it.
    Every basket is counted by plain grouping, so no task holds a tree of all baskets.
    """
    spark = members.sparkSession
    each = members.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
    alone = each.groupBy("item").agg(F.count("*").alias("freq")).where(F.col("freq") >= least)
    alone = save_table(alone, spark, "frequent-items")
    # Rare items come first: sets that start with a frequent one then have few items left to grow by.
    ordered = F.array_sort(F.collect_list(F.struct("freq", "item")))
    kept = each.join(alone, "item").groupBy("basket").agg(ordered.alias("known")).where(F.size("known") > 1)
    kept = save_table(kept.select(F.col("known.item").alias("rest")), spark, "frequent-baskets")
    found = alone.select(F.array("item").alias("items"), "freq")
    held = _grown(kept.select(F.array().cast(kept.schema["rest"].dataType).alias("items"), "rest"))
    while True:
        held = _grown(held)
        more = held.groupBy("items").agg(F.count("*").alias("freq")).where(F.col("freq") >= least)
        more = save_table(more, spark, "frequent-sets")
        if more.isEmpty():
            return found
        found = found.union(more)
        held = held.join(more.select("items"), "items", "left_semi")


def _grown(held: DataFrame) -> DataFrame:
    """Every set with each item of its ``rest`` added; the items after that one are the new rest."""
    each = held.select("items", "rest", F.posexplode("rest").alias("at", "next"))
    return each.select(
        F.concat("items", F.array("next")).alias("items"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
    )
