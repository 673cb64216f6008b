"""Mixing sources to target weights by capped water-filling.

Each source asks for a share of the mix in proportion to its weight, but may
give at most ``max_epochs`` times its own size.  Sources above that cap are
clamped, what they cannot give is shared again among the others by weight, and
so on until no source is above its cap.  A document is then repeated as often
as its source's target asks: the whole repetitions for all, and one more for
those whose seeded draw lies below the source's cut.  The cut is placed where
the sizes of the documents below it add up to the fractional repetition, so a
source misses its target by less than one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import save_table

_DIGIT_BITS, _DIGITS = 10, 4


def _draw(key: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - _DIGIT_BITS * _DIGITS)


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with the column ``target``.

    Only sums over the sources reach the driver, one row per round.
    """
    cap, weight = F.col("source_size") * max_epochs, F.col("weight")
    level, clamped = 0.0, -1
    while True:
        above = cap <= F.lit(level) * weight
        capped, free, n = sources.agg(
            F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, weight)), F.lit(0.0)).cast("double"),
            F.count(F.when(above, 1)),
        ).first()
        if n == clamped or not free:
            break
        level, clamped = (total - capped) / free, n
    return sources.withColumn("target", F.least(cap, F.lit(level) * weight) if free else cap)


def plan_mix(
    docs: DataFrame,
    sources: DataFrame,
    source: str,
    size: Column,
    key: Column,
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How much of each source the mix takes.

    ``sources`` has a row per source with its positive ``weight``; the mix is
    ``share`` times the size of all documents.  Returns source, source_size,
    target, and ``whole``, ``cut`` and ``at_cut``, from which ``repetitions``
    reads a document's count.  A null source is a source of its own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(source).alias("source"), size.alias("size"), _draw(key, seed).alias("draw"))
    rows = save_table(rows, spark, "draws")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.join(sources, same(sizes, sources)).select(sizes["source"], "source_size", "weight")
    weighted = save_table(weighted, spark, "sources")
    total = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = fill_targets(weighted, total, max_epochs).withColumn("whole", F.floor(epochs).cast("int"))
    plan = plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    # Find the cut digit by digit: each step adds up sizes by the next ten bits of the draw.
    cut = plan.select("source", F.lit(0).cast("long").alias("cut"), F.col("rest").alias("left"))
    running = Window.partitionBy("source").orderBy("digit")
    for step in reversed(range(_DIGITS)):
        shift = _DIGIT_BITS * step
        inside = rows.join(cut.drop("size"), same(rows, cut) & (F.shiftright("draw", shift + _DIGIT_BITS) == F.col("cut")))
        sums = inside.groupBy(rows["source"], F.shiftright("draw", shift).alias("digit")).agg(
            F.sum("size").alias("size"), F.first("left").alias("left")
        )
        sums = sums.withColumn("before", F.sum("size").over(running) - F.col("size"))
        cut = sums.where("before <= left and left < before + size").select(
            "source", F.col("digit").alias("cut"), (F.col("left") - F.col("before")).alias("left"), "size"
        )
        cut = save_table(cut, spark, "cuts")
    at_cut = (F.col("left") * 2 > F.col("size")).alias("at_cut")
    found = cut.select(F.col("source").alias("cut_source"), "cut", at_cut)
    return plan.join(found, plan["source"].eqNullSafe(found["cut_source"]), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("cut", F.lit(0)).alias("cut"),
        F.coalesce("at_cut", F.lit(False)).alias("at_cut"),
    )


def repetitions(key: Column, seed: int = 7) -> Column:
    """How often the mix takes a document, given its source's columns of ``plan_mix``."""
    draw = _draw(key, seed)
    extra = (draw < F.col("cut")) | ((draw == F.col("cut")) & F.col("at_cut"))
    return F.col("whole") + extra.cast("int")
