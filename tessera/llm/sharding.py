"""Shards along a Hilbert curve through metadata columns.

Each dimension is quantised to the same number of steps, the curve visits the
cells so that neighbours on the curve are neighbours in every dimension, and
the rows, sorted by curve position, are cut into runs of equal count.  A shard
then covers a small range of every dimension at once, and a filter on any of
them can skip most files.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.numbering import with_position


@lru_cache
def turns(dimensions: int) -> list[int]:
    """How the curve runs through a cube's 2^n quarters, for each way it can be turned.

    Entry ``state * 2^n + quarter`` holds ``next_state * 2^n + place``: the quarter's
    place on the curve, and how the curve is turned inside it.  A state is an order
    of the dimensions, which of them are mirrored, and whether places run backwards.
    """
    n = dimensions
    states = [(tuple(range(n)), (0,) * n, 0)]
    table = []
    for order, mirrored, odd in states:  # grows while it is read
        for quarter in range(1 << n):
            inside, flips, place = list(order), list(mirrored), 0
            for i in range(n):
                # Dimension i's half of the cube, as the turned curve sees it.
                half = (quarter >> order[i] & 1) ^ mirrored[i]
                place = place << 1 | (half ^ (place & 1 if i else odd))
                if half:
                    flips[0] ^= 1
                else:
                    inside[0], inside[i] = inside[i], inside[0]
                    flips[0], flips[i] = flips[i], flips[0]
            state = (tuple(inside), tuple(flips), place & 1)
            if state not in states:
                states.append(state)
            table.append(states.index(state) << n | place)
    return table


def curve_place(steps: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of the cell at ``steps``, each from 0 to 2^``bits`` - 1."""
    n = len(steps)
    if n * bits > 62:
        raise ValueError("places on the curve must fit into 62 bits")
    table = F.split(F.lit(",".join(map(str, turns(n)))), ",").cast("array<int>")
    size = 1 << n

    def inner(seen: Column, level: Column) -> Column:
        quarter = F.lit(0)
        for i, step in enumerate(steps):
            quarter = quarter + F.call_function("shiftright", step, level) % 2 * (1 << i)
        found = F.get(table, seen["state"] * size + quarter)
        place = seen["place"] * size + found % size
        return F.struct(F.floor(found / size).cast("int").alias("state"), place.cast("long").alias("place"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("place"))
    levels = F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1))
    return F.aggregate(levels, start, inner, lambda end: end["place"])


def step_bounds(df: DataFrame, dimensions: dict[str, Column], bits: int) -> dict[str, list]:
    """Up to 2^``bits`` - 1 values that cut each dimension into steps.

    Numbers are cut at their quantiles.  Strings are cut so that steps hold equally
    many different ones, by their whole length.
    """
    kinds = dict(df.select(*[c.alias(n) for n, c in dimensions.items()]).dtypes)
    cuts = (1 << bits) - 1
    shares = [i / (cuts + 1) for i in range(1, cuts + 1)]
    numbers = [n for n in dimensions if kinds[n] != "string"]
    bounds = {}
    if numbers:
        found = df.agg(*[F.percentile_approx(dimensions[n], shares).alias(n) for n in numbers]).first()
        bounds = {n: sorted(set(found[n] or [])) for n in numbers}
    for name in dimensions.keys() - bounds.keys():
        texts = df.select(dimensions[name].alias("text")).where("text is not null").distinct()
        ranked = with_position(texts, [F.col("text")], "rank")
        total = ranked.count()
        # The last text of every step but the last; with few texts, each has its own step.
        last = F.floor((F.col("rank") + 1) * (cuts + 1) / max(total, 1)) > F.floor(F.col("rank") * (cuts + 1) / max(total, 1))
        rows = ranked.where(last & (F.col("rank") < total - 1)).orderBy("text").collect()
        bounds[name] = [r["text"] for r in rows]
    return bounds


def step_of(value: Column, bounds: list, bits: int) -> Column:
    """How many of the ascending ``bounds`` are below ``value``, found by halving; 0 for null."""
    if not bounds:
        return F.lit(0)
    listed = F.array(*map(F.lit, bounds))
    # A bound beyond the last one is null, and no value is above it.
    above = lambda at, half: F.coalesce(value > F.get(listed, at + half - 1), F.lit(False))
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(bits))])
    return F.aggregate(halves, F.lit(0), lambda at, half: at + F.when(above(at, half), half).otherwise(0))


def shard_by_curve(
    df: DataFrame, dimensions: dict[str, Column], ties: list[Column], shards: int, bits: int = 8
) -> DataFrame:
    """``df`` with shard (0 to ``shards`` - 1) and slot (gapless from 0 in its shard).

    ``dimensions`` are the numbers and strings to prune by; ``ties`` order the rows
    of one cell.  Shard sizes differ by one row at most, whatever the skew.  With
    fewer rows than shards the last shards stay empty.  Nulls count as the lowest
    value.  Existing columns named shard or slot are replaced.
    """
    df = df.drop("shard", "slot")
    bounds = step_bounds(df, dimensions, bits)
    place = curve_place([step_of(c, bounds[n], bits) for n, c in dimensions.items()], bits)
    placed = with_position(df.withColumn("_curve", place), [F.col("_curve"), *ties], "_position")
    rows = placed.count()
    # The first rows % shards shards hold one row more.
    small, larger = divmod(rows, shards)
    ahead = larger * (small + 1)
    position = F.col("_position")
    early = position < ahead
    shard = F.when(early, F.floor(position / (small + 1))).otherwise(
        larger + F.floor((position - ahead) / max(small, 1))
    )
    slot = F.when(early, position % (small + 1)).otherwise((position - ahead) % max(small, 1))
    return placed.withColumns({"shard": shard.cast("int"), "slot": slot.cast("long")}).drop("_curve", "_position")
