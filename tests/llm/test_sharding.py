from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tessera.llm.sharding import curve_place, shard_by_curve, step_bounds, step_of


@pytest.mark.parametrize(("bits", "dims"), [(4, 2), (3, 3), (2, 4)])
def test_curve_visits_neighbours(spark, bits, dims):
    cells = list(product(range(1 << bits), repeat=dims))
    df = spark.createDataFrame(cells, [f"d{i}" for i in range(dims)]).select("*", curve_place([F.col(f"d{i}").cast("int") for i in range(dims)], bits).alias("place"))
    ordered = [tuple(r)[:-1] for r in sorted(df.collect(), key=lambda r: r.place)]
    assert sorted(r.place for r in df.collect()) == list(range(len(cells)))
    assert all(sum(abs(x - y) for x, y in zip(a, b, strict=True)) == 1 for a, b in pairwise(ordered))


def test_shards_are_even_and_slots_gapless(spark):
    for n in (0, 3, 1003):
        df = spark.range(n).select("id", F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("s"), F.lit("x").alias("slot"))
        found = shard_by_curve(df, {"s": F.col("s"), "id": F.col("id")}, [F.col("id")], shards=10)
        rows = found.collect()
        slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(10)]
        assert found.columns == ["id", "s", "shard", "slot"] and sorted(r.id for r in rows) == list(range(n))
        assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_steps_count_the_bounds_below(spark):
    names = [f"https://www.example.org/{i:03d}" for i in range(50)] + ["", "é", "\U0001f600", None]
    df = spark.createDataFrame([(n, i * i) for i, n in enumerate(names)], "s string, v int").repartition(3)
    for bits in (3, 8):
        bounds = step_bounds(df, {"s": F.col("s"), "v": F.col("v")}, bits)
        assert len(bounds["s"]) == (7 if bits == 3 else 52)
        for r in df.select("s", "v", *[step_of(F.col(c), bounds[c], bits).alias(f"{c}_step") for c in "sv"]).collect():
            assert r.s_step == (0 if r.s is None else sum(b < r.s for b in bounds["s"]))
            assert r.v_step == sum(b < r.v for b in bounds["v"])


def test_shards_cover_small_ranges_of_every_dimension(spark):
    df = spark.range(40_000).select(
        F.concat(F.lit("https://site"), F.lpad((F.xxhash64("id") % 500 + 500).cast("string"), 4, "0")).alias("s"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)).alias("v"),
    )
    found = shard_by_curve(df, {"s": F.col("s"), "v": F.col("v")}, [F.col("v")], shards=64)
    ranges = found.groupBy("shard").agg(F.count_distinct("s").alias("sites"), (F.max("v") - F.min("v")).alias("span")).collect()
    # Sixty-four even squares would hold an eighth of either dimension.
    assert sum(r.sites for r in ranges) / 64 < 0.2 * 999 and sum(r.span for r in ranges) / 64 < 0.2 * 1_000_000
