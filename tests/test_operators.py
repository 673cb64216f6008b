import math

from pyspark.sql import functions as F

from tessera.operators.aggregates import average_by_key, count_by_value, count_sum_by_key, reduce_product, row_count
from tessera.operators.filters import filter_equals, filter_greater_than, filter_not_contains, filter_not_equals
from tessera.operators.sampling import fold_column, keyed_sample, keyed_split
from tessera.sources.tables import values


def test_product_count_and_keyed_aggregates(spark):
    nums = values(spark, [(i,) for i in range(1, 6)], "x long")
    assert reduce_product(nums, "x").first()["product"] == 120.0
    assert row_count(nums).first()["n"] == 5
    # Made-up keys: "3" and " 3" stay different, a null value is not counted.
    pairs = values(spark, [("3", 1.0), (" 3", 2.0), ("3", 5.0), ("3", None)], "k string, v double")
    got = {r["k"]: (r["n"], r["total"]) for r in count_sum_by_key(pairs, "k", "v").collect()}
    assert got == {"3": (2, 6.0), " 3": (1, 2.0)}
    avg = {r["k"]: r["avg"] for r in average_by_key(pairs, "k", "v").collect()}
    assert avg == {"3": 3.0, " 3": 2.0}
    freq = {r["value"]: r["n"] for r in count_by_value(pairs, "k").collect()}
    assert freq == {"3": 3, " 3": 1}


def test_filters(spark):
    # Made-up country and latitude texts, including case, spaces, null and junk.
    df = values(
        spark,
        [("United States", "40"), ("united states", "40.0"), ("United States ", "41"), (None, "n/a"), ("Peru", "-5")],
        "c string, lat string",
    )
    assert filter_equals(df, "c", "United States").count() == 1
    assert filter_not_equals(df, "c", "United States").count() == 4
    assert [r["lat"] for r in filter_greater_than(df, "lat", 40).collect()] == ["41"]
    assert filter_not_contains(df, "c", "States").count() == 2


def test_keyed_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a, b = keyed_split(df, "k", [0.7, 0.3], 2018)
    ka = {r["k"] for r in a.collect()}
    kb = {r["k"] for r in b.collect()}
    assert not ka & kb and len(ka | kb) == 20000
    assert abs(len(ka) / 20000 - 0.7) < 5 * math.sqrt(0.21 / 20000)
    a2, _ = keyed_split(df.repartition(7).orderBy(F.rand(3)), "k", [0.7, 0.3], 2018)
    assert {r["k"] for r in a2.collect()} == ka
    s1 = {r["k"] for r in keyed_sample(df, "k", 0.8, 1).collect()}
    s2 = {r["k"] for r in keyed_sample(df.repartition(5), "k", 0.8, 1).collect()}
    assert s1 == s2
    folds = {r["f"]: r["n"] for r in df.groupBy(fold_column("k", 5, 7).alias("f")).agg(F.count("*").alias("n")).collect()}
    assert sorted(folds) == [0, 1, 2, 3, 4]
