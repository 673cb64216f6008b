from pyspark.sql import functions as F

from tessera.llm import mixing
from tessera.llm.jobs import source_weights


def water_level(sizes, weights, total, cap):
    """Targets by raising the level until the total is met (bisection)."""
    low, high = 0.0, 1e9
    for _ in range(200):
        mid = (low + high) / 2
        if sum(min(cap * s, mid * w) for s, w in zip(sizes, weights, strict=True)) < total:
            low = mid
        else:
            high = mid
    return [min(cap * s, low * w) for s, w in zip(sizes, weights, strict=True)]


def test_mix_meets_targets(spark):
    rows = [(i, s, 1 + i * 7 % 23) for i in range(3000) for s in ["big"] if i < 2000 or i % 2]
    rows += [(i, s, 3) for i, s in enumerate(["b", "c", None, "é"] * 40)] + [(None, "c", 5), (1, "c", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    key = F.struct("doc_id", "size")
    plan = mixing.plan_mix(docs, source_weights(docs), "source", F.col("size"), key)
    found = {r.source: r for r in plan.collect()}
    sources = ["b", "big", "c", "é", None]
    sizes = [sum(n for _, s, n in rows if s == source) for source in sources]
    want = water_level(sizes, [5, 2, 1, 5, 2], 1.5 * sum(sizes), 2)
    assert [found[s].source_size for s in sources] == sizes
    assert all(abs(found[s].target - w) < 1e-3 for s, w in zip(sources, want, strict=True))
    named = plan.withColumnRenamed("source", "name")
    taken = docs.join(named, F.col("source").eqNullSafe(F.col("name"))).withColumn("times", mixing.repetitions(key))
    assert taken.agg(F.max("times")).first()[0] <= 2
    # Rows that share key and size are taken together.
    for r in taken.groupBy("source", "target").agg(F.sum(F.col("times") * F.col("size")).alias("words")).collect():
        assert abs(r.words - r.target) <= 30


def test_empty_table_and_empty_texts(spark):
    for rows in ([], [(1, "a", 0), (2, None, 0)]):
        docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
        plan = mixing.plan_mix(docs, source_weights(docs), "source", F.col("size"), F.col("doc_id"))
        assert [r.target for r in plan.collect()] == [0.0] * len(rows)
