from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from oracle import assert_same, duck
from tessera.functions.times import from_wall_micros, wall_micros
from tessera.operators.asof import latest_before
from tessera.operators.intervals import peak_by_bucket
from tessera.operators.itemsets import frequent_sets
from tessera.plans import events, orders

MINUTE = 60 * 1_000_000


def test_peaks_and_baskets_match_sql(spark, medium):
    assert_same(orders.peak_open_orders(spark, medium), duck(medium, orders.PEAK_OPEN_ORDERS_SQL))
    assert_same(orders.parts_bought_together(spark, medium), duck(medium, orders.PARTS_BOUGHT_TOGETHER_SQL))


def test_peaks_of_intervals(spark):
    spans = [(5, 10), (10, 12), (7, 33), (40, 40), (41, None), (50, 60), (52, 55), (-3, 2)]
    df = spark.createDataFrame(spans, "a long, b long")
    got = {r["bucket"]: r["peak"] for r in peak_by_bucket(df, "a", "b", 10).collect()}
    real = [(a, b) for a, b in spans if b is not None and a < b]
    open_at = {t: sum(a <= t < b for a, b in real) for t in range(-10, 70)}
    peaks = {k: max(open_at[t] for t in range(10 * k, 10 * k + 10)) for k in range(-1, 7)}
    assert got == {k: p for k, p in peaks.items() if p}
    assert peak_by_bucket(df.limit(0), "a", "b", 10).count() == 0


def test_latest_earlier_row(spark):
    left = [(1, "k", 10), (1, "k", 10), (2, "k", 95), (3, "k", 5), (4, None, 50), (5, "k", None), (6, "m", 7), (7, "k", 41)]
    right = [(100, "k", 5), (101, "k", 9), (102, "k", 9), (103, "k", 10), (104, None, 1), (105, "k", None), (106, "k", 41)]
    a, b = (spark.createDataFrame(x, "id long, key string, at long") for x in (left, right))
    for bucket in (1, 10, 1000):
        got = latest_before(a, b, "key", "at", bucket, ["id"]).select("id", "found.id").collect()
        expected = [(1, 102), (1, 102), (2, 106), (3, None), (4, None), (5, None), (6, None), (7, 103)]
        assert sorted(map(tuple, got), key=str) == expected


def test_clock_times_do_not_depend_on_the_time_zone(spark):
    times = [datetime(1995, 3, 26, 2, 30, 0, 123456), datetime(1969, 12, 31, 23, 59, 59, 999999), None]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").withColumn("m", wall_micros("t"))
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = df.withColumn("back", from_wall_micros(F.col("m"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    since = lambda t: None if t is None else (t - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert [(r["m"], r["back"]) for r in rows] == [(since(t), t) for t in times]


def test_common_paths_equal_counting_all(spark):
    days = ["abab", "ab", "ba", "aab", "c", "ccb", "abc", "", "b", "a"]
    df = spark.createDataFrame([([[x] for x in d],) for d in days], "sequence array<array<string>>")
    got = {r["path"]: (r["steps"], r["user_days"], r["share"]) for r in events.common_sequences(df, 0.2).collect()}
    held = {}
    for day in days:
        for path in {p for n in range(2, 5) for p in combinations(day, n)}:
            held[path] = held.get(path, 0) + 1
    assert got == {" > ".join(p): (len(p), n, n / 10) for p, n in held.items() if n >= 2}
    assert events.common_sequences(df.limit(0), 0.2).count() == 0


def test_visits_end_after_thirty_idle_minutes(spark):
    at = [0, 29, 58, 88, 200, 229, 258.99, 289, 289]
    rows = [(1, i, int(t * MINUTE)) for i, t in enumerate(at)] + [(2, 1, 0), (2, 1, 5 * MINUTE), (1, 8, 289 * MINUTE)]
    df = spark.createDataFrame(rows, "user_id long, event_id long, at long")
    got = {(r.user_id, r.visit // MINUTE): r.ids for r in events.with_visit(df).groupBy("user_id", "visit").agg(
        F.sort_array(F.collect_set("event_id")).alias("ids")).collect()}
    assert got == {(1, 0): [0, 1, 2], (1, 88): [3], (1, 200): [4, 5, 6], (1, 289): [7, 8], (2, 0): [1]}
    summary = {(r.user_id, r.visit_start.minute, r.events) for r in events.visit_summary(events.with_visit(df)).collect()}
    assert (2, 0, 1) in summary and len(summary) == 5


def test_frequent_sets_equal_counting_all_subsets(spark):
    baskets = [set("abcd"), set("abcd"), set("abce"), set("bf"), set("a"), set("fg"), {"b", "f", "a"}, set("gh")]
    rows = [(n, i) for n, items in enumerate(baskets) for i in sorted(items)]
    sets = [frozenset(c) for n in range(1, 6) for c in combinations("abcdefgh", n)]
    held = {s: sum(s <= b for b in baskets) for s in sets}
    for least in (1, 2, 3):
        found = frequent_sets(spark.createDataFrame(rows, "basket long, item string"), "basket", "item", least).collect()
        assert len(found) == len({frozenset(r["items"]) for r in found})
        assert {frozenset(r["items"]): r["freq"] for r in found} == {s: n for s, n in held.items() if n >= least}
