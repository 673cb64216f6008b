"""Orders and their items: capacity and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import DAY_MICROS, wall_micros
from tessera.operators.asof import latest_before
from tessera.operators.intervals import peak_by_bucket
from tessera.operators.itemsets import frequent_sets
from tessera.sources.tables import read_table
from tessera.workspace import save_table


def peak_open_orders(spark: SparkSession, base: str) -> DataFrame:
    """For every day, the most orders that were open at the same moment.

    An order is open from its date until its last item is shipped.
    """
    shipped = read_table(spark, base, "lineitem").groupBy("l_orderkey").agg(F.max("l_shipdate").alias("shipped"))
    orders = read_table(spark, base, "orders").join(shipped, F.col("o_orderkey") == F.col("l_orderkey"))
    spans = orders.select(wall_micros("o_orderdate").alias("start"), wall_micros("shipped").alias("end"))
    peaks = peak_by_bucket(spans, "start", "end", DAY_MICROS)
    return peaks.select(F.date_from_unix_date(F.col("bucket").cast("int")).alias("day"), F.col("peak").alias("peak_open"))


def last_order_before(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Every event with the customer's latest earlier order and its age in days.

    ``events`` has event_id, event_type, user_id (the customer) and event_at;
    ``orders`` the columns of the orders table.  Both results are null without an
    earlier order, or if the event's customer or time is unknown.
    """
    asked = events.select("event_id", "event_type", F.col("user_id").alias("customer"), wall_micros("event_at").alias("at"))
    given = orders.select("o_orderkey", F.col("o_custkey").alias("customer"), wall_micros("o_orderdate").alias("at"))
    found = latest_before(asked, given, "customer", "at", 30 * DAY_MICROS, ["o_orderkey"], "last_order")
    age = (F.col("at") - F.col("last_order.at")) / DAY_MICROS
    return found.select("event_id", "event_type", "last_order.o_orderkey", age.alias("days_since_order"))


def parts_bought_together(spark: SparkSession, base: str, share: float = 0.001) -> DataFrame:
    """Product names that are ordered together, with rules from each set to each of its members."""
    items, parts = read_table(spark, base, "lineitem"), read_table(spark, base, "part")
    named = items.join(parts, F.col("l_partkey") == F.col("p_partkey")).where("p_name is not null and l_orderkey is not null")
    return rules(named.select("l_orderkey", "p_name").distinct(), "l_orderkey", "p_name", share)


def rules(members: DataFrame, basket: str, item: str, share: float) -> DataFrame:
    """Sets of two or more items that at least ``share`` of all baskets hold.

    ``members`` has a row per basket and item.  Returns a row per set and member:
    product, with_products (the others, joined by ' + '), orders (the baskets that
    hold the set), confidence and lift.
    """
    spark = members.sparkSession
    members = save_table(members.select(basket, item), spark, "baskets")
    total = members.select(basket).distinct().count()
    if not total:
        return spark.createDataFrame([], "product string, with_products string, orders long, confidence double, lift double")
    least = max(1, -(-round(total * share * 1_000_000) // 1_000_000))
    found = frequent_sets(members, basket, item, least)
    sets = save_table(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders")), spark, "frequent-sets")
    of = sets.where(F.size("items") > 1).select("items", "orders", F.explode("items").alias("product"))
    of = of.withColumn("others", F.array_remove("items", F.col("product")))
    whole = sets.select(F.col("items").alias("others"), F.col("orders").alias("with_others"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), F.col("orders").alias("with_product"))
    confidence = F.col("orders") / F.col("with_others")
    return of.join(whole, "others").join(alone, "product").select(
        "product",
        F.array_join("others", " + ").alias("with_products"),
        "orders",
        confidence.alias("confidence"),
        (confidence / (F.col("with_product") / total)).alias("lift"),
    )


PEAK_OPEN_ORDERS_SQL = """
WITH span AS (
  SELECT o_orderdate AS a, max(l_shipdate) AS b FROM orders JOIN lineitem ON l_orderkey = o_orderkey
  GROUP BY o_orderkey, o_orderdate HAVING max(l_shipdate) > o_orderdate),
moments AS (SELECT DISTINCT a AS t FROM span UNION SELECT DISTINCT unnest(generate_series(a, b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM span),
changes AS (SELECT a AS t, 1 AS d FROM span UNION ALL SELECT b, -1 FROM span UNION ALL SELECT t, 0 FROM moments
            UNION ALL SELECT date_trunc('day', t), 0 FROM moments),
open AS (SELECT t, sum(sum(d)) OVER (ORDER BY t) AS n FROM changes GROUP BY t)
SELECT CAST(t AS DATE) AS day, max(n)::BIGINT AS peak_open FROM open GROUP BY 1 HAVING max(n) > 0
"""

PARTS_BOUGHT_TOGETHER_SQL = """
WITH m AS (SELECT DISTINCT l_orderkey AS o, p_name AS p FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_name IS NOT NULL),
total AS (SELECT count(DISTINCT o) AS n FROM m),
one AS (SELECT p, count(*) AS c FROM m GROUP BY p),
two AS (SELECT a.p AS p, b.p AS q, count(*) AS c FROM m a JOIN m b ON a.o = b.o AND a.p <> b.p GROUP BY ALL),
three AS (SELECT a.p AS p, b.p AS q, c.p AS r, count(*) AS c FROM m a JOIN m b ON a.o = b.o AND a.p <> b.p
          JOIN m c ON a.o = c.o AND b.p < c.p AND a.p <> c.p GROUP BY ALL)
SELECT p AS product, q AS with_products, two.c AS orders, two.c / b.c AS confidence, two.c / b.c / (a.c / n) AS lift
FROM two JOIN one a USING (p) JOIN one b ON b.p = q CROSS JOIN total WHERE two.c * 1000 >= n
UNION ALL
SELECT three.p, three.q || ' + ' || three.r, three.c, three.c / w.c, three.c / w.c / (a.c / n)
FROM three JOIN one a ON a.p = three.p JOIN two w ON w.p = three.q AND w.q = three.r CROSS JOIN total
WHERE three.c * 1000 >= n
"""
