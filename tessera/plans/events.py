"""User events: visits and common paths."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.times import from_wall_micros, wall_micros
from tessera.sources.tables import read_table
from tessera.workspace import save_table

IDLE_MICROS = 30 * 60 * 1_000_000


def event_paths(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Sequences of event types that at least ``share`` of all user days hold, in this order."""
    events = read_table(spark, base, "events").select("event_id", "ts", "user_id", "event_type").dropna(
        subset=["ts", "user_id", "event_type"]
    )
    steps = F.array_sort(F.collect_list(F.struct("ts", "event_id", "event_type")))
    days = events.distinct().groupBy("user_id", F.to_date("ts").alias("day")).agg(steps.alias("steps"))
    sequence = F.transform("steps.event_type", lambda t: F.array(t)).alias("sequence")
    return common_sequences(days.select(sequence), share)


def common_sequences(days: DataFrame, share: float) -> DataFrame:
    """Paths of two or more steps held by at least ``share`` of the rows of ``days``.

    ``sequence`` lists the steps of a row, each an array of one name.  Returns
    path (joined by ' > '), steps, user_days (the rows that hold it) and share.
    """
    spark = days.sparkSession
    days = save_table(days, spark, "sequences")
    total, longest = days.agg(F.count("*"), F.max(F.size("sequence"))).first()
    if not total:
        return spark.createDataFrame([], "path string, steps int, user_days long, share double")
    # Half a row below the limit keeps rounding from moving it.
    least = max(1, -(-round(total * share * 1_000_000) // 1_000_000))
    miner = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=longest, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(days).where(F.size("sequence") > 1)
    return found.select(
        F.array_join(F.flatten("sequence"), " > ").alias("path"),
        F.size("sequence").alias("steps"),
        F.col("freq").alias("user_days"),
        (F.col("freq") / total).alias("share"),
    )


def with_visit(events: DataFrame, idle: int = IDLE_MICROS) -> DataFrame:
    """``events`` (user_id, event_id, at) with visit, the time of their visit's first event.

    A visit goes on while each event follows the one before by less than
    ``idle``.  Events of one user in the same stretch of that length always
    belong together, so they are reduced to their first and last before visits
    are told apart: a user has a row per stretch there, however many events.
    """
    stretch = F.floor(F.col("at") / idle)
    events = events.withColumn("stretch", stretch)
    ends = events.groupBy("user_id", "stretch").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy("user_id").orderBy("stretch")
    begins = F.col("first") - F.lag("last").over(order) < idle
    started = ends.withColumn("begin", F.when(F.coalesce(begins, F.lit(False)), None).otherwise(F.col("first")))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    visits = started.select("user_id", "stretch", F.last("begin", ignorenulls=True).over(so_far).alias("visit"))
    return events.join(visits, ["user_id", "stretch"]).drop("stretch")


def visit_summary(visited: DataFrame) -> DataFrame:
    """A row per visit of :func:`with_visit`: user_id, visit_start, visit_end and events (distinct ids)."""
    # Ids are made distinct first, so that a long visit is counted by many tasks.
    ids = visited.groupBy("user_id", "visit", "event_id").agg(F.max("at").alias("at"))
    return ids.groupBy("user_id", "visit").agg(F.max("at").alias("end"), F.count("event_id").alias("events")).select(
        "user_id", from_wall_micros(F.col("visit")).alias("visit_start"), from_wall_micros(F.col("end")).alias("visit_end"), "events"
    )


def event_times(events: DataFrame) -> DataFrame:
    """(user_id, event_id, at) of the events whose user and time are known, each once."""
    known = events.dropna(subset=["ts", "user_id"])
    return known.select("user_id", "event_id", wall_micros("ts").alias("at")).distinct()


USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_id FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS visit FROM s)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(DISTINCT event_id)::BIGINT AS events
FROM v GROUP BY user_id, visit
"""
