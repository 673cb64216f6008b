"""Visits of users, kept up to date from a stream of their events.

Each micro-batch is joined to the events of the visits that were still open
before it, and the visits it adds to are written anew to a table keyed by user
and start.  Visits that have been idle for long enough by the newest event seen
are closed: their events are not carried on, so what the job remembers is
bounded by the visits open at one time, however long the stream runs.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.events import IDLE_MICROS, event_times, visit_summary, with_visit
from tessera.streaming.jobs import read_stream, run
from tessera.streaming.keyed_table import KeyedTable
from tessera.workspace import save_table

VISITS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("visit_start", T.TimestampNTZType()),
        T.StructField("visit_end", T.TimestampNTZType()),
        T.StructField("events", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
_OPEN = "user_id long, event_id long, at long"


def run_visits(
    spark: SparkSession, source: str, events: T.StructType, root: str, checkpoint: str, files_per_batch: int = 1000
) -> DataFrame:
    """Visits (user_id, visit_start, visit_end, events) from the event files arriving in ``source``.

    Events must arrive in the order of their time, from batch to batch; within a
    batch any order will do.  Those without user or time are left out, and an
    event id counts once per visit.  Visits that are still open are listed with
    what is known of them.  The job resumes from ``checkpoint`` after a stop.
    """
    table = KeyedTable(spark, f"{root}/visits", ["user_id", "visit_start"], "batch_id", VISITS)
    carried = _Carried(spark, f"{root}/open")

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = carried.before(batch_id).unionByName(event_times(batch)).distinct()
        visited = save_table(with_visit(rows), spark, "visited")
        table.merge(visit_summary(visited).withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id, unique_keys=True, running=True)
        newest = visited.agg(F.max("at")).first()[0]
        if newest is not None:
            last = visited.groupBy("user_id", "visit").agg(F.max("at").alias("last"))
            still_open = last.where(F.col("last") > newest - IDLE_MICROS).select("user_id", "visit")
            carried.keep(visited.join(still_open, ["user_id", "visit"]).drop("visit"), batch_id)

    run(read_stream(spark, source, events, files_per_batch).writeStream.foreachBatch(update), checkpoint)
    return table.current().drop("batch_id")


class _Carried:
    """The events of open visits after each batch, as tables of their own.

    The list of these tables names one for a batch only once it is complete.  A
    batch that is run again starts from the one before it, with the same result.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def before(self, batch_id: int) -> DataFrame:
        try:
            listed = self.spark.read.schema("batch_id long, path string").parquet(f"{self.root}/list")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _OPEN)
        path = listed.where(F.col("batch_id") < batch_id).agg(F.max_by("path", "batch_id")).first()[0]
        return self.spark.read.schema(_OPEN).parquet(path) if path else self.spark.createDataFrame([], _OPEN)

    def keep(self, rows: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        rows.select("user_id", "event_id", "at").write.parquet(path)
        entry = self.spark.createDataFrame([(batch_id, path)], "batch_id long, path string")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/list")
