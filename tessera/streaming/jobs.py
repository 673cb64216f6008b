"""Structured Streaming jobs over folders that receive new Parquet files.

Every job reads its source with a declared schema, records progress in a
checkpoint folder, and writes through a sink that tolerates replays:

* filters append to a Parquet folder (the file sink commits each batch once,
  so a restarted query neither loses nor repeats rows);
* running aggregates keep their state in Spark's checkpointed state store and
  emit changed keys (update mode) into a :class:`KeyedTable`, where the
  latest batch's total wins;
* record streams merge each micro-batch into a :class:`KeyedTable` keyed by
  record id, newest ``recorded_at`` winning, so late, repeated and correcting
  rows are all absorbed.

``run`` drives a query with the ``availableNow`` trigger: it processes
everything present, in as many micro-batches as ``max_files_per_trigger``
allows, then stops; calling it again resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tessera.functions.text import normalise_category
from tessera.plans import bank
from tessera.plans.airports import in_country, split_lines
from tessera.plans.houses import parsed_listings
from tessera.plans.prose import tokens
from tessera.sources.schemas import AIRPORT_LINES, BANK_CONTACTS, HOUSE_LINES, PROSE_LINES
from tessera.streaming.keyed_table import KeyedTable

DAY_MICROS = 86_400_000_000
LATE_ALLOWANCE_DAYS = 7


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int = 1000) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(folder)
    )


def run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input from the checkpointed position, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# Filters ------------------------------------------------------------------


def airports_in_country_stream(lines: DataFrame) -> DataFrame:
    """US airports from a stream of airport lines (the batch rules, unchanged)."""
    return in_country(split_lines(lines))


def run_airports_in_country(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Append matching airports to the ``output`` Parquet folder; return it."""
    stream = airports_in_country_stream(read_stream(spark, source, AIRPORT_LINES, files_per_batch))
    run(stream.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.parquet(output)


# Running aggregates ---------------------------------------------------------


def _merge_updates(table: KeyedTable) -> Callable[[DataFrame, int], None]:
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id, True, running=True)

    return merge


WORD_COUNTS = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("n", T.LongType()), T.StructField("batch_id", T.LongType())]
)


def word_count_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, ["word"], "batch_id", WORD_COUNTS)


def run_word_count(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Running count of every space token of arriving prose lines; returns (word, n)."""
    lines = read_stream(spark, source, PROSE_LINES, files_per_batch).select("line")
    counts = tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    table = word_count_table(spark, root)
    run(counts.writeStream.outputMode("update").foreachBatch(_merge_updates(table)), checkpoint)
    return table.current().select("word", "n")


PRICE_TOTALS = T.StructType(
    [
        T.StructField("bedrooms", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("total_price", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def run_average_price(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Running count and sum of listing prices per bedrooms text, written with
    the average they give to a table keyed by bedrooms; returns (bedrooms, n,
    avg_price)."""
    listings = parsed_listings(read_stream(spark, source, HOUSE_LINES, files_per_batch))
    totals = (
        listings.groupBy("bedrooms")
        .agg(F.count("price").alias("n"), F.sum("price").alias("total_price"))
        .withColumn("avg_price", F.col("total_price") / F.col("n"))
    )
    table = KeyedTable(spark, root, ["bedrooms"], "batch_id", PRICE_TOTALS)
    run(totals.writeStream.outputMode("update").foreachBatch(_merge_updates(table)), checkpoint)
    return table.current().select("bedrooms", "n", "avg_price")


# Record streams merged by key ------------------------------------------------


def calls_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, ["contact_id"], "recorded_at", BANK_CONTACTS)


def run_calls_upsert(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Merge arriving call records into a table keyed by contact_id, newest
    recorded_at winning; returns the current table."""
    calls = read_stream(spark, source, BANK_CONTACTS, files_per_batch)
    table = calls_table(spark, root)
    run(calls.writeStream.foreachBatch(lambda b, i: table.merge(b, i)), checkpoint)
    return table.current()


def on_time(calls: DataFrame, days: int = LATE_ALLOWANCE_DAYS) -> DataFrame:
    """Rows recorded at most ``days`` days after the call."""
    lag = F.unix_micros("recorded_at") - F.unix_micros("contacted_at")
    return calls.where(lag <= F.lit(days * DAY_MICROS))


CALLS_BY_MONTH = T.StructType(BANK_CONTACTS.fields + [T.StructField("call_month", T.DateType())])

DAILY_RATES = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("calls", T.LongType()),
        T.StructField("answered", T.LongType()),
        T.StructField("deposits", T.LongType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def daily_deposit_rates(current: DataFrame) -> DataFrame:
    """(day, calls, answered, deposits, rate) per UTC day of the call."""
    answer = normalise_category("deposit")
    return current.groupBy(bank.utc_date("contacted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(answer.isin("yes", "no"), 1)).alias("answered"),
        F.count(F.when(answer == "yes", 1)).alias("deposits"),
    ).withColumn("rate", F.try_divide(F.col("deposits").cast("double"), F.col("answered").cast("double")))


def run_deposit_rate_by_day(
    spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int = 1000
) -> DataFrame:
    """Daily calls and deposits from the call stream, kept up to date batch by batch.

    Rows more than seven days late are dropped.  The rest merge into a keyed
    table of current calls, partitioned by month (a call never changes its
    day; a folder per day would hold tiny files).  Each batch then recomputes only
    the days it touched, reading just their months, and merges their new totals
    into a table keyed by day;
    so corrections replace earlier versions and each call counts once.  A
    batch replayed after a restart skips the call merge and finishes the
    daily update if it had not been committed.
    """
    day = bank.utc_date("contacted_at")
    stream = on_time(read_stream(spark, source, BANK_CONTACTS, files_per_batch))
    calls = stream.withColumn("call_month", F.trunc(day, "month"))
    table = KeyedTable(spark, f"{root}/calls", ["contact_id"], "recorded_at", CALLS_BY_MONTH, partition_col="call_month")
    daily = KeyedTable(spark, f"{root}/daily", ["day"], "batch_id", DAILY_RATES)

    def update(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)
        # The days one batch touches are bounded by its time span.
        days = [r["day"] for r in batch.select(day.alias("day")).distinct().collect()]
        if days:
            touched = table.current(sorted({d.replace(day=1) for d in days})).where(day.isin(days))
            # Later states of the call table win, whichever stream merged them.
            state = F.lit(len(table.committed())).cast("long")
            daily.merge(daily_deposit_rates(touched).withColumn("batch_id", state), batch_id, unique_keys=True)

    run(calls.writeStream.foreachBatch(update), checkpoint)
    return daily.current().drop("batch_id")


def run_deposit_scoring(spark: SparkSession, source: str, bundle, output: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Score each arriving call with a saved model bundle and append
    (contact_id, recorded_at, probability, prediction) to ``output``."""
    calls = bank.normalise(read_stream(spark, source, BANK_CONTACTS, files_per_batch))
    scores = bundle.score(calls, keep=("contact_id", "recorded_at"))
    run(scores.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.parquet(output)
