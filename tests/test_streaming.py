import datetime as dt

import pytest

from pyspark.sql import types as T

from tessera.sources.schemas import BANK_CONTACTS
from tessera.streaming import jobs
from tessera.streaming.keyed_table import KeyedTable
from tessera.workspace import new_path

SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("v", T.StringType()), T.StructField("at", T.TimestampType())]
)


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _state(table):
    return {r["id"]: r["v"] for r in table.current().collect()}


def test_keyed_table_newest_wins_replay_and_restart(spark):
    t0 = dt.datetime(2024, 1, 1)
    later = t0 + dt.timedelta(days=1)
    root = new_path(spark, "keyed_test")
    table = KeyedTable(spark, root, ["id"], "at", SCHEMA, compact_every=3)
    assert table.merge(_rows(spark, [(1, "a", t0), (2, "b", t0), (1, "a2", later)]), 0)
    assert _state(table) == {1: "a2", 2: "b"}
    # A late, older row changes nothing; a repeat of the stored row changes nothing.
    assert table.merge(_rows(spark, [(1, "old", t0 - dt.timedelta(days=3)), (2, "b", t0)]), 1)
    assert _state(table) == {1: "a2", 2: "b"}
    # Replaying a committed batch id is skipped.
    assert not table.merge(_rows(spark, [(2, "never", later)]), 1)
    assert _state(table) == {1: "a2", 2: "b"}
    # The third merge triggers compaction; state is unchanged by it.
    assert table.merge(_rows(spark, [(3, "c", t0)]), 2)
    assert any(c.kind == "base" for c in table.committed())
    # A new object on the same folder (a restarted job) sees the same state.
    again = KeyedTable(spark, root, ["id"], "at", SCHEMA, compact_every=3)
    assert again.last_batch() == 2 and _state(again) == {1: "a2", 2: "b", 3: "c"}
    assert again.merge(_rows(spark, [(2, "b2", later)]), 3)
    assert _state(again) == {1: "a2", 2: "b2", 3: "c"}


def test_streaming_word_count_survives_restart(spark):
    landing, root, ckpt = new_path(spark, "lines"), new_path(spark, "wc"), new_path(spark, "wc_ckpt")
    # Made-up prose lines delivered in two parts with a stop in between.
    first = [(1, "a.txt", "the cat"), (2, "a.txt", ""), (3, "a.txt", "the  dog")]
    second = [(4, "b.txt", "The cat"), (5, "b.txt", "cat ")]
    schema = "line_id long, source string, line string"
    spark.createDataFrame(first, schema).write.mode("append").parquet(landing)
    jobs.run_word_count(spark, landing, root, ckpt)
    spark.createDataFrame(second, schema).write.mode("append").parquet(landing)
    got = {r["word"]: r["n"] for r in jobs.run_word_count(spark, landing, root, ckpt).collect()}
    assert got == {"the": 2, "cat": 3, "": 3, "dog": 1, "The": 1}
    # Running again with no new files changes nothing.
    assert {r["word"]: r["n"] for r in jobs.run_word_count(spark, landing, root, ckpt).collect()} == got


def test_partitioned_keyed_table_reads_selected_partitions(spark):
    schema = T.StructType(SCHEMA.fields + [T.StructField("day", T.DateType())])
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    t0 = dt.datetime(2024, 1, 1)
    table = KeyedTable(spark, new_path(spark, "by_day"), ["id"], "at", schema, compact_every=2, partition_col="day")
    rows = [(1, "a", t0, d1), (2, "b", t0, d2)]
    table.merge(spark.createDataFrame(rows, schema), 0)
    table.merge(spark.createDataFrame([(1, "a2", t0 + dt.timedelta(hours=1), d1)], schema), 1)
    table.merge(spark.createDataFrame([(3, "c", t0, d2)], schema), 2)
    assert {r["id"]: r["v"] for r in table.current([d1]).collect()} == {1: "a2"}
    assert {r["id"]: r["v"] for r in table.current().collect()} == {1: "a2", 2: "b", 3: "c"}


def test_new_checkpoint_merges_its_batches_and_totals_refuse_it(spark):
    from pyspark.errors import StreamingQueryException

    landing, root = new_path(spark, "rows"), new_path(spark, "merged")
    t0 = dt.datetime(2024, 1, 1)

    def deliver(rows):
        _rows(spark, rows).write.mode("append").parquet(landing)
        table = KeyedTable(spark, root, ["id"], "at", SCHEMA)
        stream = spark.readStream.schema(SCHEMA).parquet(landing).writeStream.foreachBatch(lambda b, i: table.merge(b, i))
        stream.option("checkpointLocation", new_path(spark, "ckpt")).trigger(availableNow=True).start().awaitTermination()
        return _state(table)

    assert deliver([(1, "a", t0)]) == {1: "a"}
    assert deliver([(2, "b", t0), (1, "a2", t0 + dt.timedelta(days=1))]) == {1: "a2", 2: "b"}

    # Made-up prose; the running counts of a new checkpoint start at zero again.
    lines, counts = new_path(spark, "lines"), new_path(spark, "wc")
    spark.createDataFrame([(1, "a.txt", "the cat")], "line_id long, source string, line string").write.parquet(lines)
    jobs.run_word_count(spark, lines, counts, new_path(spark, "ckpt"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        jobs.run_word_count(spark, lines, counts, new_path(spark, "ckpt"))


def test_daily_rates_catch_up_after_a_stop_between_their_two_commits(spark, monkeypatch):
    from pyspark.errors import StreamingQueryException

    landing, root, ckpt = (new_path(spark, f"daily_{x}") for x in ("landing", "table", "ckpt"))

    def deliver(*calls):
        """Calls made up for the test: id, day of the call, days until recorded, answer."""
        rows = []
        for call, day, lag, answer in calls:
            at = dt.datetime(2024, 1, day, 12)
            values = {"contact_id": call, "deposit": answer, "contacted_at": at, "recorded_at": at + dt.timedelta(days=lag)}
            rows.append(tuple(values.get(f.name) for f in BANK_CONTACTS.fields))
        spark.createDataFrame(rows, BANK_CONTACTS).coalesce(1).write.mode("append").parquet(landing)

    def rates():
        found = jobs.run_deposit_rate_by_day(spark, landing, root, ckpt).collect()
        return {r.day.day: (r.calls, r.answered, r.deposits, r.rate) for r in found}

    deliver((1, 1, 0, "yes\t"), (2, 1, 0, " No"), (3, 2, 0, None), (4, 2, 8, "yes"))
    assert rates() == {1: (2, 2, 1, 0.5), 2: (1, 0, 0, None)}

    merge = KeyedTable.merge

    def stop_before_days(table, *args, **named):
        if table.root.endswith("/daily"):
            raise RuntimeError("stopped")
        return merge(table, *args, **named)

    # Call 1 is corrected and call 5 arrives; the job stops once the calls are merged but not yet their days.
    deliver((1, 1, 1, "no"), (5, 2, 1, "yes"))
    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "merge", stop_before_days)
        with pytest.raises(StreamingQueryException, match="stopped"):
            rates()
    assert rates() == {1: (2, 2, 0, 0.0), 2: (2, 1, 1, 1.0)}
