"""A keyed table that batches and stream micro-batches merge into.

Each merge appends the batch's newest row per key as a delta and then writes
a commit marker naming that delta.  Reads take, for every key, the row with
the greatest version over the latest base and all committed deltas (a
``max_by`` with map-side combining, so a hot key is reduced before the
shuffle).  Because merges only add files:

* replaying a committed batch of the same stream is a no-op, and a batch that failed before
  its marker is invisible and is simply written again under a new attempt;
* a row whose version is not newer than the stored one changes nothing;
* after a restart the table resumes from its last committed batch.

Every ``compact_every`` merges the current state is written as a new base,
so reads stay proportional to the table, not to its history.  Nothing is
deleted: superseded bases and deltas are left for a retention job.

Versions are any orderable column: ``recorded_at`` for arriving records, or
the batch id for running aggregates (the latest total wins).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.dedup import latest_by_key

_MARKER_SCHEMA = "number long, stream string, batch_id long, kind string, path string"


class Commit(NamedTuple):
    """A marker: its place among all commits, the stream and batch it is of, and what it wrote."""

    number: int
    stream: str
    batch_id: int
    kind: str
    path: str


class KeyedTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        version: str,
        schema: T.StructType,
        compact_every: int = 32,
        partition_col: str | None = None,
    ) -> None:
        self.spark = spark
        self.partition_col = partition_col
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.version = version
        self.schema = schema
        self.compact_every = compact_every
        self._commits: list[Commit] | None = None

    def _markers(self) -> DataFrame | None:
        try:
            return (
                self.spark.read.schema(_MARKER_SCHEMA)
                .option("recursiveFileLookup", True)
                .parquet(f"{self.root}/commits")
            )
        except AnalysisException:
            return None

    def committed(self) -> list[Commit]:
        """Every commit in order, one per stream, batch id and kind.

        Markers are listed once per table object and then kept up to date by
        its own commits: a table has a single writer, and a new object (after a
        restart) lists them again.
        """
        if self._commits is None:
            markers = self._markers()
            one = F.min(F.struct("number", "path")).alias("first")
            rows = [] if markers is None else markers.groupBy("stream", "batch_id", "kind").agg(one).collect()
            self._commits = sorted(Commit(r["first"][0], r["stream"], r["batch_id"], r["kind"], r["first"][1]) for r in rows)
        return list(self._commits)

    def last_batch(self) -> int | None:
        done = self.committed()
        return max(c.batch_id for c in done) if done else None

    def _commit(self, batch_id: int, kind: str, path: str) -> None:
        number = max((c.number for c in self.committed()), default=-1) + 1
        commit = Commit(number, self._stream(), batch_id, kind, path)
        marker = self.spark.createDataFrame([commit], _MARKER_SCHEMA)
        marker.coalesce(1).write.parquet(f"{self.root}/commits/{kind}-{batch_id:012d}-{uuid.uuid4().hex[:8]}")
        self._commits = [*self._commits, commit]

    def _stream(self) -> str:
        """The id of the running stream, kept in its checkpoint; empty outside a stream."""
        return self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""

    def merge(self, batch: DataFrame, batch_id: int, unique_keys: bool = False, running: bool = False) -> bool:
        """Merge one batch; returns False when ``batch_id`` was already committed.

        ``unique_keys=True`` states that the batch already holds one row per
        key (an aggregate's output), which skips the per-batch reduction.
        Batch ids count per stream: one that starts from a new checkpoint numbers
        its batches from 0 again, and they are merged as new ones.  ``running=True``
        states that the values go on from the stream's own state; these can't
        follow another stream's, so a new checkpoint is then an error.
        """
        done, stream = self.committed(), self._stream()
        if running and any(c.stream != stream for c in done):
            raise ValueError(f"{self.root} holds totals of another checkpoint; use that one or a new table")
        if any(c[1:4] == (stream, batch_id, "delta") for c in done):
            # Spark expects every batch to be read, or its state is not committed.
            batch.write.format("noop").mode("overwrite").save()
            return False
        path = f"{self.root}/deltas/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        rows = batch.select(*self.schema.fieldNames())
        newest = rows if unique_keys else latest_by_key(rows, self.keys, self.version)
        self._write(newest, path)
        self._commit(batch_id, "delta", path)
        last_base = max((c.number for c in done if c.kind == "base"), default=-1)
        pending = sum(c.kind == "delta" and c.number > last_base for c in done) + 1
        if pending >= self.compact_every:
            self.compact(batch_id)
        return True

    def compact(self, batch_id: int) -> None:
        """Write the current state as a base covering every batch up to ``batch_id``."""
        path = f"{self.root}/bases/base-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        self._write(self.current(), path)
        self._commit(batch_id, "base", path)

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.partition_col:
            # Bring each partition's rows together first, or every task writes a file for each.
            rows.hint("rebalance", self.partition_col).write.partitionBy(self.partition_col).parquet(path)
        else:
            rows.write.parquet(path)

    def current(self, partitions: list | None = None) -> DataFrame:
        """One row per key: the newest committed version.

        With a partition column (a value that never changes for a key, such as
        the day of a call) ``partitions`` restricts the read to those values;
        the filter prunes whole folders of the base and of every delta.
        """
        done = self.committed()
        bases = [(c.number, c.path) for c in done if c.kind == "base"]
        start, paths = -1, []
        if bases:
            start, base_path = max(bases)
            paths.append(base_path)
        paths += [c.path for c in done if c.kind == "delta" and c.number > start]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        if self.partition_col:
            # Each partitioned folder is discovered on its own, then unioned.
            parts = [self.spark.read.schema(self.schema).parquet(p) for p in paths]
            rows = reduce(DataFrame.unionByName, parts)
        else:
            rows = self.spark.read.schema(self.schema).parquet(*paths)
        if partitions is not None and self.partition_col:
            rows = rows.where(F.col(self.partition_col).isin(list(partitions)))
        if len(paths) == 1 and bases:
            return rows
        return latest_by_key(rows, self.keys, self.version)
