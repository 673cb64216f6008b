"""Where jobs write their tables, models and checkpoints.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session, never assumed).  Only when the setting is absent and
Spark runs in local mode does the workspace make its own folder; on a cluster
a missing setting is an error, because a machine-local folder would not be
visible to the executors.

Each run gets its own sub-folder, so a job never overwrites or deletes a path
it did not make in the same run.  Tables written by a job are read back, which
also cuts the lineage of long plans.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RUNS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_root(spark: SparkSession) -> str:
    """A folder unique to this application run, under the checkpoint root."""
    app = spark.sparkContext.applicationId
    if app not in _RUNS:
        _RUNS[app] = f"{checkpoint_root(spark)}/tessera/run-{uuid.uuid4().hex[:12]}"
    return _RUNS[app]


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path for one output of this run."""
    return f"{run_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def durable_path(spark: SparkSession, *parts: str) -> str:
    """A path that outlives the run (saved models, stream checkpoints)."""
    return "/".join([checkpoint_root(spark), "tessera", *parts])


def save_table(df: DataFrame, spark: SparkSession, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new table of this run and return it read back.

    Reading the written files back cuts the lineage, so later stages and
    retries start from stored data rather than recomputing the plan.
    """
    path = new_path(spark, name)
    df.write.format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Make the table stored at ``path`` the current one called ``name``, for this and later sessions.

    Earlier versions stay where they are; only the list of versions grows.
    """
    entry = spark.createDataFrame([(path,)], "path string").withColumn("published_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(durable_path(spark, "published", name))


def published(spark: SparkSession, name: str) -> str | None:
    """Where the current table called ``name`` is stored; None if none was published."""
    try:
        versions = spark.read.parquet(durable_path(spark, "published", name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return versions.agg(F.max_by("path", "published_at")).first()[0]
