"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.workspace import save_table

SLICES = 64


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node with an edge.

    ``edges`` has columns ``a`` and ``b``; direction and repeats do not matter.
    Each round hangs every node's neighbours under the smallest node of its
    neighbourhood, first the larger neighbours, then the smaller ones.  The
    edges turn into one star per component in a number of rounds that grows
    with the logarithm of the longest path.  Neighbourhood minima are combined
    before they are shuffled, and each round is stored in the shared folder, so
    a lost executor costs one round at most.  No edges give an empty table.
    """
    ordered = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    links = save_table(ordered.distinct(), spark, "links")
    before = _digest(links)
    while before[0]:
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = _hang(both, F.col("root") > F.col("node"))
        # A node without larger neighbours keeps its own link to a smaller one.
        links = save_table(_hang(larger, F.lit(True)).distinct(), spark, "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.union(links.select("root", "root").distinct())


def _hang(links: DataFrame, which) -> DataFrame:
    """Link the chosen neighbours of every node to the smallest node around it.

    The links of a node are dealt into slices, and the smallest node is sent to
    those slices that have any, so that a node with very many links does not
    land in one task.
    """
    sliced = links.withColumn("slice", F.pmod(F.xxhash64("root"), F.lit(SLICES)))
    parts = sliced.groupBy("node", "slice").agg(F.min("root").alias("root"))
    least = parts.groupBy("node").agg(
        F.least(F.min("root"), F.col("node")).alias("least"), F.collect_list("slice").alias("slices")
    )
    sent = least.select("node", "least", F.explode("slices").alias("slice"))
    # The smallest nodes may be as many as the links, too many to broadcast.
    chosen = sliced.where(which).join(sent.hint("merge"), ["node", "slice"])
    moved = chosen.select(F.col("root").alias("node"), F.col("least").alias("root"))
    own = least.select("node", F.col("least").alias("root"))
    return moved.union(own).where(F.col("node") != F.col("root"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
