"""Merkle manifest of a dataset: one digest that vouches for every row.

Rows are hashed to leaves.  Per group, every ``FAN`` consecutive leaves become
one node, and so on until one node is left, the group's subroot.  The subroots
are combined in the same way into the root.  With the siblings on its way up,
a leaf alone is enough to recompute the root.

A window over blocks of ``FAN ** 3`` consecutive leaves holds three levels at
once.  On level l the nodes stand ``FAN ** l`` rows apart, at the row of their
first leaf, so lag and lead columns of fixed offsets, masked by the node's slot
and the length of its run, hold its siblings, and the first child's row hashes
the parent.  The tops of the blocks are the leaves of the next round.  No task
sees more than a block of rows, however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.numbering import with_group_position, with_position
from tessera.workspace import save_table

FAN = 16
_LEVELS = 3
_BLOCK = FAN**_LEVELS
_SIDES = "array<struct<left:string,right:string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row, as lowercase hex.

    Each value goes in as its UTF-8 byte count, ``:`` and itself, a null as
    ``-``, so that no two different rows give the same input.
    """
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column, sides: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings ``sides``."""
    return F.aggregate(sides, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def sides_digest(sides: Column) -> Column:
    """SHA-256 of all siblings from the leaf to the root, left to right on each level."""
    return F.sha2(F.concat_ws("", F.transform(sides, lambda s: F.concat(s["left"], s["right"]))), 256)


def with_proofs(leaves: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``sides``.

    ``leaf`` holds the rows' digests, ``group`` what they are grouped by (null is
    a group of its own and comes first; strings sort bytewise) and ``order``
    their order in the group; rows that it cannot tell apart are ordered by
    their digests.  ``sides`` lists the siblings on every level up to the root
    as (left, right), each the digests' text, empty where there is none.
    Columns named subroot, root or sides are replaced.  An empty table gives an
    empty result.
    """
    kept = [F.col(f"`{c}`") for c in leaves.columns if c not in ("subroot", "root", "sides")]
    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(order)]
    rows = leaves.select(F.struct(*kept).alias("_kept"), F.col(group).alias("_group"), *keys, F.col(leaf).alias("_node"))
    placed = with_group_position(
        rows, "_group", [*(f"_key{i}" for i in range(len(order))), "_node"], "_tree", "_place", "_total"
    )
    placed = save_table(placed.select("_kept", "_tree", "_place", "_total", "_node"), leaves.sparkSession, "merkle-leaves")
    trees = (placed.agg(F.max("_tree")).first()[0] or 0) + 1

    def above_subroots(tops: DataFrame) -> DataFrame:
        nodes = tops.select(
            F.lit(0).cast("long").alias("_tree"), F.col("_tree").alias("_place"), F.lit(trees).alias("_total"), "_node"
        )
        found = _climb(nodes, lambda top: top.select("_tree", "_place", F.col("_node").alias("root"), no_sides))
        both = F.struct(F.col("_node").alias("subroot"), "root").alias("root")
        return found.select(F.col("_place").alias("_tree"), F.lit(0).alias("_place"), both, "sides")

    no_sides = F.array().cast(_SIDES).alias("sides")
    return _climb(placed, above_subroots).select("_kept.*", "root.subroot", "root.root", "sides")


def _climb(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with ``root`` and ``sides`` from each node up to what ``finish`` returns.

    ``nodes`` has its tree, its place in it (gapless from 0), the tree's number of
    nodes and its digest: _tree, _place, _total, _node.  ``finish`` takes these of
    every tree's top and returns _tree, _place, root and the sides above it.
    """
    spark = nodes.sparkSession
    nodes = nodes.withColumn("_block", F.floor(F.col("_place") / _BLOCK))
    block = Window.partitionBy("_tree", "_block").orderBy("_place")
    before = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = nodes.withColumn("_up0", F.col("_node"))
    for level in range(_LEVELS):
        grown = _one_level(grown, block, level)
    tops = grown.where(F.col("_place") % _BLOCK == 0).select(
        "_tree",
        F.col("_block").alias("_place"),
        F.ceil(F.col("_total") / _BLOCK).alias("_total"),
        F.col(f"_up{_LEVELS}").alias("_node"),
    )
    tops = save_table(tops, spark, "merkle-nodes")
    above = finish(tops) if tops.where("_total > 1").isEmpty() else _climb(tops, finish)
    above = above.select(F.col("_tree").alias("_of"), F.col("_place").alias("_at"), "root", F.col("sides").alias("_above"))
    # A node's siblings stand at its first leaf; the leaves after it take them from there.
    own = [F.col("_sides0"), *[F.last(f"_sides{i}", ignorenulls=True).over(before) for i in range(1, _LEVELS)]]
    active = [F.when(F.col("_total") > FAN**i, s) for i, s in enumerate(own)]
    sided = grown.withColumn("_own", F.array_compact(F.array(*active)))
    joined = sided.join(above, (F.col("_tree") == F.col("_of")) & (F.col("_block") == F.col("_at")))
    return joined.select(*[c for c in nodes.columns if c != "_block"], "root", F.concat("_own", "_above").alias("sides"))


def _one_level(grown: DataFrame, block: Window, level: int) -> DataFrame:
    """Add the siblings of the nodes of ``level`` and the digests of their parents."""
    step, node = FAN**level, F.col(f"_up{level}")
    place, total = F.floor(F.col("_place") / step), F.ceil(F.col("_total") / step)
    slot = place % FAN
    run = F.least(F.lit(FAN), total - place + slot)
    lags = [F.when(slot >= k, F.lag(node, k * step).over(block)) for k in range(FAN - 1, 0, -1)]
    leads = [F.when(slot + k < run, F.lead(node, k * step).over(block)) for k in range(1, FAN)]
    sides = F.struct(F.concat_ws("", *lags).alias("left"), F.concat_ws("", *leads).alias("right"))
    is_node = F.col("_place") % step == 0
    grown = grown.withColumn(f"_sides{level}", F.when(is_node, sides))
    parent = F.when(total == 1, node).otherwise(F.sha2(F.concat(node, F.col(f"_sides{level}.right")), 256))
    return grown.withColumn(f"_up{level + 1}", F.when(is_node & (slot == 0), parent))
