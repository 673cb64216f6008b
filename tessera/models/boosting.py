"""Boosted trees of many settings and folds, trained together.

All models grow at the same time: one pass over the training rows adds up the
sums from which every model splits all nodes of its current level.  So the
number of passes is that of the deepest setting alone, however many settings
and folds there are.  Rows stay packed in blocks on the executors, each row
with its margin under every model; only the chosen splits reach Spark's driver.

The trees are those of :func:`tessera.models.estimators.gbt_classifier`:
variance-reducing splits at equal-frequency cuts, the first tree fitted to the
labels, the later ones to the gradient of the logistic loss.  As there, only the
places where a feature may be cut come from a sample of about ``_CUT_ROWS`` rows
(all, if there are fewer); every tree is fitted to all rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.workspace import save_table

_CUT_ROWS = 10_000
_BLOCK_ROWS = 50_000
_STEP = 0.1


class Fit(NamedTuple):
    """A model to train: its tree depth, its bins, and the fold it must not see."""

    depth: int
    bins: int
    fold: int


def equal_frequency_cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """Up to ``bins`` - 1 cuts, halfway between neighbouring values, that part the values most evenly."""
    distinct, counts = np.unique(values, return_counts=True)
    between = (distinct[1:] + distinct[:-1]) / 2
    if len(between) < bins:
        return between
    stride = len(values) / bins
    cuts, reached = [], np.cumsum(counts)
    for cut, before, after in zip(between, reached[:-1], reached[1:], strict=True):
        target = stride * (len(cuts) + 1)
        if abs(before - target) < abs(after - target):
            cuts.append(cut)
    return np.array(cuts[: bins - 1])


def _feature_cuts(rows: DataFrame, folds: int, bins: Sequence[int], seed: int) -> tuple[list[int], list[int], dict]:
    """The many-valued features, the 0/1 features, and per (bins, fold) the former's cuts outside that fold."""
    width = rows.select(F.size("x")).first()[0]
    flag = [F.bool_and(F.col("x")[i].isin(0.0, 1.0)) for i in range(width)]
    seen = rows.agg(F.count(F.lit(1)).alias("rows"), F.array(*flag).alias("flag")).first()
    valued = [i for i in range(width) if not seen["flag"][i]]
    flags = [i for i in range(width) if seen["flag"][i]]
    # Every model is to see about _CUT_ROWS of them: those outside its fold.
    share = _CUT_ROWS * folds / max(folds - 1, 1) / seen["rows"]
    drawn = rows.sample(share, seed) if share < 1 else rows
    fold, *values = (c.to_numpy() for c in drawn.select("fold", *(F.col("x")[i].alias(f"v{i}") for i in valued)).toArrow())
    cuts = {(b, k): [equal_frequency_cuts(v[fold != k], b) for v in values] for b in bins for k in range(folds)}
    return valued, flags, cuts


def _pack(rows: DataFrame, valued: list[int], flags: list[int], cuts: dict, fits: Sequence[Fit]) -> RDD:
    """Blocks of rows of one fold each, features by column and as bin numbers."""

    def block(fold: int, label: np.ndarray, x: np.ndarray) -> dict:
        on = x[:, flags] == 1.0
        row, which = np.nonzero(on)
        starts = np.concatenate([[0], np.cumsum(on.sum(axis=1))])
        place = np.arange(len(row)) - starts[row]
        # The flags that are on in each row; rows with fewer of them are filled up with len(flags).
        listed = np.full((int(np.diff(starts).max()), len(x)), len(flags), dtype=np.min_scalar_type(len(flags)))
        listed[place, row] = which
        bins = {
            (b, k): np.array(
                [np.searchsorted(c, x[:, i]) for i, c in zip(valued, own, strict=True)], dtype=np.min_scalar_type(b)
            ).reshape(len(valued), len(x))
            for (b, k), own in cuts.items()
        }
        return {
            "fold": fold,
            "sign": np.where(label == 1.0, 1.0, -1.0),
            "bins": bins,
            "flags": np.ascontiguousarray(on.T).view(np.uint8),
            "listed": listed,
            "margins": np.zeros((len(fits), len(x))),
        }

    def blocks(fold: np.ndarray, label: np.ndarray, x: np.ndarray) -> Iterator[bytes]:
        for k in np.unique(fold):
            at = fold == k
            yield pickle.dumps(block(int(k), label[at], x[at]), protocol=5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": pa.array(blocks(*map(np.concatenate, zip(*held))), pa.binary())})

        for batch in batches:
            if batch.num_rows:
                fold, label, x = batch.columns
                held.append((fold.to_numpy(), label.to_numpy(), x.flatten().to_numpy().reshape(len(x), -1)))
                size += len(x)
            if size >= _BLOCK_ROWS:
                yield packed()
                held, size = [], 0
        if held:
            yield packed()

    return rows.select("fold", "label", "x").mapInArrow(run, "block binary").rdd.map(lambda r: pickle.loads(r[0]))


def _nodes(block: dict, fit: Fit, levels: list) -> np.ndarray:
    """The node that each row of the block has reached after the given levels of a tree."""
    bins = block["bins"][fit.bins, fit.fold]
    node = np.zeros(len(block["sign"]), dtype=np.min_scalar_type(2**fit.depth))
    for splits in levels:
        right = np.zeros(len(node), dtype=bool)
        for at, (feature, cut) in enumerate(splits):
            if feature >= 0:
                column = bins[feature] if feature < len(bins) else block["flags"][feature - len(bins)]
                right |= (node == at) & (column > cut)
        node = node * 2 + right
    return node


def _sums(block: dict, fit: Fit, node: np.ndarray, nodes: int, target: np.ndarray) -> np.ndarray:
    """Rows and summed targets per node and bin of every feature, then per node and flag, then per node."""
    at = node.astype(np.int64)
    found = []

    def add(index: np.ndarray, size: int) -> np.ndarray:
        return np.array([np.bincount(index, minlength=size), np.bincount(index, target, size)])

    for column in block["bins"][fit.bins, fit.fold]:
        found.append(add(at * fit.bins + column, nodes * fit.bins).reshape(2, nodes, -1))
    width = len(block["flags"]) + 1
    on = np.zeros((2, nodes * width))
    for which in block["listed"]:
        on += add(at * width + which, nodes * width)
    found.append(on.reshape(2, nodes, width)[:, :, :-1])
    found.append(add(at, nodes).reshape(2, nodes, 1))
    return np.concatenate(found, axis=2)


def _best_splits(sums: np.ndarray, bins: int, valued: list[int], flags: list[int]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Per node the split (feature, cut) that lowers the variance most, feature -1 if none does,
    and the mean target of both sides."""
    nodes, cuts = sums.shape[1], len(valued) * (bins - 1)
    whole = sums[:, :, -1:]
    binned, on = np.split(sums[:, :, :-1], [len(valued) * bins], axis=2)
    lower = np.cumsum(binned.reshape(2, nodes, len(valued), bins), axis=3)[..., :-1]
    left = np.concatenate([lower.reshape(2, nodes, cuts), whole - on], axis=2)
    place = np.concatenate([np.repeat(valued, bins - 1), flags])
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]
        gain[(left[0] == 0) | (right[0] == 0)] = 0.0
        mean = np.where(whole[0] > 0, whole[1] / whole[0], 0.0)[:, 0]
    splits, means = [], np.repeat(mean, 2)
    for node in range(nodes):
        top = gain[node].max(initial=0.0)
        if not top > 0:
            splits.append((-1, 0))
            continue
        # Splits that part the rows alike differ by rounding only; that of the first feature is taken.
        equal = np.flatnonzero(gain[node] >= top * (1 - 1e-9))
        best = int(equal[np.argmin(place[equal])])
        splits.append(divmod(best, bins - 1) if best < cuts else (len(valued) + best - cuts, 0))
        for side, part in enumerate((left, right)):
            means[2 * node + side] = part[1, node, best] / part[0, node, best]
    return splits, means


def _grow(
    state: RDD, fits: Sequence[Fit], valued: list[int], flags: list[int], first: bool
) -> list[tuple[list, np.ndarray]]:
    """One more tree per model: its splits by level, and its leaf values."""
    trees = [([], np.zeros(1)) for _ in fits]
    for level in range(max(f.depth for f in fits)):
        growing = [i for i, f in enumerate(fits) if f.depth > level]

        def add_up(blocks: Iterator[dict], trees=trees, growing=growing, nodes=2**level) -> Iterator[tuple[int, np.ndarray]]:
            total: dict[int, np.ndarray] = {}
            for block in blocks:
                sign = block["sign"]
                for i in growing:
                    if fits[i].fold == block["fold"]:
                        continue
                    target = sign if first else 4 * sign / (1 + np.exp(2 * sign * block["margins"][i]))
                    sums = _sums(block, fits[i], _nodes(block, fits[i], trees[i][0]), nodes, target)
                    total[i] = total[i] + sums if i in total else sums
            yield from total.items()

        parts = min(len(growing), state.getNumPartitions())
        summed = state.mapPartitions(add_up).reduceByKey(np.add, parts)
        found = summed.map(lambda s: (s[0], _best_splits(s[1], fits[s[0]].bins, valued, flags))).collect()
        for i, (splits, means) in found:
            trees[i] = ([*trees[i][0], splits], means)
    return trees


def _held_out_scores(state: RDD, fits: Sequence[Fit], rounds: int, spark: SparkSession) -> DataFrame:
    """Every row's margin under the models that did not see its fold, a row per model."""

    def scores(block: dict) -> tuple[bytes]:
        own = [(f.depth, f.bins, block["margins"][i]) for i, f in enumerate(fits) if f.fold == block["fold"]]
        return (pickle.dumps((block["fold"], (block["sign"] > 0).astype(np.float64), own)),)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0):
                fold, label, own = pickle.loads(packed.as_py())
                for depth, bins, margin in own:
                    same = [np.full(len(label), v, np.int32) for v in (depth, bins, rounds, fold)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*same, label, margin)], names=names)

    names = ["depth", "bins", "rounds", "fold", "label", "score"]
    packed = spark.createDataFrame(state.map(scores), "scores binary")
    scored = packed.mapInArrow(run, "depth int, bins int, rounds int, fold int, label double, score double")
    return save_table(scored, spark, "held_out_scores")


def boosted_fold_scores(
    train: DataFrame,
    fold: str,
    folds: int,
    depths: Sequence[int],
    bins: Sequence[int],
    rounds: Sequence[int],
    seed: int,
) -> DataFrame:
    """(depth, bins, rounds, fold, label, score) of every row of ``train`` (label, features) and every
    setting: the margin under the model trained on the other folds."""
    fits = [Fit(d, b, k) for d in depths for b in bins for k in range(folds)]
    rows = train.select(F.col(fold).cast("int").alias("fold"), "label", vector_to_array("features").alias("x"))
    valued, flags, cuts = _feature_cuts(rows, folds, bins, seed)
    packed = _pack(rows, valued, flags, cuts, fits)
    tasks = train.sparkSession.sparkContext.defaultParallelism
    state = packed.repartition(max(tasks, packed.getNumPartitions())).persist(StorageLevel.MEMORY_AND_DISK)
    before, scores = None, []
    for done in range(max(rounds)):
        trees = _grow(state, fits, valued, flags, first=done == 0)
        if before is not None:
            before.unpersist()

        def advance(block: dict, trees=trees, step=_STEP if done else 1.0) -> dict:
            added = [step * means[_nodes(block, f, levels)] for f, (levels, means) in zip(fits, trees, strict=True)]
            return {**block, "margins": block["margins"] + np.array(added)}

        before, state = state, state.map(advance).persist(StorageLevel.MEMORY_AND_DISK)
        if done + 1 in rounds:
            scores.append(_held_out_scores(state, fits, done + 1, train.sparkSession))
    before.unpersist()
    state.unpersist()
    return reduce(DataFrame.unionByName, scores)
