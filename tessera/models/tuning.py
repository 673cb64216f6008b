"""Cross-validation of boosted trees over a settings grid.

Folds come from a fold column, fixed for every setting.  Boosting is
sequential and deterministic here (no row subsampling, every feature at each
split, no validation-based stopping), so a model with fewer rounds is exactly
the first trees of a model with more.  One model per (depth, bins, fold) with
the largest round count is therefore scored at every round count of the grid.

These models are all trained in the same passes over the rows
(:mod:`tessera.models.boosting`); validation AUCs are exact (ties count half).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.models.boosting import boosted_fold_scores
from tessera.operators.curves import areas_under_roc


def prefix_margins(model: GBTClassificationModel, rows: DataFrame, rounds: Sequence[int]) -> DataFrame:
    """Add ``_m<r>``, the boosted margin after the first ``r`` trees, for each r."""
    out = rows
    for i, tree in enumerate(model.trees[: max(rounds)]):
        out = tree.copy().setPredictionCol(f"_t{i}").transform(out)
    weights = model.treeWeights
    for r in rounds:
        terms = [F.col(f"_t{i}") * F.lit(float(weights[i])) for i in range(r)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        out = out.withColumn(f"_m{r}", total)
    return out


def cross_validate_gbt(
    train: DataFrame,
    fold: str,
    folds: int,
    depths: Sequence[int],
    bins: Sequence[int],
    rounds: Sequence[int],
    seed: int,
) -> list[tuple[int, int, int, float]]:
    """Mean validation AUC of the raw margin for every (depth, bins, rounds)."""
    scored = boosted_fold_scores(train, fold, folds, depths, bins, rounds, seed)
    aucs = areas_under_roc(scored, "score", "label", ["depth", "bins", "rounds", "fold"]).collect()
    found = {(a["depth"], a["bins"], a["rounds"], a["fold"]): a["auc"] for a in aucs}
    return [(*s, sum(found[(*s, k)] for k in range(folds)) / folds) for s in product(depths, bins, rounds)]
