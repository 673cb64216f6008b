"""Exact ROC and precision-recall curves and the area under ROC, at scale.

A curve needs, for every distinct score in descending order, the running
number of positive and negative rows at or above it.  A global
``Window.orderBy(score)`` would put every distinct score into one task, so
running sums are built in ordered buckets instead:

1. count positives and negatives per distinct score (partial aggregation, so a
   score shared by a third of the rows is still one row per partition);
2. cut the distinct scores into ordered buckets at approximate quantiles, as
   many as the session has shuffle partitions, and
   take running sums inside each bucket (one window partition per bucket);
3. add each bucket's offset, a running sum over the small per-bucket totals,
   joined back as a broadcast whose size is the bucket count we chose.

The result is exact, with ties grouped as one point, and MLlib's evaluators
(which down-sample to 1,000 bins by default) are not needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import save_table


def score_counts(df: DataFrame, score: str, label: str, positive: float = 1.0, by: Sequence[str] = ()) -> DataFrame:
    """(by..., s, pos, neg) per distinct score, apart for every group ``by``."""
    is_pos = (F.col(label) == F.lit(positive)).cast("long")
    return (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*by, F.col(score).cast("double").alias("s"))
        .agg(F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg"))
    )


def running_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., s, pos, neg, rank, cum_pos, cum_neg): rank 1 is the highest score
    of its group ``by``; cumulative counts include the score itself."""
    buckets = max(2, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.agg(F.percentile_approx("s", probs, 10 * buckets).alias("c")).first()["c"] or [0.0]
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="s", outputCol="_b").transform(counts)
    bucketed = bucketed.withColumn("_b", (F.lit(len(splits) - 2) - F.col("_b")).cast("int"))
    inner = Window.partitionBy(*by, "_b").orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, 0)
    local = bucketed.select(
        *by,
        "s",
        "pos",
        "neg",
        "_b",
        F.row_number().over(Window.partitionBy(*by, "_b").orderBy(F.col("s").desc())).alias("_r"),
        F.sum("pos").over(inner).alias("_cp"),
        F.sum("neg").over(inner).alias("_cn"),
    )
    totals = bucketed.groupBy(*by, "_b").agg(
        F.count(F.lit(1)).alias("_bn"), F.sum("pos").alias("_bp"), F.sum("neg").alias("_bneg")
    )
    # Running sums over the per-bucket totals: as many rows as buckets.
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_b",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_oneg"),
    )
    return local.join(F.broadcast(offsets), [*by, "_b"]).select(
        *by,
        "s",
        "pos",
        "neg",
        (F.col("_on") + F.col("_r")).alias("rank"),
        (F.col("_op") + F.col("_cp")).alias("cum_pos"),
        (F.col("_oneg") + F.col("_cn")).alias("cum_neg"),
    )


def _totals(counts: DataFrame):
    row = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    return (row["p"] or 0), (row["n"] or 0)


def roc_curve(df: DataFrame, score: str, label: str, positive: float = 1.0) -> DataFrame:
    """(point, threshold, fpr, tpr): (0, 0) first, one point per distinct score
    in descending order, then (1, 1); thresholds of the added points are null."""
    counts = save_table(score_counts(df, score, label, positive), df.sparkSession, "score_counts")
    p, n = _totals(counts)
    run = running_counts(counts)
    spark = df.sparkSession
    pts = run.select(
        F.col("rank").cast("int").alias("point"),
        F.col("s").alias("threshold"),
        (F.col("cum_neg") / F.lit(float(n))).alias("fpr") if n else F.lit(None).cast("double").alias("fpr"),
        (F.col("cum_pos") / F.lit(float(p))).alias("tpr") if p else F.lit(None).cast("double").alias("tpr"),
    )
    distinct = run.count()
    ends = spark.createDataFrame(
        [(0, None, 0.0, 0.0), (distinct + 1, None, 1.0, 1.0)], "point int, threshold double, fpr double, tpr double"
    )
    return ends.unionByName(pts)


def pr_curve(df: DataFrame, score: str, label: str, positive: float = 1.0) -> DataFrame:
    """(point, threshold, recall, precision): one point per distinct score in
    descending order, after a first point with recall 0 and the first
    threshold's precision (its threshold is null)."""
    counts = save_table(score_counts(df, score, label, positive), df.sparkSession, "score_counts")
    p, _ = _totals(counts)
    run = running_counts(counts)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    recall = (F.col("cum_pos") / F.lit(float(p))) if p else F.lit(None).cast("double")
    pts = run.select(
        F.col("rank").cast("int").alias("point"),
        F.col("s").alias("threshold"),
        recall.alias("recall"),
        precision.alias("precision"),
    )
    first = pts.where(F.col("point") == 1).select(
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"),
        F.col("precision"),
    )
    return first.unionByName(pts)


def area_under_roc(df: DataFrame, score: str, label: str, positive: float = 1.0) -> float | None:
    """Exact area under ROC; a positive and a negative with equal scores count half.

    With per-score counts this is sum(pos * (negatives below + neg / 2)) / (P * N),
    and negatives below a score come from the same running sums.
    """
    counts = save_table(score_counts(df, score, label, positive), df.sparkSession, "score_counts")
    p, n = _totals(counts)
    if not p or not n:
        return None
    run = running_counts(counts)
    below = F.lit(float(n)) - F.col("cum_neg")
    num = run.agg(F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("a")).first()["a"]
    return float(num) / (float(p) * float(n))


def areas_under_roc(df: DataFrame, score: str, label: str, by: Sequence[str], positive: float = 1.0) -> DataFrame:
    """(by..., auc): :func:`area_under_roc` of every group in the same passes, null where a class is missing."""
    counts = save_table(score_counts(df, score, label, positive, by), df.sparkSession, "score_counts")
    # Negatives below a score are all negatives of the group less the running count.
    at_or_above = F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2.0))
    p, n = F.sum("pos"), F.sum("neg")
    auc = F.when((p > 0) & (n > 0), 1.0 - at_or_above / (p.cast("double") * n))
    return running_counts(counts, by).groupBy(*by).agg(auc.alias("auc"))
