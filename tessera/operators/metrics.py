"""Quality metrics for regression and clustering, as single aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rmse = sqrt(mean squared error), r2 = 1 - mse / population
    variance of the label, both from one pass."""
    err = F.col(label) - F.col(prediction)
    mse = F.avg(err * err)
    return df.agg(F.sqrt(mse).alias("rmse"), (F.lit(1.0) - F.try_divide(mse, F.var_pop(label))).alias("r2"))


def _sq_dist(point: Sequence[Column], center: Sequence[Column]) -> Column:
    terms = [(p - c) * (p - c) for p, c in zip(point, center)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def within_cluster_sse(points: DataFrame, centers: DataFrame, cluster: str, features: Sequence[str]) -> DataFrame:
    """One row: sum of squared Euclidean distances from points to their cluster's center.

    ``centers`` has one row per cluster (k rows, a model-sized table), so it is
    broadcast and the join adds no shuffle.
    """
    c = centers.select(F.col(cluster), *[F.col(f).alias(f"_c_{f}") for f in features])
    joined = points.join(F.broadcast(c), cluster)
    dist = _sq_dist([F.col(f).cast("double") for f in features], [F.col(f"_c_{f}") for f in features])
    return joined.agg(F.sum(dist).alias("sse"))


def _weighted_moments(points: DataFrame, cluster: str, x: Sequence[Column], weight: str) -> list[dict]:
    """Size, means and variances of every cluster of weighted points.

    Variances are taken around the means, in a second pass, so that large values lose no digits.
    """
    w = F.col(weight)
    means = [(F.sum(v * w) / F.sum(w)).alias(f"m{i}") for i, v in enumerate(x)]
    found = {r[cluster]: r.asDict() for r in points.groupBy(cluster).agg(F.sum(w).alias("n"), *means).collect()}
    if not found:
        return []
    spread = []
    for i, v in enumerate(x):
        mean = F.create_map(*[F.lit(c) for k, r in found.items() for c in (k, r[f"m{i}"])])[F.col(cluster)]
        spread.append((F.sum((v - mean) * (v - mean) * w) / F.sum(w)).alias(f"v{i}"))
    return [found[r[cluster]] | r.asDict() for r in points.groupBy(cluster).agg(*spread).collect()]


def silhouette(points: DataFrame, cluster: str, features: Sequence[str], weight: str | None = None) -> DataFrame:
    """One row: mean silhouette with squared Euclidean distance.

    For a point x and a cluster C with n members, the mean squared distance
    from x to C's members is ||x - mean(C)||^2 + var(C), where var(C) is the
    total population variance of C.  a uses x's own cluster scaled by n/(n-1),
    b the nearest other cluster, s = (b - a) / max(a, b), and s = 0 for a
    point alone in its cluster.  Per-cluster moments (k rows) are computed once
    and inlined as literals, so scoring every point is a single narrow pass.
    With ``weight``, a row stands for that many equal points.
    """
    x = [F.col(f).cast("double") for f in features]
    if weight is None:
        aggs = [F.count(F.lit(1)).alias("n")]
        for i, f in enumerate(features):
            aggs.append(F.avg(x[i]).alias(f"m{i}"))
            aggs.append(F.var_pop(x[i]).alias(f"v{i}"))
        stats = points.groupBy(cluster).agg(*aggs).collect()
    else:
        stats = _weighted_moments(points, cluster, x, weight)
    if not stats:
        return points.sparkSession.createDataFrame([(None,)], "silhouette double")
    dists = {}
    sizes = {}
    for r in stats:
        k = r[cluster]
        var = sum(r[f"v{i}"] for i in range(len(features)))
        center = [F.lit(float(r[f"m{i}"])) for i in range(len(features))]
        dists[k] = _sq_dist(x, center) + F.lit(float(var))
        sizes[k] = int(r["n"])
    own = F.col(cluster)
    a = None
    b_terms = []
    n_own = None
    for k, d in dists.items():
        n = sizes[k]
        scaled = d * F.lit(n / (n - 1)) if n > 1 else F.lit(0.0)
        a = F.when(own == F.lit(k), scaled) if a is None else a.when(own == F.lit(k), scaled)
        n_own = F.when(own == F.lit(k), F.lit(n)) if n_own is None else n_own.when(own == F.lit(k), F.lit(n))
        b_terms.append(F.when(own != F.lit(k), d))
    b = F.least(*b_terms) if len(b_terms) > 1 else b_terms[0]
    s = F.when((n_own <= 1) | b.isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))
    )
    if weight is None:
        return points.agg(F.avg(s).alias("silhouette"))
    return points.agg((F.sum(s * F.col(weight)) / F.sum(weight)).alias("silhouette"))
