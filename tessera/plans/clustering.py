"""Clustering cars by horsepower and weight (unscaled).

k-means (k=4) and bisecting k-means (k=2) are fitted by MLlib on the clean
cars.  Centers are model-sized (k rows), so every join against them is a
broadcast and every per-car metric is a single narrow pass; silhouette uses
per-cluster moments rather than all pairs of points.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import unpack_vector
from tessera.models.estimators import bisecting_kmeans, fit_parallel, kmeans
from tessera.operators.metrics import silhouette, within_cluster_sse
from tessera.operators.sampling import keyed_sample
from tessera.plans.cars import SAMPLE_FRACTION, SAMPLE_SEED, load_clean, normalised
from tessera.sources.tables import table_version
from tessera.workspace import save_table

FEATURES = ("horsepower", "weight")
KMEANS_K = 4
BISECTING_K = 2
SEED = 1
COST_KS = range(2, 11)


@dataclass
class CarPoints:
    table: DataFrame
    models: dict[str, Model] = field(default_factory=dict)


_PREPARED: dict[tuple[str, str, str], CarPoints] = {}


def prepare(spark: SparkSession, base: str) -> CarPoints:
    """Clean cars with their feature vector, written once per run and input folder."""
    key = (spark.sparkContext.applicationId, base, table_version(spark, base, "cars"))
    if key not in _PREPARED:
        clean = load_clean(spark, base).select("car_id", *FEATURES, "mpg")
        assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(clean)
        _PREPARED[key] = CarPoints(save_table(assembled, spark, "car_points"))
    return _PREPARED[key]


def fitted(points: CarPoints, name: str) -> Model:
    if name not in points.models:
        est = kmeans(KMEANS_K, SEED) if name == "kmeans" else bisecting_kmeans(BISECTING_K, SEED)
        points.models[name] = est.fit(points.table)
    return points.models[name]


def assignments(points: CarPoints, name: str) -> DataFrame:
    """(car_id, horsepower, weight, cluster) under model ``name``."""
    return fitted(points, name).transform(points.table).select("car_id", *FEATURES, F.col("cluster").cast("int"))


def centers(spark: SparkSession, points: CarPoints, name: str) -> DataFrame:
    """(cluster, horsepower, weight) of the model's centers: k rows."""
    rows = [(i, float(c[0]), float(c[1])) for i, c in enumerate(fitted(points, name).clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, horsepower double, weight double")


def car_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of each car under k-means with k = 4."""
    return assignments(prepare(spark, base), "kmeans")


def car_bisecting_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of each car under bisecting k-means with k = 2."""
    return assignments(prepare(spark, base), "bisecting")


def car_cluster_centers(spark: SparkSession, base: str) -> DataFrame:
    """(model, cluster, feature, value) for both models' centers."""
    points = prepare(spark, base)
    parts = []
    for name in ("kmeans", "bisecting"):
        c = centers(spark, points, name)
        for f in FEATURES:
            parts.append(c.select(F.lit(name).alias("model"), "cluster", F.lit(f).alias("feature"), F.col(f).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def car_cluster_points(spark: SparkSession, base: str) -> DataFrame:
    """The keyed 80% sample of k-means assignments with each car's center."""
    points = prepare(spark, base)
    assigned = fitted(points, "kmeans").transform(points.table).withColumn("cluster", F.col("cluster").cast("int"))
    kept = keyed_sample(assigned, "car_id", SAMPLE_FRACTION, SAMPLE_SEED)
    c = centers(spark, points, "kmeans").select(
        "cluster", F.col("horsepower").alias("center_x"), F.col("weight").alias("center_y")
    )
    # k rows: broadcast.
    return kept.join(F.broadcast(c), "cluster").select(
        "car_id", *unpack_vector("features", ["x", "y"]), "cluster", "center_x", "center_y"
    )


def _silhouette(points: CarPoints, name: str) -> float:
    return silhouette(assignments(points, name), "cluster", FEATURES).first()["silhouette"]


def _sse(spark: SparkSession, points: CarPoints, name: str) -> float:
    return within_cluster_sse(assignments(points, name), centers(spark, points, name), "cluster", FEATURES).first()["sse"]


def car_silhouette(spark: SparkSession, base: str) -> DataFrame:
    """Mean squared-Euclidean silhouette per model."""
    points = prepare(spark, base)
    rows = [(name, _silhouette(points, name)) for name in ("kmeans", "bisecting")]
    return spark.createDataFrame(rows, "model string, silhouette double")


def car_within_cluster_sse(spark: SparkSession, base: str) -> DataFrame:
    """Sum of squared distances from cars to their centers, per model."""
    points = prepare(spark, base)
    rows = [(name, _sse(spark, points, name)) for name in ("kmeans", "bisecting")]
    return spark.createDataFrame(rows, "model string, sse double")


def car_clustering_report(spark: SparkSession, base: str) -> DataFrame:
    """k, points, silhouette and SSE per model; centers and report are written as tables."""
    points = prepare(spark, base)
    n = points.table.count()
    rows = [
        (name, k, n, _silhouette(points, name), _sse(spark, points, name))
        for name, k in (("kmeans", KMEANS_K), ("bisecting", BISECTING_K))
    ]
    save_table(car_cluster_centers(spark, base), spark, "car_cluster_centers")
    report = spark.createDataFrame(rows, "model string, k int, points bigint, silhouette double, sse double")
    return save_table(report, spark, "car_clustering_report")


def car_cluster_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per model and cluster: number of cars and mean horsepower, weight and mpg."""
    points = prepare(spark, base)
    parts = [
        fitted(points, name)
        .transform(points.table)
        .groupBy(F.col("cluster").cast("int").alias("cluster"))
        .agg(
            F.count(F.lit(1)).alias("cars"),
            F.avg("horsepower").alias("mean_horsepower"),
            F.avg("weight").alias("mean_weight"),
            F.avg("mpg").alias("mean_mpg"),
        )
        .select(F.lit(name).alias("model"), "*")
        for name in ("kmeans", "bisecting")
    ]
    return parts[0].unionByName(parts[1])


def car_kmeans_cost_by_k(spark: SparkSession, base: str) -> DataFrame:
    """Within-cluster SSE of k-means for k = 2..10 (the elbow table)."""
    points = prepare(spark, base)
    fits = {k: (lambda k=k: kmeans(k, SEED).fit(points.table)) for k in COST_KS}
    models = fit_parallel(fits)
    # The training summary measures against the centers before their last move.
    costs = [F.sum(nearest_distance(models[k].clusterCenters())) for k in COST_KS]
    sums = points.table.agg(F.array(*costs).alias("costs"))
    return sums.select(F.posexplode("costs").alias("at", "sse")).select(
        (F.col("at") + COST_KS.start).cast("int").alias("k"), "sse"
    )


def nearest_distance(centers: list) -> Column:
    """Squared Euclidean distance of a car to the nearest of ``centers``."""
    apart = lambda c: sum((F.pow(F.col(f).cast("double") - float(x), 2) for f, x in zip(FEATURES, c)), F.lit(0.0))
    return F.array_min(F.array(*[apart(c) for c in centers]))


def group_cars(cars: DataFrame) -> DataFrame:
    """Any table of cars, grouped by horsepower and weight into as many groups as separate them best.

    Of the groupings into 2 to 10, the one with the highest mean silhouette is
    kept, on a tie the one with fewer groups.  Returns car_id, k, cluster and the
    center of the car's cluster.

    Cars of equal horsepower and weight always share a cluster, so the fits see them
    as one point weighted by their number.  Both are whole numbers within narrow
    limits: a growing table soon has no new points, only heavier ones.
    """
    spark = cars.sparkSession
    clean = save_table(
        normalised(cars).where(F.col("horsepower").isNotNull()).select("car_id", *FEATURES), spark, "clean_cars"
    )
    counted = clean.groupBy(*FEATURES).agg(F.count(F.lit(1)).cast("double").alias("cars"))
    points = save_table(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(counted), spark, "car_points")
    if points.isEmpty():
        return spark.createDataFrame([], "car_id long, k int, cluster int, center_horsepower double, center_weight double")

    def grouping(k: int) -> tuple[float, list]:
        # Run to the end: centers are then the means of their members.
        model = kmeans(k, SEED, max_iter=200, tol=0.0, weight="cars").fit(points)
        return silhouette(model.transform(points), "cluster", FEATURES, "cars").first()[0], model.clusterCenters()

    found = fit_parallel({k: (lambda k=k: grouping(k)) for k in COST_KS})
    best = max(COST_KS, key=lambda k: (round(found[k][0], 12), -k))
    # At most ten centers.
    centers = F.array(*[F.struct(F.lit(float(h)).alias("h"), F.lit(float(w)).alias("w")) for h, w in found[best][1]])
    apart = lambda c: F.pow(F.col("horsepower") - c["h"], 2) + F.pow(F.col("weight") - c["w"], 2)
    nearest = F.array_min(F.transform(centers, lambda c, i: F.struct(apart(c).alias("d"), i.alias("i"), c.alias("c"))))
    return clean.select("car_id", nearest.alias("n")).select(
        "car_id",
        F.lit(best).alias("k"),
        F.col("n.i").cast("int").alias("cluster"),
        F.col("n.c.h").alias("center_horsepower"),
        F.col("n.c.w").alias("center_weight"),
    )
