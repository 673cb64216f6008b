import math

from tessera.operators.metrics import silhouette, within_cluster_sse
from tessera.plans import clustering


def _brute_silhouette(pts):
    clusters = {}
    for x, y, c in pts:
        clusters.setdefault(c, []).append((x, y))
    total = 0.0
    for x, y, c in pts:
        own = clusters[c]
        if len(own) == 1:
            continue
        def d(members):
            return sum((x - u) ** 2 + (y - v) ** 2 for u, v in members) / len(members)
        a = d(own) * len(own) / (len(own) - 1)
        b = min(d(m) for k, m in clusters.items() if k != c)
        total += (b - a) / max(a, b)
    return total / len(pts)


def test_silhouette_and_sse_match_brute_force(spark):
    # Made-up points in three groups, one of them a single point.
    pts = [(0.0, 0.0, 0), (1.0, 0.0, 0), (0.0, 2.0, 0), (10.0, 10.0, 1), (11.0, 9.0, 1), (50.0, 50.0, 2)]
    df = spark.createDataFrame(pts, "horsepower double, weight double, cluster int")
    got = silhouette(df, "cluster", ["horsepower", "weight"]).first()["silhouette"]
    assert math.isclose(got, _brute_silhouette(pts), rel_tol=1e-12)
    centers = spark.createDataFrame([(0, 0.5, 0.5), (1, 10.0, 10.0), (2, 50.0, 50.0)], "cluster int, horsepower double, weight double")
    sse = within_cluster_sse(df, centers, "cluster", ["horsepower", "weight"]).first()["sse"]
    expect = sum((x - {0: 0.5, 1: 10.0, 2: 50.0}[c]) ** 2 + (y - {0: 0.5, 1: 10.0, 2: 50.0}[c]) ** 2 for x, y, c in pts)
    assert math.isclose(sse, expect, rel_tol=1e-12)


def test_kmeans_assigns_nearest_center(spark, small):
    rows = clustering.car_kmeans(spark, small).collect()
    cs = {(r["model"], r["cluster"], r["feature"]): r["value"] for r in clustering.car_cluster_centers(spark, small).collect()}
    assert len([k for k in cs if k[0] == "kmeans"]) == 8 and len([k for k in cs if k[0] == "bisecting"]) == 4
    centers = {c: (cs[("kmeans", c, "horsepower")], cs[("kmeans", c, "weight")]) for c in range(4)}
    for r in rows:
        d = {c: (r["horsepower"] - x) ** 2 + (r["weight"] - y) ** 2 for c, (x, y) in centers.items()}
        best = min(d.values())
        assert d[r["cluster"]] <= best * (1 + 1e-12)
    assert len({r["cluster"] for r in rows}) == 4


def test_bisecting_centers_are_member_means(spark, small):
    rows = clustering.car_bisecting_kmeans(spark, small).collect()
    cs = {(r["cluster"], r["feature"]): r["value"] for r in clustering.car_cluster_centers(spark, small).collect() if r["model"] == "bisecting"}
    for c in (0, 1):
        members = [r for r in rows if r["cluster"] == c]
        assert members
        for f in ("horsepower", "weight"):
            mean = sum(r[f] for r in members) / len(members)
            assert math.isclose(cs[(c, f)], mean, rel_tol=1e-6)


def test_report_agrees_with_parts(spark, small):
    report = {r["model"]: r for r in clustering.car_clustering_report(spark, small).collect()}
    sil = {r["model"]: r["silhouette"] for r in clustering.car_silhouette(spark, small).collect()}
    sse = {r["model"]: r["sse"] for r in clustering.car_within_cluster_sse(spark, small).collect()}
    for m in ("kmeans", "bisecting"):
        assert math.isclose(report[m]["silhouette"], sil[m], rel_tol=1e-9)
        assert math.isclose(report[m]["sse"], sse[m], rel_tol=1e-9)
        assert -1 <= sil[m] <= 1
    rows = clustering.car_kmeans(spark, small).collect()
    pts = [(float(r["horsepower"]), float(r["weight"]), r["cluster"]) for r in rows]
    assert math.isclose(sil["kmeans"], _brute_silhouette(pts), rel_tol=1e-9)
    assert report["kmeans"]["points"] == len(rows) and report["kmeans"]["k"] == 4


def test_cost_by_k_and_points(spark, small):
    costs = clustering.car_kmeans_cost_by_k(spark, small).orderBy("k").collect()
    assert [r["k"] for r in costs] == list(range(2, 11)) and all(r["sse"] > 0 for r in costs)
    pts = clustering.car_cluster_points(spark, small).collect()
    n = clustering.car_kmeans(spark, small).count()
    assert abs(len(pts) - 0.8 * n) <= 5 * math.sqrt(0.16 * n)
    assert len({r["car_id"] for r in pts}) == len(pts)


def test_cluster_profile_sizes(spark, small):
    rows = clustering.car_cluster_profile(spark, small).collect()
    n = clustering.car_kmeans(spark, small).count()
    for model, k in (("kmeans", 4), ("bisecting", 2)):
        mine = [r for r in rows if r["model"] == model]
        assert len(mine) == k and sum(r["cars"] for r in mine) == n


def test_kmeans_centers_near_member_means(spark, medium):
    rows = clustering.car_kmeans(spark, medium).collect()
    cs = {(r["cluster"], r["feature"]): r["value"] for r in clustering.car_cluster_centers(spark, medium).collect() if r["model"] == "kmeans"}
    for c in range(4):
        members = [r for r in rows if r["cluster"] == c]
        assert members
        for f in ("horsepower", "weight"):
            mean = sum(r[f] for r in members) / len(members)
            assert abs(cs[(c, f)] - mean) <= 0.01 * abs(mean)
    costs = {r["k"]: r["sse"] for r in clustering.car_kmeans_cost_by_k(spark, medium).collect()}
    xs = [(r["horsepower"], r["weight"]) for r in rows]
    mx = sum(x for x, _ in xs) / len(xs)
    my = sum(y for _, y in xs) / len(xs)
    total = sum((x - mx) ** 2 + (y - my) ** 2 for x, y in xs)
    assert all(0 < v <= total for v in costs.values())


def test_cost_by_k_uses_the_final_centers(spark, medium):
    costs = {r["k"]: r["sse"] for r in clustering.car_kmeans_cost_by_k(spark, medium).collect()}
    four = next(r["sse"] for r in clustering.car_within_cluster_sse(spark, medium).collect() if r["model"] == "kmeans")
    assert math.isclose(costs[4], four, rel_tol=1e-9)


def test_results_follow_a_grown_table(spark, small, tmp_path):
    cars = spark.read.parquet(f"{small}/cars.parquet")
    cars.limit(40).write.parquet(f"{tmp_path}/cars.parquet")
    before = clustering.car_kmeans(spark, str(tmp_path)).count()
    cars.subtract(cars.limit(40)).write.mode("append").parquet(f"{tmp_path}/cars.parquet")
    assert clustering.car_kmeans(spark, str(tmp_path)).count() > before
