import math

import pytest

from tessera.operators.curves import area_under_roc, pr_curve, roc_curve
from tessera.plans import deposit


def _auc(rows, score="probability"):
    pos = [r[score] for r in rows if r["label"] == 1.0]
    neg = [r[score] for r in rows if r["label"] == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize(
    "job,bound",
    [
        (deposit.deposit_logistic_regression, 0.7),
        (deposit.deposit_decision_tree, 0.65),
        (deposit.deposit_random_forest, 0.7),
        (deposit.deposit_gbt, 0.7),
    ],
    ids=["logistic", "decision_tree", "random_forest", "gbt"],
)
def test_classifier_laws(spark, small, job, bound):
    rows = job(spark, small).collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0) for r in rows)
    assert _auc(rows) >= bound
    if job is deposit.deposit_decision_tree:
        assert len({r["probability"] for r in rows}) <= 8


def test_sorted_coefficients(spark, small):
    rows = deposit.deposit_sorted_coefficients(spark, small).orderBy("rank").collect()
    data = deposit.prepare(spark, small)
    assert len(rows) == len(data.encoded.names)
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    coef = [r["coefficient"] for r in rows]
    assert coef == sorted(coef)
    by_name = {r["feature"]: r["coefficient"] for r in rows}
    assert by_name["duration"] > 0


def test_roc_and_pr_match_brute_force(spark):
    # Made-up scores with ties across classes and a repeated top score.
    pts = [(0.9, 1.0), (0.9, 0.0), (0.8, 1.0), (0.5, 0.0), (0.5, 0.0), (0.3, 1.0), (0.1, 0.0)]
    df = spark.createDataFrame(pts, "probability double, label double")
    roc = [(r["point"], r["threshold"], r["fpr"], r["tpr"]) for r in roc_curve(df, "probability", "label").orderBy("point").collect()]
    P, N = 3, 4
    expect = [(0, None, 0.0, 0.0)]
    for i, t in enumerate(sorted({s for s, _ in pts}, reverse=True), start=1):
        tp = sum(1 for s, lab in pts if s >= t and lab == 1.0)
        fp = sum(1 for s, lab in pts if s >= t and lab == 0.0)
        expect.append((i, t, fp / N, tp / P))
    expect.append((len(expect), None, 1.0, 1.0))
    assert roc == expect
    pr = [(r["point"], r["recall"], r["precision"]) for r in pr_curve(df, "probability", "label").orderBy("point").collect()]
    assert pr[0] == (0, 0.0, 0.5) and pr[1] == (1, 1 / 3, 0.5) and pr[-1][1] == 1.0
    rows = [{"probability": s, "label": lab} for s, lab in pts]
    assert math.isclose(area_under_roc(df, "probability", "label"), _auc(rows), rel_tol=1e-12)


def test_running_counts_do_not_depend_on_the_buckets(spark):
    from tessera.operators import curves

    df = spark.range(5000).selectExpr("cast((id * 7919) % 1000 as double) / 1000 as probability", "cast(id % 3 = 0 as double) as label")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for buckets in ("2", "50"):
            spark.conf.set("spark.sql.shuffle.partitions", buckets)
            points = curves.roc_curve(df, "probability", "label").orderBy("point").collect()
            found.append((curves.area_under_roc(df, "probability", "label"), points))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert math.isclose(found[0][0], found[1][0], rel_tol=1e-12) and found[0][1] == found[1][1]


def test_boosting_prefix_equals_shorter_model(spark, small):
    from pyspark.ml.functions import vector_to_array

    from tessera.models.estimators import gbt_classifier
    from tessera.models.tuning import prefix_margins

    train = deposit.prepare(spark, small).train
    long = gbt_classifier(rounds=6, max_depth=3, max_bins=20).fit(train)
    short = gbt_classifier(rounds=3, max_depth=3, max_bins=20).fit(train)
    got = prefix_margins(long, train, [3, 6]).select("contact_id", "_m3", "_m6")
    want = short.transform(train).select("contact_id", vector_to_array("rawPrediction")[1].alias("m"))
    full = long.transform(train).select("contact_id", vector_to_array("rawPrediction")[1].alias("m"))
    a = {r["contact_id"]: (r["_m3"], r["_m6"]) for r in got.collect()}
    for r in want.collect():
        assert math.isclose(a[r["contact_id"]][0], r["m"], rel_tol=1e-9, abs_tol=1e-12)
    for r in full.collect():
        assert math.isclose(a[r["contact_id"]][1], r["m"], rel_tol=1e-9, abs_tol=1e-12)


def test_models_trained_together_score_like_single_ones(spark):
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.sql import functions as F

    from tessera.models.boosting import boosted_fold_scores
    from tessera.models.estimators import gbt_classifier

    rows = spark.range(3000, numPartitions=3).selectExpr(
        "id", "cast(id % 2 as int) as fold", "rand(1) as a", "floor(9 * rand(2)) as b", "cast(rand(3) < 0.3 as double) as c"
    )
    label = (F.col("a") + F.col("b") / 9 * F.col("c") + F.rand(4) > 1.1).cast("double")
    features = array_to_vector(F.array("c", "a", F.col("b").cast("double")))
    train = rows.select("id", "fold", label.alias("label"), features.alias("features")).localCheckpoint()
    together = boosted_fold_scores(train, "fold", 2, [1, 3], [20], [3], 1)
    for depth in (1, 3):
        model = gbt_classifier(rounds=3, max_depth=depth, max_bins=20).fit(train.where("fold <> 0"))
        alone = model.transform(train.where("fold = 0")).select("label", vector_to_array("rawPrediction")[1].alias("score"))
        got = together.where((F.col("fold") == 0) & (F.col("depth") == depth)).select("label", "score")
        pairs = list(zip(sorted(got.collect()), sorted(alone.collect()), strict=True))
        assert len(pairs) == 1500
        assert all(g[0] == a[0] and math.isclose(g[1], a[1], rel_tol=1e-9, abs_tol=1e-12) for g, a in pairs)


def test_more_settings_and_folds_need_no_more_passes(spark):
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F

    from tessera.models.tuning import cross_validate_gbt

    rows = spark.range(400).select(
        (F.col("id") % 4).cast("int").alias("fold"),
        (F.col("id") % 3 == 0).cast("double").alias("label"),
        array_to_vector(F.array((F.col("id") % 7).cast("double"), (F.col("id") % 2).cast("double"))).alias("features"),
    )

    def jobs(name: str, depths: list[int], bins: list[int]) -> int:
        spark.sparkContext.setJobGroup(name, name)
        try:
            cross_validate_gbt(rows, "fold", 4, depths, bins, [2], 1)
            return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert jobs("one setting", [2], [4]) == jobs("four settings", [1, 2], [4, 5])


def test_areas_of_groups_equal_those_of_each_group_alone(spark):
    from tessera.operators.curves import areas_under_roc

    df = spark.range(600).selectExpr(
        "id % 3 as g", "cast((id * 7919) % 50 as double) as s", "cast((id * 31) % 11 < 4 as double) as label"
    )
    for row in areas_under_roc(df, "s", "label", ["g"]).collect():
        assert math.isclose(row["auc"], area_under_roc(df.where(f"g = {row['g']}"), "s", "label"), rel_tol=1e-12)


def test_cross_validation_grid_and_holdout(spark, medium):
    small = medium
    cv = deposit.deposit_cross_validation(spark, small).collect()
    assert len(cv) == 12 and all(0.65 <= r["mean_auc"] <= 1 for r in cv)
    best = deposit.deposit_best_model_holdout(spark, small).first()
    top = max(r["mean_auc"] for r in cv)
    first = [r for r in cv if r["mean_auc"] == top][0]
    assert (best["max_depth"], best["max_bins"], best["max_iter"]) == (first["max_depth"], first["max_bins"], first["max_iter"])
    assert best["test_auc"] >= 0.7
    comp = {r["model"]: r["test_auc"] for r in deposit.deposit_classification_comparison(spark, small).collect()}
    assert set(comp) == {"logistic", "decision_tree", "random_forest", "gbt", "tuned_gbt"}
    assert comp["tuned_gbt"] == best["test_auc"]
    scores = deposit.deposit_batch_scoring(spark, small)
    assert scores.count() == scores.select("contact_id").distinct().count()


def test_calibration_deciles(spark, medium):
    rows = deposit.deposit_model_calibration(spark, medium).orderBy("decile").collect()
    n_test = deposit.prepare(spark, medium).test.count()
    assert sum(r["calls"] for r in rows) == n_test and 1 <= len(rows) <= 10
    means = [r["mean_probability"] for r in rows]
    assert means == sorted(means) and all(0 <= r["observed_rate"] <= 1 for r in rows)
