import math

from oracle import duck
from tessera.plans import insurance_models as im
from tessera.plans.insurance import CLEAN_POLICIES_SQL


def _r2(rows):
    ys = [r["charges"] for r in rows]
    mean = sum(ys) / len(ys)
    var = sum((y - mean) ** 2 for y in ys) / len(ys)
    mse = sum((r["charges"] - r["prediction"]) ** 2 for r in rows) / len(rows)
    return 1 - mse / var, math.sqrt(mse)


def test_split_is_disjoint_and_complete(spark, medium):
    data = im.prepare(spark, medium)
    train = {r["policy_id"] for r in data.train.select("policy_id").collect()}
    test = {r["policy_id"] for r in data.test.select("policy_id").collect()}
    clean = set(duck(medium, "WITH " + CLEAN_POLICIES_SQL + "SELECT policy_id FROM valid")["policy_id"])
    assert not train & test and train | test == clean
    assert abs(len(train) / len(clean) - 0.7) < 5 * math.sqrt(0.21 / len(clean))


def test_linear_model_laws(spark, medium):
    test_rows = im.insurance_linear_regression(spark, medium).collect()
    r2, _ = _r2(test_rows)
    assert r2 >= 0.7
    coef = {r["feature"]: r["coefficient"] for r in im.insurance_linear_coefficients(spark, medium).collect()}
    assert list(coef) == ["age", "bmi", "smoker_idx", "sex_idx", "intercept"]
    assert coef["age"] > 0 and coef["smoker_idx"] > 0
    features = {r["policy_id"]: r["features"] for r in im.prepare(spark, medium).test.collect()}
    for r in test_rows[:50]:
        x = features[r["policy_id"]]
        expect = coef["intercept"] + sum(coef[n] * x[i] for i, n in enumerate(im.FEATURES))
        assert math.isclose(expect, r["prediction"], rel_tol=1e-9, abs_tol=1e-6)


def test_trace_residuals_and_training_metrics(spark, medium):
    trace = im.insurance_linear_training_trace(spark, medium).orderBy("iteration").collect()
    assert [r["iteration"] for r in trace] == list(range(len(trace))) and len(trace) <= 11
    for a, b in zip(trace, trace[1:]):
        assert b["objective"] <= a["objective"] * (1 + 1e-9)
    res = im.insurance_linear_residuals(spark, medium).collect()
    for r in res[:100]:
        assert math.isclose(r["residual"], r["charges"] - r["prediction"], rel_tol=1e-9, abs_tol=1e-9)
    r2, rmse = _r2(res)
    m = im.insurance_linear_training_metrics(spark, medium).first()
    assert math.isclose(m["r2"], r2, rel_tol=1e-9) and math.isclose(m["rmse"], rmse, rel_tol=1e-9)
    assert m["r2"] >= 0.7


def test_tree_models_and_comparison(spark, medium):
    train_charges = [r["label"] for r in im.prepare(spark, medium).train.select("label").collect()]
    lo, hi = min(train_charges), max(train_charges)
    for job, bound in (
        (im.insurance_decision_tree_regression, 0.8),
        (im.insurance_random_forest_regression, 0.75),
        (im.insurance_gbt_regression, 0.8),
    ):
        rows = job(spark, medium).collect()
        assert _r2(rows)[0] >= bound
        if job is not im.insurance_gbt_regression:
            assert all(lo <= r["prediction"] <= hi for r in rows)
    tree = im.insurance_decision_tree_regression(spark, medium).collect()
    assert len({r["prediction"] for r in tree}) <= 32
    comp = {r["model"]: (r["rmse"], r["r2"]) for r in im.insurance_regression_comparison(spark, medium).collect()}
    assert set(comp) == {"linear", "decision_tree", "random_forest", "gbt"}
    r2, rmse = _r2(im.insurance_gbt_regression(spark, medium).collect())
    assert math.isclose(comp["gbt"][1], r2, rel_tol=1e-9) and math.isclose(comp["gbt"][0], rmse, rel_tol=1e-9)


def test_residuals_by_group_cover_test_rows(spark, medium):
    rows = im.insurance_residuals_by_group(spark, medium).collect()
    test = im.insurance_linear_regression(spark, medium).collect()
    assert sum(r["policies"] for r in rows) == len(test)
    total = sum(r["charges"] - r["prediction"] for r in test)
    assert math.isclose(sum(r["mean_residual"] * r["policies"] for r in rows), total, rel_tol=1e-6, abs_tol=1e-3)
