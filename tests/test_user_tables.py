import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from tessera.operators import metrics
from tessera.plans import bank, call_list, cars, clustering, drift, houses


def test_call_list_ranks_by_the_likeliest_model(spark, medium):
    calls = spark.read.parquet(f"{medium}/bank_contacts.parquet")
    got = call_list.deposit_call_list(calls).toPandas().sort_values("rank")
    current = bank.normalise(bank.latest(calls)).toPandas()
    assert set(got["contact_id"]) == set(current.loc[current["deposit"] != "yes", "contact_id"])
    assert got["rank"].tolist() == list(range(1, len(got) + 1))
    assert (got.sort_values(["probability", "contact_id"], ascending=[False, True])["rank"].diff().dropna() == 1).all()
    # The maximum-likelihood model by Newton steps.  The rarest value and null have no column of their own.
    known = current["deposit"].isin(["yes", "no"]).to_numpy()
    columns = [np.ones(len(current))]
    for c in bank.ONE_HOT_COLUMNS:
        counts = current.loc[known, c].value_counts()
        columns += [(current[c] == v).to_numpy(float) for v in sorted(counts.index, key=lambda v: (-counts[v], v))[:-1]]
    for c in ("age", "balance", "campaign", "pdays", "previous"):
        columns.append((current[c] - current[c].mean()).to_numpy(float) / current[c].std())
    x, y = np.column_stack(columns), (current["deposit"] == "yes").to_numpy(float)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x[known] @ weights))
        weights += np.linalg.solve((x[known].T * (p * (1 - p))) @ x[known], x[known].T @ (y[known] - p))
    likeliest = dict(zip(current["contact_id"], 1 / (1 + np.exp(-x @ weights)), strict=True))
    assert max(abs(likeliest[r.contact_id] - r.probability) for r in got.itertuples()) < 0.001


def test_call_list_needs_both_answers(spark, medium):
    calls = spark.read.parquet(f"{medium}/bank_contacts.parquet").where("deposit = 'no'")
    with pytest.raises(ValueError, match="both kinds"):
        call_list.deposit_call_list(calls)


def test_cars_are_grouped_by_the_best_k(spark, medium):
    table = spark.read.parquet(f"{medium}/cars.parquet")
    got = clustering.group_cars(table)
    rows = got.join(cars.load_clean(spark, medium), "car_id").toPandas()
    assert len(rows) == cars.load_clean(spark, medium).count() and rows["k"].nunique() == 1
    centers = rows.groupby("cluster")[["center_horsepower", "center_weight"]].first().to_numpy()
    points = rows[["horsepower", "weight"]].to_numpy(float)
    distance = ((points[:, None] - centers[None]) ** 2).sum(axis=2)
    own = distance[np.arange(len(rows)), rows["cluster"]]
    assert len(centers) == rows["k"][0] and (own <= distance.min(axis=1) + 1e-9).all()
    assert np.allclose(rows.groupby("cluster")[["horsepower", "weight"]].mean().to_numpy(), centers, rtol=0.01)
    from tessera.operators.metrics import silhouette

    score = silhouette(got.join(cars.load_clean(spark, medium), "car_id"), "cluster", clustering.FEATURES).first()[0]
    assert score >= max(r["silhouette"] for r in clustering.car_silhouette(spark, medium).collect()) - 0.01
    assert clustering.group_cars(table.limit(0)).count() == 0


def test_more_cars_of_known_kinds_add_no_points_to_the_fits(spark, monkeypatch):
    # Made-up cars: 12 pairs of horsepower and weight, the n-th on n + 1 cars.
    kinds = [(60 + 40 * (n % 4) + n, 1800 + 700 * (n % 3) + n) for n in range(12)]
    pairs = [kind for n, kind in enumerate(kinds) for _ in range(n + 1)]
    table = spark.createDataFrame(
        [(i, None, 4, 100.0, h, w, 15.0, 70, 1, f"car {i}") for i, (h, w) in enumerate(pairs)],
        "car_id long, mpg double, cylinders int, displacement double, horsepower int, weight int, "
        "acceleration double, year int, origin int, name string",
    )
    scored = []

    def counted(points, cluster, features, weight=None):
        plain = points.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("cars").cast("int"))))
        got, want = (metrics.silhouette(*a).first()[0] for a in ((points, cluster, features, weight), (plain, cluster, features)))
        scored.append((points.count(), got, want))
        return metrics.silhouette(points, cluster, features, weight)

    monkeypatch.setattr(clustering, "silhouette", counted)
    assert clustering.group_cars(table).count() == len(pairs)
    assert len(scored) == 9 and all(n == len(kinds) for n, _, _ in scored)
    assert all(got == pytest.approx(want, rel=1e-12) for _, got, want in scored)


def test_price_against_location_matches_sql(spark, medium):
    assert_same(houses.house_price_vs_location(spark, medium), duck(medium, houses.HOUSE_PRICE_VS_LOCATION_SQL))


def test_drift_equals_comparing_shares(spark, medium):
    calls = bank.normalise(bank.latest(bank.raw_calls(spark, medium)))
    rows = calls.select("*", F.trunc(bank.utc_date("contacted_at"), "month").alias("m")).toPandas()
    got = {(r.month_start, r.column_name): (r.calls, r.drift) for r in drift.deposit_feature_drift(spark, medium).collect()}
    months = sorted(rows["m"].unique())
    assert len(got) == (len(months) - 1) * 14
    for m in months[1:]:
        now, before = rows[rows["m"] == m], rows[rows["m"] < m]
        for c in bank.ONE_HOT_COLUMNS + bank.NUMERIC_FEATURES:
            a, b = (x[c].value_counts(normalize=True, dropna=False) for x in (now, before))
            apart = a.subtract(b, fill_value=0)
            want = apart.abs().sum() / 2 if c in bank.ONE_HOT_COLUMNS else apart.sort_index().cumsum().abs().max()
            assert got[m, c][0] == len(now) and np.isclose(got[m, c][1], want), (m, c)
