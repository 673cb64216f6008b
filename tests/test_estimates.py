"""Checks of jobs without exact SQL: estimates against exact counts, encoded
rows against a plain-Python encoding, curve laws on real data."""

import math

from oracle import duck
from tessera.plans import bank, deposit, insurance
from tessera.plans.bank import LATEST_CALLS_SQL, NUMERIC_FEATURES, ONE_HOT_COLUMNS
from tessera.plans.insurance import CLEAN_POLICIES_SQL


def test_distinct_estimates_within_five_percent(spark, medium):
    got = {r["column_name"]: r["distinct_values"] for r in bank.approx_distinct_by_column(spark, medium).collect()}
    cols = list(got)
    exact = duck(medium, "SELECT " + ", ".join(f'count(DISTINCT "{c}") AS "{c}"' for c in cols) + " FROM bank_contacts")
    for c in cols:
        e = int(exact[c][0])
        assert abs(got[c] - e) <= 0.05 * e, (c, got[c], e)


def test_charge_deciles_are_group_values_within_rank_error(spark, medium):
    rows = insurance.charges_quantiles_by_smoker(spark, medium).collect()
    data = duck(medium, "WITH " + CLEAN_POLICIES_SQL + "SELECT smoker, charges FROM valid")
    groups = {}
    for s, c in zip(data["smoker"], data["charges"]):
        groups.setdefault(s, []).append(c)
    assert len(rows) == 9 * len(groups)
    for r in rows:
        values = sorted(groups[r["smoker"]])
        m = len(values)
        ranks = [i + 1 for i, x in enumerate(values) if x == r["charges"]]
        assert ranks and min(abs(k - r["q"] * m) for k in ranks) <= max(0.01 * m, 1)
    for s in groups:
        qs = sorted((r["q"], r["charges"]) for r in rows if r["smoker"] == s)
        assert [c for _, c in qs] == sorted(c for _, c in qs)


def test_feature_vectors_match_plain_encoding(spark, small):
    got = {r["contact_id"]: (r["label"], list(r["features"])) for r in bank.bank_feature_vectors(spark, small).collect()}
    rows = duck(small, "WITH " + LATEST_CALLS_SQL + "SELECT * FROM model")
    counts = {}
    for c in ONE_HOT_COLUMNS:
        for v in rows[c]:
            if v is not None:
                counts.setdefault(c, {}).setdefault(v, 0)
                counts[c][v] += 1
    slots = {c: [v for v, _ in sorted(counts[c].items(), key=lambda kv: (-kv[1], kv[0]))][:-1] for c in ONE_HOT_COLUMNS}
    answers = {v: n for v, n in zip(*[rows["deposit"].value_counts().index, rows["deposit"].value_counts().values])}
    ordered = sorted(answers, key=lambda v: (-answers[v], v))
    labels = {v: float(i) for i, v in enumerate(ordered)}
    assert len(got) == len(rows)
    for i in range(len(rows)):
        rec = rows.iloc[i]
        expect = []
        for c in ONE_HOT_COLUMNS:
            expect += [1.0 if rec[c] == v else 0.0 for v in slots[c]]
        expect += [float(rec[c]) for c in NUMERIC_FEATURES]
        label, feats = got[int(rec["contact_id"])]
        assert label == labels[rec["deposit"]] and feats == expect


def test_curve_laws_on_training_calls(spark, medium):
    roc = deposit.deposit_roc_curve(spark, medium).orderBy("point").collect()
    assert [r["point"] for r in roc] == list(range(len(roc)))
    assert (roc[0]["fpr"], roc[0]["tpr"]) == (0.0, 0.0) and (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0)
    for a, b in zip(roc, roc[1:]):
        assert b["fpr"] >= a["fpr"] and b["tpr"] >= a["tpr"]
    area = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(roc, roc[1:]))
    assert area >= 0.7
    pr = deposit.deposit_pr_curve(spark, medium).orderBy("point").collect()
    recalls = [r["recall"] for r in pr]
    assert recalls == sorted(recalls) and math.isclose(recalls[-1], 1.0)
    assert all(0.0 <= r["precision"] <= 1.0 for r in pr) and pr[0]["threshold"] is None
