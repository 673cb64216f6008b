import random
from datetime import date, datetime, timedelta

import pytest

from tessera.plans.backtest import deposit_monthly_backtest, monthly_versions
from tessera.plans.bank import bank_contact_corrections, no_deposit_chance_by_job
from tessera.sources.schemas import RAW_TABLES


@pytest.fixture
def calls(spark, tmp_path):
    """A small call log made up for the test."""

    def write(rows):
        schema = RAW_TABLES["bank_contacts"]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).write.parquet(str(tmp_path / "bank_contacts.parquet"))
        return str(tmp_path)

    return write


def version(call, day, deposit, **more):
    return {"contact_id": call, "contacted_at": datetime(2024, 3, 1), "recorded_at": datetime(2024, 3, day), "deposit": deposit} | more


def test_corrections_count_versions_and_flips(spark, calls):
    base = calls([
        version(1, 1, "yes"), version(1, 1, "yes"),
        version(1, 2, None), version(1, 3, " NO\t"), version(1, 4, "no"), version(1, 5, "Yes"),
        version(2, 1, "no"),
    ])
    assert [tuple(r) for r in bank_contact_corrections(spark, base).collect()] == [(date(2024, 3, 1), 2, 1, 5.0, 2)]


def test_no_deposit_chance_multiplies_months(spark, calls):
    base = calls([
        version(1, 1, "yes", job="admin", month="jan"), version(2, 1, "no", job=" Admin", month="JAN"),
        version(3, 1, "no", job="admin", month="feb"), version(4, 1, "yes", job="maid", month="feb"),
    ])
    got = {r["job"]: (r["months"], r["no_deposit_chance"]) for r in no_deposit_chance_by_job(spark, base).collect()}
    assert got == {"admin": (2, 0.5), "maid": (1, 0.0)}


def test_monthly_versions_are_what_was_known_before_each_month(spark, calls):
    rng = random.Random(4)
    rows = []
    for call in range(30):
        for _ in range(rng.randrange(1, 7)):
            called, recorded = (datetime(2024, 1, 1) + timedelta(hours=rng.randrange(0, 24 * 200, 12)) for _ in range(2))
            rows.append(version(call, 1, "yes", contacted_at=called, recorded_at=recorded, duration=len(rows)))
    # A call and a record at the very start of a month belong to that month.
    rows.append(version(99, 1, "no", contacted_at=datetime(2024, 3, 1), recorded_at=datetime(2024, 4, 1), duration=-1))
    rows = list({(r["contact_id"], r["recorded_at"]): r for r in rows}.values())
    found = monthly_versions(spark.read.parquet(f"{calls(rows)}/bank_contacts.parquet")).collect()
    for month in range(1, 10):
        begin = datetime(2024, month, 1)
        want = {}
        for r in sorted(rows, key=lambda r: r["recorded_at"]):
            if r["contacted_at"] < begin and r["recorded_at"] < begin:
                want[r["contact_id"]] = r["duration"]
        got = [r for r in found if r.known_from <= begin.date() and (r.known_until is None or r.known_until > begin.date())]
        assert sorted((r.contact_id, r.duration) for r in got) == sorted(want.items())


def test_backtest_scores_each_month_on_what_came_before(spark, calls):
    # Made-up calls: long ones bring a deposit, so a model that has seen some ranks later calls without error.
    rows = []
    for month in (1, 2, 3):
        for i in range(40):
            at = datetime(2024, month, 1 + i % 20)
            answer = "yes" if i % 2 else "no"
            more = dict.fromkeys(("job", "marital", "education", "default", "housing", "loan", "contact", "month", "poutcome"), "a")
            more |= dict.fromkeys(("age", "balance", "day", "campaign", "pdays", "previous"), 1)
            more |= {"contacted_at": at, "recorded_at": at, "duration": 500 + i if i % 2 else i}
            rows.append(version(len(rows), 1, answer) | more)
    # The last call of January is answered in March only: not known to February's or March's model.
    rows[39]["recorded_at"] = datetime(2024, 3, 2)
    got = {r.month_start.month: tuple(r)[1:] for r in deposit_monthly_backtest(spark, calls(rows)).collect()}
    assert got == {1: (0, 40, None), 2: (39, 40, 1.0), 3: (79, 40, 1.0)}
