"""Would past deposit predictions have held?

For each month the deposit model is trained on what was known before the month
began, and scored on the calls of that month.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.models.estimators import fit_parallel, logistic_regression
from tessera.operators.curves import area_under_roc
from tessera.operators.dedup import latest_by_key
from tessera.operators.features import OneHotLayout, as_vector, feature_array
from tessera.plans.bank import ANSWERS, NUMERIC_FEATURES, ONE_HOT_COLUMNS, model_rows, normalise, raw_calls, utc_date
from tessera.workspace import save_table


def monthly_versions(log: DataFrame) -> DataFrame:
    """The versions of ``log`` with the months for which they are the newest known ones.

    A version counts from the first month that begins after both its call and its
    recording (``known_from``) until the month ``known_until`` in which a newer one
    replaces it (null if none does).  So what was known before a month is a filter.
    Only the newest version of a call and month is compared with those of other
    months, so a call with very many versions is reduced before it is shuffled.
    """
    known = log.where(F.col("contacted_at").isNotNull() & F.col("recorded_at").isNotNull())
    later = F.greatest(F.trunc(utc_date("contacted_at"), "month"), F.trunc(utc_date("recorded_at"), "month"))
    newest = latest_by_key(known.withColumn("known_from", F.add_months(later, 1)), ["contact_id", "known_from"], "recorded_at")
    months = Window.partitionBy("contact_id").orderBy("known_from")
    before = F.max("recorded_at").over(months.rowsBetween(Window.unboundedPreceding, -1))
    news = newest.withColumn("_before", before).where("_before is null or recorded_at > _before").drop("_before")
    return news.withColumn("known_until", F.lead("known_from").over(months))


def deposit_monthly_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Per month of calls: training and test calls, and the area under ROC (null
    if either part lacks one of the two answers)."""
    log = raw_calls(spark, base)
    versions = save_table(monthly_versions(normalise(log)).where(F.col("deposit").isin(*ANSWERS)), spark, "backtest_versions")
    month = F.trunc(utc_date("contacted_at"), "month").alias("month_start")
    tests = save_table(model_rows(log).select("*", month), spark, "backtest_calls")
    yes = F.count(F.when(F.col("deposit") == "yes", 1))
    # One row per calendar month.
    months = tests.where("month_start is not null").groupBy("month_start").agg(F.count("*").alias("n"), yes.alias("yes"))
    fits = {
        r["month_start"]: (lambda r=r: _score_month(versions, tests, r["month_start"], 0 < r["yes"] < r["n"]))
        for r in months.collect()
    }
    scores = fit_parallel(fits)
    rows = [(m, *scores[m]) for m in sorted(scores)]
    found = spark.createDataFrame(rows, "month_start date, train_calls bigint, auc double")
    return months.join(F.broadcast(found), "month_start").select(
        "month_start", "train_calls", F.col("n").alias("test_calls"), "auc"
    )


def _score_month(versions: DataFrame, tests: DataFrame, month: date, both_answers: bool) -> tuple[int, float | None]:
    """Training calls of ``month``, and the area under ROC on its own calls."""
    begin = F.lit(month)
    train = versions.where((F.col("known_from") <= begin) & (F.col("known_until").isNull() | (F.col("known_until") > begin)))
    calls, yes = train.agg(F.count("*"), F.count(F.when(F.col("deposit") == "yes", 1))).first()
    if not both_answers or not 0 < yes < calls:
        return calls, None
    layout = OneHotLayout.fit(train, ONE_HOT_COLUMNS)
    label = (F.col("deposit") == "yes").cast("double").alias("label")
    encoded = [label, as_vector(feature_array(layout, NUMERIC_FEATURES)).alias("features")]
    model = logistic_regression().fit(train.select(*encoded))
    scored = model.transform(tests.where(F.col("month_start") == F.lit(month)).select(*encoded))
    return calls, area_under_roc(scored.select("label", vector_to_array("probability")[1].alias("p")), "p", "label")
