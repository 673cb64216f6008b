"""Whom to call next: learned from any table of calls with the columns of ``bank_contacts``."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.models.estimators import logistic_regression
from tessera.operators.features import OneHotLayout, as_vector, feature_array
from tessera.operators.running import with_total_before
from tessera.plans.bank import ANSWERS, NUMERIC_FEATURES, ONE_HOT_COLUMNS, latest, normalise
from tessera.workspace import save_table

# The length of a call is not known before it.
KNOWN_BEFORE = tuple(c for c in NUMERIC_FEATURES if c != "duration")


def deposit_call_list(calls: DataFrame) -> DataFrame:
    """Everyone who has not made a deposit, the likeliest to make one first.

    The latest version of each call counts.  A logistic model without penalty
    learns from all answered calls.  Returns contact_id, rank (from 1 without
    gaps, ties by contact_id) and probability; without an answered call of each
    kind there is nothing to learn from, and the result is an error.
    """
    spark = calls.sparkSession
    current = save_table(normalise(latest(calls)), spark, "current-calls")
    answered = current.where(F.col("deposit").isin(*ANSWERS))
    layout = OneHotLayout.fit(answered, ONE_HOT_COLUMNS)
    features = as_vector(feature_array(layout, KNOWN_BEFORE)).alias("features")
    label = (F.col("deposit") == "yes").cast("double").alias("label")
    known = save_table(answered.select(label, features), spark, "answered-calls")
    if known.select("label").distinct().count() < 2:
        raise ValueError("the calls need answers of both kinds to learn from")
    model = logistic_regression(max_iter=500).setTol(1e-10).fit(known)
    open_calls = current.where(~F.col("deposit").eqNullSafe("yes")).select("contact_id", features)
    scored = model.transform(open_calls).select("contact_id", vector_to_array("probability")[1].alias("probability"))
    order = scored.select("*", (-F.col("probability")).alias("order"), F.lit(1).alias("one"))
    ranked = with_total_before(order, "one", ["order", "contact_id"], "one", "before")
    return ranked.select("contact_id", (F.col("before") + 1).alias("rank"), "probability")
