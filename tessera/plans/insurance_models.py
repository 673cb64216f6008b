"""Regression of yearly charges on policy features.

Clean policies get [age, bmi, smoker_idx, sex_idx] and a keyed 70/30 split
(from ``policy_id`` and a fixed seed, so the split is the same on any
partitioning).  The encoded table is written once per run and every model
reads it, so cleaning and indexing are never recomputed per fit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models.estimators import (
    coefficient_table,
    decision_tree_regressor,
    fit_parallel,
    gbt_regressor,
    linear_regression,
    random_forest_regressor,
    training_trace,
)
from tessera.operators.metrics import regression_metrics
from tessera.operators.sampling import split_label
from tessera.plans.insurance import (
    FEATURES,
    feature_pipeline,
    feature_vectors,
    load_clean,
    priceable_policies,
    valid_policies,
)
from tessera.sources.tables import table_version
from tessera.workspace import save_table

SPLIT_SEED = 1
TRAIN_SHARE = 0.7


@dataclass
class PolicyFeatures:
    table: DataFrame
    models: dict[str, Model] = field(default_factory=dict)

    @property
    def train(self) -> DataFrame:
        return self.table.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.table.where(F.col("split") == "test")


_PREPARED: dict[tuple[str, str, str], PolicyFeatures] = {}


def prepare(spark: SparkSession, base: str) -> PolicyFeatures:
    """Encoded clean policies with their split, written once per run and input folder."""
    key = (spark.sparkContext.applicationId, base, table_version(spark, base, "insurance_policies"))
    if key not in _PREPARED:
        _PREPARED[key] = encode_policies(save_table(load_clean(spark, base), spark, "clean_policies"))
    return _PREPARED[key]


def encode_policies(clean: DataFrame) -> PolicyFeatures:
    """Encode and split stored clean policies, and store the result for the fits."""
    fv = feature_vectors(clean, keep=("smoker", "region")).withColumn(
        "split", split_label("policy_id", [TRAIN_SHARE, 1 - TRAIN_SHARE], ["train", "test"], SPLIT_SEED)
    )
    return PolicyFeatures(save_table(fv, clean.sparkSession, "insurance_features"))


ESTIMATORS = {
    "linear": linear_regression,
    "decision_tree": decision_tree_regressor,
    "random_forest": random_forest_regressor,
    "gbt": gbt_regressor,
}


def fitted(data: PolicyFeatures, name: str) -> Model:
    if name not in data.models:
        data.models[name] = ESTIMATORS[name]().fit(data.train)
    return data.models[name]


def predictions(data: PolicyFeatures, name: str, rows: DataFrame) -> DataFrame:
    """(policy_id, charges, prediction) for ``rows`` under model ``name``."""
    return fitted(data, name).transform(rows).select("policy_id", F.col("label").alias("charges"), "prediction")


def insurance_linear_regression(spark: SparkSession, base: str) -> DataFrame:
    """Elastic-net linear model of charges; predictions for the test policies."""
    data = prepare(spark, base)
    return predictions(data, "linear", data.test)


def insurance_linear_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Weight per feature (original units) and the intercept of the linear model."""
    model = fitted(prepare(spark, base), "linear")
    return coefficient_table(spark, FEATURES, model.coefficients.toArray(), model.intercept)


def insurance_linear_training_trace(spark: SparkSession, base: str) -> DataFrame:
    """Objective value at each iteration of the linear fit, from the starting point."""
    model = fitted(prepare(spark, base), "linear")
    return training_trace(spark, model.summary.objectiveHistory)


def insurance_linear_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Charges minus prediction for every training policy of the linear model."""
    data = prepare(spark, base)
    return predictions(data, "linear", data.train).withColumn("residual", F.col("charges") - F.col("prediction"))


def insurance_linear_training_metrics(spark: SparkSession, base: str) -> DataFrame:
    """RMSE and R-squared of the linear model on its training policies."""
    return regression_metrics(insurance_linear_residuals(spark, base), "charges", "prediction")


def insurance_decision_tree_regression(spark: SparkSession, base: str) -> DataFrame:
    """One regression tree of depth 5; predictions for the test policies."""
    data = prepare(spark, base)
    return predictions(data, "decision_tree", data.test)


def insurance_random_forest_regression(spark: SparkSession, base: str) -> DataFrame:
    """Random forest of 20 trees of depth 4; predictions for the test policies."""
    data = prepare(spark, base)
    return predictions(data, "random_forest", data.test)


def insurance_gbt_regression(spark: SparkSession, base: str) -> DataFrame:
    """Ten boosting rounds of depth-5 trees; predictions for the test policies."""
    data = prepare(spark, base)
    return predictions(data, "gbt", data.test)


def insurance_residuals_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Mean and sample spread of the linear model's test residuals per smoker
    status and region: where the linear fit is weakest."""
    data = prepare(spark, base)
    scored = fitted(data, "linear").transform(data.test)
    residual = F.col("label") - F.col("prediction")
    return scored.groupBy("smoker", "region").agg(
        F.count(F.lit(1)).alias("policies"),
        F.avg(residual).alias("mean_residual"),
        F.stddev_samp(residual).alias("residual_stddev"),
    )


def insurance_regression_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Test RMSE and R-squared of the four regressors on one split, written as a table."""
    return compare_regressors(prepare(spark, base))


def compare_regressors(data: PolicyFeatures) -> DataFrame:
    """(model, rmse, r2) of the four regressors on the test policies."""
    spark = data.table.sparkSession
    missing = {n: (lambda n=n: ESTIMATORS[n]().fit(data.train)) for n in ESTIMATORS if n not in data.models}
    if missing:
        data.models.update(fit_parallel(missing))
    parts = [
        regression_metrics(predictions(data, name, data.test), "charges", "prediction").select(
            F.lit(name).alias("model"), "rmse", "r2"
        )
        for name in ESTIMATORS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return save_table(out, spark, "insurance_regression_comparison")


def price_policies(policies: DataFrame) -> DataFrame:
    """Estimate the charge of every policy, also where none is recorded.

    ``policies`` has the columns of the policy table, from any source.  The
    regressor with the lowest test error on its clean rows is fitted again on all
    of them.  Policies with an invalid feature have no row.
    """
    policies = policies.withColumn("policy_id", F.col("policy_id").cast("long"))
    policies = policies.withColumn("charges", F.col("charges").cast("double"))
    clean = save_table(valid_policies(policies), policies.sparkSession, "clean_policies")
    scores = compare_regressors(encode_policies(clean)).collect()
    best = min(scores, key=lambda r: float("inf") if r["rmse"] is None else r["rmse"])["model"]
    encoder = feature_pipeline(unseen="keep").fit(clean)
    model = ESTIMATORS[best]().fit(encoder.transform(clean).select(F.col("charges").alias("label"), "features"))
    priced = encoder.transform(priceable_policies(policies))
    return model.transform(priced).select("policy_id", "charges", "prediction")
