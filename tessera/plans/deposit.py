"""Classification of term-deposit answers from call records.

Model rows, labels, one-hot layout and the keyed train/test split come from
:mod:`tessera.plans.bank`; the encoded rows are written once per run and
input folder, and every fit, the cross-validation and the curves read that
stored table.  The tuned model is saved together with its encoders (the
one-hot layout and label map), so scoring later needs only the bundle.

Areas under ROC are exact (:mod:`tessera.operators.curves`); cross-validation
(:mod:`tessera.models.tuning`) uses a fold column drawn from ``contact_id``, so
folds stay fixed for every setting and independent of the split.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.models.estimators import (
    DEFAULT_SEED,
    coefficient_table,
    decision_tree_classifier,
    fit_parallel,
    gbt_classifier,
    logistic_regression,
    random_forest_classifier,
)
from tessera.models.tuning import cross_validate_gbt
from tessera.operators.curves import area_under_roc, pr_curve, roc_curve
from tessera.operators.features import OneHotLayout, as_vector
from tessera.operators.sampling import fold_column
from tessera.plans.bank import (
    NUMERIC_FEATURES,
    ONE_HOT_COLUMNS,
    BankFeatures,
    build_features,
    feature_array,
    latest,
    normalise,
    raw_calls,
)
from tessera.sources.tables import table_version
from tessera.workspace import durable_path, new_path, publish, save_table

FOLDS = 5
FOLD_SEED = 7
GRID_DEPTHS = (2, 4, 6)
GRID_BINS = (20, 60)
GRID_ROUNDS = (10, 20)


@dataclass
class Tuning:
    table: DataFrame
    best: tuple[int, int, int]
    model: GBTClassificationModel
    bundle: str | None = None
    test_auc: float | None = None


@dataclass
class DepositData:
    encoded: BankFeatures
    table: DataFrame
    models: dict[str, Model] = field(default_factory=dict)
    tuning: Tuning | None = None

    @property
    def train(self) -> DataFrame:
        return self.table.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.table.where(F.col("split") == "test")


_PREPARED: dict[tuple[str, str, str], DepositData] = {}


def prepare(spark: SparkSession, base: str) -> DepositData:
    """Encoded labelled calls with split and feature vector, built once per run."""
    key = (spark.sparkContext.applicationId, base, table_version(spark, base, "bank_contacts"))
    if key not in _PREPARED:
        encoded = build_features(spark, raw_calls(spark, base))
        table = encoded.table.select("contact_id", "label", "split", as_vector("features").alias("features"))
        _PREPARED[key] = DepositData(encoded, table)
    return _PREPARED[key]


ESTIMATORS = {
    "logistic": logistic_regression,
    "decision_tree": decision_tree_classifier,
    "random_forest": random_forest_classifier,
    "gbt": gbt_classifier,
}


def fitted(data: DepositData, name: str) -> Model:
    if name not in data.models:
        data.models[name] = ESTIMATORS[name]().fit(data.train)
    return data.models[name]


def scored(data: DepositData, name: str, rows: DataFrame) -> DataFrame:
    """(contact_id, label, probability, prediction); prediction is 1.0 when the
    probability of label 1.0 exceeds 0.5."""
    out = fitted(data, name).transform(rows)
    p = vector_to_array("probability")[1]
    return out.select(
        "contact_id", "label", p.alias("probability"), F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )


def deposit_logistic_regression(spark: SparkSession, base: str) -> DataFrame:
    """Unpenalised logistic model on the training calls; test-call scores."""
    data = prepare(spark, base)
    return scored(data, "logistic", data.test)


def deposit_decision_tree(spark: SparkSession, base: str) -> DataFrame:
    """One Gini tree of depth 3; test-call scores."""
    data = prepare(spark, base)
    return scored(data, "decision_tree", data.test)


def deposit_random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Twenty bootstrap Gini trees of depth 5; test-call scores."""
    data = prepare(spark, base)
    return scored(data, "random_forest", data.test)


def deposit_gbt(spark: SparkSession, base: str) -> DataFrame:
    """Ten boosting rounds of depth-5 trees under logistic loss; test-call scores."""
    data = prepare(spark, base)
    return scored(data, "gbt", data.test)


def deposit_sorted_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Logistic weights per feature slot in ascending signed order, ranked from 1."""
    data = prepare(spark, base)
    model = fitted(data, "logistic")
    table = coefficient_table(spark, data.encoded.names, model.coefficients.toArray())
    # One row per feature slot: a model-sized table.
    order = Window.orderBy(F.col("coefficient").asc(), F.col("feature").asc())
    return table.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "coefficient")


def _training_scores(spark: SparkSession, base: str) -> DataFrame:
    data = prepare(spark, base)
    return scored(data, "logistic", data.train)


def deposit_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC curve of the logistic model's probability on its training calls."""
    return roc_curve(_training_scores(spark, base), "probability", "label")


def deposit_pr_curve(spark: SparkSession, base: str) -> DataFrame:
    """Precision-recall curve of the logistic model's probability on its training calls."""
    return pr_curve(_training_scores(spark, base), "probability", "label")


def fit_all(spark: SparkSession, data: DepositData) -> None:
    """Fit the four classifiers concurrently (each fit is distributed)."""
    missing = {n: (lambda n=n: ESTIMATORS[n]().fit(data.train)) for n in ESTIMATORS if n not in data.models}
    if missing:
        data.models.update(fit_parallel(missing))


def tune(spark: SparkSession, data: DepositData) -> Tuning:
    """Five-fold cross-validated AUC of the boosted-tree grid on the training
    calls, and the best setting refitted on all of them.  The best setting is also
    published as the table ``deposit_best_setting``."""
    if data.tuning is not None:
        return data.tuning
    folds = data.train.withColumn("fold", fold_column("contact_id", FOLDS, FOLD_SEED))
    train = save_table(folds, spark, "deposit_folds").select("fold", "label", "features")
    rows = cross_validate_gbt(train, "fold", FOLDS, GRID_DEPTHS, GRID_BINS, GRID_ROUNDS, DEFAULT_SEED)
    table = spark.createDataFrame(rows, "max_depth int, max_bins int, max_iter int, mean_auc double")
    # Rows are in ascending (max_depth, max_bins, max_iter) order; on equal
    # scores the first one wins.
    best_index = max(range(len(rows)), key=lambda k: (rows[k][3], -k))
    d, b, i, _ = rows[best_index]
    model = gbt_classifier(rounds=i, max_depth=d, max_bins=b).fit(data.train)
    path = new_path(spark, "deposit_best_setting")
    table.where((F.col("max_depth") == d) & (F.col("max_bins") == b) & (F.col("max_iter") == i)).write.parquet(path)
    publish(spark, "deposit_best_setting", path)
    data.tuning = Tuning(table, (d, b, i), model)
    return data.tuning


def deposit_cross_validation(spark: SparkSession, base: str) -> DataFrame:
    """Mean five-fold AUC per boosted-tree setting (12 settings)."""
    return tune(spark, prepare(spark, base)).table


def raw_score() -> F.Column:
    """The raw positive-class score (the boosted margin)."""
    return vector_to_array("rawPrediction")[1]


def save_bundle(spark: SparkSession, model: GBTClassificationModel, encoded: BankFeatures) -> str:
    """Save the model with its encoders under a new durable path; return the path."""
    path = durable_path(spark, "models", "deposit_tuned_gbt", uuid.uuid4().hex[:12])
    model.save(f"{path}/model")
    encoded.layout.to_table(spark).write.parquet(f"{path}/layout")
    labels = spark.createDataFrame(list(encoded.labels.items()), "deposit string, label double")
    labels.write.parquet(f"{path}/labels")
    return path


def _saved_models(spark: SparkSession) -> str:
    """The table that lists saved bundles, shared by all sessions."""
    return durable_path(spark, "models", "deposit_tuned_gbt_saved")


def latest_bundle(spark: SparkSession, trained_on: str) -> str | None:
    """Path of the newest bundle trained on this version of the calls, by any session."""
    try:
        saved = spark.read.parquet(_saved_models(spark))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return saved.where(F.col("trained_on") == trained_on).agg(F.max_by("path", "saved_at")).first()[0]


def holdout(spark: SparkSession, base: str) -> Tuning:
    """The tuned model with its test AUC, saved once as a scoring bundle."""
    data = prepare(spark, base)
    tuning = tune(spark, data)
    if tuning.test_auc is None:
        test = tuning.model.transform(data.test).select("label", raw_score().alias("score"))
        tuning.test_auc = area_under_roc(test, "score", "label")
        tuning.bundle = save_bundle(spark, tuning.model, data.encoded)
        entry = [(table_version(spark, base, "bank_contacts"), tuning.bundle)]
        saved = spark.createDataFrame(entry, "trained_on string, path string")
        saved.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(_saved_models(spark))
    return tuning


def scoring_bundle(spark: SparkSession, base: str) -> ScoringBundle:
    """The saved tuned model of these calls.  Only if no session has saved one is it trained."""
    saved = latest_bundle(spark, table_version(spark, base, "bank_contacts"))
    return ScoringBundle.load(spark, saved or holdout(spark, base).bundle)


def deposit_best_model_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Best cross-validated setting refitted on all training calls; its test AUC.
    The refitted model is saved with its encoders for later scoring."""
    t = holdout(spark, base)
    d, b, i = t.best
    return spark.createDataFrame([(d, b, i, t.test_auc)], "max_depth int, max_bins int, max_iter int, test_auc double")


def deposit_classification_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Test AUC of the four classifiers and the tuned one, written as a table."""
    data = prepare(spark, base)
    fit_all(spark, data)

    def test_auc(name: str) -> float | None:
        out = fitted(data, name).transform(data.test)
        score = raw_score() if name == "gbt" else vector_to_array("probability")[1]
        return area_under_roc(out.select("label", score.alias("s")), "s", "label")

    aucs = fit_parallel({n: (lambda n=n: test_auc(n)) for n in ESTIMATORS})
    rows = [(n, aucs[n]) for n in ESTIMATORS]
    rows.append(("tuned_gbt", holdout(spark, base).test_auc))
    return save_table(spark.createDataFrame(rows, "model string, test_auc double"), spark, "deposit_comparison")


def deposit_model_calibration(spark: SparkSession, base: str, groups: int = 10) -> DataFrame:
    """Per probability decile of the tuned model on the test calls: calls, mean
    predicted probability and observed deposit rate.  Decile edges are
    approximate quantiles of the scores; bucketing and counting are one
    partial-aggregated pass."""
    t = holdout(spark, base)
    data = prepare(spark, base)
    scored_test = t.model.transform(data.test).select("label", vector_to_array("probability")[1].alias("p"))
    probs = [i / groups for i in range(1, groups)]
    cuts = scored_test.agg(F.percentile_approx("p", probs, 10_000).alias("c")).first()["c"] or []
    splits = [-float("inf")] + sorted(set(cuts)) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="p", outputCol="_b").transform(scored_test)
    return bucketed.groupBy(F.col("_b").cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("p").alias("mean_probability"),
        F.avg("label").alias("observed_rate"),
    )


@dataclass
class ScoringBundle:
    model: GBTClassificationModel
    layout: OneHotLayout
    labels: dict[str, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScoringBundle:
        model = GBTClassificationModel.load(f"{path}/model")
        layout = OneHotLayout.from_table(spark.read.parquet(f"{path}/layout"), ONE_HOT_COLUMNS)
        labels = {r["deposit"]: r["label"] for r in spark.read.parquet(f"{path}/labels").collect()}
        return cls(model, layout, labels)

    def score(self, calls: DataFrame, keep: tuple[str, ...] = ("contact_id",)) -> DataFrame:
        """(keep..., probability, prediction) for normalised call rows; unseen
        or null categories encode as all zeros.  A narrow projection, so it
        serves batches and streams alike."""
        feats = calls.select(*keep, as_vector(feature_array(self.layout, NUMERIC_FEATURES)).alias("features"))
        p = vector_to_array("probability")[1]
        return self.model.transform(feats).select(
            *keep, p.alias("probability"), F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction")
        )


def deposit_batch_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Score every current call, answered or not, with the saved tuned model;
    the scores are written as a table."""
    bundle = scoring_bundle(spark, base)
    calls = normalise(latest(raw_calls(spark, base)))
    return save_table(bundle.score(calls), spark, "deposit_scores")

