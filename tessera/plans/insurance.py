"""Health-insurance policies: cleaning, profiling and regression features.

Cleaning normalises the category text (trimmed, lower-cased), collapses
repeated rows to one per ``policy_id`` and splits rows into a clean table and
a quarantine with the first rule each invalid row breaks.  Everything is one
scan plus one partial-aggregated de-duplication.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import normalise_category
from tessera.operators.dedup import one_per_key
from tessera.operators.profiling import describe_columns, grouped_quantiles
from tessera.sources.tables import read_table
from tessera.workspace import new_path, publish, published, save_table

CATEGORIES = ("sex", "smoker", "region")
FEATURES = ("age", "bmi", "smoker_idx", "sex_idx")


def rules() -> list[tuple[str, F.Column]]:
    """Validity rules in the order they are checked; the first broken rule is the reason."""
    return [
        ("age is missing or outside 1..120", ~F.coalesce(F.col("age").between(1, 120), F.lit(False))),
        ("bmi is missing or not above 0", ~F.coalesce(F.col("bmi") > 0, F.lit(False))),
        ("children is missing or negative", ~F.coalesce(F.col("children") >= 0, F.lit(False))),
        ("sex is not male or female", ~F.coalesce(F.col("sex").isin("male", "female"), F.lit(False))),
        ("smoker is not yes or no", ~F.coalesce(F.col("smoker").isin("yes", "no"), F.lit(False))),
        ("charges is missing or negative", ~F.coalesce(F.col("charges") >= 0, F.lit(False))),
    ]


def normalised(policies: DataFrame) -> DataFrame:
    """Category text trimmed and lower-cased, one row per policy."""
    cols = [normalise_category(c).alias(c) if c in CATEGORIES else F.col(c) for c in policies.columns]
    return one_per_key(policies.select(*cols), ["policy_id"])


def with_reason(policies: DataFrame) -> DataFrame:
    reason = F.lit(None).cast("string")
    for text, broken in reversed(rules()):
        reason = F.when(broken, F.lit(text)).otherwise(reason)
    return policies.withColumn("reason", reason)


@dataclass
class CleanPolicies:
    clean: DataFrame
    quarantine: DataFrame
    path: str


def clean_policies(spark: SparkSession, policies: DataFrame) -> CleanPolicies:
    """Normalise, de-duplicate and validate in one pass; clean rows and the
    quarantine are written together (partitioned by validity) and read back.
    The clean table replaces the one that :func:`stored_clean` finds, in any session."""
    path = new_path(spark, "insurance_load_clean")
    marked = with_reason(normalised(policies)).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    )
    marked.write.partitionBy("status").parquet(path)
    stored = spark.read.schema(marked.schema).parquet(path)
    clean = stored.where(F.col("status") == "clean").select(*policies.columns)
    quarantine = stored.where(F.col("status") == "quarantined").select(*policies.columns, "reason")
    publish(spark, "insurance_clean", f"{path}/status=clean")
    return CleanPolicies(clean, quarantine, path)


def stored_clean(spark: SparkSession) -> DataFrame | None:
    """The clean policies last written by :func:`clean_policies`; None if there are none."""
    path = published(spark, "insurance_clean")
    return None if path is None else spark.read.parquet(path).drop("reason")


def load_clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean policies as a plan, without writing (for jobs that only read them)."""
    return valid_policies(read_table(spark, base, "insurance_policies"))


def valid_policies(policies: DataFrame) -> DataFrame:
    """Normalised policies, one row each, that break no rule."""
    return with_reason(normalised(policies)).where(F.col("reason").isNull()).drop("reason")


def priceable_policies(policies: DataFrame) -> DataFrame:
    """As :func:`valid_policies`, but charges may be anything or missing."""
    kept = normalised(policies)
    for text, broken in rules():
        if not text.startswith("charges"):
            kept = kept.where(~broken)
    return kept


def insurance_load_clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean policy table; invalid rows go to quarantine with a reason."""
    return clean_policies(spark, read_table(spark, base, "insurance_policies")).clean


def insurance_describe(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of every column of the raw policy table."""
    return describe_columns(read_table(spark, base, "insurance_policies"))


def charges_by_smoker_region(spark: SparkSession, base: str) -> DataFrame:
    """Policies and mean charge per (smoker, region); a null region is its own group."""
    return load_clean(spark, base).groupBy("smoker", "region").agg(
        F.count(F.lit(1)).alias("policies"), F.avg("charges").alias("avg_charges")
    )


def charges_quantiles_by_smoker(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles of charges for smokers and non-smokers."""
    probs = [i / 10 for i in range(1, 10)]
    return grouped_quantiles(load_clean(spark, base), "smoker", "charges", probs)


def children_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """One-hot vector of the number of children, the number itself being the
    position; width is the largest value, which encodes as all zeros."""
    clean = save_table(load_clean(spark, base).select("policy_id", "children"), spark, "policy_children")
    encoder = OneHotEncoder(inputCol="children", outputCol="_v", dropLast=True)
    encoded = encoder.fit(clean).transform(clean)
    return encoded.select("policy_id", "children", vector_to_array("_v").alias("one_hot"))


def feature_pipeline(unseen: str = "error") -> Pipeline:
    """Index smoker and sex by descending frequency, then assemble
    [age, bmi, smoker_idx, sex_idx] unscaled.  ``unseen`` says what happens to
    values that the fitted rows did not have: error, skip or keep."""
    indexer = StringIndexer(
        inputCols=["smoker", "sex"],
        outputCols=["smoker_idx", "sex_idx"],
        stringOrderType="frequencyDesc",
        handleInvalid=unseen,
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[indexer, assembler])


def feature_vectors(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(policy_id, label, features vector, keep...) for clean policies."""
    model = feature_pipeline().fit(clean)
    return model.transform(clean).select("policy_id", F.col("charges").alias("label"), "features", *keep)


def insurance_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Regression label and [age, bmi, smoker_idx, sex_idx] per clean policy."""
    fv = feature_vectors(save_table(load_clean(spark, base), spark, "clean_policies"))
    return fv.select("policy_id", "label", vector_to_array("features").alias("features"))


CLEAN_POLICIES_SQL = """
clean AS (
  SELECT DISTINCT policy_id, age, lower(trim(sex, ' \t\n\x0b\f\r')) AS sex, bmi, children, lower(trim(smoker, ' \t\n\x0b\f\r')) AS smoker,
         lower(trim(region, ' \t\n\x0b\f\r')) AS region, charges
  FROM insurance_policies),
valid AS (
  SELECT * FROM clean
  WHERE age BETWEEN 1 AND 120 AND bmi > 0 AND children >= 0 AND sex IN ('male', 'female')
    AND smoker IN ('yes', 'no') AND charges >= 0)
"""

INSURANCE_LOAD_CLEAN_SQL = "WITH " + CLEAN_POLICIES_SQL + "SELECT * FROM valid"

CHARGES_BY_SMOKER_REGION_SQL = (
    "WITH "
    + CLEAN_POLICIES_SQL
    + "SELECT smoker, region, count(*)::BIGINT AS policies, avg(charges) AS avg_charges FROM valid GROUP BY smoker, region"
)

CHILDREN_ONE_HOT_SQL = (
    "WITH "
    + CLEAN_POLICIES_SQL
    + """
SELECT policy_id, children,
       list_transform(range(0, (SELECT max(children) FROM valid)),
                      lambda i: CASE WHEN i = children THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM valid
"""
)

INSURANCE_FEATURE_VECTORS_SQL = (
    "WITH "
    + CLEAN_POLICIES_SQL
    + """,
smoker_idx AS (SELECT smoker, row_number() OVER (ORDER BY count(*) DESC, smoker) - 1 AS i FROM valid GROUP BY smoker),
sex_idx AS (SELECT sex, row_number() OVER (ORDER BY count(*) DESC, sex) - 1 AS i FROM valid GROUP BY sex)
SELECT policy_id, charges AS label,
       [age::DOUBLE, bmi, s.i::DOUBLE, x.i::DOUBLE] AS features
FROM valid v JOIN smoker_idx s USING (smoker) JOIN sex_idx x USING (sex)
"""
)


def _describe_sql() -> str:
    numeric = ["policy_id", "age", "bmi", "children", "charges"]
    parts = []
    for c in ["policy_id", "age", "sex", "bmi", "children", "smoker", "region", "charges"]:
        if c in numeric:
            parts.append(
                f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean,"
                f" CASE WHEN count({c}) >= 2 THEN stddev_samp({c} - (SELECT min({c}) FROM insurance_policies)) END AS stddev,"
                f" min({c})::DOUBLE AS min_num, max({c})::DOUBLE AS max_num,"
                f" NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM insurance_policies"
            )
        else:
            parts.append(
                f"SELECT '{c}', count({c})::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,"
                f" min({c}), max({c}) FROM insurance_policies"
            )
    return "\nUNION ALL\n".join(parts)


INSURANCE_DESCRIBE_SQL = _describe_sql()
