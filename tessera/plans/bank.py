"""Telemarketing calls for a term-deposit campaign: current state, profiling,
encoding and the labelled model rows.

``bank_contacts`` is an arrival log: late rows, correcting rows with the same
``contact_id`` and a later ``recorded_at``, and exact repeats.  The current
state of a call is its newest recorded version (:func:`latest_by_key`, a
map-side-combined ``max_by``).  Model rows are current calls with category
text trimmed and lower-cased and a ``yes``/``no`` deposit answer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.hashing import keyed_uniform_sql
from tessera.functions.text import normalise_category
from tessera.operators.dedup import latest_by_key
from tessera.operators.features import (
    OneHotLayout,
    category_index,
    feature_array,
    feature_names,
    frequency_labels,
    map_labels,
    one_hot_layout,
)
from tessera.operators.profiling import (
    approx_distinct,
    category_counts,
    column_histograms,
    columns_of_type,
    correlation_matrix,
    describe_numeric,
)
from tessera.operators.sampling import SPLIT_SALT, split_label
from tessera.sources.tables import read_table
from tessera.workspace import save_table

TEXT_COLUMNS = ("job", "marital", "education", "default", "housing", "loan", "contact", "month", "poutcome", "deposit")
ONE_HOT_COLUMNS = ("job", "marital", "education", "default", "housing", "loan", "contact", "poutcome")
NUMERIC_FEATURES = ("age", "balance", "duration", "campaign", "pdays", "previous")
INT_COLUMNS = ("age", "day", "duration", "campaign", "pdays", "previous")
RATE_COLUMNS = ONE_HOT_COLUMNS + ("month",)
ANSWERS = ("yes", "no")
SPLIT_SEED = 2018
TRAIN_SHARE = 0.7


def raw_calls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bank_contacts")


def latest(calls: DataFrame) -> DataFrame:
    """One row per contact_id: the version with the greatest recorded_at."""
    return latest_by_key(calls, ["contact_id"], "recorded_at")


def normalise(calls: DataFrame) -> DataFrame:
    """Category text trimmed and lower-cased."""
    return calls.select(*[normalise_category(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in calls.columns])


def model_rows(calls: DataFrame) -> DataFrame:
    """Current calls, normalised, with a yes/no deposit answer."""
    return normalise(latest(calls)).where(F.col("deposit").isin(*ANSWERS))


def bank_contacts_latest(spark: SparkSession, base: str) -> DataFrame:
    """Current state of each call: its latest recorded version, all columns unchanged."""
    return latest(raw_calls(spark, base))


def bank_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exact frequency of each raw value of each categorical column."""
    return category_counts(raw_calls(spark, base), TEXT_COLUMNS)


def approx_distinct_by_column(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ distinct-value estimate of every column (1% standard error), one pass."""
    return approx_distinct(raw_calls(spark, base))


def bank_numeric_describe(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the columns typed exactly int."""
    calls = raw_calls(spark, base)
    return describe_numeric(calls, columns_of_type(calls, [T.IntegerType]))


def bank_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r of every ordered pair of the int columns."""
    return correlation_matrix(raw_calls(spark, base), INT_COLUMNS)


def bank_column_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Ten equal-width bin counts per int column, empty bins included."""
    return column_histograms(raw_calls(spark, base), INT_COLUMNS, 10)


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Rows, rows recorded 24 hours or more after the call, and the largest
    lag in hours, per UTC month of the call."""
    calls = raw_calls(spark, base)
    lag = F.unix_micros("recorded_at") - F.unix_micros("contacted_at")
    return calls.groupBy(F.trunc(utc_date("contacted_at"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag >= F.lit(86_400_000_000), 1)).alias("late_rows"),
        (F.max(lag) / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
    )


def deposit_rate_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Calls, deposits and deposit rate per value of each categorical feature."""
    rows = model_rows(raw_calls(spark, base))
    is_yes = (F.col("deposit") == "yes").cast("long")
    long = rows.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), is_yes.alias("yes"))
                    for c in RATE_COLUMNS
                ]
            )
        )
    )
    return (
        long.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("yes").alias("deposits"))
        .withColumn("rate", F.col("deposits") / F.col("calls"))
    )


def no_deposit_chance_by_job(spark: SparkSession, base: str) -> DataFrame:
    """Per job, the chance that one call in each month of the year brings no deposit."""
    rate = F.avg((F.col("deposit") == "yes").cast("double"))
    rows = model_rows(raw_calls(spark, base)).where("month is not null")
    monthly = rows.groupBy("job", "month").agg((1 - rate).alias("none"))
    return monthly.groupBy("job").agg(F.count("*").alias("months"), F.product("none").alias("no_deposit_chance"))


def bank_contact_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Per month of the call: corrected calls, their mean number of versions, and
    how often a deposit answer flipped, to size the correcting stream."""
    answer = normalise_category("deposit")
    calls = raw_calls(spark, base).select(
        "contact_id", "recorded_at", "contacted_at", F.when(answer.isin(*ANSWERS), answer).alias("answer")
    )
    versions = calls.dropDuplicates(["contact_id", "recorded_at"])
    earlier = Window.partitionBy("contact_id").orderBy("recorded_at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last("answer", ignorenulls=True).over(earlier)
    per_call = (
        versions.withColumn("flip", F.col("answer") != before)
        .groupBy("contact_id")
        .agg(
            F.max_by("contacted_at", "recorded_at").alias("contacted_at"),
            F.count("*").alias("versions"),
            F.count_if("flip").alias("flips"),
        )
    )
    corrected = F.col("versions") > 1
    return per_call.groupBy(F.trunc(utc_date("contacted_at"), "month").alias("month_start")).agg(
        F.count("*").alias("calls"),
        F.count_if(corrected).alias("corrected_calls"),
        F.avg(F.when(corrected, F.col("versions"))).alias("versions_per_corrected_call"),
        F.sum("flips").alias("deposit_flips"),
    )


def bank_category_index(spark: SparkSession, base: str) -> DataFrame:
    """Index of each categorical feature value by descending frequency over model rows."""
    return category_index(model_rows(raw_calls(spark, base)), ONE_HOT_COLUMNS).select(
        "column_name", "value", "n", "idx"
    )


def bank_one_hot_encoding(spark: SparkSession, base: str) -> DataFrame:
    """One-hot layout of the categorical features: slot per value, rarest dropped."""
    return one_hot_layout(category_index(model_rows(raw_calls(spark, base)), ONE_HOT_COLUMNS))


def deposit_label_index(spark: SparkSession, base: str) -> DataFrame:
    """Label per deposit answer: 0.0 for the more frequent, 1.0 for the rarer."""
    counts = model_rows(raw_calls(spark, base)).groupBy("deposit").agg(F.count(F.lit(1)).alias("n"))
    # At most two rows: the answers.
    order = Window.orderBy(F.col("n").desc(), F.col("deposit"))
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def split_column() -> F.Column:
    return split_label("contact_id", [TRAIN_SHARE, 1 - TRAIN_SHARE], ["train", "test"], SPLIT_SEED)


def bank_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Repeatable 70/30 split of model rows from contact_id and seed 2018."""
    return model_rows(raw_calls(spark, base)).select("contact_id", split_column().alias("split"))


@dataclass
class BankFeatures:
    """Model rows with label, split and feature array, plus the fitted encoders."""

    table: DataFrame
    layout: OneHotLayout
    labels: dict[str, float]
    names: list[str]


def encode(rows: DataFrame, layout: OneHotLayout, labels: dict[str, float]) -> DataFrame:
    """(contact_id, label, split, features) for normalised call rows."""
    return rows.select(
        "contact_id",
        map_labels("deposit", labels).alias("label"),
        split_column().alias("split"),
        feature_array(layout, NUMERIC_FEATURES).alias("features"),
    )


def build_features(spark: SparkSession, calls: DataFrame) -> BankFeatures:
    """Fit the encoders on all model rows and write the encoded rows once, so
    every later fit reads the stored table instead of recomputing the plan."""
    rows = save_table(model_rows(calls), spark, "bank_model_rows")
    layout = OneHotLayout.fit(rows, ONE_HOT_COLUMNS)
    labels = frequency_labels(rows, "deposit")
    table = save_table(encode(rows, layout, labels), spark, "bank_features")
    return BankFeatures(table, layout, labels, feature_names(layout, NUMERIC_FEATURES))


def bank_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Label and feature array per labelled call."""
    return build_features(spark, raw_calls(spark, base)).table.select("contact_id", "label", "features")


# Reference SQL (DuckDB).
LATEST_CALLS_SQL = """
latest AS (
  SELECT * FROM bank_contacts
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY recorded_at DESC) = 1),
model AS (
  SELECT contact_id, age, lower(trim(job, ' \t\n\x0b\f\r')) AS job, lower(trim(marital, ' \t\n\x0b\f\r')) AS marital,
         lower(trim(education, ' \t\n\x0b\f\r')) AS education, lower(trim("default", ' \t\n\x0b\f\r')) AS "default", balance,
         lower(trim(housing, ' \t\n\x0b\f\r')) AS housing, lower(trim(loan, ' \t\n\x0b\f\r')) AS loan, lower(trim(contact, ' \t\n\x0b\f\r')) AS contact, day,
         lower(trim(month, ' \t\n\x0b\f\r')) AS month, duration, campaign, pdays, previous, lower(trim(poutcome, ' \t\n\x0b\f\r')) AS poutcome,
         lower(trim(deposit, ' \t\n\x0b\f\r')) AS deposit, contacted_at, recorded_at
  FROM latest WHERE lower(trim(deposit, ' \t\n\x0b\f\r')) IN ('yes', 'no'))
"""

BANK_CONTACTS_LATEST_SQL = "WITH " + LATEST_CALLS_SQL + "SELECT * FROM latest"


def _unpivot_sql(columns, source: str, extra: str = "") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value{extra} FROM {source}" for c in columns
    )


BANK_CATEGORY_COUNTS_SQL = (
    "SELECT column_name, value, count(*)::BIGINT AS n FROM ("
    + _unpivot_sql(TEXT_COLUMNS, "bank_contacts")
    + ") GROUP BY column_name, value"
)

BANK_CATEGORY_INDEX_SQL = (
    "WITH "
    + LATEST_CALLS_SQL
    + ", c AS (SELECT column_name, value, count(*)::BIGINT AS n FROM ("
    + _unpivot_sql(ONE_HOT_COLUMNS, "model")
    + ") WHERE value IS NOT NULL GROUP BY column_name, value)"
    + " SELECT column_name, value, n,"
    + " (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1)::INTEGER AS idx FROM c"
)

BANK_ONE_HOT_ENCODING_SQL = (
    "WITH "
    + LATEST_CALLS_SQL
    + ", c AS (SELECT column_name, value, count(*)::BIGINT AS n FROM ("
    + _unpivot_sql(ONE_HOT_COLUMNS, "model")
    + ") WHERE value IS NOT NULL GROUP BY column_name, value),"
    + " i AS (SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1)::INTEGER AS idx,"
    + " count(*) OVER (PARTITION BY column_name) AS k FROM c)"
    + " SELECT column_name, value, idx, CASE WHEN idx < k - 1 THEN idx END::INTEGER AS slot, (k - 1)::INTEGER AS width FROM i"
)

DEPOSIT_RATE_BY_CATEGORY_SQL = (
    "WITH "
    + LATEST_CALLS_SQL
    + " SELECT column_name, value, count(*)::BIGINT AS calls, sum(yes)::BIGINT AS deposits,"
    + " sum(yes) / count(*) AS rate FROM ("
    + _unpivot_sql(RATE_COLUMNS, "model", ", CASE WHEN deposit = 'yes' THEN 1 ELSE 0 END AS yes")
    + ") GROUP BY column_name, value"
)

DEPOSIT_LABEL_INDEX_SQL = (
    "WITH "
    + LATEST_CALLS_SQL
    + " SELECT deposit, count(*)::BIGINT AS n,"
    + " (row_number() OVER (ORDER BY count(*) DESC, deposit) - 1)::DOUBLE AS label FROM model GROUP BY deposit"
)

BANK_TRAIN_TEST_SPLIT_SQL = (
    "WITH "
    + LATEST_CALLS_SQL
    + " SELECT contact_id, CASE WHEN "
    + keyed_uniform_sql("contact_id", SPLIT_SEED, SPLIT_SALT)
    + f" < {TRAIN_SHARE} THEN 'train' ELSE 'test' END AS split FROM model"
)

BANK_NUMERIC_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean,"
    f" CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, min({c})::DOUBLE AS min,"
    f" max({c})::DOUBLE AS max FROM bank_contacts"
    for c in INT_COLUMNS
)

BANK_COLUMN_HISTOGRAMS_SQL = (
    "WITH v AS ("
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS v FROM bank_contacts WHERE {c} IS NOT NULL" for c in INT_COLUMNS)
    + """),
r AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM v GROUP BY column_name),
c AS (SELECT column_name,
             CASE WHEN hi = lo THEN 0 ELSE least(floor(10.0 * (v - lo) / (hi - lo)), 9) END::INTEGER AS bin,
             count(*) AS n
      FROM v JOIN r USING (column_name) GROUP BY 1, 2),
g AS (SELECT column_name, lo, hi, unnest(range(0, 10))::INTEGER AS bin FROM r)
SELECT g.column_name, g.bin, lo + bin * (hi - lo) / 10.0 AS bin_lo, lo + (bin + 1) * (hi - lo) / 10.0 AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS n
FROM g LEFT JOIN c USING (column_name, bin)
"""
)

LATE_ARRIVALS_BY_MONTH_SQL = """
SELECT date_trunc('month', DATE '1970-01-01' + CAST(epoch_us(contacted_at) // 86400000000 AS INTEGER))::DATE
         AS month_start, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE recorded_at >= contacted_at + INTERVAL 24 HOUR)::BIGINT AS late_rows,
       max(epoch_us(recorded_at) - epoch_us(contacted_at)) / 3600000000.0 AS max_lag_hours
FROM bank_contacts GROUP BY 1
"""


def _correlation_sql() -> str:
    parts = []
    for a in INT_COLUMNS:
        for b in INT_COLUMNS:
            r = "1.0" if a == b else f"greatest(-1.0, least(1.0, covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b}))))"
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b,"
                f" CASE WHEN count(*) = 0 OR min({a}) = max({a}) OR min({b}) = max({b}) THEN NULL ELSE {r} END AS r"
                f" FROM bank_contacts WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
            )
    return "\nUNION ALL\n".join(parts)


BANK_CORRELATION_MATRIX_SQL = _correlation_sql()

NO_DEPOSIT_CHANCE_BY_JOB_SQL = (
    "WITH "
    + LATEST_CALLS_SQL
    + """, m AS (SELECT job, month, avg(CASE WHEN deposit = 'yes' THEN 0.0 ELSE 1.0 END) AS none
            FROM model WHERE month IS NOT NULL GROUP BY job, month)
SELECT job, count(*)::BIGINT AS months, product(none) AS no_deposit_chance FROM m GROUP BY job
"""
)

BANK_CONTACT_CORRECTIONS_SQL = """
WITH v AS (
  SELECT contact_id, recorded_at, any_value(contacted_at) AS contacted_at,
         any_value(lower(trim(deposit, ' \t\n\x0b\f\r'))) AS deposit
  FROM bank_contacts GROUP BY contact_id, recorded_at),
answers AS (
  SELECT contact_id, deposit <> lag(deposit) OVER (PARTITION BY contact_id ORDER BY recorded_at) AS flip
  FROM v WHERE deposit IN ('yes', 'no')),
flips AS (SELECT contact_id, count(*) FILTER (WHERE flip) AS flips FROM answers GROUP BY contact_id),
c AS (SELECT contact_id, arg_max(contacted_at, recorded_at) AS contacted_at, count(*) AS versions FROM v GROUP BY contact_id)
SELECT date_trunc('month', DATE '1970-01-01' + CAST(epoch_us(contacted_at) // 86400000000 AS INTEGER))::DATE AS month_start,
       count(*)::BIGINT AS calls, count(*) FILTER (WHERE versions > 1)::BIGINT AS corrected_calls,
       avg(versions) FILTER (WHERE versions > 1) AS versions_per_corrected_call,
       coalesce(sum(flips), 0)::BIGINT AS deposit_flips
FROM c LEFT JOIN flips USING (contact_id) GROUP BY 1
"""
