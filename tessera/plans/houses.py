"""Jobs over ``house_lines``: a real-estate listing export, one row per line.

Fields are not quoted: ``MLS,Location,Price,Bedrooms,...``.  A line loses one
trailing CR; blank lines are skipped; every line containing ``Bedrooms`` is
dropped as a header (also a data line that happens to contain the word, so
the rule stays one substring test).  The rest split at every comma; a line parses if
it has at least 4 fields and its price (field 2, trimmed) is a decimal number.
Bedrooms stay the text as written, so ``3``, `` 3`` and ``3.0`` are
different keys.

Per-bedroom aggregates are one partial-aggregated ``groupBy``: the hot
bedroom count (a large share of listings) is combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.delimited import field, is_blank, is_decimal, parse_double, split_plain, strip_cr
from tessera.operators.aggregates import average_by_key, count_sum_by_key
from tessera.operators.profiling import grouped_quantiles
from tessera.operators.running import with_total_before
from tessera.sources.tables import read_table
from tessera.workspace import new_path, save_table

HEADER_MARKER = "Bedrooms"


def outcome(line: Column, fields: Column) -> Column:
    """Outcome of parsing one line, checked in order: blank, header, short,
    bad_price, parsed."""
    price = F.trim(field(fields, 2))
    return (
        F.when(is_blank(line), F.lit("blank"))
        .when(line.contains(HEADER_MARKER), F.lit("header"))
        .when(F.size(fields) < 4, F.lit("short"))
        .when(~is_decimal(price), F.lit("bad_price"))
        .otherwise(F.lit("parsed"))
    )


def classify_house_lines(lines: DataFrame) -> DataFrame:
    """Every line with its outcome and, for parsed lines, (mls, location, price, bedrooms)."""
    s = lines.select("line_id", "line", strip_cr("line").alias("_l"))
    # Catalyst does not inline a generator, so each line is split once.
    s = s.select("*", F.explode(F.array(split_plain("_l"))).alias("_f"))
    oc = outcome(F.col("_l"), F.col("_f"))
    ok = oc == "parsed"
    return s.select(
        "line_id",
        F.when(ok, field("_f", 0)).alias("mls"),
        F.when(ok, field("_f", 1)).alias("location"),
        F.when(ok, F.trim(field("_f", 2)).try_cast("double")).alias("price"),
        F.when(ok, field("_f", 3)).alias("bedrooms"),
        F.when(oc.isin("short", "bad_price"), F.col("line")).alias("line"),
        oc.alias("outcome"),
    )


def parsed_listings(lines: DataFrame) -> DataFrame:
    """(line_id, mls, location, price, bedrooms) of the lines that parse."""
    return classify_house_lines(lines).where(F.col("outcome") == "parsed").select(
        "line_id", "mls", "location", "price", "bedrooms"
    )


@dataclass
class ParsedListings:
    parsed: DataFrame
    quarantine: DataFrame
    counts: DataFrame
    path: str


def parse_house_lines(spark: SparkSession, lines: DataFrame) -> ParsedListings:
    """Parse listing lines in one pass; all outcomes are written together,
    partitioned by outcome, and read back as the parsed table, the quarantine
    (line_id, line, reason) and the per-outcome counts."""
    path = new_path(spark, "house_lines_parse")
    classified = classify_house_lines(lines)
    classified.write.partitionBy("outcome").parquet(path)
    stored = spark.read.schema(classified.schema).parquet(path)
    parsed = stored.where(F.col("outcome") == "parsed").select("line_id", "mls", "location", "price", "bedrooms")
    quarantine = stored.where(F.col("outcome").isin("short", "bad_price")).select(
        "line_id", "line", F.col("outcome").alias("reason")
    )
    counts = stored.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))
    return ParsedListings(parsed, quarantine, counts, path)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "house_lines")


def price_against_location(lines: DataFrame) -> DataFrame:
    """Price per square foot of every listing, and its ratio to the exact median of its location.

    Of lines that share an mls number the first one counts.
    """
    split = lines.select("line_id", strip_cr("line").alias("_l")).select("*", F.explode(F.array(split_plain("_l"))).alias("_f"))
    price, size = (parse_double(F.trim(field("_f", i))) for i in (2, 5))
    whole = (outcome(F.col("_l"), F.col("_f")) == "parsed") & (F.size("_f") == 8)
    priced = split.where(whole & (price > 0) & (size > 0)).select(
        "line_id", field("_f", 0).alias("mls"), F.struct(field("_f", 1).alias("location"), (price / size).alias("ppsf")).alias("home")
    )
    listings = priced.groupBy("mls").agg(F.min_by("home", "line_id").alias("home")).select("mls", "home.*", F.lit(1).alias("one"))
    # Places by price within a location, so that no task gathers a whole location to find its middle.
    placed = save_table(with_total_before(listings, "location", ["ppsf", "mls"], "one", "before"), lines.sparkSession, "priced-listings")
    sizes = placed.groupBy("location").agg(F.count("*").alias("n"))
    middle = (F.col("before") == F.floor((F.col("n") - 1) / 2)) | (F.col("before") == F.floor(F.col("n") / 2))
    medians = placed.join(sizes, "location").where(middle).groupBy("location").agg(F.avg("ppsf").alias("location_median"))
    return placed.join(medians, "location").select(
        "mls", "location", F.col("ppsf").alias("price_per_sqft"), "location_median", (F.col("ppsf") / F.col("location_median")).alias("ratio")
    )


def house_price_vs_location(spark: SparkSession, base: str) -> DataFrame:
    """Every listing's price per square foot against the median of its location."""
    return price_against_location(_lines(spark, base))


def house_lines_parse(spark: SparkSession, base: str) -> DataFrame:
    """Parsed (price, bedrooms) listings; header lines dropped, bad lines quarantined."""
    return parse_house_lines(spark, _lines(spark, base)).parsed


def average_price_by_bedrooms(spark: SparkSession, base: str) -> DataFrame:
    """Mean listing price per bedrooms text."""
    return average_by_key(parsed_listings(_lines(spark, base)), "bedrooms", "price", "avg_price")


def count_sum_price_by_bedrooms(spark: SparkSession, base: str) -> DataFrame:
    """Number and total of listing prices per bedrooms text."""
    return count_sum_by_key(parsed_listings(_lines(spark, base)), "bedrooms", "price", "n", "total_price")


def house_price_quantiles_by_bedrooms(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile price per bedrooms text."""
    return grouped_quantiles(
        parsed_listings(_lines(spark, base)), "bedrooms", "price", [0.5, 0.9], names=["p50", "p90"]
    )


def house_listing_quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Lines per parsing outcome: parsed, header, blank, short or bad_price."""
    return classify_house_lines(_lines(spark, base)).groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def bedrooms_format(text: Column) -> Column:
    """How a bedrooms value is written: plain digits, padded with spaces,
    a decimal with a zero fraction, empty, or something else."""
    return (
        F.when(text.rlike("^[0-9]+$"), F.lit("plain"))
        .when(text.rlike("^ *[0-9]+ *$"), F.lit("padded"))
        .when(text.rlike("^ *[0-9]+\\.0+ *$"), F.lit("decimal"))
        .when(F.trim(text) == "", F.lit("empty"))
        .otherwise(F.lit("other"))
    )


def house_bedrooms_formats(spark: SparkSession, base: str) -> DataFrame:
    """Parsed listings per way the bedrooms text is written, to size the
    cleaning a bedroom-count key needs."""
    listings = parsed_listings(_lines(spark, base))
    return listings.groupBy(bedrooms_format(F.col("bedrooms")).alias("format")).agg(F.count(F.lit(1)).alias("lines"))


# The listing rules in DuckDB SQL: (line_id, l, f, outcome) per line.
HOUSE_OUTCOMES_SQL = r"""
src AS (
  SELECT line_id, CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM house_lines),
split AS (SELECT line_id, l, string_split(l, ',') AS f FROM src),
outcomes AS (
  SELECT line_id, l, f,
         CASE WHEN regexp_full_match(l, '\s*') THEN 'blank'
              WHEN contains(l, 'Bedrooms') THEN 'header'
              WHEN len(f) < 4 THEN 'short'
              WHEN NOT regexp_full_match(trim(f[3]), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'bad_price'
              ELSE 'parsed' END AS outcome
  FROM split),
parsed AS (
  SELECT line_id, f[1] AS mls, f[2] AS location, CAST(trim(f[3]) AS DOUBLE) AS price, f[4] AS bedrooms
  FROM outcomes WHERE outcome = 'parsed')
"""

HOUSE_LINES_PARSE_SQL = "WITH " + HOUSE_OUTCOMES_SQL + "SELECT * FROM parsed"

AVERAGE_PRICE_BY_BEDROOMS_SQL = (
    "WITH " + HOUSE_OUTCOMES_SQL + "SELECT bedrooms, sum(price) / count(price) AS avg_price FROM parsed GROUP BY bedrooms"
)

COUNT_SUM_PRICE_BY_BEDROOMS_SQL = (
    "WITH "
    + HOUSE_OUTCOMES_SQL
    + "SELECT bedrooms, count(price)::BIGINT AS n, sum(price) AS total_price FROM parsed GROUP BY bedrooms"
)

HOUSE_BEDROOMS_FORMATS_SQL = (
    "WITH "
    + HOUSE_OUTCOMES_SQL
    + r"""
SELECT CASE WHEN regexp_full_match(bedrooms, '[0-9]+') THEN 'plain'
            WHEN regexp_full_match(bedrooms, ' *[0-9]+ *') THEN 'padded'
            WHEN regexp_full_match(bedrooms, ' *[0-9]+\.0+ *') THEN 'decimal'
            WHEN trim(bedrooms) = '' THEN 'empty'
            ELSE 'other' END AS format,
       count(*)::BIGINT AS lines
FROM parsed GROUP BY 1
"""
)

HOUSE_LISTING_QUARANTINE_SUMMARY_SQL = (
    "WITH " + HOUSE_OUTCOMES_SQL + "SELECT outcome, count(*)::BIGINT AS lines FROM outcomes GROUP BY outcome"
)

HOUSE_PRICE_VS_LOCATION_SQL = r"""
WITH src AS (SELECT line_id, CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS l FROM house_lines),
f AS (SELECT line_id, string_split(l, ',') AS f FROM src WHERE NOT contains(l, 'Bedrooms')),
ok AS (SELECT line_id, f[1] AS mls, f[2] AS location, CAST(trim(f[3]) AS DOUBLE) / CAST(trim(f[6]) AS DOUBLE) AS p FROM f
       WHERE len(f) = 8 AND regexp_full_match(trim(f[3]), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         AND regexp_full_match(trim(f[6]), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         AND TRY_CAST(trim(f[3]) AS DOUBLE) > 0 AND TRY_CAST(trim(f[6]) AS DOUBLE) > 0
       QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_id) = 1)
SELECT mls, location, p AS price_per_sqft, median(p) OVER (PARTITION BY location) AS location_median,
       p / median(p) OVER (PARTITION BY location) AS ratio FROM ok
"""
