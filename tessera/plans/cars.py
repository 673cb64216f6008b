"""Car specifications: cleaning, sampling and profiling for clustering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import keyed_uniform_sql
from tessera.functions.text import normalise_category
from tessera.operators.dedup import one_per_key
from tessera.operators.profiling import pair_density
from tessera.operators.sampling import SAMPLE_SALT, keyed_sample
from tessera.sources.tables import read_table
from tessera.workspace import new_path

SAMPLE_SEED = 1
SAMPLE_FRACTION = 0.8


def normalised(cars: DataFrame) -> DataFrame:
    """One row per car with the name trimmed and lower-cased."""
    cols = [normalise_category(c).alias(c) if c == "name" else F.col(c) for c in cars.columns]
    return one_per_key(cars.select(*cols), ["car_id"])


@dataclass
class CleanCars:
    clean: DataFrame
    quarantine: DataFrame
    path: str


def clean_cars(spark: SparkSession, cars: DataFrame) -> CleanCars:
    """De-duplicate and normalise; cars without horsepower (needed for
    clustering) go to quarantine.  Both parts are written in one pass."""
    path = new_path(spark, "cars_load_clean")
    marked = normalised(cars).withColumn(
        "status", F.when(F.col("horsepower").isNotNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    )
    marked.write.partitionBy("status").parquet(path)
    stored = spark.read.schema(marked.schema).parquet(path)
    clean = stored.where(F.col("status") == "clean").select(*cars.columns)
    quarantine = stored.where(F.col("status") == "quarantined").select(
        *cars.columns, F.lit("horsepower is missing").alias("reason")
    )
    return CleanCars(clean, quarantine, path)


def load_clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean cars as a plan, without writing."""
    return normalised(read_table(spark, base, "cars")).where(F.col("horsepower").isNotNull())


def cars_load_clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean car table: one row per car, normalised name, horsepower present."""
    return clean_cars(spark, read_table(spark, base, "cars")).clean


def cars_sample(spark: SparkSession, base: str) -> DataFrame:
    """Repeatable sample keeping each clean car with probability 0.8."""
    kept = keyed_sample(load_clean(spark, base), "car_id", SAMPLE_FRACTION, SAMPLE_SEED)
    return kept.select("car_id", "horsepower", "weight")


def car_pair_density(spark: SparkSession, base: str) -> DataFrame:
    """Car counts on a 20 x 20 grid of horsepower against weight (raw rows)."""
    return pair_density(read_table(spark, base, "cars"), "horsepower", "weight", 20, "hp_bin", "weight_bin")


CARS_CLEAN_SQL = """
clean AS (
  SELECT DISTINCT car_id, mpg, cylinders, displacement, horsepower, weight, acceleration, year, origin,
         lower(trim(name, ' \t\n\x0b\f\r')) AS name
  FROM cars WHERE horsepower IS NOT NULL)
"""

CARS_LOAD_CLEAN_SQL = "WITH " + CARS_CLEAN_SQL + "SELECT * FROM clean"

CARS_SAMPLE_SQL = (
    "WITH "
    + CARS_CLEAN_SQL
    + "SELECT car_id, horsepower, weight FROM clean WHERE "
    + keyed_uniform_sql("car_id", SAMPLE_SEED, SAMPLE_SALT)
    + f" < {SAMPLE_FRACTION}"
)

CAR_PAIR_DENSITY_SQL = """
WITH p AS (SELECT horsepower::DOUBLE AS x, weight::DOUBLE AS y FROM cars
           WHERE horsepower IS NOT NULL AND weight IS NOT NULL),
b AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM p)
SELECT CASE WHEN xhi = xlo THEN 0 ELSE least(floor(20.0 * (x - xlo) / (xhi - xlo)), 19) END::INTEGER AS hp_bin,
       CASE WHEN yhi = ylo THEN 0 ELSE least(floor(20.0 * (y - ylo) / (yhi - ylo)), 19) END::INTEGER AS weight_bin,
       count(*)::BIGINT AS n
FROM p, b GROUP BY 1, 2
"""
