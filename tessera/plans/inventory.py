"""Row counts of the raw input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.schemas import RAW_TABLES
from tessera.sources.tables import read_table


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """One row per raw table with its number of rows, repeated rows included.

    Each count reads no column data: Parquet answers it from row-group
    metadata, and the per-table counts are unioned into one result.
    """
    counts = [
        read_table(spark, base, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows FROM {name}" for name in RAW_TABLES
)
