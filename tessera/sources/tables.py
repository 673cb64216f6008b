"""Readers for stored tables, text files, CSV files and local lists."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.schemas import RAW_TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table stored as Parquet under ``base``.

    Known tables are read with their declared schema, so a column that drifts
    in type fails at the scan; Parquet then prunes columns and pushes filters
    into the reader for whatever the job selects.
    """
    reader = spark.read
    schema = RAW_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def table_version(spark: SparkSession, base: str, name: str) -> str:
    """Changes whenever a file of a stored table is added, removed or rewritten."""
    files = spark.read.parquet(table_path(base, name)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    one = F.xxhash64("file_path", "file_size", "file_modification_time")
    row = files.distinct().agg(F.count("*"), F.bit_xor(one)).first()
    return f"{row[0]}-{row[1]}"


def read_line_column(spark: SparkSession, base: str, name: str, column: str = "line") -> DataFrame:
    """Only the text column of a stored line table, read with a one-column
    string schema (the scan reads nothing else)."""
    return spark.read.schema(f"`{column}` string").parquet(table_path(base, name))


def read_text_lines(spark: SparkSession, path: str, *folders: str) -> DataFrame:
    """One row per line of a text file or folder (``value`` string), blank lines kept.

    ``folders`` names the keys of sub-folders ``key=value``, which become string columns.
    """
    schema = ", ".join(f"`{c}` string" for c in ("value", *folders))
    return spark.read.schema(schema).text(path)


def read_csv_inferred(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header; column types inferred from a full scan unless ``schema`` is given.

    Line breaks inside quoted values are kept, so each file is read by one task.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).option("samplingRatio", 1.0).csv(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header; every column stays a string; spaces and line breaks inside values are kept."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def values(spark: SparkSession, rows: Iterable[Sequence], schema: str | T.StructType) -> DataFrame:
    """Distribute a small local list (the DataFrame form of ``parallelize``)."""
    return spark.createDataFrame(list(rows), schema)
