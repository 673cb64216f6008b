"""CSV sink and schema reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header at a new ``path``.

    Nulls become empty fields, quotes inside values are doubled, text is quoted
    where needed, and surrounding spaces are kept.  Times are written in UTC with
    microseconds.  Each task writes its own
    part file with a header.
    """
    (
        df.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timeZone", "UTC")
        .csv(path)
    )


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(position, column_name, inferred_type) for each column of ``df``, in order."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, inferred_type string")
