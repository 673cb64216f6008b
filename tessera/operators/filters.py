"""Row filters and positional projections over parsed records.

Each is a ``Column`` predicate applied with ``where``, so Catalyst can push it
towards the scan and fuse it with the parsing projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.delimited import parse_double


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_equals(df: DataFrame, column: Column | str, value: str) -> DataFrame:
    """Rows whose value equals ``value`` exactly (case and spaces matter; null never matches)."""
    return df.where(_col(column) == F.lit(value))


def filter_not_equals(df: DataFrame, column: Column | str, value: str) -> DataFrame:
    """Rows whose value is anything but ``value``; nulls and empty values are kept."""
    return df.where(~_col(column).eqNullSafe(F.lit(value)))


def filter_greater_than(df: DataFrame, column: Column | str, bound: float) -> DataFrame:
    """Rows whose text value is a decimal number strictly above ``bound``;
    values that are not numbers are left out."""
    return df.where(parse_double(_col(column)) > F.lit(bound))


def filter_not_contains(df: DataFrame, column: Column | str, marker: str) -> DataFrame:
    """Rows whose text does not contain ``marker`` anywhere."""
    return df.where(~_col(column).contains(marker))


def key_value_pairs(fields: DataFrame, key: Column, value: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two-column (key, value) records picked from each row, with ``keep`` columns."""
    return fields.select(*keep, key.alias("key"), value.alias("value"))
