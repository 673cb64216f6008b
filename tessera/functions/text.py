"""Column expressions for plain text: tokens, case and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line: Column | str) -> Column:
    """Split at every single space (U+0020).  A line with s spaces gives s+1
    tokens; empty tokens, tabs, punctuation and case are kept."""
    return F.split(_col(line), " ", -1)


def token_count(line: Column | str) -> Column:
    """Number of space tokens of a line, without materialising them."""
    c = _col(line)
    return (F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit(""))) + 1).cast("long")


def upper_case(text: Column | str) -> Column:
    """Full Unicode upper case ('ß' becomes 'SS')."""
    return F.upper(_col(text))


def normalise_category(text: Column | str) -> Column:
    """Category text with surrounding white space trimmed and lower-cased."""
    return F.lower(F.trim(_col(text), F.lit(WHITE_SPACE)))


def char_count(text: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(text))
