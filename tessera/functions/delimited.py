"""Column expressions for delimited text lines.

Everything here is a built-in Spark expression, so parsing runs inside the
JVM under whole-stage code generation with no Python worker in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma that is followed by an even number of quote marks up to the end of
# the line, i.e. a comma outside double-quoted text.  The quantifiers are
# possessive: a run of non-quote characters can never give a quote back, so
# backtracking cannot change a match and is skipped.
QUOTED_COMMA = ',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# A whole number: optional sign and digits.

# The text that stands for a missing value in the airport export.
NULL_MARKER = "\\N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """Drop one trailing carriage return (a CRLF file read as LF lines)."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one of white space only."""
    return _col(line).rlike("\\A\\s*\\z")


def split_quoted(line: Column | str) -> Column:
    """Split at commas outside double quotes; quote marks and empty fields are kept."""
    return F.split(_col(line), QUOTED_COMMA, -1)


def split_plain(line: Column | str, delimiter: str = ",") -> Column:
    """Split at every occurrence of ``delimiter`` (taken literally), empty fields kept."""
    return F.split(_col(line), _regex_escape(delimiter), -1)


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-/" else ch for ch in text)


def field(fields: Column | str, i: int) -> Column:
    """Field ``i`` (from 0) of a split line, or null when the line is shorter."""
    return F.get(_col(fields), i)


def unquote(value: Column | str) -> Column:
    """One field's value: a bare ``\\N`` is null; one pair of enclosing quotes is
    dropped and doubled quotes become one.  No trimming."""
    v = _col(value)
    inner = F.when(
        (F.length(v) >= 2) & v.startswith('"') & v.endswith('"'),
        v.substr(F.lit(2), F.length(v) - 2),
    ).otherwise(v)
    collapsed = F.when(inner.contains('""'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(inner)
    return F.when(v == NULL_MARKER, F.lit(None).cast("string")).otherwise(collapsed)


def is_decimal(text: Column | str) -> Column:
    """True when the text is a decimal number (no surrounding spaces)."""
    return F.coalesce(_col(text).rlike(DECIMAL_NUMBER), F.lit(False))


def parse_whole(text: Column | str, kind: str) -> Column:
    """Text of a number of whole value (``12``, ``12.0``) to the integer type
    ``kind``; null for any other text or a number that does not fit."""
    t = _col(text)
    exact = t.try_cast("decimal(38,10)")
    # The float tells fractions apart that are too small for the decimal's ten places.
    whole = is_decimal(t) & (exact == F.floor(exact)) & (t.try_cast("double") % 1 == 0)
    return F.when(whole, exact.try_cast(kind))


def parse_double(text: Column | str, strict: bool = False) -> Column:
    """Text to a 64-bit float.  Lenient by default: anything that is not a
    decimal number gives null.  ``strict=True`` fails the job on bad input."""
    t = _col(text)
    if strict:
        return t.cast("double")
    return F.when(is_decimal(t), t.try_cast("double"))


def format_fields(*values: Column | str, sep: str = ", ") -> Column:
    """Join values with ``sep``; a null value contributes an empty string."""
    return F.concat_ws(sep, *[F.coalesce(_col(v), F.lit("")) for v in values])
