"""Column expressions: delimited fields, text tokens and keyed hashing."""

from tessera.functions.delimited import (
    QUOTED_COMMA,
    field,
    format_fields,
    is_blank,
    is_decimal,
    parse_double,
    parse_whole,
    split_plain,
    split_quoted,
    strip_cr,
    unquote,
)
from tessera.functions.hashing import keyed_uniform
from tessera.functions.text import (
    char_count,
    normalise_category,
    space_tokens,
    token_count,
    upper_case,
)

__all__ = [
    "QUOTED_COMMA",
    "char_count",
    "field",
    "format_fields",
    "is_blank",
    "is_decimal",
    "keyed_uniform",
    "normalise_category",
    "parse_double",
    "parse_whole",
    "space_tokens",
    "split_plain",
    "split_quoted",
    "strip_cr",
    "token_count",
    "unquote",
    "upper_case",
]
