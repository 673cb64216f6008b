"""Sources: stored tables, text lines, CSV (inferred or all-string) and local lists."""

from tessera.sources.tables import (
    read_csv_inferred,
    read_csv_strings,
    read_line_column,
    read_table,
    read_text_lines,
    table_path,
    values,
)

__all__ = [
    "read_csv_inferred",
    "read_csv_strings",
    "read_line_column",
    "read_table",
    "read_text_lines",
    "table_path",
    "values",
]
