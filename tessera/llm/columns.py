"""New columns computed in Python workers, whatever the table's other columns are called."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Compute = Callable[[list[pa.Array]], list[pa.Array]]


def with_computed(
    df: DataFrame, sources: list[str], added: dict[str, T.DataType], make: Callable[[], Compute], rows: int = 1 << 16
) -> DataFrame:
    """``df`` with the columns ``added``, computed from its columns ``sources``.

    ``make`` is called once per task and returns the function that turns the
    source arrays of at most ``rows`` rows into the new ones.  Existing columns
    with a new one's name are replaced, also if they are sources.
    """
    read = [df.columns.index(c) for c in sources]
    keep = [i for i, c in enumerate(df.columns) if c not in added]
    schema = T.StructType([*(df.schema.fields[i] for i in keep), *(T.StructField(n, t) for n, t in added.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                part = whole.slice(at, rows)
                new = compute([part.column(i) for i in read])
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in keep), *new], schema.names)

    return df.mapInArrow(run, schema)


def unused(columns: Sequence[str], name: str) -> str:
    """``name``, with underscores before it until no column is called so."""
    while name.lower() in {c.lower() for c in columns}:
        name = f"_{name}"
    return name
