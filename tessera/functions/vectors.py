"""Column expressions over MLlib vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def unpack_vector(vector: Column | str, names: Sequence[str]) -> list[Column]:
    """Vector elements 0, 1, ... as double columns named ``names``
    (JVM-side, no Python UDF)."""
    arr = vector_to_array(F.col(vector) if isinstance(vector, str) else vector)
    return [arr[i].alias(n) for i, n in enumerate(names)]
