"""Keyed pseudo-random numbers for repeatable samples, splits and folds.

``randomSplit`` and ``sample`` draw per partition, so their result changes
when the input is repartitioned.  Here the draw is a pure function of the
row's key and a seed: the first 32 bits of ``md5("<seed>:<key>")`` divided by
2^32, a uniform number in [0, 1).  Any engine with ``md5`` computes the same
value, and different salts give independent draws for samples, splits and
folds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uniform(key: Column | str, seed: int | str, salt: str = "") -> Column:
    """A uniform draw in [0, 1) determined by ``key`` and ``seed`` alone."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}{seed}:"), k.cast("string"))
    top32 = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return top32 / F.lit(4294967296.0)


def keyed_uniform_sql(key_sql: str, seed: int | str, salt: str = "") -> str:
    """The same draw as SQL text for DuckDB, used by tests and reference queries."""
    return (
        f"(('0x' || substr(md5('{salt}{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"
        f" / 4294967296.0)"
    )
