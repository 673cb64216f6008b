"""Table profiling: summaries, frequencies, distinct counts, correlations,
histograms, 2-D densities and quantiles.

Each profile is one or two passes of ``agg`` over the table.  Statistics for
many columns are computed side by side in one aggregate and turned into rows
afterwards with ``inline``, so adding a column adds no extra scan.  Where a
second pass needs first-pass values (histogram ranges), the first pass gives
one small row that joins back as a broadcast of a fixed, tiny size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def columns_of_type(df: DataFrame, types: Sequence[type]) -> list[str]:
    """Columns whose type is exactly one of ``types`` (``int`` excludes ``bigint``)."""
    return [f.name for f in df.schema.fields if type(f.dataType) in tuple(types)]


def _rows(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of every column, one row per column.

    Numeric columns fill ``mean``, ``stddev``, ``min_num`` and ``max_num``;
    string columns fill ``min_text`` and ``max_text`` (code-point order).
    ``stddev`` is null when fewer than two values are present.

    Moments are taken of each value minus the column minimum (a scalar
    subquery; Spark merges all of them into one extra aggregate), so large
    offsets such as 15-digit ids keep full double precision.
    """
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c)
        numeric = isinstance(types[c], NUMERIC_TYPES)
        aggs.append(F.count(col).alias(f"n{i}"))
        if numeric:
            d = col.cast("double")
            shift = df.select(F.min(d)).scalar()
            aggs += [
                (F.avg(d - shift) + shift).alias(f"mean{i}"),
                F.stddev_samp(d - shift).alias(f"sd{i}"),
                F.min(d).alias(f"lo{i}"),
                F.max(d).alias(f"hi{i}"),
            ]
        else:
            s = col.cast("string")
            aggs += [F.min(s).alias(f"lo{i}"), F.max(s).alias(f"hi{i}")]
    stats = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    structs = []
    for i, c in enumerate(columns):
        if isinstance(types[c], NUMERIC_TYPES):
            sd = F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}"))
            parts = [F.col(f"mean{i}"), sd, F.col(f"lo{i}"), F.col(f"hi{i}"), null_s, null_s]
        else:
            parts = [null_d, null_d, null_d, null_d, F.col(f"lo{i}"), F.col(f"hi{i}")]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                parts[0].alias("mean"),
                parts[1].alias("stddev"),
                parts[2].alias("min_num"),
                parts[3].alias("max_num"),
                parts[4].alias("min_text"),
                parts[5].alias("max_text"),
            )
        )
    return stats.select(_rows(structs))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max of numeric columns, one row per column."""
    return describe_columns(df, columns).select(
        "column_name",
        "count",
        "mean",
        "stddev",
        F.col("min_num").alias("min"),
        F.col("max_num").alias("max"),
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact frequency of every value of every listed column; null counts as a value.

    The columns are unpivoted inside the scan stage and partially aggregated
    before the shuffle, so the shuffle carries distinct values, not rows.
    """
    long = df.select(
        _rows([F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


SKETCH_TYPES = ("int", "bigint", "string", "binary")


def sketch_input(df: DataFrame, column: str) -> Column:
    """A column in a type the HLL sketch accepts; other types go through their
    text form, which keeps distinct values distinct."""
    kind = dict(df.dtypes)[column]
    return F.col(column) if kind in SKETCH_TYPES else F.col(column).cast("string")


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column, all columns in one pass.

    Uses DataSketches HLL sketches (relative standard error about
    1.04 / sqrt(2^lg_k), 0.8% at the default): compact, mergeable buffers that
    keep a wide aggregate cheap, where HyperLogLog++ at a comparable error
    needs far larger per-column buffers.
    """
    columns = list(columns or df.columns)
    stats = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(df, c), lg_k)).alias(f"d{i}") for i, c in enumerate(columns)]
    )
    return stats.select(
        _rows(
            [
                F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("double").alias("distinct_values"))
                for i, c in enumerate(columns)
            ]
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, the diagonal included.

    Each pair uses the rows where both values are present; r is null when
    either column is constant over those rows.  All pairs come from a single
    aggregate over the table.
    """
    columns = list(columns)
    aggs = []
    pairs = []
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            b = columns[j]
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            p = f"p{i}_{j}"
            aggs += [
                F.covar_samp(xa, xb).alias(f"{p}_cov"),
                F.stddev_samp(xa).alias(f"{p}_sa"),
                F.stddev_samp(xb).alias(f"{p}_sb"),
                F.min(xa).alias(f"{p}_loa"),
                F.max(xa).alias(f"{p}_hia"),
                F.min(xb).alias(f"{p}_lob"),
                F.max(xb).alias(f"{p}_hib"),
            ]
            pairs.append((a, b, p, i == j))
    stats = df.agg(*aggs)
    structs = []
    for a, b, p, diagonal in pairs:
        constant = (F.col(f"{p}_loa") == F.col(f"{p}_hia")) | (F.col(f"{p}_lob") == F.col(f"{p}_hib"))
        raw = F.try_divide(F.col(f"{p}_cov"), F.col(f"{p}_sa") * F.col(f"{p}_sb"))
        r = F.lit(1.0) if diagonal else F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))
        r = F.when(F.col(f"{p}_loa").isNull() | constant, F.lit(None).cast("double")).otherwise(r)
        structs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("r")))
        if not diagonal:
            structs.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), r.alias("r")))
    return stats.select(_rows(structs))


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        _rows([F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    ).where(F.col("v").isNotNull())


def equal_width_bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin of ``v`` among ``bins`` equal-width bins over [lo, hi]; the maximum
    goes to the last bin, and everything to bin 0 when lo = hi."""
    raw = F.floor(F.lit(float(bins)) * (v - lo) / (hi - lo))
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")


def column_histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts per column between its min and max, empty bins included."""
    columns = list(columns)
    long = _long_values(df, columns)
    ranges = long.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    # One row per listed column: a broadcast of fixed size.
    counted = (
        long.join(F.broadcast(ranges), "column_name")
        .withColumn("bin", equal_width_bin(F.col("v"), F.col("lo"), F.col("hi"), bins))
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = ranges.select(
        "column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    ).select(
        "column_name",
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
    )
    return (
        grid.join(counted, ["column_name", "bin"], "left")
        .select(
            "column_name",
            F.col("bin").cast("int").alias("bin"),
            "bin_lo",
            "bin_hi",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def pair_density(df: DataFrame, x: str, y: str, bins: int = 20, x_name: str = "x_bin", y_name: str = "y_bin") -> DataFrame:
    """Counts on a ``bins`` x ``bins`` equal-width grid over two columns; non-empty cells only."""
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    )
    # Ranges as scalar subqueries; Spark merges them into one aggregate job.
    xlo, xhi = pts.select(F.min("_x")).scalar(), pts.select(F.max("_x")).scalar()
    ylo, yhi = pts.select(F.min("_y")).scalar(), pts.select(F.max("_y")).scalar()
    return pts.groupBy(
        equal_width_bin(F.col("_x"), xlo, xhi, bins).alias(x_name),
        equal_width_bin(F.col("_y"), ylo, yhi, bins).alias(y_name),
    ).agg(F.count(F.lit(1)).alias("n"))


def grouped_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probs: Sequence[float],
    accuracy: int = 10000,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Approximate quantiles of ``value`` per group (Greenwald-Khanna sketches,
    merged map-side).  Each result is a value that occurs in the group; its rank
    error is at most 1/accuracy of the group size."""
    q = F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    if names is None:
        return out.select(
            group, "n", F.posexplode("_q").alias("_i", value)
        ).select(group, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("q"), value)
    return out.select(group, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
