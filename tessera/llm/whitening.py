"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows form a tall matrix X.  Starting from a unit vector v, products
u = Xv and v = X'u alternate; each is made orthogonal to all earlier ones of its
kind.  They turn X into a small bidiagonal matrix, whose singular value
decomposition gives X's components and the deviations along them.

A u has an entry per row, so none is stored: each is X times a short vector w,
and one pass over the rows returns both the length of Xw and X'(Xw).  The latter
is also all that making a new u orthogonal needs, as u_j'(Xv) = (X'u_j)'v.  Only
such short vectors and matrices reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.workspace import save_table

_BLOCK_VALUES = 1 << 18
_EPSILON = np.finfo(float).eps


@dataclass
class Centre:
    """Exact mean of whole-numbered rows: ``whole`` + ``rest`` / ``rows`` in each dimension."""

    rows: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole).astype(np.float64) - self.rest / self.rows

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Exact sum of (rows * (x - mean))^2 of each row, as Python integers."""
        return ((self.rows * (x - self.whole).astype(object) - self.rest.astype(object)) ** 2).sum(axis=1)


@dataclass
class Bidiagonal:
    """X times ``right`` (orthonormal columns) is ``middle`` after an orthonormal matrix."""

    right: np.ndarray
    middle: np.ndarray

    def components(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``most`` unit components (columns) of X and its singular values, largest first.

        Components along which the rows do not vary are left out.
        """
        _, singular, turned = np.linalg.svd(self.middle)
        rank = int((singular > singular[:1] * _EPSILON * 64 * len(singular)).sum())
        keep = min(most, rank)
        return self.right @ turned[:keep].T, singular[:keep]


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int, most: int, squares: float) -> Bidiagonal:
    """Bidiagonalise a tall matrix X with ``width`` columns, known only by products.

    ``product(w)`` returns X'(Xw) and, last, the squared length of Xw; ``squares``
    is the sum of X's squared entries.  Ends early once the ``most`` largest
    components have settled and what is left of ``squares`` is too little to hide
    another one of their size; at the latest, after ``width`` steps, X is known
    completely.
    """
    draw = np.random.default_rng(0)
    v, longest = _orthogonal(draw.normal(size=width), np.zeros((0, width))), np.sqrt(squares)
    right, left, back = np.zeros((0, width)), np.zeros((0, width)), np.zeros((0, width))
    middle = np.zeros((width, width))
    for k in range(width):
        right = np.vstack([right, v])
        w = v
        for _ in range(2):  # back_j is X'u_j, so its product with w is that of u_j with Xw
            w = w - left.T @ (back @ w)
        found = product(w)
        length = np.sqrt(found[-1])
        seen = length > longest * _EPSILON * width
        z = found[:-1] / length if seen else np.zeros(width)
        left, back = np.vstack([left, w / length if seen else z]), np.vstack([back, z])
        middle[k, k] = length if seen else 0.0
        after = z - right.T @ (right @ z)
        after -= right.T @ (right @ after)
        step = np.linalg.norm(after)
        if k + 1 == width:
            break
        if step > longest * _EPSILON * width:
            middle[k, k + 1] = step
        else:  # nothing new that way: go on in any direction not yet taken
            step, after = 0.0, draw.normal(size=width)
        v = _orthogonal(after, right)
        if k + 1 >= most:
            turned, singular, _ = np.linalg.svd(middle[: k + 1, : k + 1])
            settled = step * np.abs(turned[k, :most]).max() <= _EPSILON * singular[0]
            if settled and squares - (singular**2).sum() < singular[most - 1] ** 2:
                break
    return Bidiagonal(right.T, middle[: len(right), : len(right)])


def _orthogonal(v: np.ndarray, to: np.ndarray) -> np.ndarray:
    for _ in range(3):
        v = v - to.T @ (to @ v)
        v = v / np.linalg.norm(v)
    return v


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The keys and the whole-numbered rows of every packed block."""
    for batch in batches:
        for keys, values in zip(batch.column(0), batch.column(1), strict=True):
            yield keys.values, np.frombuffer(values.as_buffer(), dtype="<i8").reshape(-1, width)


def _packed(df: DataFrame, width: int, scale: float) -> DataFrame:
    """Rows (key, vector) as blocks: their keys, and floor(``scale`` * entry) of all their entries."""
    rows = max(1, _BLOCK_VALUES // width)
    keys = T.StructField("keys", T.ArrayType(df.schema["key"].dataType))
    schema = T.StructType([keys, T.StructField("values", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                part = whole.slice(at, rows)
                lengths = part.column(1).value_lengths().to_numpy()
                out = np.zeros((part.num_rows, width), dtype="<i8")
                entries = part.column(1).flatten().to_numpy(zero_copy_only=False)
                out[np.arange(width) < lengths[:, None]] = np.floor(scale * entries)
                keys = pa.ListArray.from_arrays([0, part.num_rows], part.column(0))
                yield pa.RecordBatch.from_arrays([keys, pa.array([out.tobytes()])], ["keys", "values"])

    return df.mapInArrow(run, schema)


def _total(blocks: DataFrame, of: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> list:
    """The entries of the sum of ``of`` (a vector) over all blocks.  Each task adds up its own blocks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for _, x in _matrices(batches, width):
            sums = of(x) if sums is None else sums + of(x)
        if sums is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["at", "value"])

    parts = blocks.mapInArrow(run, f"at long, value {kind}")
    wide = "decimal(38,0)" if kind == "long" else kind
    return [r[1] for r in sorted(parts.groupBy("at").agg(F.sum(F.col("value").cast(wide))).collect())]


def _squared(centre: Centre, w: np.ndarray, x: np.ndarray) -> np.ndarray:
    """X'(Xw) and the squared length of Xw for the rows ``x``."""
    rows = centre.centred(x)
    u = rows @ w
    return np.append(u @ rows, u @ u)


def whiten(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: float = 64, most: int = 32
) -> DataFrame:
    """Every vector along the ``most`` strongest components of all, scaled to unit variance.

    Entries are turned into floor(``scale`` * entry) first.  Returns a row per
    vector and component: ``key``, component (from 1), n (the vectors), deviation
    (sum over dimensions of (n * entry - their sum)^2, exact), whitened, explained
    (the component's share of the variance) and identity_error (how far the
    covariance of all whitened values is from the identity, at most, in any entry).

    Vectors that are null or hold null or non-finite entries take no part.
    Shorter vectors go on with zeros.  Repeated rows count as often as they occur.
    Components along which nothing varies are left out, so equal vectors alone, or
    no vectors, give an empty result.
    """
    spark = vectors.sparkSession
    usable = F.forall(vector, lambda e: e.isNotNull() & (F.abs(e.cast("double")) < float("inf")))
    rows = vectors.where(usable).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = save_table(_packed(rows, width, scale), spark, "vector-blocks")

    sums = _total(blocks, lambda x: np.append(x.sum(axis=0), len(x)), width, "long")
    n = int(sums[-1]) if sums else 1
    sums = [int(s) for s in sums[:-1]] or [0] * width
    centre = Centre(n, np.array([s // n for s in sums]), np.array([s % n for s in sums]))
    squares = sum(_total(blocks, lambda x: (centre.centred(x) ** 2).sum(axis=0), width, "double"))

    components, variance, error = np.zeros((width, 0)), np.zeros(0), 0.0
    if squares > 0:
        product = lambda w: np.array(_total(blocks, partial(_squared, centre, w), width, "double"))
        components, singular = bidiagonalise(product, width, min(most, width), squares).components(most)
        variance = singular**2 / n
        components = components / np.sqrt(variance)

        def outer(x: np.ndarray) -> np.ndarray:
            white = centre.centred(x) @ components
            return (white.T @ white).ravel() / n

        covariance = np.array(_total(blocks, outer, width, "double")).reshape(len(variance), -1)
        error = float(np.abs(covariance - np.eye(len(variance))).max())
    explained = variance * n / (squares or 1.0)
    fields = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    schema = T.StructType([T.StructField(key, rows.schema["key"].dataType), *T.StructType.fromDDL(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for keys, x in _matrices(batches, width):
            white, deviation = centre.centred(x) @ components, pa.array(centre.deviation(x), pa.decimal128(38, 0))
            at = np.repeat(np.arange(len(x)), k)
            columns = [
                keys.take(pa.array(at)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(at), n)),
                deviation.take(pa.array(at)),
                pa.array(white.ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(at), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return blocks.mapInArrow(run, schema)
