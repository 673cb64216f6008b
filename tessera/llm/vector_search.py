"""Exact top-k search by inner product with segment statistics.

Vectors are cut into segments, and each segment is summed up by its mean and
deviation.  For one segment of length L the distance of two vectors is at least
L * ((difference of means)^2 + (difference of deviations)^2), so the statistics
bound the distance from below and the inner product from above.  The bounds are
taken over few long segments first and over more, shorter ones next; only pairs
that could still enter a query's top k are kept, and those get exact scores.

Queries and candidates are packed into blocks of fixed size, and each task
compares blocks, so neither side is broadcast or gathered.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import save_table

_LEVELS = (1, 4, 16)
_QUERY_ROWS, _CANDIDATE_ROWS = 1024, 4096


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that their
    squared differences add up to a lower bound of the squared distance."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    scale = [np.sqrt(p.shape[1]) for p in parts]
    return np.column_stack(
        [p.mean(axis=1) * s for p, s in zip(parts, scale, strict=True)]
        + [p.std(axis=1) * s for p, s in zip(parts, scale, strict=True)]
    )


def block_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
    floor: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of a block for every query: query row, id, score.

    Vectors hold integers and scores are exact.  Rows with a query's own id are
    no candidates for it; ties go to the smaller id.  Scores below a query's
    ``floor`` need not be found.
    """
    q, c = queries.astype(np.float64), candidates.astype(np.float64)
    norms = np.sqrt((q * q).sum(axis=1) * (c * c).sum(axis=1).max(initial=0))
    own = query_ids[:, None] == ids[None, :]
    # With both norms known, a lower bound of the squared distance is an upper
    # bound of the inner product: the inner product of the statistics.
    stats = [(segment_statistics(q, n), segment_statistics(c, n)) for n in _LEVELS]
    k = min(k, len(ids))
    likely = np.where(own, -np.inf, stats[-1][0] @ stats[-1][1].T)
    likely = np.argpartition(-likely, k - 1, axis=1)[:, :k]
    # Exact scores of k promising candidates: no lower score can be among the k best.
    scores = np.einsum("qd,qkd->qk", queries, candidates[likely]).astype(np.float64)
    scores[np.take_along_axis(own, likely, axis=1)] = -np.inf
    lowest_wanted = scores.min(axis=1) if floor is None else np.maximum(scores.min(axis=1), floor)
    threshold = lowest_wanted - 1e-9 * norms - 1e-6
    alive = ~own
    for of_q, of_c in stats:
        alive &= of_q @ of_c.T >= threshold[:, None]
    # Exact scores for the candidates that any query still needs.
    left = np.flatnonzero(alive.any(axis=0))
    # Whole numbers below 2^53 are exact as doubles, whose products are much faster.
    exact = (q @ c[left].T) if norms.max(initial=0) < 1 << 52 else queries @ candidates[left].T
    lowest = np.finfo(np.float64).min if exact.dtype == np.float64 else np.iinfo(np.int64).min
    exact = np.where(alive[:, left], exact, lowest)
    k = min(k, len(left))
    if not k:
        return np.zeros(0, np.int64), ids[:0], np.zeros(0, np.int64)
    row, col = np.nonzero((exact >= np.partition(exact, -k, axis=1)[:, -k, None]) & (exact > lowest))
    score, found = exact[row, col].astype(np.int64), ids[left[col]]
    order = np.lexsort((found, -score, row))
    best = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
    return row[best], found[best], score[best]


def _blocks(df: DataFrame, rows: int, names: tuple[str, str]) -> DataFrame:
    """Vectors (id, vector) packed into blocks of at most ``rows`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                part = whole.slice(at, rows)
                yield pa.RecordBatch.from_arrays([pa.array([c.to_pylist()]) for c in part.columns], list(names))

    return df.mapInArrow(run, f"{names[0]} array<bigint>, {names[1]} array<array<bigint>>")


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


class _Best:
    """The best candidates so far for a block of queries; the worst of them bounds what comes next."""

    def __init__(self, query_ids: list[int], queries: list[list[int]], k: int) -> None:
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.found = [np.zeros(0, np.int64)] * 3  # query row, id, score

    def is_of(self, query_ids: list[int], queries: list[list[int]]) -> bool:
        return query_ids == self.query_ids and queries == self.queries

    def add(self, ids: list[int], candidates: list[list[int]]) -> None:
        width = max(1, *map(len, self.queries + candidates))
        row, _, score = self.found
        floor = np.full(len(self.queries), -np.inf)
        full = np.flatnonzero(np.bincount(row, minlength=len(floor)) == self.k)
        floor[full] = score[np.searchsorted(row, full, side="right") - 1]
        new = block_top_k(
            np.array(self.query_ids), _matrix(self.queries, width), np.array(ids), _matrix(candidates, width), self.k, floor
        )
        row, found, score = (np.concatenate(x) for x in zip(self.found, new, strict=True))
        order = np.lexsort((found, -score, row))
        row = row[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < self.k
        self.found = [row[keep], found[order][keep], score[order][keep]]

    def rows(self) -> pa.RecordBatch:
        row, found, score = self.found
        of = np.array([zlib.crc32(repr(v).encode()) for v in self.queries], dtype=np.int64)
        columns = [np.array(self.query_ids, dtype=np.int64)[row], of[row], found, score]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "of", "id", "score"])


def search(
    vectors: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: int = 256,
    k: int = 5,
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    Components are turned into floor(``scale`` * x).  Returns query_id, rank
    (from 1), ``key`` and score; ties go to the smaller id.  Vectors that are
    null or hold null or non-finite components take no part.  Vectors of unequal
    length compare as if the shorter one went on with zeros.  Rows with the
    query's own id are no candidates; a repeated query row is answered once.
    """
    spark = vectors.sparkSession
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    kept = vectors.where(usable & F.col(key).isNotNull())
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = kept.select(F.col(key).cast("long").alias("id"), whole.alias("v"), is_query.alias("is_query"))
    rows = save_table(rows, spark, "whole-vectors")
    asked = rows.where("is_query").select("id", "v").distinct()
    parts = -(-asked.count() // _QUERY_ROWS) or 1
    queries = _blocks(asked.repartition(parts), _QUERY_ROWS, ("query_ids", "queries"))
    candidates = _blocks(rows.select("id", "v"), _CANDIDATE_ROWS, ("ids", "candidates"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block of queries meets one block of candidates after the other.
        best = None
        for batch in batches:
            for pair in batch.to_pylist():
                if best is None or not best.is_of(pair["query_ids"], pair["queries"]):
                    if best is not None:
                        yield best.rows()
                    best = _Best(pair["query_ids"], pair["queries"], k)
                best.add(pair["ids"], pair["candidates"])
        if best is not None:
            yield best.rows()

    # Few packed blocks meet here, not rows: each pair of blocks is one comparison.
    found = queries.crossJoin(candidates).mapInArrow(compare, "query_id long, of long, id long, score long")
    best = Window.partitionBy("query_id", "of").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
