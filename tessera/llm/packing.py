"""Packing tokenized documents into fixed-length sequences by sum of squares.

A document longer than a sequence is cut into full pieces and a rest.  Pieces
shorter than a sequence are placed one after another where, over all gap
sizes g, the sum of squares of the number of open sequences with gap g becomes
smallest.  That keeps a varied stock of gaps, so that later pieces fit exactly.

Pieces are dealt by a hash into groups of about ``group_tokens`` tokens, and
each group is packed by itself: memory is bounded by the group, and a lost task
repeats one group with the same result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.worker import kept
from tessera.workspace import save_table

_CACHED_CHUNKS = 1_000_000
_CLOSING = b".,;:!?#$%&*)"
_PIECES = "key long, piece int, start long, length long, ids_crc32 long"


class TokenBytes:
    """Token ids of texts as little-endian 32-bit integers.

    The tokenizer drops white space, joins no tokens across it and ignores case,
    so a text is encoded chunk by chunk and chunks that occur again are looked up.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {b"": b""}

    def encode(self, text: str) -> bytes:
        data = text.encode("utf-8")
        if b"<|" not in data:  # special tokens are told by their case
            data = data.lower()
        chunks = data.replace(b"\n", b" ").split(b" ")
        try:
            return b"".join(map(self.known.__getitem__, chunks))
        except KeyError:
            self._learn(chunks)
            return b"".join(map(self.known.__getitem__, chunks))

    def _learn(self, chunks: list[bytes]) -> None:
        if len(self.known) > _CACHED_CHUNKS:
            self.known = {b"": b""}
        known = self.known
        new = {c for c in chunks if c not in known}
        # Closing punctuation after a letter is a token run of its own.
        cores = {c: core for c in new if (core := c.rstrip(_CLOSING)) != c and core[-1:].isalpha()}
        self._encode(sorted((new - cores.keys() | {*cores.values(), *(c[len(w) :] for c, w in cores.items())}) - {b""}))
        for chunk, core in cores.items():
            known[chunk] = known[core] + known[chunk[len(core) :]]

    def _encode(self, chunks: list[bytes]) -> None:
        chunks = [c for c in chunks if c not in self.known]
        texts = [c.decode("utf-8") for c in chunks]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        begins = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)[:, 0]
        cuts = 4 * np.searchsorted(begins, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        ids = np.array(found.ids, dtype="<u4").tobytes()
        self.known.update(zip(chunks, (ids[a:b] for a, b in pairwise(cuts.tolist())), strict=True))


def token_pieces(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document: key, piece, start, length and a checksum of its ids.

    A document's ids are its text's and then ``end_id``; a null text counts as empty.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    step = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = kept(f"tokens of {tokenizer}", lambda: TokenBytes(tokenizer))
        for batch in batches:
            rows = []
            for k, t in zip(batch.column(0), batch.column(1), strict=True):
                ids = tokens.encode(t.as_py() or "") + end
                for i, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((k.as_py(), i, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["key", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select(F.col(key).cast("long"), text).mapInArrow(run, _PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, placed in the given order.

    ``count[g]`` open bins have a gap of g.  Placing a length s in a gap g turns
    it into g - s and changes the sum of squares by
    2 * (count[g - s] - count[g]) + 2; an exact fit closes the bin and changes
    it by 1 - 2 * count[g].  A new bin is opened only when no open one has room.
    Ties go to the smallest gap.
    """
    count = np.zeros(capacity + 1, dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    opened, never = 0, np.iinfo(np.int64).max
    for i, s in enumerate(lengths.tolist()):
        gaps = count[s:capacity]
        change = np.where(gaps > 0, 2 * (count[: capacity - s] - gaps) + 2, never)
        if len(change) and gaps[0]:
            change[0] = 1 - 2 * gaps[0]
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] < never:
            gap = s + best
            b = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, b = capacity, opened
            opened += 1
        bins[i], offsets[i] = b, capacity - gap
        if gap > s:
            open_bins[gap - s].append(b)
            count[gap - s] += 1
    return bins, offsets


def pack(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 1,
    capacity: int = 4096,
    group_tokens: int = 1 << 23,
) -> DataFrame:
    """Pack every document of ``docs`` into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``key``, piece (from 0), start (the document's
    tokens before it), length, ids_crc32, sequence_id and offset.  ``tokenizer``
    is the path of a tokenizer file that drops white space and case; every
    executor must see it.  Repeated rows are packed as often as they occur; an
    empty table gives an empty result.  Each group fills its
    sequences but for the last few.
    """
    spark = docs.sparkSession
    pieces = save_table(token_pieces(docs, key, text, tokenizer, end_id, capacity), spark, "pieces")
    tokens = pieces.where(F.col("length") < capacity).agg(F.sum("length")).first()[0] or 0
    groups = -(-tokens // group_tokens) or 1
    # A full piece fills a sequence alone and needs no packing.
    full = F.col("length") == capacity
    alone = pieces.where(full).withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    dealt = pieces.where(~full).withColumn("group", F.pmod(F.xxhash64("key", "ids_crc32", "length"), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        # Longest first; the other columns only make reruns agree.
        group = group.sort_values(["length", "ids_crc32", "key"], ascending=[False, True, True])
        bins, offsets = sum_of_squares(group["length"].to_numpy(), capacity)
        group["sequence_id"] = group["group"] * (1 << 32) + bins
        group["offset"] = offsets
        return group.drop(columns="group")

    packed = dealt.groupBy("group").applyInPandas(place, f"{_PIECES}, sequence_id long, offset long")
    return alone.unionByName(packed).withColumnRenamed("key", key)
