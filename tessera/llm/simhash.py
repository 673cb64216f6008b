"""SimHash near-duplicate detection over a byte-position inverted index.

A fingerprint has 64 bits, read as eight bytes.  Two fingerprints that differ
in at most ``d`` bits differ in at most ``d`` bytes, so at least ``8 - d`` of
their bytes agree position by position: that is the guaranteed match count.
The index posts every distinct fingerprint under the values of its byte
positions, taken as many at a time as the guarantee allows, so that a pair
meets only when it already shares that many bytes.  For each meeting pair the
shared positional bytes are tallied, pairs below the guaranteed count are
dropped, and the rest are verified by their exact bit distance.  A pair that
meets under several postings is reported under the first one only.

Equal fingerprints collapse to one index entry before any pair is formed, so
thousands of copies cost one posting.  Many near copies with different
fingerprints crowd a posting; their links come from shared points between them
instead of from all their pairs, so the work stays in proportion to their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import SLICES, connected_components
from tessera.workspace import save_table

SEED = 42
_CHUNK = 1 << 15


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of the text's word shingles.

    A-Z are lower-cased and words are runs without ASCII white space.  A bit is
    set when more than half of the shingle hashes have it.  A text with fewer
    words than a shingle is one shingle; a text without words gives zero.
    """
    # bytes.lower and bytes.split know ASCII only, which is the definition here.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _CHUNK):
        hashes = [digest(join(words[i : i + shingle]), SEED) for i in range(at, min(n, at + _CHUNK))]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def with_fingerprint(df: DataFrame, text: str, name: str, shingle: int) -> DataFrame:
    """``df`` with the SimHash of column ``text`` as a new bigint column ``name``."""
    schema = T.StructType([*df.schema.fields, T.StructField(name, T.LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            prints = pa.array((text_fingerprint(t.as_py(), shingle) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, name])

    return df.mapInArrow(add, schema)


def _shared_bytes(a: Column, b: Column) -> list[Column]:
    """For each byte position, whether two fingerprints agree there."""
    differing = a.bitwiseXOR(b)
    return [differing.bitwiseAND(F.lit(255 << (8 * p) if p < 7 else -(1 << 56))) == 0 for p in range(8)]


def _masks(max_bits: int) -> list[int]:
    """The bits of each group of byte positions that fingerprints are posted under."""
    matches = 8 - max_bits
    if not 1 <= matches <= 8:
        raise ValueError("max_bits must leave at least one byte that is sure to match (0 to 7)")
    masks = [sum(255 << (8 * p) for p in g) for g in combinations(range(8), matches)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def _postings(prints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """``fp`` under the ``bytes`` it has at each group of ``positions``."""
    own = F.col(column)
    values = F.array(*[own.bitwiseAND(F.lit(m)) for m in _masks(max_bits)])
    return prints.select(own.alias("fp"), F.posexplode(values).alias("positions", "bytes"))


def near_pairs(prints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct fingerprints within ``max_bits`` bits.

    ``prints`` holds each fingerprint once.
    """
    return _meeting_pairs(_postings(prints, column, max_bits), max_bits)


def _meeting_pairs(postings: DataFrame, max_bits: int) -> DataFrame:
    """The near pairs among fingerprints that meet under a posting, each under its first one."""
    masks, matches = _masks(max_bits), 8 - max_bits
    a = postings.select("positions", "bytes", F.col("fp").alias("a"))
    b = postings.select("positions", "bytes", F.col("fp").alias("b"))
    shared = _shared_bytes(F.col("a"), F.col("b"))
    tally = sum((s.cast("int") for s in shared[1:]), shared[0].cast("int"))
    # The first group of positions, in index order, on which the pair agrees.
    first = F.lit(len(masks))
    for i in reversed(range(len(masks))):
        agree = F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(F.lit(masks[i])) == 0
        first = F.when(agree, F.lit(i)).otherwise(first)
    # Spark estimates the postings by the size of the fingerprints and would broadcast them.
    met = a.join(b.hint("merge"), ["positions", "bytes"]).where(F.col("a") < F.col("b"))
    return met.where(tally >= matches).where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    ).where(F.col("positions") == first).select("a", "b")


def _links_between_points(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect whatever the near pairs of ``prints`` (fp) connect.

    Two fingerprints are near exactly if some 64-bit point lies within half of
    ``max_bits`` (rounded down) of one and within the other half of the other.
    Each fingerprint is sent to all points around it; those that meet at a point
    are linked to the smallest one in its inner half.  A point has no more
    fingerprints than a fingerprint has points, so no group grows with the data.
    """
    # Choose bits in ascending order; choosing 64 ends the choice.
    points = prints.select("fp", F.col("fp").alias("point"), F.lit(0).alias("start"), F.lit(0).alias("flips"))
    for _ in range((max_bits + 1) // 2):
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
        more = F.col("bit") < 64
        points = points.select("*", F.explode(F.sequence("start", F.lit(64))).alias("bit")).select(
            "fp",
            F.when(more, F.col("point").bitwiseXOR(bit)).otherwise(F.col("point")).alias("point"),
            F.least(F.col("bit") + 1, F.lit(64)).alias("start"),
            (F.col("flips") + more.cast("int")).alias("flips"),
        )
    met = points.groupBy("point").agg(
        F.min(F.when(F.col("flips") <= max_bits // 2, F.col("fp"))).alias("a"), F.collect_list("fp").alias("near")
    )
    linked = met.where(F.col("a").isNotNull() & (F.size("near") > 1)).select("a", F.explode("near").alias("b"))
    return linked.where("a != b").distinct()


def near_links(prints: DataFrame, column: str, max_bits: int, crowd: int | None = None) -> DataFrame:
    """Links (``a``, ``b``) of near fingerprints that connect all that the near pairs connect.

    ``prints`` holds each fingerprint once.  Under a posting with at most ``crowd``
    fingerprints every near pair is a link; the fingerprints of fuller postings are
    linked through the points between them.  Both ways are exact, so ``crowd`` only
    moves work; by default it is half the number of points around a fingerprint.
    """
    if crowd is None:
        crowd = sum(comb(64, n) for n in range((max_bits + 1) // 2 + 1)) // 2
    # A few small files can hold all fingerprints, and each one becomes dozens of postings.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = _postings(prints.select(column).repartition(tasks, column), column, max_bits)
    place = ["positions", "bytes"]
    full = postings.groupBy(place).count().where(F.col("count") > crowd).select(place)
    full = save_table(full, prints.sparkSession, "full-postings")
    pairs = _meeting_pairs(postings.join(full, place, "left_anti"), max_bits)
    crowded = postings.join(full, place, "left_semi").select("fp").distinct()
    return pairs.union(_links_between_points(crowded, max_bits))


def linked_fingerprints(prints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """``fp`` and ``root`` for every fingerprint that has a near one.

    ``prints`` holds each fingerprint once.  Fingerprints reachable from each
    other through links of at most ``max_bits`` bits share a root.
    """
    links = connected_components(prints.sparkSession, near_links(prints, column, max_bits))
    return links.select(F.col("node").alias("fp"), "root")


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """``key``, ``fingerprint`` (bigint) and ``component`` of every row of ``docs``.

    ``component`` is the smallest key reachable through fingerprints that
    differ in at most ``max_bits`` bits.  Null and word-less texts have the
    fingerprint zero and link like any other.  Repeated rows and repeated keys
    each keep a row; a null key takes the component's smallest key, which is
    null only if the whole component has none.  An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # Copies are dealt into slices, so that no task gets all rows of a frequent fingerprint.
    dealt = F.pmod(F.monotonically_increasing_id(), F.lit(SLICES)).alias("slice")
    prints = save_table(with_fingerprint(source, "text", "fp", shingle).select("key", "fp", dealt), spark, "fingerprints")
    parts = prints.groupBy("fp", "slice").agg(F.min("key").alias("first_key"))
    distinct = parts.groupBy("fp").agg(F.min("first_key").alias("first_key"), F.collect_list("slice").alias("slices"))
    distinct = save_table(distinct, spark, "distinct-fingerprints")
    linked = linked_fingerprints(distinct, "fp", max_bits)
    joined = distinct.join(linked, "fp")
    roots = joined.groupBy("root").agg(F.min("first_key").alias("component"))
    merged = joined.join(roots, "root").select("fp", "component")
    components = distinct.join(merged, "fp", "left").select(
        "fp", F.coalesce("component", "first_key").alias("component"), F.explode("slices").alias("slice")
    )
    return prints.join(components.hint("merge"), ["fp", "slice"]).select(
        F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component"
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key.

    Rows with a null key stay only if their group has no other; equal keys are
    told apart by a hash of the text.  Columns stay as they are.
    """
    spark = docs.sparkSession
    name = "_fingerprint"
    while name in docs.columns:
        name = f"_{name}"
    marked = with_fingerprint(docs, text, name, shingle)
    distinct = save_table(marked.select(F.col(name).alias("fp")).distinct(), spark, "distinct-fingerprints")
    linked = linked_fingerprints(distinct, "fp", max_bits).withColumnRenamed("fp", name)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    order = F.struct(F.col(key).isNull(), F.col(key), F.xxhash64(text))
    # min_by keeps one row per group on the map side, so a large group is reduced before it is shuffled.
    kept = (
        marked.select(name, row.alias("row"), order.alias("order"))
        .join(linked, name, "left")
        .groupBy(F.coalesce("root", name).alias("group"))
        .agg(F.min_by("row", "order").alias("row"))
    )
    return kept.select("row.*")
