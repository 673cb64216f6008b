"""Corpus jobs over stored tables, each ``(spark, base) -> DataFrame``.

``base`` is the folder that holds ``documents.parquet``, ``embeddings.parquet``
and ``pages.parquet``.  Every job works on its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    language,
    main_text,
    mixing,
    packing,
    personal_data,
    secrets,
    sharding,
    simhash,
    spans,
    token_counts,
    vector_search,
    whitening,
)
from tessera.llm.numbering import with_position
from tessera.workspace import save_table

WORDS = r"[^\x20\x09-\x0D]+"


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, base, "documents"), shingle=4, max_bits=4)
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, by a checksum of their id, is held out of
    training, so the result also measures the model.
    """
    docs = _table(spark, base, "documents").withColumn("held_out", held_out("doc_id"))
    model = language.train(docs.where(~F.col("held_out")), F.col("doc_id"))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "bits_per_char", "accepted")


def held_out(key: str) -> Column:
    """Whether a row is kept out of training; a null key is not."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a weighted mix of its sources takes."""
    docs = _table(spark, base, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    docs = save_table(docs, spark, "document-sizes")
    key = F.struct("doc_id", "size")
    plan = mixing.plan_mix(docs, source_weights(docs), "source", F.col("size"), key)
    plan = plan.withColumnRenamed("source", "name")
    mixed = docs.join(plan, docs["source"].eqNullSafe(plan["name"]))
    taken = (F.col("size") * mixing.repetitions(key)).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def word_count(text: Column) -> Column:
    """Runs without ASCII white space in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating, over the sources in code point order, null last."""
    ranked = with_position(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("rank") % 3 + 1).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Documents as pieces of token sequences of at most 4096 tokens.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR names.
    """
    return packing.pack(_table(spark, base, "documents"), tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth embedding."""
    vectors = _table(spark, base, "embeddings")
    found = vector_search.search(vectors, F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", "vec_id", "score")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Forty shards of documents along a curve through source, size and id.

    Shards differ by one row at most.  A row weighs the bytes of its text and 16 more.
    """
    text = F.col("text")
    docs = _table(spark, base, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        "source",
    )
    docs = save_table(docs, spark, "document-metadata")
    dimensions = {"source": F.col("source"), "size": F.col("size"), "doc": F.col("doc_id")}
    ties = [F.col("text_crc32"), F.col("doc_id"), F.col("size")]
    sharded = sharding.shard_by_curve(docs, dimensions, ties, shards=40)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, with their places."""
    docs = _table(spark, base, "documents")
    found = docs.select("doc_id", secrets.find_secrets(F.col("text")).alias("found"))
    return span_report(found, secrets.KINDS[:3])


def span_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts and a checksum of the spans of ``kinds``, and all spans as text.

    ``found`` has doc_id and the spans ``found`` in their order.
    """
    base = F.filter("found", lambda s: s["kind"].isin(kinds))
    found_kinds = F.col("found.kind")
    counts = [F.size(F.array_remove(found_kinds, k)) for k in kinds]
    counts = [(F.size("found") - n).cast("long").alias(f"n_{k}") for k, n in zip(kinds, counts, strict=True)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(spans.as_text(base), 256).alias("base_sha256"),
        spans.as_text(F.col("found")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document, with its places."""
    docs = _table(spark, base, "documents")
    model = personal_data.train(docs)
    found = docs.select("doc_id", personal_data.find_personal_data(F.col("text"), model).alias("found"))
    return span_report(found, personal_data.KINDS[:4])


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    pages = main_text.extract_main_text(_table(spark, base, "pages").select("page_id", "url", "html"), "html", "text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_counts(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens.

    ``tokenizer`` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR names.
    """
    docs = _table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.with_token_count(docs, path)
    size = F.octet_length("text").cast("long").alias("n_bytes")
    return counted.select("doc_id", size, "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding along the 32 strongest components, scaled to unit variance.

    Entries count as floor(64 * entry).  The exact deviation is null if it exceeds a bigint.
    """
    white = whitening.whiten(_table(spark, base, "embeddings"), scale=64, most=32)
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
