"""A document corpus from raw texts to packed training sequences.

Five stages run one after another, each on everything its predecessor kept:

1. ``language``: keep documents whose language the models recognise.
2. ``near_duplicates``: keep one document of each near-duplicate group.
3. ``secrets``: replace secrets in the texts.
4. ``mix``: repeat or leave out documents so that sources reach their weights.
5. ``pack``: cut and pack the documents into token sequences.

A stage takes ``(spark, docs, base)`` and returns a DataFrame.  All but the last
return the columns of the documents table.  ``run`` stores each stage's result
in the shared checkpoint folder and reads it again, so a lost executor costs at
most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jobs, language, mixing, packing, secrets, simhash
from tessera.llm.columns import unused
from tessera.workspace import save_table


def keep_recognised(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in a language learned from the labelled ones; texts without letters go.

    Without any labelled text there is nothing to learn from, and all documents stay.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs
    model = language.train(docs, F.struct("doc_id", F.xxhash64("text")))
    numbered, name = _numbered(docs)
    kept = language.identify(numbered, model, name["text"]).where("accepted")
    return kept.select(numbered.columns).toDF(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and their length updated."""
    spans = unused(docs.columns, "spans")
    found = docs.withColumn(spans, secrets.find_secrets(F.col("text")))
    masked = found.withColumn("text", secrets.redact(F.col("text"), F.col(spans)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    key = F.struct("doc_id", F.xxhash64("text"))
    plan = mixing.plan_mix(docs, jobs.source_weights(docs), "source", jobs.word_count(F.col("text")), key)
    numbered, name = _numbered(docs)
    key = F.struct(name["doc_id"], F.xxhash64(name["text"]))
    mixed = numbered.join(plan, F.col(name["source"]).eqNullSafe(plan["source"]))
    copies = F.explode(F.array_repeat(F.lit(0), mixing.repetitions(key))).alias("copy")
    return mixed.select(*numbered.columns, copies).select(numbered.columns).toDF(*docs.columns)


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns 0, 1, ..., which clash with no others, and their numbers by name."""
    names = [str(i) for i in range(len(docs.columns))]
    return docs.toDF(*names), dict(zip(docs.columns, names, strict=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of documents with their token sequence and place in it."""
    return packing.pack(docs, jobs.default_tokenizer())


STAGES = [
    ("language", keep_recognised),
    ("near_duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` under ``base``."""
    docs = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, base), spark, f"stage-{name}")
    return docs
