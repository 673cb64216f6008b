import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.llm import jobs, language


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    found = jobs.document_languages(spark, base).where("held_out")
    known = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    right, n, kept = found.join(known, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.avg(F.col("accepted").cast("int"))
    ).first()
    assert n > 200 and right > 0.97 and kept > 0.99


def test_odd_texts(spark, documents):
    rows = [(i, t, lang, "a") for i, (t, lang) in enumerate([("the cat sat on the mat", "en"), ("der Hund und die Katze", "de")] * 60)]
    model = language.train(documents(rows), F.col("doc_id"))
    odd = [(1, None, None, None), (2, "", None, None), (3, "12 !? 🎉", None, None), (4, "THE CAT", None, None), (5, "die Katze " * 60000, "x", None)]
    found = language.identify(documents(odd).withColumn("score", F.lit("clash")), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en", "de"]
    assert [r.score for r in found[:3]] == [0.0] * 3 and all(0 <= r.score <= 1 for r in found)
    assert language.identify(documents([]), model).count() == 0


@pytest.mark.parametrize("sample", [600, 15])
def test_texts_in_an_unlearned_language_are_rejected(spark, data_root, sample):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null and text is not null")
    learned, unlearned = docs.where("lang not in ('fr', 'en')"), docs.where("lang = 'fr'")
    model = language.train(learned, F.col("doc_id"), sample_documents=sample)
    accepted = lambda df: language.identify(df, model).agg(F.avg(F.col("accepted").cast("int"))).first()[0]
    assert accepted(learned) > 0.99 and accepted(unlearned) < 0.05


def plain_kneser_ney(words, order=4):
    """Probability of a character after up to three others, straight from the definition."""
    counts = [Counter() for _ in range(order)]
    for word, n in words.items():
        text = "\1" * (order - 1) + word + "\2"
        for i in range(order - 1, len(text)):
            counts[-1][text[i - order + 1 : i + 1]] += n
    for size in reversed(range(order - 1)):
        counts[size].update(gram[1:] for gram in counts[size + 1])
    discounts = []
    for c in counts:
        ones, twos = (sum(v == x for v in c.values()) for x in (1, 2))
        discounts.append(min(0.9, max(0.1, ones / max(1, ones + 2 * twos))))

    def p(context, char, size=order - 1):
        if size < 0:
            return None
        context = context[len(context) - size :]
        after = {g: n for g, n in counts[size].items() if g[:-1] == context}
        total = sum(after.values())
        if not total:
            return p(context, char, size - 1)
        own = max(after.get(context + char, 0) - discounts[size], 0) / total
        rest = discounts[size] * len(after) / total
        # What is left is shared evenly; the start mark and unseen characters get a part each.
        lower = p(context, char, size - 1) if size else 1 / (len(counts[0]) + 2)
        return own + rest * lower

    return p


def test_model_equals_the_definition():
    words = {"ab": 5, "ba": 3, "abba": 2, "bab": 1, "cab": 4}
    model = language.fit(pd.DataFrame({"lang": "x", "word": list(words), "n": list(words.values())}))
    p = plain_kneser_ney(words)
    for word in ["a", "ab", "abba", "bac", "cc", "zab", "abc"]:
        text = "\1\1\1" + word + "\2"
        bits = -sum(np.log2(p(text[i - 3 : i], text[i])) for i in range(3, len(text)))
        assert np.isclose(model.word_bits([word])[0, 0], bits)
    for context in ["\1\1\1", "\1ab", "bab", "zzz"]:
        assert np.isclose(sum(p(context, c) for c in "abc\2") + 2 * p(context, "z"), 1)
