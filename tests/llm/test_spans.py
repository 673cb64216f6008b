"""The secrets, names and numbers in these texts are made up for the tests."""

import re

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tessera.llm import personal_data, secrets, spans
from tessera.workspace import save_table

TEXTS = [
    None,
    "",
    "token=abc token: 'abcdefgh' é𝄞 AKIA1234567890AB password: secret: abcdefgh12",
    "PASSWORD=hunter2hunter2 " * 700 + "0123456789abcdef" * 3,
    "a@b.c_x@y.z é a@b a@b.co. 1.2.3.4.5.6.7.8 256.1.1.1 4111 1111 1111 1111 +1 (017) 555-7713) 4111-1111-1111-1112",
    "1 2 " * 5000 + " 5500005555555559",
    "a" * 200_000,
]


def found(spark, column):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").withColumn("f", column)
    return [(r.text, r.f) for r in df.orderBy("id").collect()]


def listed(text, patterns):
    """(start, rank, end, kind) of accepted matches, by Python's own engine."""
    out = []
    for rank, (kind, pattern, keep) in enumerate(patterns):
        out += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if keep(m)]
    return out


def luhn(digits):
    twice = lambda d: 2 * d - 9 if d > 4 else 2 * d
    return sum(twice(int(d)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_running_totals(spark):
    for n in (0, 1, 256, 257, 1000):
        df = spark.range(1).select(F.sequence(F.lit(1), F.lit(n)).cast("array<int>").alias("a") if n else F.array().cast("array<int>").alias("a"))
        assert df.select(spans.running_totals(F.col("a"))).first()[0] == [i * (i + 1) // 2 for i in range(1, n + 1)]


def test_secret_formats(spark):
    assign = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assign, lambda m: len(m[2]) >= 8),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 32),
    ]
    for text, got in found(spark, secrets.find_secrets(F.col("text"))):
        known = [(s.start, s.end, s.kind) for s in got if s.kind != "entropy"]
        assert known == [(a, b, k) for a, _, b, k in sorted(listed(text, patterns))]


def test_personal_data_formats(spark):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    for text, got in found(spark, personal_data.find_personal_data(F.col("text"), None))[:-1]:
        want = sorted(listed(text, patterns), key=lambda s: (s[1], s[0]))
        assert [(s.start, s.end, s.kind) for s in got] == [(a, b, k) for a, _, b, k in want]


def test_random_strings_and_the_allow_list(spark):
    text = "aB3dE5fG7hI9jK1lM2nO4p word-word-word-word-word 123e4567-e89b-12d3-a456-426614174000 exampleB3dE5fG7hI9jK1lM " + "x1Y" * 9
    df = spark.createDataFrame([(text,)], "text string").withColumn("f", secrets.find_secrets(F.col("text")))
    row = df.withColumn("masked", secrets.redact(F.col("text"), F.col("f"))).first()
    assert [s.value for s in row.f] == ["aB3dE5fG7hI9jK1lM2nO4p"]
    assert row.masked == text.replace("aB3dE5fG7hI9jK1lM2nO4p", "[secret]")


def test_peak_entropy_matches_counting_each_window(spark):
    import math

    values = ["aB3dE5fG7hI9jK1lM2nO4p", "0123456789abcdef" * 3, "a" * 25 + "bcdefgh12345", "ab" * 20]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.peak_entropy(F.col("v")).alias("h"))
    entropy = lambda w: -sum(w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w))
    for r in df.collect():
        assert abs(r.h - max(entropy(r.v[i : i + 20]) for i in range(len(r.v) - 19))) < 1e-9


def test_candidate_model_learns_from_checked_formats(spark, documents):
    rows = [(i, f"call {i} +1 (0{i % 90 + 10}) 555-{i % 9000 + 1000} now", "en", "a") for i in range(300)]
    rows += [(i, f"order {i * 7919 % 10**9:09d} is on its way", "en", "a") for i in range(300, 600)]
    model = personal_data.train(documents(rows))
    text = F.lit("please call (012) 555-7713-99 or see order 123456789")
    got = spark.range(1).select(personal_data.find_personal_data(text, model).alias("f")).first().f
    assert "123456789" not in [s.value for s in got]


def test_trees_as_columns_score_like_the_fitted_model(spark):
    # Few distinct values, so that many rows lie exactly on a threshold.
    values = np.random.default_rng(7).integers(0, 6, (400, 4)) / 2
    rows = [(x.tolist(), float(x[0] * x[1] > x[2] + x[3] / 2)) for x in values]
    examples = spark.createDataFrame(rows, "x array<double>, label double").withColumn("features", array_to_vector("x"))
    fitted = GBTClassifier(maxIter=8, maxDepth=4, seed=3).fit(examples)
    own = personal_data.CandidateModel(fitted, 0.0).margin(F.col("x"))
    scored = fitted.transform(examples).select(own.alias("own"), vector_to_array("rawPrediction")[1].alias("want")).collect()
    assert len({round(r.want, 6) for r in scored}) > 20
    np.testing.assert_allclose([r.own for r in scored], [r.want for r in scored], atol=1e-9)


def test_free_formats_are_found_however_many_a_corpus_holds(spark, documents):
    rows = [(i, f"call +1 (0{i % 90 + 10}) 555-{i % 9000 + 1000} now", "en", "a") for i in range(200)]
    rows += [(i, f"or try (0{i % 90 + 10}) 555-{i % 9000 + 1000} or jo{i} [at] host [dot] org", "en", "a") for i in range(200, 600)]
    model = personal_data.train(documents(rows))
    text = F.lit("or try (044) 555-1234 or ann [at] mail [dot] org, order 123456789, since 2024-01-05 10:30")
    got = spark.range(1).select(personal_data.find_personal_data(text, model).alias("f")).first().f
    assert [s.value for s in got] == ["(044) 555-1234", "ann [at] mail [dot] org"]


def test_short_phone_numbers_are_candidates(spark):
    text = F.lit("tel. 22 33 44 55, 3 rooms; 555-7713. 22 people; 12 34 56")
    got = spark.range(1).select(personal_data.candidates(text).alias("c")).first().c
    assert [s.value for s in got] == ["22 33 44 55", "555-7713"]


def test_model_is_fitted_for_a_corpus_of_any_size(spark, documents):
    model = personal_data.train(documents([]))
    text = F.lit("tel. 22 33 44 55, order 5557713, version 3.12.20231")
    got = spark.range(1).select(personal_data.find_personal_data(text, model).alias("f")).first().f
    assert [s.value for s in got] == ["22 33 44 55"]


def test_random_keys_of_one_case(spark):
    # Made-up keys, then harmless strings of the same characters.
    keys = ["k3v9x0q7mz2p8w4t1r6y", "u8d1-zq47hx0m2vk9s3w5t6y", "K3V7XQ2MZP6W4TR5YHJ2", "MZXW6YTBOI4DQ2LPNRSXG5A="]
    words = ["release2024notes-for-version12", "static/img/logo2x/banner-768x90", "international2024conference", "ORDER2024-INVOICE0012-PART7", "ab12" * 6, "AB12" * 6]
    df = spark.createDataFrame([(" ".join(keys + words),)], "text string").select(secrets.find_secrets(F.col("text")).alias("f"))
    assert [s.value for s in df.first().f] == keys


def test_the_model_learns_from_every_document(spark, monkeypatch):
    # Made-up notes, each with a date.
    docs = spark.range(30_000).select(F.format_string("Note %d of 2021-03-04", "id").alias("text"))
    saved = []
    monkeypatch.setattr(personal_data, "save_table", lambda *table: saved.append(save_table(*table)) or saved[-1])
    personal_data.train(docs)
    assert saved[0].where("not made").agg(F.sum("n")).first()[0] == 30_000
