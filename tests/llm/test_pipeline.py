import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_on_odd_documents(spark, documents):
    text = "the cat sat on the mat and looked at the dog in the house near the river "
    rows = [(i, f"{text * 3} number {'abcdefghij'[i % 10] * 3} {text[i:]}", "en", f"s{i % 3}") for i in range(60)]
    # A made-up secret, copies, nulls and a repeated row.
    rows += [(100, text * 4 + "token=abcdefgh12345678", "en", None), (101, rows[0][1], None, "s1"), (102, None, "en", "s1"), (None, "the dog", "en", "s2"), rows[5]]
    # Columns of the user's own, called like those that the stages work with.
    own = ["score", "Accepted", "target", "whole", "cut", "copy", "_found", "spans", "_fingerprint", "weight"]
    docs = documents(rows).select("*", *[F.lit(i).alias(c) for i, c in enumerate(own)])
    for name, stage in corpus_pipeline.STAGES:
        done = stage(spark, docs, "")
        if name != "pack":
            assert done.columns == docs.columns
            docs = spark.createDataFrame(done.collect(), docs.schema)
            assert 0 < docs.count()
            assert {tuple(r) for r in docs.select(own).collect()} == {tuple(range(len(own)))}
    assert done.count() > 0
    assert docs.where("text like '%abcdefgh12345678%'").count() == 0
    empty = documents([])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
