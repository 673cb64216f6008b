from pyspark.sql import functions as F

from oracle import assert_same, duck
from tessera.plans import prose


def test_word_count_matches_sql(spark, medium):
    assert_same(prose.word_count(spark, medium), duck(medium, prose.WORD_COUNT_SQL))


def test_word_count_nonempty_matches_sql(spark, medium):
    assert_same(prose.word_count_nonempty(spark, medium), duck(medium, prose.WORD_COUNT_NONEMPTY_SQL))


def test_top_words_matches_sql(spark, medium):
    assert_same(prose.top_words(spark, medium), duck(medium, prose.TOP_WORDS_SQL))


def test_text_line_summary_matches_sql(spark, medium):
    assert_same(prose.text_line_summary(spark, medium), duck(medium, prose.TEXT_LINE_SUMMARY_SQL))


def test_frequent_words_matches_sql(spark, medium):
    assert_same(prose.frequent_words_estimate(spark, medium), duck(medium, prose.FREQUENT_WORDS_ESTIMATE_SQL))


def test_distinct_words_within_five_percent(spark, medium):
    got = {r["source"]: r["distinct_words"] for r in prose.distinct_words_estimate(spark, medium).collect()}
    exact = duck(
        medium,
        """SELECT source, count(DISTINCT word) AS d FROM (
             SELECT source, unnest(string_split(line, ' ')) AS word FROM prose_lines) WHERE word <> ''
           GROUP BY ROLLUP (source)""",
    )
    assert len(got) == len(exact)
    for source, d in zip(exact["source"], exact["d"]):
        key = None if source is None or source != source else source
        assert abs(got[key] - d) <= 0.05 * d


def test_tokens_keep_empty_tabs_and_case(spark):
    # Made-up lines covering blank lines, double and edge spaces, tabs and case.
    lines = spark.createDataFrame([("",), ("a  b ",), ("The the\tx",), ("ß é",)], "line string")
    got = {r["word"]: r["n"] for r in prose.count_words(lines).collect()}
    assert got == {"": 3, "a": 1, "b": 1, "The": 1, "the\tx": 1, "ß": 1, "é": 1}
    nonempty = {r["word"] for r in prose.count_words(lines, drop_empty=True).collect()}
    assert "" not in nonempty and "the\tx" in nonempty


def test_word_count_plan_has_no_python(spark, medium):
    plan = prose.count_words(spark.read.parquet(f"{medium}/prose_lines.parquet").select("line"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
