"""Word counting and text-corpus profiling over ``prose_lines``.

A line is split at every single space, so a line with s spaces gives s+1
tokens; empty tokens (blank lines, double or edge spaces) are kept unless a
job says otherwise, and tokens compare by exact code points.  Counting is one
``explode`` + ``groupBy`` plan: tokens are produced and partially counted in
the scan stage, so the shuffle carries one row per distinct token and
partition, and heavy-tailed frequencies cause no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import char_count, space_tokens, token_count
from tessera.operators.aggregates import top_k
from tessera.operators.phrases import find_phrases
from tessera.sources.tables import read_line_column, read_table, read_text_lines
from tessera.workspace import save_table


# An empty line or one made only of spaces, tabs, carriage returns and line feeds.
BLANK_LINE = "\\A[ \\t\\r\\n]*\\z"


def tokens(lines: DataFrame, line: str = "line", drop_empty: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per space token of each line (``word``), with ``keep`` columns."""
    out = lines.select(*keep, F.explode(space_tokens(line)).alias("word"))
    return out.where(F.col("word") != "") if drop_empty else out


def count_words(lines: DataFrame, line: str = "line", drop_empty: bool = False) -> DataFrame:
    """(word, n): occurrences of each distinct token."""
    return tokens(lines, line, drop_empty).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_line_column(spark, base, "prose_lines")


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Count every space-separated token of all prose lines; the counts are
    written as a table and returned from it."""
    return save_table(count_words(_lines(spark, base)), spark, "word_count")


WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM prose_lines)
GROUP BY word
"""


def word_count_nonempty(spark: SparkSession, base: str) -> DataFrame:
    """Word count leaving out the empty token."""
    return count_words(_lines(spark, base), drop_empty=True)


WORD_COUNT_NONEMPTY_SQL = """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM prose_lines)
WHERE word <> ''
GROUP BY word
"""


def top_words(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty tokens, ties by word, ranked from 1."""
    counts = count_words(_lines(spark, base), drop_empty=True)
    return top_k(counts, k, [F.col("n").desc(), F.col("word").asc()]).select("rank", "word", "n")


TOP_WORDS_SQL = """
SELECT rank::INTEGER AS rank, word, n FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word ASC) AS rank
  FROM (SELECT word, count(*)::BIGINT AS n
        FROM (SELECT unnest(string_split(line, ' ')) AS word FROM prose_lines)
        WHERE word <> '' GROUP BY word))
WHERE rank <= 100
"""


def text_line_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per source file: lines, blank lines, tokens and the longest line in code points."""
    lines = read_table(spark, base, "prose_lines").select("source", "line")
    return lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line").rlike(BLANK_LINE), 1)).alias("blank_lines"),
        F.sum(token_count("line")).cast("long").alias("tokens"),
        F.max(char_count("line")).cast("int").alias("max_chars"),
    )


TEXT_LINE_SUMMARY_SQL = r"""
SELECT source,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[ \t\r\n]*'))::BIGINT AS blank_lines,
       sum(len(string_split(line, ' ')))::BIGINT AS tokens,
       max(length(line))::INTEGER AS max_chars
FROM prose_lines GROUP BY source
"""


def distinct_words_estimate(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-empty tokens per source, plus a null-source row
    for the whole table.

    Each source gets a mergeable HLL sketch (about 0.8% standard error); the
    whole-table estimate is the union of the per-source sketches, so tokens
    are scanned and shuffled once.
    """
    toks = tokens(read_table(spark, base, "prose_lines").select("source", "line"), keep=("source",))
    # The sketch passes over nulls, so a source with blank lines only keeps its row.
    per_source = toks.groupBy("source").agg(F.hll_sketch_agg(F.nullif("word", F.lit("")), lg_k).alias("_s"))
    overall = per_source.agg(F.hll_union_agg("_s").alias("_s")).select(F.lit(None).cast("string").alias("source"), "_s")
    return per_source.unionByName(overall).select(
        "source", F.hll_sketch_estimate("_s").cast("double").alias("distinct_words")
    )


def frequent_words_estimate(spark: SparkSession, base: str, support: float = 0.005) -> DataFrame:
    """Tokens making up at least ``support`` of all non-empty tokens, with their counts.

    Counts are exact (a partial-aggregated ``groupBy``), so the reported set is
    exactly the tokens at or above the support; the total is a scalar subquery
    over the same counts.
    """
    counts = count_words(_lines(spark, base), drop_empty=True)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(support) * total).select("word", F.col("n").alias("est_n"))


FREQUENT_WORDS_ESTIMATE_SQL = """
WITH c AS (SELECT word, count(*)::BIGINT AS n
           FROM (SELECT unnest(string_split(line, ' ')) AS word FROM prose_lines)
           WHERE word <> '' GROUP BY word)
SELECT word, n AS est_n FROM c WHERE n >= 0.005 * (SELECT sum(n) FROM c)
"""


def count_words_in_folders(spark: SparkSession, path: str) -> DataFrame:
    """(word, n, sources) over the text files in the folders ``folder=<name>`` under ``path``.

    Blank lines count as the empty word; ``sources`` is the number of folders
    that hold the word.
    """
    lines = read_text_lines(spark, path, "folder")
    per_folder = tokens(lines, "value", keep=("folder",)).groupBy("word", "folder").agg(F.count("*").alias("n"))
    return per_folder.groupBy("word").agg(F.sum("n").alias("n"), F.count("*").alias("sources"))


def distinctive_words_by_source(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each source apart: frequent there, held by few others.

    A word scores its count in the source times the log of the share of sources
    that hold it, inverted.  Ties go to the smaller word.
    """
    lines = read_table(spark, base, "prose_lines").select("source", "line")
    words = tokens(lines, drop_empty=True, keep=("source",))
    counts = save_table(words.groupBy("source", "word").agg(F.count("*").alias("n")), spark, "words_by_source")
    sources = lines.select("source").distinct().count()
    holders = counts.groupBy("word").agg(F.count("*").alias("holders"))
    score = F.round(F.col("n") * F.ln(F.lit(float(sources)) / F.col("holders")), 6)
    # Each task keeps its own best k of a source before the rows are shuffled.
    order = Window.partitionBy("source").orderBy(F.col("score").desc(), F.col("word"))
    ranked = counts.join(holders, "word").withColumn("score", score).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("source", "rank", "word", "n", "score")


DISTINCTIVE_WORDS_BY_SOURCE_SQL = """
WITH c AS (SELECT source, word, count(*)::BIGINT AS n
           FROM (SELECT source, unnest(string_split(line, ' ')) AS word FROM prose_lines)
           WHERE word <> '' GROUP BY source, word),
     s AS (SELECT *, round(n * ln((SELECT count(*) FROM (SELECT DISTINCT source FROM prose_lines))::DOUBLE
                                  / count(*) OVER (PARTITION BY word)), 6) AS score FROM c)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY score DESC, word)::INTEGER AS rank, word, n, score
FROM s QUALIFY rank <= 10
"""


def prose_phrase_search(spark: SparkSession, base: str, phrases: tuple[str, ...] = ("the the", "of the", "and to the")) -> DataFrame:
    """Every place where ``phrases`` occur in the texts, also across line ends; a doubled word by default."""
    return find_phrases(read_table(spark, base, "prose_lines"), list(phrases))


PROSE_PHRASE_SEARCH_SQL = r"""
WITH cut AS (
  SELECT source, line_id, list_filter(list_transform(regexp_split_to_array(lower(line), '[ \t\r\n]+'),
         lambda w: trim(w, ',.;:!?"')), lambda w: w <> '') AS ws FROM prose_lines),
w AS (SELECT source, line_id, unnest(range(1, len(ws) + 1)) AS word_no, unnest(ws) AS word FROM cut),
n AS (SELECT *, lead(word) OVER o AS second, lead(word, 2) OVER o AS third
      FROM w WINDOW o AS (PARTITION BY source ORDER BY line_id, word_no)),
found AS (SELECT *, 'the the' AS phrase FROM n WHERE word = 'the' AND second = 'the'
          UNION ALL SELECT *, 'of the' FROM n WHERE word = 'of' AND second = 'the'
          UNION ALL SELECT *, 'and to the' FROM n WHERE word = 'and' AND second = 'to' AND third = 'the')
SELECT phrase, source, line_id, word_no::INTEGER AS word_no FROM found
"""
