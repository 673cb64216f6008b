"""Phrase search over a positional inverted index.

The index posts every word of a text under its position in that text.  The words
of a phrase then meet where their positions, less their places in the phrase,
agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.running import with_total_before

MARKS = ',.;:!?"'


def words(line: Column) -> Column:
    """The words of a line: lower-cased, cut at white space, without leading and trailing marks."""
    parts = F.split(F.lower(line), r"[ \t\r\n]+")
    return F.filter(F.transform(parts, lambda w: F.trim(w, F.lit(MARKS))), lambda w: w != "")


def postings(lines: DataFrame, only: list[str] | None = None) -> DataFrame:
    """The index of ``lines`` (source, line_id, line): word, source, position, line_id and word_no.

    position counts the words of a source from 0, word_no those of a line from 1.
    ``only`` keeps the postings of some words; positions count all of them.
    """
    found = F.transform("words", lambda w, i: F.struct(w.alias("word"), (i + 1).alias("word_no")))
    kept = found if only is None else F.filter(found, lambda w: w["word"].isin(only))
    counted = lines.select("source", "line_id", words(F.col("line")).alias("words")).select(
        "source", "line_id", F.size("words").alias("size"), kept.alias("kept")
    )
    placed = with_total_before(counted, "source", "line_id", "size", "before")
    spread = placed.select("source", "line_id", "before", F.explode("kept").alias("w"))
    return spread.select("w.word", "source", (F.col("before") + F.col("w.word_no") - 1).alias("position"), "line_id", "w.word_no")


def find_phrases(lines: DataFrame, phrases: list[str]) -> DataFrame:
    """Every place where one of ``phrases`` occurs: phrase, source, and line_id and word_no of its first word.

    Phrases are lower-case words with single spaces.  They may go on over line
    ends, but not from one source to the next; overlapping places all count.
    """
    places: dict[str, list[tuple[str, int]]] = {}
    for phrase in phrases:
        for i, word in enumerate(phrase.split(" ")):
            places.setdefault(word, []).append((phrase, i))
    of = F.lit(None)
    for word, uses in places.items():
        used = F.array(*[F.struct(F.lit(p).alias("phrase"), F.lit(i).alias("place")) for p, i in uses])
        of = F.when(F.col("word") == word, used).otherwise(of)
    met = postings(lines, list(places)).withColumn("use", F.explode(of))
    start = (F.col("position") - F.col("use.place")).alias("start")
    first = F.when(F.col("use.place") == 0, F.struct("line_id", "word_no"))
    together = met.groupBy("use.phrase", "source", start).agg(F.count("*").alias("n"), F.first(first, ignorenulls=True).alias("at"))
    whole = together.where(F.col("n") == F.size(F.split("phrase", " ")))
    return whole.select("phrase", "source", "at.line_id", "at.word_no")
