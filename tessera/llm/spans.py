"""Where patterns match in a text, as column expressions.

A span is a struct of kind, start, end (code points, end exclusive) and the
matched string.  Everything stays in the row that holds the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
_RUN = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def running_totals(numbers: Column) -> Column:
    """For an array<int>, the sum of the elements up to and including each place.

    Totals are built in runs of 256 elements and then shifted by the runs
    before, so that the cost stays nearly linear for very long arrays.
    """

    def totals(values: Column) -> Column:
        grown = F.aggregate(
            values,
            F.struct(F.array().cast("array<int>").alias("all"), F.lit(0).alias("sum")),
            lambda s, v: F.struct(F.array_append(s["all"], s["sum"] + v).alias("all"), (s["sum"] + v).alias("sum")),
        )
        return grown["all"]

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(_RUN))
    runs = F.transform(starts, lambda at: totals(F.slice(numbers, at, _RUN)))
    ends = totals(F.transform(runs, lambda r: F.coalesce(F.get(r, F.size(r) - 1), F.lit(0))))
    shifted = F.transform(
        runs, lambda r, i: F.transform(r, lambda v: v + F.when(i == 0, F.lit(0)).otherwise(F.get(ends, i - 1)))
    )
    return F.flatten(shifted)


def matches(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of spans.

    ``keep`` decides on the matched string; a match it drops is not tried again
    at another place.  ``pattern`` must not match the empty string.  Texts
    without a match, nulls included, give an empty array.
    """
    def located(found: Column) -> Column:
        # The pieces between matches tell where each match starts.
        between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        lengths = F.zip_with(between, found, lambda b, m: F.length(b) + F.length(m))
        spans = F.zip_with(
            found,
            let(lengths, running_totals),
            lambda m, end: F.struct(
                F.lit(kind).alias("kind"), (end - F.length(m)).alias("start"), end.alias("end"), m.alias("value")
            ),
        )
        return spans if keep is None else F.filter(spans, lambda s: keep(s["value"]))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(F.regexp_like(text, F.lit(pattern)), let(found, located)).otherwise(F.array().cast(SPANS))


def as_text(spans: Column) -> Column:
    """Spans in their order as ``kind:start:end``, joined by commas."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def in_order(spans: Column, kinds: list[str], by_start: bool) -> Column:
    """Spans by start and then kind, or by kind and then start; kinds as listed."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).cast("int")
    keyed = F.transform(
        spans,
        lambda s: F.struct(*((s["start"], rank(s)) if by_start else (rank(s), s["start"])), s["end"].alias("end"), s.alias("span")),
    )
    return F.transform(F.array_sort(keyed), lambda k: k["span"])
