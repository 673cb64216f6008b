import random

import pytest

from oracle import assert_same, duck
from tessera.operators.phrases import find_phrases
from tessera.operators.running import with_total_before
from tessera.plans import prose


def errors_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def likely_by_comparing_all(uses):
    found = set()
    for name, n in uses.items():
        near = [(-m, errors_between(name, o), o) for o, m in uses.items() if m > n and abs(len(o) - len(name)) < 3]
        if best := min((x for x in near if x[1] <= 2), default=None):
            found.add((name, n, best[2], -best[0], best[1]))
    return found


def test_phrases_match_sql(spark, medium):
    assert_same(prose.prose_phrase_search(spark, medium), duck(medium, prose.PROSE_PHRASE_SEARCH_SQL))


@pytest.mark.parametrize("parts", [1, 4])
def test_phrases_over_lines_and_marks(spark, parts):
    lines = [(1, "a", 'So THE, "the" the'), (2, "a", " \t"), (3, "a", "end of"), (4, "a", "... The's the"), (5, "b", "the"), (6, "c", "of\tthe"), (7, "c", "the")]
    df = spark.createDataFrame(lines, "line_id long, source string, line string").repartition(parts)
    got = {tuple(r) for r in find_phrases(df, ["the the", "of the", "the end"]).collect()}
    assert got == {("the the", "a", 1, 2), ("the the", "a", 1, 3), ("the end", "a", 1, 4), ("of the", "c", 6, 1), ("the the", "c", 6, 2)}


def test_running_totals(spark):
    rows = [("ab"[i % 7 == 0], i, i * i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, i long, v long").repartition(6)
    got = {(r.g, r.i): r.before for r in with_total_before(df, "g", "i", "v", "before").collect()}
    assert got == {(g, i): sum(v for h, j, v in rows if h == g and j < i) for g, i, _ in rows}
