import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm.components import _hang, connected_components
from tessera.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_links, near_pairs, text_fingerprint


def slow_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_matches_its_definition():
    rng = random.Random(1)
    texts = [None, "", " \t\n", "One", "Two words", "É é ÀB", "a b c d", "same same same same same same"]
    texts += [" ".join(rng.choices(["The", "cat", "sat", "é", "x1"], k=n)) for n in (5, 40, 300)]
    for text in texts:
        assert text_fingerprint(text, 4) == slow_fingerprint(text, 4)


def test_near_pairs_are_all_pairs_within_the_distance(spark):
    rng = random.Random(2)
    bases = [rng.getrandbits(64) for _ in range(20)]
    prints = set(bases)
    for b in bases:
        for flips in range(1, 8):
            prints.add(b ^ sum(1 << p for p in rng.sample(range(64), flips)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = near_pairs(spark.createDataFrame([(p,) for p in signed], "fp long"), "fp", 4)
    got = sorted((r.a, r.b) for r in found.collect())
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
    assert got == sorted((a, b) for a in signed for b in signed if a < b and near(a, b))


@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_crowded_postings_link_what_all_near_pairs_link(spark, max_bits):
    rng = random.Random(max_bits)
    prints = set()
    for base in (rng.getrandbits(64) for _ in range(6)):
        prints.add(base)
        for _ in range(25):
            base ^= sum(1 << p for p in rng.sample(range(64), rng.choice([1, max_bits, max_bits, max_bits + 1])))
            prints.add(base)
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits

    def groups(links):
        root = {p: p for p in signed}
        for a, b in links:
            old, new = root[a], root[b]
            root = {p: new if r == old else r for p, r in root.items()}
        found = {}
        for p, r in root.items():
            found.setdefault(r, []).append(p)
        return sorted(found.values())

    want = groups((a, b) for a in signed for b in signed if a < b and near(a, b))
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    for crowd in (0, 3, None):
        links = [tuple(r) for r in near_links(table, "fp", max_bits, crowd).collect()]
        assert all(near(a, b) for a, b in links)
        assert groups(links) == want


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    edges = [*path, (1, 2), (2, 1), (2, 2), (7, 5), (7, 6), (9, 9)]
    got = dict(map(tuple, connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 161)}, 1: 1, 2: 1, 5: 5, 6: 5, 7: 5}
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_with_nulls_copies_and_repeated_rows(documents):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long, "en", "a"), (3, long.upper(), "en", "b"), (9, long + " end", None, None), (7, None, "en", "a")]
    rows += [(8, "", "en", "a"), (None, long, "en", "a"), (5, long, "en", "a"), (1, "quite another text here", "en", "a")]
    docs = documents(rows)
    got = sorted(((r.doc_id is None, r.doc_id or 0), r.component) for r in near_duplicate_groups(docs).collect())
    assert [c for _, c in got] == [1, 3, 3, 3, 7, 7, 3, 3]
    kept = drop_near_duplicates(docs.withColumn("root", F.lit(1)).withColumn("fp", F.lit("x")))
    assert kept.columns == [*docs.columns, "root", "fp"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 7]
    assert drop_near_duplicates(documents([])).count() == near_duplicate_groups(documents([])).count() == 0


def test_postings_and_neighbourhoods_are_not_broadcast(spark):
    prints = spark.range(100).withColumnRenamed("id", "fp")
    links = spark.range(100).select(F.col("id").alias("node"), (F.col("id") + 1).alias("root"))
    for table in (near_pairs(prints, "fp", 4), _hang(links, F.lit(True))):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprints_of_one_file_are_dealt_before_they_are_posted(spark):
    links = near_links(spark.range(100).withColumnRenamed("id", "fp").coalesce(1), "fp", 4)
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    posted = re.findall(r"Generate posexplode.*\n.*?(\w+)", plan)
    assert posted and set(posted) == {"RepartitionByExpression"}


def test_groups_of_copies_are_not_broadcast(spark, documents):
    groups = near_duplicate_groups(documents([(i, f"text {i % 5}", "en", "a") for i in range(20)]))
    groups.collect()
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\w+Join", plan)[0] == "SortMergeJoin"
