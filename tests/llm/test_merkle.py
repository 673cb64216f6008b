import hashlib

from pyspark.sql import functions as F

from tessera.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root of ``leaves`` and, per leaf, its siblings level by level."""
    nodes, members, sides = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        higher, above = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for i in range(len(run)):
                for leaf in members[at + i]:
                    sides[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            higher.append(sha(*run))
            above.append(sum(members[at : at + 16], []))
        nodes, members = higher, above
    return nodes[0], sides


def test_equals_a_tree_built_by_hand(spark):
    sizes = {None: 1, "": 16, "a": 17, "hot": 4200, "z": 257, "é": 2}
    rows = [(i * 7 % 5003, name) for i, name in enumerate(n for n, size in sizes.items() for _ in range(size))]
    df = spark.createDataFrame(rows, "id long, name string").withColumns({"_place": F.lit(1), "root": F.lit("old")})
    df = df.withColumn("leaf", merkle.row_digest([F.col("id"), F.col("name")]))
    found = merkle.with_proofs(df.repartition(7), "name", ["id"])
    assert found.columns == ["id", "name", "_place", "leaf", "subroot", "root", "sides"]
    checked = found.withColumns(
        {"proof": merkle.sides_digest(F.col("sides")), "folded": merkle.folded(F.col("leaf"), F.col("sides"))}
    )
    got = {(r["name"], r["id"]): r for r in checked.collect()}
    assert len(got) == len(rows)
    trees = {}
    for name in sizes:
        ids = sorted(i for i, n in rows if n == name)
        text = "-" if name is None else f"{len(name.encode())}:{name}"
        trees[name] = ids, *plain_tree([sha(f"{len(str(i))}:{i}", text) for i in ids])
    root, top = plain_tree([subroot for _, subroot, _ in trees.values()])
    for (name, (ids, subroot, sides)), above in zip(trees.items(), top, strict=True):
        for i, own in zip(ids, sides, strict=True):
            r = got[name, i]
            assert (r["subroot"], r["root"], r["folded"]) == (subroot, root, root)
            assert [tuple(s) for s in r["sides"]] == own + above
            assert r["proof"] == sha(*(x for s in own + above for x in s))


def test_changed_and_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "b")], "id long, text string")
    df = df.withColumns({"leaf": merkle.row_digest([F.col("id"), F.col("text")]), "group": F.lit("g")})
    found = merkle.with_proofs(df, "group", ["id"])
    assert found.count() == 4 and found.select("root").distinct().count() == 1
    changed = merkle.folded(merkle.row_digest([F.col("id"), F.upper("text")]), F.col("sides")) == F.col("root")
    assert {(r[0], r[1]) for r in found.select("id", changed).collect()} == {(1, False), (2, False), (None, True)}
    assert merkle.with_proofs(df.limit(0), "group", ["id"]).count() == 0
