import random

import pytest

from tessera.llm import winnowing


def slow_fingerprint(text, k, window):
    codes = winnowing.np.frombuffer(text.encode("utf-32-le"), dtype=winnowing.np.uint32)
    k = min(k, len(codes))
    hashes = [int(winnowing.rolling_hashes(codes[i : i + k], k)[0]) for i in range(len(codes) - k + 1)] if k else []
    chosen = set()
    for at in range(max(1, len(hashes) - window + 1) if hashes else 0):
        part = hashes[at : at + window]
        chosen.add(at + max(i for i, h in enumerate(part) if h == min(part)))
    return [(hashes[i], i) for i in sorted(chosen)]


@pytest.mark.parametrize("at_once", [64, 1 << 20])
def test_fingerprint_matches_its_definition(monkeypatch, at_once):
    monkeypatch.setattr(winnowing, "_AT_ONCE", at_once)
    rng = random.Random(4)
    for n in (0, 1, 4, 5, 11, 12, 13, 60, 500):
        text = "".join(rng.choices("abé𝄞", k=n))
        hashes, positions = winnowing.fingerprint(text, 5, 8)
        assert list(zip(hashes.tolist(), positions.tolist(), strict=True)) == slow_fingerprint(text, 5, 8)


def test_shared_passages_share_fingerprints(spark):
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = noise(24 + 128 - 1)
    df = spark.createDataFrame([(noise(500) + passage + noise(90), passage + noise(700)), ("", None), ("x", "")], "a string, b string")
    got = winnowing.with_fingerprints(df, {"a": "fa", "b": "fb"}).select(winnowing.likeness("fa", "fb"), winnowing.as_text("fb"))
    likes = [r[0] for r in got.collect()]
    assert 0 < likes[0] < 1 and likes[1:] == [1.0, 0.0]


def test_short_texts_share_fingerprints_of_short_passages(spark):
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    rows = [(noise(30) + passage, passage + noise(30)) for passage in (noise(12 + 8 - 1) for _ in range(50))]
    df = spark.createDataFrame(rows, "a string, b string")
    got = winnowing.with_fingerprints(df, {"a": "fa", "b": "fb"}).select(winnowing.likeness("fa", "fb"))
    assert all(0 < r[0] < 1 for r in got.collect())
