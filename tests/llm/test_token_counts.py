import os
import random

from sentencepiece import SentencePieceProcessor

from tessera.llm import token_counts
from tessera.llm.token_counts import TokenCounter, whole_tokens, with_token_count

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [
    "", " ", "   ", "\n", "\n\n a", "the cat", " the  cat ", "▁the▁cat", "a ▁ b", "<s> </s><unk>", "<0x0A>", "\t x\r\n",
    "don't stop", "naïve café", "日本語のテキスト", "🙂🙂 ok", "a\x00b", "x" * 5000, " " * 50 + "end", "a　b c", "é",
]


def test_counts_equal_the_library(monkeypatch):
    monkeypatch.setattr(token_counts, "_SLICE_CHARS", 40)
    model = SentencePieceProcessor(model_file=MODEL)
    counter = TokenCounter(model, whole_tokens(model))
    draw = random.Random(5)
    parts = [" ", " ", "  ", "\n", "▁", "the", "ing", "Zürich", "un", "able", "7", "42", "…", "<s>", ".", "é", "語", "\t", "QX"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(3000)]
    assert [counter.count(t) for t in texts] == [len(ids) for ids in model.encode(texts)]


def test_most_words_need_no_merging():
    model = SentencePieceProcessor(model_file=MODEL)
    whole = whole_tokens(model)
    assert {"▁the", "▁", "ing"} <= whole and len(whole) > 30_000


def test_nulls_and_clashing_names(spark):
    df = spark.createDataFrame([(1, "the cat", 7), (1, "the cat", 7), (2, None, 8), (3, "", 9)], "id int, n_tokens string, other int")
    got = with_token_count(df, MODEL, text="n_tokens")
    assert got.columns == ["id", "other", "n_tokens"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, 7, 2), (1, 7, 2), (2, 8, 0), (3, 9, 0)]
    assert with_token_count(df.limit(0), MODEL, text="n_tokens").count() == 0
