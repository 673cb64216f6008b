import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_chunks_encode_like_whole_texts():
    tokens, whole = packing.TokenBytes(PATH), Tokenizer.from_file(PATH)
    for text in ["", " ", "I'm here,  é É ΑΣ\x1cx\t\n 12.5%!!", "<|endoftext|>a <|EndOfText|>", "word, " * 50 + "Word;", "a.b' it's. '"]:
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_sum_of_squares_fills_sequences():
    lengths = np.sort(np.random.default_rng(5).integers(1, 100, 3000))[::-1]
    bins, offsets = packing.sum_of_squares(lengths, 100)
    filled = np.bincount(bins, lengths)
    assert filled.max() <= 100 and len(filled) <= 1.02 * lengths.sum() / 100
    for b in range(len(filled)):
        own = np.flatnonzero(bins == b)
        assert offsets[own].tolist() == np.cumsum([0, *lengths[own][:-1]]).tolist()


def test_each_length_goes_where_the_sum_of_squares_becomes_smallest():
    capacity = 24
    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(1, capacity, 60)
        bins, offsets = packing.sum_of_squares(lengths, capacity)
        filled: dict[int, int] = {}

        def squares(levels):
            gaps = [capacity - level for level in levels if level < capacity]
            return sum(gaps.count(g) ** 2 for g in set(gaps))

        for length, b, offset in zip(lengths.tolist(), bins.tolist(), offsets.tolist(), strict=True):
            choices = {c: squares((filled | {c: level + length}).values()) for c, level in filled.items() if level + length <= capacity}
            assert offset == filled.get(b, 0)
            # A sequence is opened only when no open one has room.
            assert choices[b] == min(choices.values()) if choices else b not in filled
            filled[b] = offset + length


def test_pieces_rebuild_documents(documents):
    texts = {1: "one two three " * 40, 2: None, 3: "", 4: "four five six"}
    rows = [(i, t, "en", "a") for i, t in texts.items()] + [(4, texts[4], "en", "a"), (None, "seven", "en", "a")]
    got = packing.pack(documents(rows), PATH, capacity=50).toPandas()
    encode = Tokenizer.from_file(PATH).encode
    for i, text in texts.items():
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = got[got.doc_id == i].drop_duplicates(["doc_id", "piece"]).sort_values("piece")
        assert own.length.sum() == len(ids) and own.start.tolist() == list(range(0, len(ids), 50))
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s : s + 50].tobytes()) for s in own.start]
    assert len(got) == sum(-(-(len(encode(t or "", add_special_tokens=False).ids) + 1) // 50) for _, t, _, _ in rows)
    assert got.groupby("sequence_id").length.sum().max() <= 50
    assert packing.pack(documents([]), PATH).count() == 0
