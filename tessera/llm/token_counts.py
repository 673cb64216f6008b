"""Token counts of whole texts without encoding most of their words.

The vocabulary is a byte-pair encoding whose pieces hold the word mark (a space)
only at their start.  No merge therefore crosses from a word into the next mark,
and none reaches over a line break, which no piece holds: a text's tokens are
those of its pre-tokens, each a word with the marks before it.  Which strings of
the vocabulary encode alone as one token is found out once, before the job
starts.  Pre-tokens among them count one; only the others are merged, and those
that occur again are looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from tessera.llm.columns import Compute, with_computed
from tessera.llm.worker import kept

MARK, BREAK = "▁", "\n"
_PRE_TOKEN = re.compile(f"{MARK}*[^{MARK}{BREAK}]+|{MARK}+|{BREAK}")
_SLICE_CHARS = 1 << 20
_CACHED, _CACHED_CHARS = 500_000, 64


def whole_tokens(model: SentencePieceProcessor) -> frozenset[str]:
    """The strings of the vocabulary that encode alone as one token.

    Raises ValueError if a piece spans two pre-tokens, since counts would then not add up.
    """
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    if any(_PRE_TOKEN.match(p).end() < len(p) or BREAK in p for p in pieces):
        raise ValueError("the vocabulary has pieces that span words or line breaks")
    return frozenset(p for p, n in zip(pieces, merged_sizes(model, pieces), strict=True) if n == 1)


def merged_sizes(model: SentencePieceProcessor, pre_tokens: list[str]) -> list[int]:
    """The number of tokens of each pre-token, by merging.

    A line break before it keeps the mark that starts every text from merging with it.
    """
    around = len(model.encode(BREAK))
    return [len(ids) - around for ids in model.encode([BREAK + t for t in pre_tokens], num_threads=1)]


class TokenCounter:
    """Counts tokens, remembering a bounded number of pre-tokens."""

    def __init__(self, model: SentencePieceProcessor, whole: frozenset[str]) -> None:
        self.model, self.whole = model, whole
        self.known = dict.fromkeys(whole, 1)

    def count(self, text: str | None) -> int:
        """The number of tokens of ``text``; 0 for null."""
        return sum(map(self._count_slice, _slices(MARK + text.replace(" ", MARK)))) if text else 0

    def _count_slice(self, text: str) -> int:
        pre_tokens = _PRE_TOKEN.findall(text)
        try:
            return sum(map(self.known.__getitem__, pre_tokens))
        except KeyError:
            pass
        if len(self.known) > _CACHED + len(self.whole):
            self.known = dict.fromkeys(self.whole, 1)
        new = list({t for t in pre_tokens if t not in self.known})
        sizes = dict(zip(new, merged_sizes(self.model, new), strict=True))
        total = sum(self.known.get(t) or sizes[t] for t in pre_tokens)
        self.known.update((t, n) for t, n in sizes.items() if len(t) <= _CACHED_CHARS)
        return total


def _slices(text: str) -> Iterator[str]:
    """``text`` in slices that end where a pre-token ends, to bound the memory a long text takes."""
    edge = re.compile(f"(?<!{MARK})(?={MARK})|(?={BREAK})")
    at = 0
    while at < len(text):
        end = edge.search(text, at + _SLICE_CHARS) if at + _SLICE_CHARS < len(text) else None
        yield text[at : (at := end.start() if end else len(text))]


def with_token_count(df: DataFrame, tokenizer: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of column ``text`` as the bigint column ``name``.

    Counts equal those of the tokenizer's library without begin and end tokens;
    a null or empty text has 0.  ``tokenizer`` is the path of its model, which
    the driver and every executor must see.  An existing column ``name`` is
    replaced.  An empty table gives an empty result.
    """
    whole = df.sparkSession.sparkContext.broadcast(whole_tokens(SentencePieceProcessor(model_file=tokenizer)))

    def make() -> Compute:
        new = lambda: TokenCounter(SentencePieceProcessor(model_file=tokenizer), whole.value)
        counter = kept(f"token counts of {tokenizer}", new)
        return lambda texts: [pa.array((counter.count(t.as_py()) for t in texts[0]), pa.int64())]

    return with_computed(df, [text], {name: T.LongType()}, make)
