"""Language identification with interpolated Kneser-Ney character models.

One character model per language, orders 1 to 4, is fitted on the words of
labelled documents.  All models share one sorted array of n-gram hashes per
order; beside each hash stand, per language, the discounted probability of the
n-gram and the back-off weight of the n-gram as a context.  A text belongs to
the language with the lowest cross-entropy per letter.

Words are scored apart (each starts and ends at a boundary mark), so a word
that occurs again costs one look-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.workspace import save_table

ORDER = 4
UNKNOWN = "und"
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_START, _END = 1, 2
_CACHED_WORDS = 200_000
# From this length on, the cross-entropy of a text no longer depends on its length.
_SETTLED_CHARS = 400


def _grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the 1- to 4-grams that end at each character of the padded words.

    Returns the hashes by order, whether each place is predicted (not a start
    mark), and the word each place belongs to.
    """
    pad = chr(_START) * (ORDER - 1)
    text = "".join(f"{pad}{w}{chr(_END)}" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    sizes = np.fromiter((len(w) + ORDER for w in words), dtype=np.int64, count=len(words))
    hashes = [codes * _PRIME]
    for _ in range(1, ORDER):
        longer = hashes[0].copy()
        # The hash of the n-gram before this place, mixed, and this character.
        longer[1:] += (hashes[-1][:-1] ^ (hashes[-1][:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        hashes.append(longer)
    return hashes, codes != _START, np.repeat(np.arange(len(words)), sizes)


@dataclass
class LanguageModel:
    """Fitted models.  ``keys``, ``mass`` and ``backoff`` are lists by order;
    ``mass`` and ``backoff`` have a column per language and a last row for
    n-grams that are not in ``keys``.  ``typical`` and ``limit`` calibrate
    rejection: the usual bits per character and the largest excess over them that is accepted;
    ``foreign`` is what words that no model knows take."""

    languages: list[str]
    keys: list[np.ndarray]
    mass: list[np.ndarray]
    backoff: list[np.ndarray]
    floor: np.ndarray
    foreign: np.ndarray
    typical: np.ndarray
    limit: np.ndarray

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Bits that each language's model needs for each word and its end mark."""
        hashes, predicted, owner = _grams(words)
        p, weight = self.floor, 1.0
        for keys, mass, backoff, h in zip(self.keys, self.mass, self.backoff, hashes, strict=True):
            at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
            at[keys[at] != h] = len(keys)
            p = mass[at] + weight * p
            weight = np.roll(backoff[at], 1, axis=0)
        bits = -np.log2(p) * predicted[:, None]
        return np.add.reduceat(bits, np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]), axis=0)


def _discounted(keys: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Discounted probability of each n-gram; then each context and its back-off weight."""
    ones, twos = (counts == 1).sum(), (counts == 2).sum()
    discount = min(0.9, max(0.1, ones / max(1, ones + 2 * twos)))
    context, place = np.unique(contexts, return_inverse=True)
    total = np.bincount(place, counts)
    return (counts - discount) / total[place], context, discount * np.bincount(place) / total


def fit(words: pd.DataFrame) -> LanguageModel:
    """Fit one model per language on ``words`` (columns lang, word, n).

    The longest n-grams use their counts; shorter ones use the number of
    different characters seen before them, as Kneser-Ney smoothing asks.
    """
    languages = sorted(words["lang"].unique())
    fitted = []
    for lang in languages:
        own = words[words["lang"] == lang].sort_values("word")
        hashes, predicted, owner = _grams(own["word"].tolist())
        at = np.flatnonzero(predicted)
        count = own["n"].to_numpy(dtype=np.float64)[owner[at]]
        top, first, place = np.unique(hashes[-1][at], return_index=True, return_inverse=True)
        at, count, by_order = at[first], np.bincount(place, count), {}
        for order in reversed(range(ORDER)):
            keys = hashes[order][at]
            contexts = hashes[order - 1][at - 1] if order else np.zeros(len(at), np.uint64)
            by_order[order] = (keys, *_discounted(keys, contexts, count))
            if order:  # each n-gram now counts once for the shorter one it ends with
                _, first, place = np.unique(hashes[order - 1][at], return_index=True, return_inverse=True)
                at, count = at[first], np.bincount(place).astype(np.float64)
        fitted.append(by_order)
    keys, mass, backoff = [], [], []
    for order in range(ORDER):
        after = [f[order + 1][2] for f in fitted] if order + 1 < ORDER else []
        table = np.unique(np.concatenate([*(f[order][0] for f in fitted), *after]))
        m, b = np.zeros((len(table) + 1, len(languages))), np.ones((len(table) + 1, len(languages)))
        for i, f in enumerate(fitted):
            m[np.searchsorted(table, f[order][0]), i] = f[order][1]
            if after:
                b[np.searchsorted(table, f[order + 1][2]), i] = f[order + 1][3]
        keys.append(table)
        mass.append(m)
        backoff.append(b)
    floor = np.array([f[0][3][0] for f in fitted]) / (len(keys[0]) + 1)
    none, every = np.zeros(len(languages)), np.full(len(languages), np.inf)
    model = LanguageModel(languages, keys, mass, backoff, floor, none, none, every)
    usual, foreign = _word_levels(model, words)
    return replace(model, foreign=foreign, typical=usual)


def _word_levels(model: LanguageModel, words: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bits per character of each language's words, and of words that no model knows.

    Each word counts as in its likeliest language.  Unknown are a language's words
    without its own model, and its words after their letters traded places.
    """
    usual, unknown = np.zeros(len(model.languages)), np.inf
    for i, name in enumerate(model.languages):
        own = words[words["lang"] == name].sort_values("word")
        texts, n = own["word"].tolist(), own["n"].to_numpy(dtype=np.float64)
        bits, chars = model.word_bits(texts), n @ (own["word"].str.len() + 1)
        usual[i] = n @ bits.min(axis=1) / chars
        letters = np.array(list("".join(texts)))
        np.random.default_rng(0).shuffle(letters)
        mixed = ["".join(part) for part in np.split(letters, np.cumsum([len(t) for t in texts])[:-1])]
        unknown = min(unknown, model.word_bits(mixed).min(axis=1).sum() / (len(letters) + len(mixed)))
        if len(model.languages) > 1:
            unknown = min(unknown, n @ np.delete(bits, i, axis=1).min(axis=1) / chars)
    return usual, np.full(len(usual), unknown)


class TextScorer:
    """Sums word scores over texts, remembering a bounded number of words."""

    _AT_ONCE = 20_000

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.known: dict[str, int] = {}
        # By remembered token: bits per language, bits with each word in its likeliest one, characters scored.
        self.rows = np.zeros((_CACHED_WORDS + 2 * self._AT_ONCE, len(model.languages) + 2))

    def _learn(self, tokens: set[str]) -> None:
        tokens = sorted(tokens)
        at = len(self.known)
        runs = ["".join(c if c.isalpha() else " " for c in t).split() for t in tokens]
        words = [w for r in runs for w in r]
        new = np.zeros((len(tokens), self.rows.shape[1]))
        if words:
            owner = np.repeat(np.arange(len(tokens)), [len(r) for r in runs])
            bits = self.model.word_bits(words)
            scored = np.column_stack([bits, bits.min(axis=1), [len(w) + 1 for w in words]])
            np.add.at(new, owner, scored)
        self.rows[at : at + len(tokens)] = new
        self.known.update(zip(tokens, range(at, at + len(tokens)), strict=True))

    def totals(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the bits per language, those with each word in its likeliest one, and the characters scored."""
        out = np.zeros((len(texts), self.rows.shape[1]))
        parts: list[tuple[int, list[str]]] = []
        waiting = 0
        for i, text in enumerate(texts):
            tokens = (text or "").lower().split()
            for at in range(0, len(tokens), self._AT_ONCE):
                parts.append((i, part := tokens[at : at + self._AT_ONCE]))
                waiting += len(part)
                if waiting >= self._AT_ONCE:
                    self._add(parts, out)
                    parts, waiting = [], 0
        if parts:
            self._add(parts, out)
        return out

    def _add(self, parts: list[tuple[int, list[str]]], out: np.ndarray) -> None:
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        if new := {t for _, p in parts for t in p if t not in self.known}:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(p for _, p in parts)), dtype=np.int64)
        starts = np.cumsum([0, *(len(p) for _, p in parts[:-1])])
        np.add.at(out, [i for i, _ in parts], np.add.reduceat(self.rows[at], starts, axis=0))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, score (0 to 1), bits per character and acceptance of each text."""
        totals = self.totals(texts)
        bits, mixed, size = totals[:, :-2], totals[:, -2], totals[:, -1]
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(bits)), best]
        # The share of the best language if all were equally likely beforehand.
        score = np.where(size > 0, 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1), 0.0)
        entropy = mixed / np.maximum(size, 1)
        accepted = (size > 0) & ~(_excess(entropy, self.model.typical[best], size) > self.model.limit[best])
        names = [self.model.languages[b] if n else UNKNOWN for b, n in zip(best, size, strict=True)]
        return names, score, entropy, accepted


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with lang_pred, score, bits_per_char and accepted for column ``text``.

    A null text, or one without a letter, is ``und`` with score 0 and is not
    accepted.  Ties go to the language that sorts first.  An existing column of
    one of these names is replaced.
    """
    added = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("bits_per_char", T.DoubleType()),
        T.StructField("accepted", T.BooleanType()),
    ]
    df = df.drop(*(f.name for f in added))
    shared = df.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(LanguageModel(**shared.value))
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                found = scorer.predict(batch.column(batch.schema.get_field_index(text)).to_pylist())
                arrays = [pa.array(x, t) for x, t in zip(found, (pa.string(), pa.float64(), pa.float64(), pa.bool_()), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, *(f.name for f in added)])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *added]))


def train(
    labelled: DataFrame,
    key: Column,
    text: str = "text",
    lang: str = "lang",
    sample_documents: int = 600,
    accept: float = 0.999,
) -> LanguageModel:
    """Fit models for the languages in column ``lang`` of ``labelled``.

    About ``sample_documents`` documents of each language are used, or all if
    it has fewer: four fifths fit the models, the rest calibrate rejection so
    that a share ``accept`` of ordinary texts stays at least.  ``key``
    picks the sample: a row is taken or not by the hash of ``key`` alone.
    Rows without language or text are left out.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not counts:
        raise ValueError("no labelled text to learn languages from")
    draw = F.pmod(F.xxhash64(key, F.lit("language sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.lit(1.0)
    for name, n in counts.items():
        share = F.when(F.col(lang) == name, F.lit(min(1.0, sample_documents / n))).otherwise(share)
    # Where the sample is drawn: below 0.8 of the share to fit, above it to calibrate.
    sample = known.select(F.col(lang).alias("lang"), F.col(text).alias("text"), (draw / share).alias("place"))
    sample = save_table(sample.where("place < 1"), labelled.sparkSession, "language-sample")
    words = (
        sample.where("place < 0.8")
        .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where("word != ''")
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
    )
    model = fit(words.toPandas())
    held = identify(sample.where("place >= 0.8 and lang is not null"), model).where("lang_pred = lang")
    return calibrate(model, held.select("lang", "bits_per_char", F.length("text").alias("size")).toPandas(), accept)


def _excess(entropy: np.ndarray, typical: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Bits per character above the usual, weighted down for texts too short to be typical."""
    return (entropy - typical) * np.sqrt(np.minimum(size, _SETTLED_CHARS) / _SETTLED_CHARS)


def calibrate(model: LanguageModel, held: pd.DataFrame, accept: float) -> LanguageModel:
    """Set the limits of rejection from texts whose language the model found.

    A text is rejected when it lies nearer to words that no model knows than to the
    usual text of its language, and beyond a share ``accept`` of the texts in
    ``held``.  Each word counts as in its likeliest language, so texts that mix
    learned languages stay.  Without texts in ``held``, the usual is that of the
    fitted words.
    """
    typical, limit = model.typical.copy(), model.limit.copy()
    for i, name in enumerate(model.languages):
        own = held[held["lang"] == name]
        if len(own):
            typical[i] = own["bits_per_char"].median()
        excess = _excess(own["bits_per_char"], typical[i], own["size"])
        limit[i] = max(excess.quantile(accept) if len(own) else 0.0, (model.foreign[i] - typical[i]) / 2)
    return replace(model, typical=typical, limit=limit)
