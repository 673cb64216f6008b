"""Secrets in texts: known formats, and strings that look random.

Known formats are found by pattern.  Any other long string of letters, digits
and the signs of encoded data is a candidate: a window slides over it, the
character counts are updated for the character that enters and the one that
leaves, and the highest Shannon entropy of a window is held against the limit
of the string's character class.  Strings on the allow-list are left alone.
All of it is column expressions within the row of the text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.spans import SPANS, in_order, let, matches

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs shorter than the limit can't pass, so the limit is part of the pattern.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"

WINDOW = 20
_ALPHABET = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_=-"
_CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
# Words with numbers, alone or joined by signs, such as file names and paths.
_NUMBERED_WORDS = (
    r"(?:[A-Za-z]++[0-9]++|[0-9]++[A-Za-z]++|[A-Za-z]{4,}+[0-9]++[A-Za-z]{4,}+"
    r"|[A-Za-z]*+[0-9]*+[A-Za-z]*+[0-9]*+(?:[+/_=-]++(?=[A-Za-z0-9])[A-Za-z]*+[0-9]*+[A-Za-z]*+[0-9]*+)++)[+/_=-]*+$"
)
# Character classes, each with the entropy in bits per character from which a
# window counts as random: hexadecimal digits, letters of both cases with digits,
# and letters of one case with digits.  About 1 % of random windows lie below the
# last two limits.
CLASSES = [
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.8),
    (rf"^(?!{_NUMBERED_WORDS})(?=.*[0-9])(?=.*[a-z])[^A-Z]+$", 3.38),
    (rf"^(?!{_NUMBERED_WORDS})(?=.*[0-9])(?=.*[A-Z])[^a-z]+$", 3.32),
]
# Harmless strings that look random: UUIDs, words or numbers joined by signs,
# and keys that say they are examples.
ALLOWED = [
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^([A-Za-z]+|[0-9]+)([+/_=-]+([A-Za-z]+|[0-9]+))*[+/_=-]*$",
    r"(?i)example",
]


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of a window of ``value``.

    ``value`` has at least ``window`` characters.
    """
    size = len(_ALPHABET) + 1

    def part(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def slide(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            enters = F.get(codes, i)
            leaves = F.coalesce(F.get(codes, i - window), F.lit(-1))
            gained, lost = F.get(state["counts"], enters), F.get(state["counts"], leaves)
            changed = part(gained + 1) - part(gained) + F.coalesce(part(lost - 1) - part(lost), F.lit(0.0))
            total = state["total"] + F.when(enters == leaves, F.lit(0.0)).otherwise(changed)
            counts = F.transform(
                state["counts"], lambda c, j: c + (j == enters).cast("int") - (j == leaves).cast("int")
            )
            entropy = F.when(i >= window - 1, F.lit(math.log2(window)) - total / window).otherwise(F.lit(0.0))
            return F.struct(
                counts.alias("counts"), total.alias("total"), F.greatest(state["peak"], entropy).alias("peak")
            )

        start = F.struct(
            F.array_repeat(F.lit(0), size).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("peak")
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda s: s["peak"])

    letters = F.split(value, "(?<=.)(?=.)")
    return let(F.transform(letters, lambda c: F.instr(F.lit(_ALPHABET), c)), slide)


def looks_random(value: Column) -> Column:
    """Whether a candidate is not allowed and reaches the limit of its class."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | F.regexp_like(value, F.lit(pattern))
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        limit = F.when(F.regexp_like(value, F.lit(pattern)), F.lit(bits)).otherwise(limit)
    return F.when(~allowed & limit.isNotNull(), peak_entropy(value) >= limit).otherwise(F.lit(False))


def find_secrets(text: Column) -> Column:
    """Spans of secrets in ``text``, by start and then kind as in ``KINDS``.

    Kinds assign, access and hex are known formats; entropy marks random-looking
    strings that none of them touches.  A null or empty text has no spans.
    """
    assigned = matches(text, ASSIGN, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8)
    known = F.concat(assigned, matches(text, ACCESS, "access"), matches(text, HEX, "hex"))

    def with_random(base: Column) -> Column:
        def apart(s: Column) -> Column:
            return ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))

        random = F.filter(matches(text, _CANDIDATE, "entropy"), lambda s: apart(s) & looks_random(s["value"]))
        return F.concat(base, random.cast(SPANS))

    return in_order(let(known, with_random), KINDS, by_start=True)


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with the strings of ``spans`` replaced by ``mask``; null stays null.

    Overlapping spans are replaced together.
    """
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        apart = s["start"] >= state["at"]
        return F.struct(
            F.when(apart, F.concat(state["parts"], F.array(before, F.lit(mask)))).otherwise(state["parts"]).alias("parts"),
            F.greatest(state["at"], s["end"]).alias("at"),
        )

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
