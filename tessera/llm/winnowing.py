"""Document fingerprints by winnowing.

Every run of ``k`` characters has a rolling hash.  From every window of
consecutive hashes the smallest is chosen, the rightmost if it occurs more than
once, and its position is kept.  Two texts that share a passage of at least
``k + window - 1`` characters are therefore sure to share a fingerprint, and its
positions say where the passage lies in each.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.columns import with_computed

_BASE = 0x9E3779B97F4A7C15
_AT_ONCE = 1 << 20
PRINTS = T.ArrayType(T.StructType([T.StructField("hash", T.LongType()), T.StructField("position", T.IntegerType())]))


def rolling_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """A 32-bit hash of each run of ``k`` codes.

    Runs of 1, 2, 4, ... codes are joined to runs of ``k``: the hash of a run is
    the hash of its first part times a power of the base plus that of the rest.
    """
    power, length = codes.astype(np.uint64) + np.uint64(1), 1
    done, covered = None, 0
    while True:
        if k & length:
            if done is None:
                done = power
            else:
                n = len(power) - covered
                scale = np.uint64(pow(_BASE, length, 1 << 64))
                done = done[:n] * scale + power[covered : covered + n]
            covered += length
            if covered == k:
                break
        power = power[:-length] * np.uint64(pow(_BASE, length, 1 << 64)) + power[length:]
        length *= 2
    mixed = (done ^ (done >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed >> np.uint64(32)


def smallest_in_windows(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions chosen from all windows of ``window`` (a power of two) hashes, ascending."""
    best, length = np.arange(len(hashes)), 1
    while length < window and len(best) > length:
        left, right = best[:-length], best[length:]
        best = np.where(hashes[right] <= hashes[left], right, left)
        length *= 2
    return np.unique(best)


def fingerprint(text: str | None, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions chosen from ``text``.

    A text shorter than ``k`` is one run; with fewer hashes than a window, the
    smallest of all is chosen.  A null or empty text has no fingerprints.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    k = min(k, len(codes))
    hashes, places = [], []
    last = max(1, len(codes) - k - window + 2)  # where windows can start
    for at in range(0, last, _AT_ONCE):
        own = rolling_hashes(codes[at : min(last, at + _AT_ONCE) + window + k - 2], k)
        if len(own) < window:
            chosen = np.array([len(own) - 1 - own[::-1].argmin()])
        else:
            chosen = smallest_in_windows(own, window)
        hashes.append(own[chosen].astype(np.int64))
        places.append(chosen + at)
    positions, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(hashes)[first], positions


def with_fingerprints(df: DataFrame, columns: dict[str, str], k: int = 12, window: int = 8) -> DataFrame:
    """``df`` with the fingerprints of text columns, as arrays of hash and position.

    ``columns`` maps each text column to the name of its new column; existing
    columns of these names are replaced.  An empty table gives an empty result.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")

    def compute(sources: list[pa.Array]) -> list[pa.Array]:
        added = []
        for texts in sources:
            found = [fingerprint(t.as_py(), k, window) for t in texts]
            ends = np.cumsum([0, *(len(h) for h, _ in found)])
            hashes = pa.array(np.concatenate([h for h, _ in found]), pa.int64())
            places = pa.array(np.concatenate([p for _, p in found]), pa.int32())
            prints = pa.StructArray.from_arrays([hashes, places], ["hash", "position"])
            added.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), prints))
        return added

    return with_computed(df, list(columns), dict.fromkeys(columns.values(), PRINTS), lambda: compute, rows=512)


def likeness(a: str, b: str) -> Column:
    """Share of the different hashes of two fingerprint columns that both have; 1 if neither has any."""
    first, second = F.col(f"{a}.hash"), F.col(f"{b}.hash")
    either = F.size(F.array_union(first, second))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(first, second)) / either)


def as_text(prints: str) -> Column:
    """Fingerprints as ``position:hash`` in hexadecimal, joined by spaces."""
    written = F.transform(prints, lambda p: F.concat(F.hex(p["position"]), F.lit(":"), F.hex(p["hash"])))
    return F.lower(F.array_join(written, " "))
