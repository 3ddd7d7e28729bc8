"""Text quality by logistic regression over hashed word n-grams.

The model is trained online with follow-the-regularised-leader updates, whose L1 term
keeps most weights at zero, and a text's score is a sparse dot product. Tokens are runs of
letters and digits or of punctuation. A token equal to the one before it is replaced by a
repeat mark, so repetition is learnt as such and not word by word.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18
TOKEN = re.compile(r"\w+|[^\w\s]+")
PIECE = 1 << 20  # characters looked at together
REPEAT = 1
STEP, SMOOTH, L1, L2 = 0.5, 1.0, 0.05, 0.1
PASSES = 4


class _TokenKeys(dict):
    """CRC-32 of tokens, remembered while there are few."""

    def __missing__(self, token: str) -> int:
        if len(self) > 1 << 20:
            self.clear()
        key = self[token] = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return key


KEYS = _TokenKeys()


def ngram_slots(text: str | None) -> Iterator[np.ndarray]:
    """Slots of all one- and two-word n-grams of the text, piece by piece."""
    text = (text or "").lower()
    for at in range(0, len(text), PIECE):
        tokens = TOKEN.findall(text[at : at + PIECE])
        keys = np.fromiter(map(KEYS.__getitem__, tokens), np.uint64, len(tokens))
        keys[1:][keys[1:] == keys[:-1]] = REPEAT
        pairs = keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + keys[1:] * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(1)
        both = np.concatenate([keys * np.uint64(0xFF51AFD7ED558CCD), pairs])
        yield ((both ^ (both >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(slots, values): the share of n-grams in each slot, its root taken, of unit length."""
    pieces = [np.unique(s, return_counts=True) for s in ngram_slots(text)]
    if not pieces:
        return np.empty(0, np.int64), np.empty(0)
    slots, where = np.unique(np.concatenate([s for s, _ in pieces]), return_inverse=True)
    counts = np.bincount(where, np.concatenate([c for _, c in pieces]), len(slots))
    return slots, np.sqrt(counts / max(1.0, counts.sum()))


def _chance(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def follow_the_leader(rows: Iterable[tuple[np.ndarray, np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """Weights for every slot, with the intercept last, from (slots, values, label) rows."""
    rows = list(rows)
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -pull / ((SMOOTH + np.sqrt(n[at])) / STEP + L2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            slots, values, label = rows[k]
            at, x = np.append(slots, SLOTS), np.append(values, 1.0)
            w = weights(at)
            gradient = (_chance(float(w @ x)) - label) * x
            moved = np.sqrt(n[at] + gradient**2)
            z[at] += gradient - (moved - np.sqrt(n[at])) / STEP * w
            n[at] = moved**2
    return weights(slice(None))


def fit_quality(sample: DataFrame, text_col: str, label_col: str, shares: dict[int, int]) -> np.ndarray:
    """Weights learnt from a bounded ``sample`` of texts labelled 0 or 1.

    ``shares`` counts each label among all labelled rows; the intercept is set right for
    them if the sample holds other shares. The sample is read in one task, which keeps
    hashed n-grams and not texts. Without rows of both labels every score is 0.5.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(*features(t), int(y)) for b in batches for t, y in zip(b["text"], b["label"])]
        ones = sum(y for *_, y in rows)
        w = np.zeros(SLOTS + 1)
        if 0 < ones < len(rows):
            w = follow_the_leader(rows)
            w[SLOTS] += np.log(shares[1] / shares[0]) - np.log(ones / (len(rows) - ones))
        yield pd.DataFrame({"slot": np.flatnonzero(w), "weight": w[w != 0]})

    rows = sample.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).repartition(1).sortWithinPartitions(F.xxhash64("text"))
    found = rows.mapInPandas(fit, "slot long, weight double").toPandas()
    weights = np.zeros(SLOTS + 1)
    weights[found["slot"].to_numpy(np.int64)] = found["weight"]
    return weights


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """How likely each whole text has label 1, from 0 to 1; null and empty texts get the intercept's score."""
    weights = np.asarray(weights, np.float32)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> float:
            slots, values = features(text)
            return _chance(float(weights[slots] @ values + weights[SLOTS]))

        return pd.Series([one(t) for t in texts], dtype="float64")

    return score(text)
