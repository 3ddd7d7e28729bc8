"""SimHash fingerprints of texts over word shingles.

Words are runs of anything but ASCII white space, compared with A-Z in lower case. Every
run of ``width`` words, repeats included, is hashed with XXH64 (seed 42); a bit of the
fingerprint is set where it is set in more than half of the hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
CHUNK = 1 << 14  # hashes counted at a time, so that a long text needs no long matrix


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """XXH64 of every ``width``-word shingle; a shorter text is one shingle, an empty one none."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    width = min(width, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    return np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``; 0 for none."""
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at : at + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, width: int) -> Column:
    """The fingerprint of each text as a signed 64-bit integer; null counts as empty."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            bits = [majority_bits(shingle_hashes(t or "", width)) for t in texts]
            yield pd.Series(np.array(bits, np.uint64).view(np.int64))

    return of_texts(text)
