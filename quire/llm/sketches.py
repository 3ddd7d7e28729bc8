"""Sketches of texts that near copies share, told by their words in any script."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 3  # words hashed together
LONG_WORD = 40  # bytes; texts whose words are longer on average are written without spaces


def named(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def least_shingles(text: Column, n: int = 1) -> Column:
    """The smallest hash of all word shingles of ``text`` in each of ``n`` random orders.

    Two texts agree in an entry as often as their shingles overlap: nearly always if a few
    words differ, and hardly ever if they are unrelated. Words end at spaces; in texts without
    spaces every character counts as one. A text of fewer than three words is one shingle.
    """

    def hashes(words: Column) -> Column:
        shingle = lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
        return F.slice(F.transform(words, shingle), 1, F.greatest(F.size(words) - (WIDTH - 1), F.lit(1)))

    def least(found: Column) -> Column:
        masks = [k * 0x9E3779B97F4A7C15 & 0x7FFFFFFFFFFFFFFF for k in range(n)]
        return F.array(*[F.array_min(F.transform(found, lambda h: h.bitwiseXOR(F.lit(mask))) if mask else found) for mask in masks])

    spaceless = lambda words: F.octet_length(text) > LONG_WORD * F.size(words)
    words = named(F.split(text, " ", -1), lambda words: F.when(spaceless(words), F.split(text, "")).otherwise(words))
    return named(named(words, hashes), least)
