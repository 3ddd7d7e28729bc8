"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str) -> Column:
    """True for the third of the rows whose labels no model may learn from; false without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def label_sample(rows: DataFrame, label_col: str, key_col: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label (all of rarer ones), and the count of every label.

    Rows are drawn by a hash of ``key_col``, so the same rows are drawn again after a
    failure. Rows without a label or key take no part.
    """
    rows = rows.where(F.col(label_col).isNotNull() & F.col(key_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().orderBy(label_col).collect()}
    if not counts:
        return rows.limit(0), counts
    share = F.create_map(*map(F.lit, chain.from_iterable((k, min(1.0, per_label / n)) for k, n in counts.items())))
    draw = F.pmod(F.xxhash64(key_col), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(draw < F.element_at(share, F.col(label_col))), counts
