"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers of a small step, so codebooks, codes and errors are exact and
don't depend on how Spark deals out the rows. Codebooks are improved in rounds: every part
goes to its nearest entry, and each entry moves to the mean of its parts.

Nearest entries are found by their averages. The squared distance of two parts of length ``n``
is at least the squared difference of their component sums over ``n``. So entries are sorted by
sum and tried outward from the sum of the part, until that bound exceeds the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.stored import stored

SCALE = 4096  # steps in one
PARTS = 8
ENTRIES = 16
ROUNDS = 6
LARGEST = 1 << 22  # steps; keeps all sums of squares within 64 bits


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the nearest of ``entries`` for each row of ``parts``, ties to the lower index."""
    n, width = parts.shape
    order = entries.sum(1).argsort(kind="stable")
    sums, own = entries.sum(1)[order], parts.sum(1)
    above = np.searchsorted(sums, own)
    below = above - 1
    index, best = np.full(n, len(entries)), np.full(n, np.iinfo(np.int64).max)
    open_rows = np.arange(n)
    for step in range(len(entries)):
        low, high, mine = below[open_rows], above[open_rows], own[open_rows]
        gap_low = np.where(low >= 0, mine - sums[np.maximum(low, 0)], np.iinfo(np.int64).max)
        gap_high = np.where(high < len(sums), sums[np.minimum(high, len(sums) - 1)] - mine, np.iinfo(np.int64).max)
        down = gap_low <= gap_high
        if step:
            going = np.where(down, gap_low, gap_high) ** 2 <= best[open_rows] * width
            open_rows, low, high, down = open_rows[going], low[going], high[going], down[going]
        if not len(open_rows):
            break
        tried = order[np.where(down, low, high)]
        below[open_rows] -= down
        above[open_rows] += ~down
        far = ((parts[open_rows] - entries[tried]) ** 2).sum(1)
        better = (far < best[open_rows]) | (far == best[open_rows]) & (tried < index[open_rows])
        index[open_rows[better]], best[open_rows[better]] = tried[better], far[better]
    return index, best


@dataclass
class Codebooks:
    """The entries of each part position, as whole steps, one row an entry."""

    parts: list[np.ndarray]
    scale: int

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(indexes, squared distances), a row for each vector and a column for each part."""
        found = [nearest_entries(part, book) for part, book in zip(np.array_split(vectors, len(self.parts), axis=1), self.parts)]
        return np.stack([index for index, _ in found], axis=1), np.stack([far for _, far in found], axis=1)

    def decode(self, indexes: np.ndarray) -> np.ndarray:
        """The vectors that rows of indexes stand for."""
        return np.hstack([book[column] for book, column in zip(self.parts, indexes.T)]) / self.scale

    def sha256(self) -> str:
        """Digest of all components in order, as decimal numbers."""
        return hashlib.sha256(",".join(str(x) for book in self.parts for x in book.ravel().tolist()).encode()).hexdigest()


def _steps(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def in_steps(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = SCALE) -> DataFrame:
    """(id, label, steps) of all usable rows, components rounded down to whole steps of ``1 / scale``.

    Left out are vectors that are null, empty, of another length than most, or hold null or
    non-finite components. Components beyond ``LARGEST`` steps count as that many.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & (F.size(vector) > 0)
    steps = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("int"))
    rows = stored(vectors.where(sound).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), steps.alias("steps")), "vector-steps")
    common = rows.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows if common is None else rows.where(F.size("steps") == common["length"])


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks | None:
    """Codebooks fitted on all of ``rows`` (see ``in_steps``), started from those with the smallest ids.

    Entries to which no part goes stay as they are. With fewer rows than ``entries`` there are
    fewer entries, and without rows no codebooks.
    """
    first = rows.orderBy(F.asc_nulls_last("id"), "steps").limit(entries).toPandas()
    if first.empty:
        return None
    books = Codebooks(np.array_split(_steps(first["steps"]), parts, axis=1), scale)
    width = max(book.shape[1] for book in books.parts)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _steps(batch["steps"])
            indexes, _ = books.encode(vectors)
            for part, (column, own) in enumerate(zip(indexes.T, np.array_split(vectors, parts, axis=1))):
                used, at = np.unique(column, return_inverse=True)
                total = np.zeros((len(used), own.shape[1]), np.int64)
                np.add.at(total, at, own)
                yield pd.DataFrame({"part": part, "entry": used, "n": np.bincount(at), "total": list(total)})

    for _ in range(rounds):
        found = rows.select("steps").mapInPandas(sums, "part int, entry int, n long, total array<long>").groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(k))) for k in range(width)]).alias("total")
        )
        moved = [book.copy() for book in books.parts]
        for r in found.collect():  # a row for each entry of each part
            moved[r.part][r.entry] = [x // r.n for x in r.total if x is not None]
        books = Codebooks(moved, scale)
    return books


def encoded(rows: DataFrame, books: Codebooks | None) -> DataFrame:
    """(id, label, code, error) of each of ``rows`` (see ``in_steps``); two hex digits a part, error in squared steps."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                indexes, far = books.encode(_steps(batch["steps"]))
                codes = ["".join(f"{x:02x}" for x in row) for row in indexes.tolist()]
                yield batch[["id", "label"]].assign(code=codes, error=far.sum(1))

    types = dict(rows.dtypes)
    return rows.mapInPandas(encode, f"id {types['id']}, label {types['label']}, code string, error long")


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, code, error, label_error, codebooks_sha256) for every usable vector.

    ``label_error`` sums the errors of all vectors with the same label, those without one
    together. See ``in_steps`` for the rows left out; repeated rows are returned as often as
    they occur.
    """
    rows = in_steps(vectors, id_col, vector_col, label_col)
    books = fit_codebooks(rows)
    codes = stored(encoded(rows, books), "vector-codes")
    of_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(of_label, F.col("label").eqNullSafe(F.col("of")))
    digest = F.lit(books.sha256() if books else None).cast("string")
    return joined.select(F.col("id").alias(id_col), "code", "error", "label_error", digest.alias("codebooks_sha256"))
