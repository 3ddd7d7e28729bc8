"""Wide-column tables held as cell DataFrames.

A cell table has the columns ``row_key, family, qualifier, ts, value``: one row per
stored cell version. Filters on key and time are plain ``where`` clauses, so they reach
the Parquet scan; every per-row or per-cell step is one keyed aggregation that Spark
combines partially before its shuffle. No step gathers a whole row, table or group in
one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import decode_utf8

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]


def key_range(cells: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Cells with ``start <= row_key < stop``, comparing UTF-8 bytes (not numbers)."""
    out = cells
    if start is not None:
        out = out.where(F.col("row_key") >= F.lit(start))
    if stop is not None:
        out = out.where(F.col("row_key") < F.lit(stop))
    return out


def time_range(cells: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Cell versions written in ``[start, end)``; the test is per cell, so rows may come back partial."""
    out = cells
    if start is not None:
        out = out.where(F.col("ts") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("ts") < F.lit(end))
    return out


def named_cells(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Only the cells named by ``columns`` (output name -> (family, qualifier)).

    Written as ``family = f AND qualifier IN (...)`` per family, which the Parquet scan
    accepts as pushed filters.
    """
    by_family: dict[str, list[str]] = {}
    for family, qualifier in columns.values():
        by_family.setdefault(family, []).append(qualifier)
    cond = None
    for family, qualifiers in by_family.items():
        c = (F.col("family") == family) & F.col("qualifier").isin(qualifiers)
        cond = c if cond is None else cond | c
    return cells.where(cond)


def distinct_versions(cells: DataFrame) -> DataFrame:
    """One row per stored version; exported copies of a version collapse."""
    return cells.dropDuplicates(["row_key", "family", "qualifier", "ts"])


def latest_versions(cells: DataFrame) -> DataFrame:
    """One row per cell holding the ts and value of its newest version."""
    return cells.groupBy(*CELL).agg(
        F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value")
    ).select(*CELL_COLUMNS)


def cells_to_rows(cells: DataFrame, columns: dict[str, tuple[str, str]], decode: bool = True) -> DataFrame:
    """Pivot named cells into fields, one row per row key having at least one of them.

    Each field is the newest version of its cell (null when the row lacks it), decoded
    from UTF-8 with U+FFFD for invalid bytes when ``decode`` is set. Cells are filtered
    before the single aggregation by row key.
    """
    wanted = named_cells(cells, columns)
    aggs = []
    for name, (family, qualifier) in columns.items():
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        value = F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("ts")))
        aggs.append((decode_utf8(value) if decode else value).alias(name))
    return wanted.groupBy("row_key").agg(*aggs)


def latest_cell(cells: DataFrame, family: str, qualifier: str, name: str, decode: bool = True) -> DataFrame:
    """(row_key, name): the newest version of one cell per row that has it."""
    return cells_to_rows(cells, {name: (family, qualifier)}, decode)


def row_keys(cells: DataFrame) -> DataFrame:
    """One row per row key."""
    return cells.select("row_key").distinct()


def row_count() -> Column:
    """Aggregate expression counting rows (distinct keys), not cells."""
    return F.count_distinct("row_key")


def expired_keys(cells: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Row keys having any stored cell version older than ``cutoff``."""
    return cells.where(F.col("ts") < F.lit(cutoff)).select("row_key").distinct()


def retention(cells: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Split a table into the cells of rows kept and the keys of rows that expire.

    A row expires when any of its cells, of any version, is older than ``cutoff``; then
    the whole row goes, fresh cells included. A cell exactly at ``cutoff`` is fresh.
    """
    expired = expired_keys(cells, cutoff)
    kept = cells.join(expired, "row_key", "left_anti")
    return kept, expired


def expired_row_report(cells: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """(row_key, oldest_ts, n_cells) for rows that expire, in one aggregation by row key."""
    per_row = cells.groupBy("row_key").agg(
        F.min("ts").alias("oldest_ts"),
        F.count(F.lit(1)).alias("n_cells"),
    )
    return per_row.where(F.col("oldest_ts") < F.lit(cutoff))


def upsert(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply cell writes: one row per cell holding the winning version.

    Candidates of a cell are its stored versions and every update naming it. The
    greatest ts wins; on equal ts an update beats a stored version, and among updates
    the greater ``seq`` wins. Empty values are values, not deletes. Other cells keep
    their newest stored version.
    """
    stored = cells.select(*CELL, "ts", F.lit(0).alias("_q_src"), F.lit(None).cast("bigint").alias("seq"), "value")
    written = updates.select(*CELL, "ts", F.lit(1).alias("_q_src"), F.col("seq").cast("bigint"), "value")
    both = stored.unionByName(written)
    best = both.groupBy(*CELL).agg(F.max(F.struct("ts", "_q_src", "seq", "value")).alias("_q_w"))
    return best.select(*CELL, F.col("_q_w.ts").alias("ts"), F.col("_q_w.value").alias("value"))


def history(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every cell with the time span in which its value held.

    Versions are the stored ones and all updates. On equal ts an update beats a stored
    version, and among updates the greater ``seq`` wins. ``valid_to`` is the ts of the next
    version, null for the newest. The next version is looked up day by day, and across days
    only between the first versions of each, so a cell that is written all the time
    spreads over many tasks.
    """
    stored = cells.select(*CELL, "ts", F.lit(0).alias("_q_src"), F.lit(None).cast("bigint").alias("seq"), "value")
    written = updates.select(*CELL, "ts", F.lit(1).alias("_q_src"), F.col("seq").cast("bigint"), "value")
    versions = stored.unionByName(written).groupBy(*CELL, "ts").agg(F.max(F.struct("_q_src", "seq", "value")).alias("_q_w"))
    versions = versions.select(*CELL, F.to_date("ts").alias("_q_day"), "ts", F.col("_q_w.value").alias("value"))
    in_day = Window.partitionBy(*CELL, "_q_day").orderBy("ts")
    days = versions.groupBy(*CELL, "_q_day").agg(F.min("ts").alias("_q_first"))
    next_day = F.lead("_q_first").over(Window.partitionBy(*CELL).orderBy("_q_day"))
    days = days.select(*CELL, "_q_day", next_day.alias("_q_next_day"))
    spans = versions.withColumn("_q_next", F.lead("ts").over(in_day)).join(days, [*CELL, "_q_day"])
    return spans.select(
        *CELL, F.col("ts").alias("valid_from"), F.coalesce("_q_next", "_q_next_day").alias("valid_to"), "value"
    )


def rows_to_cells(
    rows: DataFrame, key: str, mapping: dict[str, tuple[str, str]], ts: Column | None = None
) -> DataFrame:
    """Cells from flat rows: ``key`` becomes the row key and each mapped field a cell.

    ``mapping`` maps a column to its (family, qualifier). Values are written as UTF-8
    text; null fields write no cell. ``ts`` defaults to the current time.
    """
    cells = F.array(
        *[
            F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), F.col(col).cast("string").alias("_q_v"))
            for col, (fam, qual) in mapping.items()
        ]
    )
    exploded = rows.select(F.col(key).cast("string").alias("row_key"), (ts if ts is not None else F.current_timestamp()).alias("ts"), F.inline(cells))
    return exploded.where(F.col("_q_v").isNotNull()).select(
        "row_key", "family", "qualifier", "ts", F.encode("_q_v", "UTF-8").alias("value")
    )
