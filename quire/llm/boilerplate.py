"""Removal of template lines: lines that stand on a large share of a host's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.sketches import least_shingles
from quire.llm.stored import stored

MAX_SHARE = 0.01
MIN_PAGES = 5
MIN_BYTES = 24  # of a line that can tell pages apart; shorter lines stand on unrelated pages too


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\f\x0b"))


def _sketch(line: Column) -> Column:
    """What most near copies of the line share; null for a short line."""
    return F.when(F.octet_length(line) >= MIN_BYTES, least_shingles(line)[0])


def frequent_lines(pages: DataFrame, host_col: str, text_col: str, max_share: float, min_pages: int) -> DataFrame:
    """(host, lines): keys of the lines on more than ``max_share`` of the host's pages.

    Pages count once for each different text around the line, told by its sketch, so that
    copies and near copies of a page don't make its sentences look like a template. A host
    has about ``1 / max_share`` times as many such lines as its pages have on average, which
    bounds the list.
    """
    page = pages.select(
        F.col(host_col).alias("host"),
        F.xxhash64(text_col).alias("page"),
        F.transform(F.filter(F.split(F.col(text_col), "\n", -1), lambda x: _bare(x) != ""), _bare).alias("lines"),
    )
    keyed = F.transform(F.array_distinct("lines"), lambda x: F.struct(F.xxhash64(x).alias("line"), _sketch(x).alias("sketch")))
    page = page.select("host", "page", keyed.alias("lines"))
    sketches = F.array_sort(F.array_distinct(F.filter("lines.sketch", lambda x: x.isNotNull())))
    page = stored(page.select("host", "page", F.slice(sketches, 1, 2).alias("least"), "lines"), "page-lines")
    on_pages = page.select("host", "page", "least", F.explode("lines").alias("line")).select("host", "page", "least", "line.*")
    first, second = F.get("least", F.lit(0)), F.get("least", F.lit(1))
    around = F.coalesce(F.when(F.col("sketch") == first, second).otherwise(first), "page")
    repeated = on_pages.groupBy("host", "line").agg(F.count_distinct(around).alias("n")).where(F.col("n") >= min_pages)
    different = F.count_distinct(F.coalesce(first, "page"))
    totals = page.groupBy("host").agg(different.alias("pages")).withColumnRenamed("host", "of")
    frequent = repeated.join(totals, F.col("host").eqNullSafe(F.col("of"))).where(F.col("n") > max_share * F.col("pages"))
    return frequent.groupBy("host").agg(F.collect_list("line").alias("lines"))


def without_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``docs`` without template lines, plus ``dropped_lines``, how many lines each row lost.

    A line, compared without the blanks around it, is dropped if it stands on more than
    ``max_share`` of the different pages of its host and on ``min_pages`` at least, near
    copies of a page counted about once. Blank lines stay, and so do all other lines with
    their blanks, in order. Rows without a host form one host of their own; null texts stay
    null and empty ones empty. Every row is returned, repeated ones included, even if no text
    is left. A column ``dropped_lines`` that ``docs`` already has is replaced.
    """
    frequent = stored(frequent_lines(docs, host_col, text_col, max_share, min_pages), "frequent-lines")
    joined = docs.select(F.struct("*").alias("row")).join(frequent, F.col("row")[host_col].eqNullSafe(F.col("host")), "left")
    text = F.col("row")[text_col]
    lines = F.split(text, "\n", -1)
    # The lines to drop are looked up together: a host can have many more than a page.
    found = F.array_intersect(F.transform(lines, lambda x: F.xxhash64(_bare(x))), "lines")
    joined = joined.withColumn("found", F.when(F.col("lines").isNotNull() & text.isNotNull(), found)).drop("lines")
    joined = joined.withColumn("kept", F.when(F.size("found") > 0, F.filter(lines, lambda x: ~F.array_contains("found", F.xxhash64(_bare(x))))))
    clean = F.when(F.col("kept").isNull(), text).otherwise(F.array_join("kept", "\n"))
    dropped = F.when(F.col("kept").isNull(), 0).otherwise(F.size(lines) - F.size("kept"))
    rest = [c for c in docs.columns if c != "dropped_lines"]
    return joined.select(*[(clean if c == text_col else F.col("row")[c]).alias(c) for c in rest], dropped.alias("dropped_lines"))
