"""Text sources: line files, path tags and multi-line strings cut into slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import split_dropping_trailing


def text_scan(spark: SparkSession, paths: list[str], line_sep: str | None = None) -> DataFrame:
    """One row per line of the files, with the file it came from.

    Several paths read as one relation (a UNION ALL of the files). With ``line_sep``
    only that separator ends a line; by default LF, CR and CRLF do.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(paths).select(F.col("_metadata.file_path").alias("path"), "value")


def line_slices(docs: DataFrame, id_col: str, text_col: str, p: int) -> DataFrame:
    """(id, slice, pos, value): each text cut at LF into lines dealt to ``p`` contiguous slices.

    For ``n`` lines, line ``pos`` goes to the slice ``s`` with
    ``floor(s*n/p) <= pos < floor((s+1)*n/p)``, i.e. ``s = ((pos+1)*p - 1) div n``.
    CRs stay in their lines, inner empty lines are kept, trailing empty lines dropped,
    and an empty text is one empty line. A null text gives no rows.
    """
    if p < 1:
        raise ValueError("p must be at least 1")
    lines = docs.select(id_col, split_dropping_trailing(F.col(text_col), "\n").alias("_q_lines"))
    sized = lines.select(id_col, F.size("_q_lines").alias("_q_n"), F.posexplode("_q_lines"))
    slice_no = F.floor(((F.col("pos") + 1) * p - 1) / F.col("_q_n")).cast("int")
    return sized.select(
        id_col, slice_no.alias("slice"), F.col("pos").cast("int").alias("pos"), F.col("col").alias("value")
    )
