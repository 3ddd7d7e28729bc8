"""Sessions of activity per key, kept so that records may come in any order.

Records are summed per key and span of time as long as the gap that ends a session. Records of
one span are never further apart than the gap, so a span lies within one session, and its first
and last time and number of records are all that is needed of it. Spans of several batches add
up, late records included, and a busy key has no more of them than time has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def activity_spans(records: DataFrame, key: str, ts: str, gap_s: int) -> DataFrame:
    """(key, span, first, last, n_records) of the records; times are microseconds since 1970."""
    if gap_s <= 0:
        raise ValueError(f"the gap must be above 0 seconds, not {gap_s}")
    dated = records.select(key, F.unix_micros(ts).alias("us"))
    return dated.groupBy(key, F.floor(F.col("us") / F.lit(gap_s * 1_000_000)).alias("span")).agg(
        F.min("us").alias("first"), F.max("us").alias("last"), F.count("*").alias("n_records")
    )


def merged_spans(parts: DataFrame, key: str) -> DataFrame:
    """Parts of ``activity_spans`` with the same gap added up."""
    return parts.groupBy(key, "span").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_records").alias("n_records"))


def sessions(spans: DataFrame, key: str, gap_s: int) -> DataFrame:
    """(key, session_start, session_end, n_records): spans joined where at most ``gap_s`` seconds lie between them."""
    in_order = Window.partitionBy(key).orderBy("span")
    silence = F.col("first") - F.lag("last").over(in_order)
    starts = spans.withColumn("starts", F.when(silence <= gap_s * 1_000_000, 0).otherwise(1))
    numbered = starts.withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy(key, "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"), F.sum("n_records").alias("n_records")
    ).drop("session")
