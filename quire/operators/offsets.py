"""Consumer positions in the log: offset bounds, resume points, commits and lag.

All inputs here hold one row per topic partition (bounds) or per group and partition
(the ledger), so joins broadcast them; the log itself is only scanned and aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_KEY = ["group_id", "topic", "partition"]


def offset_bounds(log: DataFrame) -> DataFrame:
    """(topic, partition, earliest, latest, n_records); latest is one past the largest offset."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"),
        (F.max("offset") + 1).alias("latest"),
        F.count(F.lit(1)).alias("n_records"),
    )


def resume_offsets(ledger: DataFrame, bounds: DataFrame, group: str, topic: str) -> DataFrame:
    """(topic, partition, offset) where ``group`` starts reading each partition of ``topic``.

    The stored offset, but never below the earliest offset still in the log; the
    earliest when nothing is stored. Partitions are those with records in the log.
    """
    stored = ledger.where((F.col("group_id") == group) & (F.col("topic") == topic)).select(
        "partition", F.col("offset").alias("_q_stored")
    )
    parts = bounds.where(F.col("topic") == topic).select("topic", "partition", "earliest")
    joined = parts.join(F.broadcast(stored), "partition", "left")
    start = F.when(F.col("_q_stored").isNull(), F.col("earliest")).otherwise(F.greatest("_q_stored", "earliest"))
    return joined.select("topic", "partition", start.alias("offset"))


def records_from(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or beyond their partition's start offset; partitions without a start are skipped."""
    s = starts.select(F.col("topic").alias("_q_t"), F.col("partition").alias("_q_p"), F.col("offset").alias("_q_o"))
    cond = (log["topic"] == s["_q_t"]) & (log["partition"] == s["_q_p"]) & (log["offset"] >= s["_q_o"])
    return log.join(F.broadcast(s), cond, "inner").drop("_q_t", "_q_p", "_q_o")


def next_offsets(batch: DataFrame, group: str) -> DataFrame:
    """Ledger rows a consumed batch leads to: the next offset per partition it touched."""
    return batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "offset"
    )


def next_offsets_from_bounds(bounds: DataFrame, starts: DataFrame, group: str) -> DataFrame:
    """Ledger rows after consuming every record at or beyond ``starts``, from the bounds alone.

    A partition has records at or beyond its start exactly when its latest offset is
    above the start, and then the next offset to read is that latest offset. So the
    commit needs no second pass over the records.
    """
    joined = bounds.select("topic", "partition", "latest").join(
        F.broadcast(starts.select("topic", "partition", F.col("offset").alias("_q_start"))), ["topic", "partition"]
    )
    return joined.where(F.col("latest") > F.col("_q_start")).select(
        F.lit(group).alias("group_id"), "topic", "partition", F.col("latest").alias("offset")
    )


def commit_offsets(ledger: DataFrame, committed: DataFrame) -> DataFrame:
    """The ledger with ``committed`` rows written by key; all other rows are unchanged.

    Writing the same rows twice gives the same ledger.
    """
    keep = ledger.select(*LEDGER_KEY, "offset").join(F.broadcast(committed.select(*LEDGER_KEY)), LEDGER_KEY, "left_anti")
    return keep.unionByName(committed.select(*LEDGER_KEY, "offset"))


def consumer_lag(ledger: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per ledger row with log records: stored, earliest, latest, start and the lag behind the end."""
    joined = ledger.select(*LEDGER_KEY, F.col("offset").alias("stored")).join(
        F.broadcast(bounds.select("topic", "partition", "earliest", "latest")), ["topic", "partition"], "inner"
    )
    start = F.greatest("stored", "earliest")
    lag = F.greatest(F.col("latest") - start, F.lit(0))
    return joined.select(
        "group_id", "topic", "partition", "stored", "earliest", "latest", start.alias("start"), lag.cast("bigint").alias("lag")
    )
