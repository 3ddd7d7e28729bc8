"""Scheduled ingest: each run reads what a topic gained since the run before, then stores how far it got."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import offsets as O
from quire.session import new_version_folder
from quire.sinks.cells import read_snapshot, write_snapshot
from quire.sources.log import read_log
from quire.sources.topic import topic_stream
from quire.streaming.runner import drain, read_partials

LEDGER = "group_id string, topic string, partition int, offset bigint"


def ingest_new_records(spark: SparkSession, topic_folder: str, work_dir: str, group: str, topic: str, ledger: DataFrame | None = None) -> DataFrame:
    """One run of ``group``: read ``topic`` from its stored offsets to the end, write the records, store the offsets.

    Everything the run writes is in its own folder ``work_dir/runs/v=<run>``; ``records`` there holds
    the records with a value. ``ledger`` has the offsets stored so far (group_id, topic,
    partition, offset) and is only asked on the first run; later runs take the newest ledger
    in ``work_dir/ledger``, in which rows of other groups and topics stay as they are. The
    ledger is written last, so a run that stops on the way is made again from the same
    offsets, into a new folder.

    Returns a row for each partition with a record: where the run started, the next offset
    to read, and how many records it read and wrote.
    """
    stored = read_snapshot(spark, f"{work_dir}/ledger")
    if stored is None:
        stored = ledger if ledger is not None else spark.createDataFrame([], LEDGER)
    log = read_log(spark, topic_folder).where(F.col("topic") == topic)
    bounds = O.offset_bounds(log.select("topic", "partition", "offset"))
    starts = {r.partition: r.offset for r in O.resume_offsets(stored, bounds, group, topic).collect()}  # a row a partition
    run = new_version_folder(spark, f"{work_dir}/runs")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # A run starts a stream of its own in a new folder, so no batch is ever written twice.
            batch.where(F.col("value").isNotNull()).write.mode("append").parquet(f"{run}/records")
            counts = batch.groupBy("partition").agg(
                (F.max("offset") + 1).alias("next_offset"), F.count("*").alias("n_read"), F.count("value").alias("n_emitted")
            )
            counts.write.mode("overwrite").parquet(f"{run}/counts/batch={batch_id}")
        finally:
            batch.unpersist()

    drain(topic_stream(spark, topic_folder, topic, starts), f"{run}/checkpoint", "append", write)
    counts = read_partials(spark, f"{run}/counts", "partition int, next_offset bigint, n_read bigint, n_emitted bigint")
    counts = counts.groupBy("partition").agg(F.max("next_offset").alias("next_offset"), F.sum("n_read").alias("n_read"), F.sum("n_emitted").alias("n_emitted"))
    started = spark.createDataFrame(list(starts.items()), "partition int, start_offset bigint")
    report = started.join(counts, "partition").select("partition", "start_offset", "next_offset", "n_read", "n_emitted")
    reached = report.select(F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition", F.col("next_offset").alias("offset"))
    write_snapshot(O.commit_offsets(stored, reached), f"{work_dir}/ledger")
    return report
