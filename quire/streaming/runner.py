"""Running streaming queries to the end of their input and the sinks they write to.

Streams here are drained with ``availableNow``: every file or offset present at start is
processed, in as many micro-batches as the source's per-trigger limits ask for, and the
query stops. The checkpoint folder records progress and state, so a later run with the
same folders continues where the previous one stopped.

Sinks write through ``foreachBatch`` with the batch id in the target path, so a batch
replayed after a failure overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import path_exists
from quire.sinks.cells import committed_versions, version_path, write_snapshot


def drain(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
    sink_format: str | None = None,
    sink_path: str | None = None,
) -> None:
    """Run ``stream`` until all available input is processed.

    Either ``batch_fn`` receives each micro-batch, or the rows go to a file sink
    (``sink_format`` at ``sink_path``), which is exactly-once through its own log.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format(sink_format).option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def snapshot_batches(table_dir: str) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch (e.g. a complete-mode result) as table version ``batch_id``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, table_dir, version=batch_id)

    return write


def partial_batches(folder: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """Write each micro-batch, optionally transformed, to ``folder/batch=<id>``.

    Reading ``folder`` gives every batch's rows with a ``batch`` column; a replayed
    batch replaces its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return write


def latest_per_key(keys: list[str]):
    """Resolution keeping, per key, the row of the highest ``batch``."""

    def resolve(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys and c != "batch"]
        best = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_q_row"))
        return best.select(*keys, *[F.col(f"_q_row.{c}").alias(c) for c in others])

    return resolve


def change_set_batches(
    table_dir: str,
    resolve: Callable[[DataFrame], DataFrame],
    compact_every: int = 0,
) -> Callable[[DataFrame, int], None]:
    """Keep a keyed table as a base snapshot plus one change set per micro-batch.

    Each micro-batch writes only its own rows to ``changes/batch=<id>``, replacing that
    folder if the batch is replayed, so the cost of a batch follows the number of keys it
    touched, not the size of the table. Every ``compact_every`` batches the resolved
    table is written as a new base version and later reads merge only newer change sets.
    ``resolve`` turns rows of several batches (with a ``batch`` column) into the table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/changes/batch={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            spark = batch.sparkSession
            table = read_change_table(spark, table_dir, resolve, batch.schema, upto=batch_id)
            write_snapshot(table, f"{table_dir}/base", version=batch_id)

    return write


def read_change_table(
    spark: SparkSession,
    table_dir: str,
    resolve: Callable[[DataFrame], DataFrame],
    schema,
    upto: int | None = None,
) -> DataFrame:
    """The keyed table: newest base snapshot merged with every later change set.

    Change sets are a folder partitioned by ``batch``, so the filter on newer batches
    prunes older folders without opening them.
    """
    from pyspark.sql.types import LongType, StructField, StructType

    base_versions = committed_versions(spark, f"{table_dir}/base")
    if upto is not None:
        # Never the base of batch ``upto`` itself: a replay of that batch replaces it.
        base_versions = [v for v in base_versions if v < upto]
    fields = schema.fields if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema.fields
    with_batch = StructType([*fields, StructField("batch", LongType())])
    parts = []
    since = -1
    if base_versions:
        since = base_versions[-1]
        base = spark.read.parquet(version_path(f"{table_dir}/base", since))
        parts.append(base.withColumn("batch", F.lit(since).cast("bigint")))
    if path_exists(spark, f"{table_dir}/changes"):
        changes = spark.read.parquet(f"{table_dir}/changes").withColumn("batch", F.col("batch").cast("bigint"))
        changes = changes.where(F.col("batch") > since)
        if upto is not None:
            changes = changes.where(F.col("batch") <= upto)
        parts.append(changes)
    if not parts:
        return resolve(spark.createDataFrame([], with_batch))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return resolve(rows)


def read_partials(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All per-batch rows written by ``partial_batches``; empty when no batch ran."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder)


def preview_batches(stream: DataFrame, n: int, work_dir: str) -> DataFrame:
    """At most ``n`` rows of every micro-batch of ``stream``, with their ``batch`` id.

    Each micro-batch stops reading once it has ``n`` rows; nothing else is computed.
    """
    drain(stream, f"{work_dir}/checkpoint", "append", partial_batches(f"{work_dir}/preview", lambda b: b.limit(n)))
    from pyspark.sql.types import LongType, StructField, StructType

    schema = StructType([*stream.schema.fields, StructField("batch", LongType())])
    return read_partials(stream.sparkSession, f"{work_dir}/preview", schema)
