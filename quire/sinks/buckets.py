"""A cell table in buckets by row key, of which a change rewrites only those it touches.

``data/run=R/bucket=B`` holds the cells of bucket B as run R left them. The list of which run holds the
current state of each bucket is written last, as a new version of ``buckets``, so readers see all changes
of a run at once or none of them, and a run that fails leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.cells import CELL, CELL_COLUMNS
from quire.session import list_dir
from quire.sinks.cells import read_snapshot, write_snapshot

BUCKETS = 16  # for large tables take more, so that a bucket is a few files
_CELLS = "row_key string, family string, qualifier string, ts timestamp, value binary"


def bucket_of(key: Column | str, buckets: int) -> Column:
    """The bucket of a row key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _current(spark: SparkSession, table_dir: str) -> dict[int, int]:
    """The run that holds each bucket; a row for each bucket."""
    listed = read_snapshot(spark, f"{table_dir}/buckets", schema="bucket int, run int")
    return {r.bucket: r.run for r in listed.collect()}


def _write(cells: DataFrame, table_dir: str, current: dict[int, int]) -> None:
    """Write ``cells``, whose rows of a ``bucket`` lie in one partition, and then the list of all buckets."""
    spark = cells.sparkSession
    taken = [int(name[4:]) for name, is_dir in list_dir(spark, f"{table_dir}/data") if is_dir and name.startswith("run=")]
    run = max(taken, default=-1) + 1
    folder = f"{table_dir}/data/run={run}"
    cells.sortWithinPartitions("bucket", "row_key").write.partitionBy("bucket").parquet(folder)
    written = [int(name[7:]) for name, _ in list_dir(spark, folder) if name.startswith("bucket=")]
    now = current | dict.fromkeys(written, run)
    write_snapshot(spark.createDataFrame(sorted(now.items()), "bucket int, run int").coalesce(1), f"{table_dir}/buckets")


def create_bucketed(cells: DataFrame, table_dir: str, buckets: int = BUCKETS) -> None:
    """Store ``cells``, one version of each, as a new table in ``table_dir``."""
    _write(cells.select(*CELL_COLUMNS, bucket_of("row_key", buckets).alias("bucket")).repartition("bucket"), table_dir, {})


def read_bucketed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cells of the table with their ``bucket``."""
    return _read(spark, table_dir, _current(spark, table_dir))


def _read(spark: SparkSession, table_dir: str, wanted: dict[int, int]) -> DataFrame:
    paths = [f"{table_dir}/data/run={run}/bucket={b}" for b, run in wanted.items()]
    if not paths:
        return spark.createDataFrame([], f"{_CELLS}, bucket int")
    cells = spark.read.schema(f"{_CELLS}, run int, bucket int").option("basePath", f"{table_dir}/data").parquet(*paths)
    return cells.drop("run")


def merge_updates(spark: SparkSession, table_dir: str, updates: DataFrame, buckets: int = BUCKETS) -> dict[str, int]:
    """Apply cell writes to a table in ``buckets`` buckets and rewrite those in which an update won.

    Per cell the greatest ``ts`` wins; on equal ``ts`` an update beats the stored version, and among
    updates the greater ``seq`` wins. Applying the same updates again leaves the table as it is.
    Returns the number of updates, of cells inserted and replaced, of updates that lost, and
    of rows changed.
    """
    version = lambda rank, seq: F.struct("ts", F.lit(rank).alias("written"), seq.alias("seq"), "value").alias("version")
    updates = updates.select(bucket_of("row_key", buckets).alias("bucket"), *CELL, version(1, F.col("seq").cast("bigint"))).persist()
    try:
        touched = {r.bucket: r.n for r in updates.groupBy("bucket").agg(F.count("*").alias("n")).collect()}
        current = _current(spark, table_dir)
        stored = _read(spark, table_dir, {b: run for b, run in current.items() if b in touched})
        best = updates.groupBy("bucket", *CELL).agg(F.max("version").alias("version"))
        both = stored.select("bucket", *CELL, version(0, F.lit(None).cast("bigint"))).union(best)
        # Shuffled by bucket once: the merge, the counts and the write all use that.
        won = both.repartition("bucket").groupBy("bucket", *CELL).agg(F.max("version").alias("version"), F.min("version.written").alias("new")).persist()
        try:
            counts = won.where("version.written = 1").groupBy("bucket").agg(
                F.sum("new").alias("inserted"), F.count("*").alias("won"), F.count_distinct("row_key").alias("rows")
            ).collect()  # a row for each bucket
            if counts:
                rewritten = won.where(F.col("bucket").isin([r.bucket for r in counts]))
                _write(rewritten.select(*CELL, "version.ts", "version.value", "bucket"), table_dir, current)
        finally:
            won.unpersist()
    finally:
        updates.unpersist()
    n, inserted, winners = sum(touched.values()), sum(r.inserted for r in counts), sum(r.won for r in counts)
    return {"n_updates": n, "n_inserted": inserted, "n_replaced": winners - inserted, "n_lost": n - winners, "n_rows": sum(r.rows for r in counts)}
