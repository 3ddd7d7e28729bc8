"""A cell table stored in key order, cut into regions, so that a range of keys is read from few of them.

Each region is a folder of its own, sorted by row key. ``regions`` lists the first and last key of
each, which tells a scan what to open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.cells import key_range
from quire.operators.ordering import with_running_total
from quire.session import run_dir

REGION = "region int, first_key string, last_key string, n_rows bigint, n_cells bigint"


def write_regions(cells: DataFrame, folder: str, n: int) -> DataFrame:
    """Store ``cells`` in the new folder ``folder`` in at most ``n`` regions; returns the list of regions.

    A row stays whole. No region is empty, and none holds more than the ``n``-th part of all cells
    and the cells of its last row.
    """
    spark = cells.sparkSession
    keys = with_running_total(cells.groupBy("row_key").agg(F.count("*").alias("cells")), ["row_key"], "cells", "upto")
    keys.write.parquet(path := run_dir(spark, "region-keys"))
    keys = spark.read.parquet(path)
    total = keys.agg(F.max("upto")).first()[0] or 1
    part = F.floor((F.col("upto") - F.col("cells")) * n / F.lit(total))
    cuts = keys.groupBy(part.alias("part")).agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"), F.count("*").alias("n_rows"), F.sum("cells").alias("n_cells")
    ).orderBy("part").collect()  # at most n rows
    regions = spark.createDataFrame([(k, r.first_key, r.last_key, r.n_rows, r.n_cells) for k, r in enumerate(cuts)], REGION)
    starts = F.array(*[F.lit(r.first_key) for r in cuts]).cast("array<string>")
    placed = cells.withColumn("region", F.size(F.filter(starts, lambda first: first <= F.col("row_key"))) - 1)
    placed.repartition("region").sortWithinPartitions("region", "row_key").write.partitionBy("region").parquet(f"{folder}/cells")
    regions.coalesce(1).write.parquet(f"{folder}/regions")
    return spark.read.parquet(f"{folder}/regions")


def read_key_range(spark: SparkSession, folder: str, start: str | None = None, stop: str | None = None) -> DataFrame:
    """The cells with ``start <= row_key < stop`` in byte order, read from the regions that overlap the range."""
    inside = F.lit(True)
    if start is not None:
        inside &= F.col("last_key") >= start
    if stop is not None:
        inside &= F.col("first_key") < stop
    wanted = [r.region for r in spark.read.parquet(f"{folder}/regions").where(inside).select("region").collect()]
    cells = spark.read.parquet(f"{folder}/cells").where(F.col("region").isin(wanted) if wanted else F.lit(False))
    return key_range(cells, start, stop).drop("region")
