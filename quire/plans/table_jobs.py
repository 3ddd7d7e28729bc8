"""Jobs that keep wide-column tables in parts, so that changes and scans touch few of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.cells import latest_versions
from quire.session import run_dir
from quire.sinks.buckets import create_bucketed, merge_updates
from quire.sinks.regions import write_regions
from quire.sources.tables import read_table


def level_table_regions(spark: SparkSession, root: str, n: int = 16, folder: str | None = None) -> DataFrame:
    """Store the level table in key order in at most ``n`` regions of similar size, and list them.

    ``regions.read_key_range`` reads a range of keys from ``folder``.
    """
    return write_regions(read_table(spark, root, "level_cells"), folder or f"{run_dir(spark, 'level_table_regions')}/table", n)


def user_table_daily_merge(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Merge the writes of each day into the users table, one run a day, and report what every day changed.

    Each run rewrites only the buckets of the table in which a row changes. The table is left in
    ``table_dir``; ``buckets.read_bucketed`` reads it.
    """
    work = run_dir(spark, "user_table_daily_merge")
    table = table_dir or f"{work}/users"
    create_bucketed(latest_versions(read_table(spark, root, "user_cells")), table)
    updates = read_table(spark, root, "user_cell_updates").withColumn("day", F.to_date("ts"))
    # Laid out by day once, so that a run reads its own day and not all updates.
    updates.write.partitionBy("day").parquet(f"{work}/updates")
    updates = spark.read.schema(updates.schema).parquet(f"{work}/updates")
    days = [r.day for r in updates.select("day").distinct().orderBy("day").collect()]
    report = [{"day": day} | merge_updates(spark, table, updates.where(F.col("day") == day)) for day in days]
    schema = "day date, n_updates bigint, n_inserted bigint, n_replaced bigint, n_lost bigint, n_rows bigint"
    return spark.createDataFrame([tuple(r.values()) for r in report], schema)
