"""Loading the Parquet tables a job reads, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table as a DataFrame; later selects and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
