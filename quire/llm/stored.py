"""Intermediate tables kept in the shared work folder, where lost executors find them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quire.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: short lineage, and a size that Spark knows for joins."""
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
