"""Storing cell tables: versioned Parquet snapshots and catalog table maintenance.

Parquet files cannot be updated in place, so a changed table is written whole as a
new version folder ``v=NNNNNNNN`` beside the old ones. A version counts only once its
``_SUCCESS`` marker exists, so readers switch to it only after the snapshot is complete;
older versions stay readable until someone removes them.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quire.session import list_dir, next_version, path_exists, version_folder


@contextmanager
def timestamp_micros(spark: SparkSession):
    """Write timestamps as INT64 micros, which carry min/max statistics for pruning."""
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers of complete snapshots, oldest first."""
    versions = []
    for name, is_dir in list_dir(spark, table_dir):
        if is_dir and name.startswith("v="):
            if path_exists(spark, f"{table_dir}/{name}/_SUCCESS"):
                versions.append(int(name[2:]))
    return sorted(versions)


def version_path(table_dir: str, version: int) -> str:
    return version_folder(table_dir, version)


def write_snapshot(
    df: DataFrame,
    table_dir: str,
    version: int | None = None,
    cluster_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new complete version of the table and return its folder.

    Without ``version`` the snapshot goes to a new version folder and nothing existing is
    touched. With ``version`` given (a micro-batch id), writing the same version again
    replaces that batch's own earlier attempt, which makes a replayed micro-batch
    idempotent. ``cluster_by`` sorts the rows inside each task
    before writing, so every file's row groups cover narrow key ranges and Parquet
    statistics let key-range reads skip them; it adds no shuffle and no sampling pass.
    """
    spark = df.sparkSession
    mode = "overwrite"
    if version is None:
        version = next_version(spark, table_dir)
        mode = "errorifexists"
    path = version_path(table_dir, version)
    out = df
    if cluster_by:
        out = out.sortWithinPartitions(*cluster_by)
    with timestamp_micros(spark):
        out.write.mode(mode).parquet(path)
    return path


def read_snapshot(spark: SparkSession, table_dir: str, schema=None, before: int | None = None) -> DataFrame | None:
    """The newest complete version (below ``before`` if given), or None when there is none."""
    versions = [v for v in committed_versions(spark, table_dir) if before is None or v < before]
    if not versions:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(table_dir, versions[-1]))


def create_cell_table(spark: SparkSession, name: str, families: list[str], database: str | None = None) -> bool:
    """Create a catalog cell table unless it exists; families are kept as a table property.

    Returns whether the table was created.
    """
    full = f"{database}.{name}" if database else name
    if spark.catalog.tableExists(full):
        return False
    props = ",".join(families)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full} "
        "(row_key STRING, family STRING, qualifier STRING, ts TIMESTAMP, value BINARY) "
        f"USING parquet TBLPROPERTIES ('families' = '{props}')"
    )
    return True


def truncate_cell_table(spark: SparkSession, name: str) -> DataFrame:
    """Empty a catalog table but keep its definition; nothing happens if it is absent.

    Returns one row: table_name, existed, n_cells (0 after truncation, null if absent).
    """
    existed = spark.catalog.tableExists(name)
    n_cells = None
    if existed:
        spark.sql(f"TRUNCATE TABLE {name}")
        n_cells = spark.table(name).count()
    return spark.createDataFrame(
        [(name, existed, n_cells)], "table_name string, existed boolean, n_cells bigint"
    )


def drop_cell_table(spark: SparkSession, name: str) -> DataFrame:
    """Drop a catalog table with its data if it exists; a missing table is not an error.

    Returns one row: table_name, existed, exists_after.
    """
    existed = spark.catalog.tableExists(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    after = spark.catalog.tableExists(name)
    return spark.createDataFrame(
        [(name, existed, after)], "table_name string, existed boolean, exists_after boolean"
    )
