"""Where jobs keep their work: progress stores, snapshots and written outputs.

A cluster names a shared folder in ``spark.checkpoint.dir``; every job writes below it,
so lost executors or a restarted driver find their state again. Only a local session
without that setting gets a private temporary folder, which is also registered as the
checkpoint folder of the context.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder of the session, creating a local one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quire-work-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or clear each other's files."""
    return f"{work_root(spark)}/quire/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def next_version(spark: SparkSession, folder: str) -> int:
    """One above the highest ``v=N`` subfolder of ``folder`` (complete or not), or 0."""
    taken = [int(n[2:]) for n, is_dir in list_dir(spark, folder) if is_dir and n.startswith("v=") and n[2:].isdigit()]
    return max(taken) + 1 if taken else 0


def version_folder(folder: str, version: int) -> str:
    """The subfolder holding version ``version`` of the output kept in ``folder``."""
    return f"{folder}/v={version:08d}"


def new_version_folder(spark: SparkSession, folder: str) -> str:
    """A fresh version subfolder of ``folder``; earlier versions stay where they are.

    Outputs that replace earlier ones are written this way: readers take the newest
    complete version, and nothing a caller pointed at is ever deleted.
    """
    return version_folder(folder, next_version(spark, folder))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names directly below ``path`` with a flag telling folders; empty if it is absent."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(hpath)]
