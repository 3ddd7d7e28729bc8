"""The message log: a partitioned, offset-addressed stream of (key, value) records.

The canonical columns are ``topic, partition, offset, timestamp, key, value``, the same
as Spark's Kafka source. A log can come from Kafka (when its connector is on the class
path) or from Parquet files holding those columns, read either at once or as a file
stream.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.functions.text import decode_utf8

LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def _split_file(path: str, spark: SparkSession | None = None) -> tuple[str, str | None]:
    """A path naming one Parquet file becomes (its folder, its name); folders stay as they are."""
    p = path.rstrip("/")
    if p.endswith(".parquet") and not (spark is not None and is_folder(spark, p)):
        folder, _, name = p.rpartition("/")
        return folder, name
    return p, None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of Parquet files as a stream; each file present or arriving later is read once.

    ``path`` may be a folder or a single ``.parquet`` file, watched through its folder
    with a name filter. ``max_files_per_trigger`` bounds each micro-batch.
    """
    folder, name = _split_file(path, spark)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The whole log at once, from Parquet."""
    return spark.read.parquet(path).select(*LOG_COLUMNS)


def log_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The log as a file stream: each new Parquet file is read once, in arrival order."""
    return file_stream(spark, path, schema, max_files_per_trigger).select(*LOG_COLUMNS)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket as a stream of ``value`` lines.

    The socket source keeps no offsets, so it cannot be replayed after a failure; use it
    for trials, and a log or file source where results must survive restarts.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def kafka_stream(
    spark: SparkSession,
    options: dict[str, str],
    topics: list[str],
    starting_offsets: str = "earliest",
) -> DataFrame:
    """The log from Kafka; ``options`` carries ``kafka.bootstrap.servers`` and credentials.

    ``starting_offsets`` is ``earliest``, ``latest`` or a JSON map from
    ``starting_offsets_json``. A saved checkpoint takes precedence over it.
    """
    return (
        spark.readStream.format("kafka")
        .options(**options)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
        .select(*LOG_COLUMNS)
    )


def starting_offsets_json(offsets: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON from (topic, partition, offset) rows.

    Holds one row per partition of the subscribed topics, so it is small by nature.
    """
    spec: dict[str, dict[str, int]] = {}
    for r in offsets.select("topic", "partition", "offset").collect():
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["offset"])
    return json.dumps(spec)


def topic_text(log: DataFrame, topic: str) -> DataFrame:
    """Records of one topic with a payload, the value decoded from UTF-8 into ``text``."""
    return log.where((F.col("topic") == topic) & F.col("value").isNotNull()).withColumn("text", decode_utf8("value"))
