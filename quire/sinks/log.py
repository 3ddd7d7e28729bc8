"""Publishing records to a topic: Kafka when configured, otherwise a Parquet topic folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(df: DataFrame, topic: str, folder: str | None = None, kafka_options: dict[str, str] | None = None) -> None:
    """Write ``key`` and ``value`` (binary) of every row to ``topic``.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and any credentials) the rows go
    to Kafka; otherwise they are appended to ``folder/<topic>`` as Parquet, with every
    other column of ``df`` kept beside them.
    """
    if kafka_options:
        df.select("key", "value").write.format("kafka").options(**kafka_options).option("topic", topic).save()
        return
    if folder is None:
        raise ValueError("a topic folder or Kafka options are required")
    df.write.mode("append").parquet(f"{folder}/{topic}")
