"""Generated streams: endless draws from a word list, for load and soak runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def draw_words(value: Column, words: list[str], seed: int = 42) -> Column:
    """A word chosen uniformly from ``words`` by a seeded hash of ``value``."""
    index = F.pmod(F.xxhash64(value, F.lit(seed)), F.lit(len(words))) + 1
    return F.element_at(F.array(*[F.lit(w) for w in words]), index.cast("int"))


def word_stream(spark: SparkSession, words: list[str], rows_per_second: int = 10, seed: int = 42) -> DataFrame:
    """(timestamp, word): an endless rate stream of uniform draws from ``words``."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select("timestamp", draw_words(F.col("value"), words, seed).alias("word"))
