"""A word index over texts, stored so that one word is found without reading the others.

The index has a row for each word and text with the places of the word in it. It is stored in
buckets by the hash of the word, each a folder of its own and sorted by word inside, so a lookup
opens one folder and skips all parts of its files that can't hold the word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import tokens_normalized

BUCKETS = 64
SPREAD = 8  # tasks that write a bucket, so that a word in most texts isn't one task's work


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def word_positions(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(word, key, positions): the 0-based places of every word among the normalized words of each text.

    Keys name one text each. Null texts and those without words have no row.
    """
    places = texts.select(F.posexplode(tokens_normalized(text)).alias("position", "word"), key)
    return places.groupBy("word", key).agg(F.sort_array(F.collect_list("position")).alias("positions"))


def write_word_index(index: DataFrame, folder: str, buckets: int = BUCKETS) -> None:
    """Store ``index`` (see ``word_positions``) in the new folder ``folder``, in buckets by word."""
    key = next(c for c in index.columns if c not in ("word", "positions"))
    bucketed = index.withColumn("bucket", _bucket(F.col("word"), buckets))
    dealt = bucketed.repartition("bucket", F.pmod(F.xxhash64(key), F.lit(SPREAD)))
    dealt.sortWithinPartitions("bucket", "word", key).write.option("parquet.block.size", 16 << 20).partitionBy("bucket").parquet(folder)


def read_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """The whole index."""
    return spark.read.parquet(folder).drop("bucket")


def find_word(spark: SparkSession, folder: str, word: str, buckets: int = BUCKETS) -> DataFrame:
    """The rows of one word, whatever its case, read from its bucket alone.

    ``buckets`` must be the number that the index was written with.
    """
    wanted = F.lower(F.lit(word))
    bucket = spark.range(1).select(_bucket(wanted, buckets)).first()[0]
    return spark.read.parquet(folder).where((F.col("bucket") == bucket) & (F.col("word") == wanted)).drop("bucket")


def find_phrase(spark: SparkSession, folder: str, phrase: str, buckets: int = BUCKETS) -> DataFrame:
    """(key, positions): texts that hold the words of ``phrase`` in a row, with the places where it starts.

    An empty phrase is found nowhere.
    """
    words = spark.range(1).select(tokens_normalized(F.lit(phrase))).first()[0]
    starts = []
    for place, word in enumerate(words or [""]):
        found = find_word(spark, folder, word, buckets).drop("word")
        starts.append(found.withColumn("positions", F.transform("positions", lambda p: p - place)))
    key = next(c for c in starts[0].columns if c != "positions")

    def both(a: DataFrame, b: DataFrame) -> DataFrame:
        joined = a.join(b.withColumnRenamed("positions", "_q_next"), key)
        return joined.select(key, F.array_intersect("positions", "_q_next").alias("positions")).where(F.size("positions") > 0)

    return reduce(both, starts)
