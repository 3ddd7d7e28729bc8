"""Token frequencies and the reports derived from them.

Counting is ``explode`` followed by ``groupBy().count()``: Spark aggregates partially in
every map task before the shuffle, so a word that makes up a third of all tokens sends
one row per map task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import tokens_literal
from quire.operators.ordering import with_global_index, with_group_position


def explode_tokens(df: DataFrame, tokens: Column, word_col: str = "word") -> DataFrame:
    """One row per token; a null token array gives no rows."""
    return df.select(F.explode(tokens).alias(word_col))


def word_count(df: DataFrame, tokens: Column, word_col: str = "word") -> DataFrame:
    """(word, n): how often each token occurs."""
    return explode_tokens(df, tokens, word_col).groupBy(word_col).agg(F.count(F.lit(1)).alias("n"))


def frequent_words(counts: DataFrame, above: int = 5) -> DataFrame:
    """Counts strictly above a threshold."""
    return counts.where(F.col("n") > above)


def ranked_by_count(counts: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Add a 1-based rank ordered by n ascending, then word in UTF-8 byte order."""
    ranked = with_global_index(counts, [F.col("n"), F.col("word")], rank_col, base=1)
    return ranked.select(rank_col, "word", "n")


def words_by_count(counts: DataFrame, sep: str = "+++", chunk_chars: int = 3) -> DataFrame:
    """(n, words, n_words): all words with each count, sorted by bytes and joined by ``sep``.

    Joining runs in two steps. Words are first joined within chunks that share their
    first ``chunk_chars`` characters, spread over all tasks; a prefix never reorders
    words, so the chunks of a count are then joined in prefix order. Only the finished
    text of a count, which is the result itself, meets in one place.
    """
    chunked = counts.withColumn("_q_chunk", F.substring("word", 1, chunk_chars))
    parts = chunked.groupBy("n", "_q_chunk").agg(
        F.array_join(F.array_sort(F.collect_list("word")), sep).alias("_q_text"),
        F.count(F.lit(1)).alias("_q_cnt"),
    )
    joined = parts.groupBy("n").agg(
        F.array_sort(F.collect_list(F.struct("_q_chunk", "_q_text"))).alias("_q_parts"),
        F.sum("_q_cnt").alias("n_words"),
    )
    return joined.select(
        "n",
        F.array_join(F.transform("_q_parts", lambda p: p["_q_text"]), sep).alias("words"),
        F.col("n_words").cast("bigint").alias("n_words"),
    )


def running_word_totals(records: DataFrame) -> DataFrame:
    """For every word occurrence in (timestamp, partition, offset, text) records, the word's
    running count up to and including it.

    Occurrences are ordered by (timestamp, partition, offset, pos). The count is a
    position within the word's group, computed from one range-partitioned sort so that
    frequent words are spread over many tasks.
    """
    toks = records.select("timestamp", "partition", "offset", F.posexplode(tokens_literal("text")).alias("pos", "word"))
    order = [F.col("timestamp"), F.col("partition"), F.col("offset"), F.col("pos")]
    ranked = with_group_position(toks, ["word"], order, "total")
    return ranked.select("partition", "offset", F.col("pos").cast("int").alias("pos"), "word", F.col("total").cast("bigint"))
