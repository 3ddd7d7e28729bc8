"""Bounded-memory summaries: distinct counts and frequent items.

* ``approx_distinct`` uses Spark's HyperLogLog sketches (``hll_sketch_agg``). Sketches
  merge exactly, so partial sketches per task, per micro-batch or per day can be unioned
  later with ``hll_union_agg``. With ``lg_k = 16`` the relative standard error is about
  0.4%, and the sketch stays at 64 KiB however many words there are.
* ``frequent_items`` keeps a Misra-Gries summary of at most ``k`` counters per task.
  Summaries are added up by word and pruned by the (k+1)-th largest total, following
  the mergeable-summaries construction of Agarwal et al. (PODS 2012). Every estimate
  is below the true count by at most N / (k + 1) for N items in total.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, lg_k: int = 16) -> DataFrame:
    """One row, ``n_estimate``: the estimated number of distinct values of ``col``."""
    return estimate_from_sketches(distinct_sketch(df, col, lg_k))


def distinct_sketch(df: DataFrame, col: str, lg_k: int = 16) -> DataFrame:
    """One row, ``sketch``: a HyperLogLog sketch of the values of ``col``."""
    return df.agg(F.hll_sketch_agg(col, lg_k).alias("sketch"))


def estimate_from_sketches(sketches: DataFrame) -> DataFrame:
    """One row, ``n_estimate``: distinct values across any number of merged sketches."""
    merged = sketches.agg(F.hll_union_agg("sketch", True).alias("_q_s"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("_q_s"), F.lit(0)).cast("bigint").alias("n_estimate"))


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            words = batch["item"]
            total += len(words)
            if summary.empty:
                summary = words.value_counts()
            else:
                summary = summary.add(words.value_counts(), fill_value=0).astype("int64")
            if len(summary) > k:
                cut = int(summary.nlargest(k + 1).iloc[-1])
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"item": summary.index.astype(object), "count": summary.values.astype("int64"), "is_total": False})
        tot = pd.DataFrame({"item": [None], "count": [total], "is_total": [True]})
        yield pd.concat([out, tot], ignore_index=True)

    return summarize


def counter_budget(error: float) -> int:
    """Counters each summary keeps so that estimates stay within ``error`` times N."""
    return math.ceil(1 / error)


def item_summaries(df: DataFrame, col: str, k: int) -> DataFrame:
    """Misra-Gries summaries of ``col``: at most ``k`` (item, count) rows per task, plus one
    ``is_total`` row per task holding how many items it saw. Summaries of any split of the
    data (tasks, micro-batches, days) can be merged by ``frequent_from_summaries``."""
    items = df.select(F.col(col).alias("item")).where(F.col("item").isNotNull())
    return items.mapInPandas(_misra_gries(k), "item string, count bigint, is_total boolean")


def frequent_from_summaries(summaries: DataFrame, share: float, error: float) -> DataFrame:
    """(item, n_estimate) for items making up at least ``share`` of all items seen.

    Counters are added up by item and pruned by the (k+1)-th largest total; every item
    at or above ``share * N`` is reported, none below ``(share - error) * N``, and each
    estimate is within ``error * N`` of the true count. Only the merged counters and a
    single threshold ever meet.
    """
    if not 0 < error < share <= 1:
        raise ValueError("need 0 < error < share <= 1")
    k = counter_budget(error)
    summaries = summaries.checkpoint()
    n_total = summaries.where("is_total").agg(F.sum("count")).first()[0] or 0
    merged = summaries.where(~F.col("is_total")).groupBy("item").agg(F.sum("count").alias("count"))
    top = merged.orderBy(F.col("count").desc()).limit(k + 1).agg(F.count(F.lit(1)).alias("m"), F.min("count").alias("c")).first()
    cut = int(top["c"]) if top["m"] == k + 1 else 0
    floor = (share - error) * n_total
    estimates = merged.select("item", (F.col("count") - cut).alias("n_estimate"))
    return estimates.where((F.col("n_estimate") > 0) & (F.col("n_estimate") >= F.lit(floor)))


def frequent_items(df: DataFrame, col: str, share: float, error: float) -> DataFrame:
    """(item, n_estimate) for items making up at least ``share`` of all rows of ``df``."""
    return frequent_from_summaries(item_summaries(df, col, counter_budget(error)), share, error)
