"""Sums in which every record fades with age, kept so that they only ever grow.

A record weighs ``decay`` to the power of its age in minutes. Ages change all the time, so
records are summed per period as if seen from the end of that period. Those sums are added up
in any order, late records included, and never rewritten; only when they are read are they
faded to the present. Periods are short enough for weights to stay far from overflow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_S = 86_400
LONGEST_FADE = 20.0  # a record loses at most this many powers of e within a period


def period_length(decay: float) -> int:
    """Seconds in a period: a day, or less if records fade fast."""
    if not 0 < decay <= 1:
        raise ValueError(f"decay must be above 0 and at most 1, not {decay}")
    return DAY_S if decay == 1 else max(1, min(DAY_S, int(60 * LONGEST_FADE / -math.log(decay))))


def _faded(decay: float, until_us: Column, since_us: Column) -> Column:
    return F.exp(F.lit(math.log(decay)) * (until_us - since_us) / F.lit(60e6))


def heat_by_period(records: DataFrame, key: str, ts: str, decay: float) -> DataFrame:
    """(key, period, n_records, heat, newest) of the records; ``period`` is its end in seconds since 1970."""
    length = period_length(decay)
    us = F.unix_micros(ts)
    end = (F.floor(us / F.lit(length * 1_000_000)) + 1) * length
    dated = records.select(key, end.alias("period"), us.alias("us"), F.col(ts).alias("newest"))
    return dated.groupBy(key, "period").agg(
        F.count("*").alias("n_records"), F.sum(_faded(decay, F.col("period") * 1_000_000, F.col("us"))).alias("heat"), F.max("newest").alias("newest")
    )


def merged_heat(parts: DataFrame, key: str) -> DataFrame:
    """Parts of ``heat_by_period`` added up."""
    return parts.groupBy(key, "period").agg(F.sum("n_records").alias("n_records"), F.sum("heat").alias("heat"), F.max("newest").alias("newest"))


def hottest(parts: DataFrame, key: str, decay: float, top: int) -> DataFrame:
    """(key, n_records, heat): the ``top`` keys of greatest heat at the newest time of any record.

    ``parts`` come from ``heat_by_period``. Records with a null key only tell the time.
    """
    now = parts.agg(F.max("newest").alias("now"))
    here = parts.where(F.col(key).isNotNull()).crossJoin(F.broadcast(now))  # one row
    heat = F.col("heat") * _faded(decay, F.unix_micros("now"), F.col("period") * 1_000_000)
    totals = here.groupBy(key).agg(F.sum("n_records").alias("n_records"), F.sum(heat).alias("heat"))
    return totals.orderBy(F.desc("heat"), key).limit(top)
