"""Integer pairs and numeric reductions: parsing, secondary sort, keyed and global sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quire.functions.text import chomp_cr
from quire.operators.joins import join_null_safe
from quire.operators.ordering import with_running_total

_INT_FIELD = r"^[+-]?[0-9]+\z"
RUN = 1 << 14  # positions of equal pairs written out by one row


def _strict_int(field: Column, what: str) -> Column:
    """A decimal 32-bit int; anything else stops the job with an error."""
    value = F.when(field.rlike(_INT_FIELD), field.try_cast("int"))
    return F.when(value.isNull(), F.raise_error(F.concat(F.lit(f"bad {what} field: "), field))).otherwise(value)


def parse_int_pairs(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """(first, second) from whitespace-separated lines.

    One trailing CR is removed; empty or blank lines are skipped; fields are cut at runs
    of spaces and tabs, ignoring leading and trailing blanks. ``second`` is 0 when the
    line has one field; further fields are ignored. A field that is not a decimal int
    within 32 bits fails the job.
    """
    trimmed = F.regexp_replace(chomp_cr(F.col(value_col)), r"^[ \t]+|[ \t]+\z", "")
    fields = lines.select(F.split(trimmed, r"[ \t]+", -1).alias("_q_f"), trimmed.alias("_q_t")).where(
        F.col("_q_t") != ""
    )
    second = F.get("_q_f", 1)
    return fields.select(
        _strict_int(F.get("_q_f", 0), "first").alias("first"),
        F.when(second.isNull(), F.lit(0)).otherwise(_strict_int(second, "second")).alias("second"),
    )


def secondary_sort(pairs: DataFrame, key: str = "first", order: str = "second", pos_col: str = "pos") -> DataFrame:
    """Number the rows of each key group by ``order``, from 1; duplicates are kept.

    Equal pairs are counted first and only different ones are sorted, by ranges of
    (key, order), so neither a hot key nor a hot pair has to fit in one task. The counts
    are then written out as rows again, ``RUN`` positions at a time.
    """
    counted = pairs.groupBy(key, order).agg(F.count(F.lit(1)).alias("_q_n"))
    summed = with_running_total(counted, [key, order], "_q_n", "_q_upto")
    before = F.col("_q_upto") - F.col("_q_n")
    firsts = summed.groupBy(key).agg(F.min(before).alias("_q_first"))
    placed = join_null_safe(summed, firsts, [key]).withColumn("_q_from", before - F.col("_q_first") + 1)
    last = F.col("_q_from") + F.col("_q_n") - 1
    runs = placed.select(key, order, last.alias("_q_last"), F.explode(F.sequence("_q_from", last, F.lit(RUN).cast("bigint"))).alias("_q_from"))
    run = F.sequence("_q_from", F.least("_q_last", F.col("_q_from") + (RUN - 1)))
    # A stated number of tasks: these rows are small until they are written out.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartition(tasks, key, order, "_q_from").select(key, F.explode(run).alias(pos_col), order)


def sum_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, total, pairs): the sum of ``value`` and the row count per key."""
    return df.groupBy(key).agg(F.sum(value).cast("bigint").alias("total"), F.count(F.lit(1)).alias("pairs"))


def observed_sum(df: DataFrame, value: str, name: str = "pair_sum") -> tuple[DataFrame, Observation]:
    """Attach a side metric (sum and row count of ``value``) to whatever consumes ``df``.

    The returned DataFrame yields the same rows; once an action over it finishes, the
    observation holds ``total`` and ``pairs`` from that same pass.
    """
    obs = Observation(name)
    total = F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    watched = df.observe(obs, total.alias("total"), F.count(F.lit(1)).alias("pairs"))
    return watched, obs


def global_sum(df: DataFrame, col: str, alias: str = "total") -> DataFrame:
    """One row with the sum of the non-null values (null when there are none)."""
    return df.agg(F.sum(col).alias(alias))


def vector_sum(df: DataFrame, col: str) -> DataFrame:
    """(pos, total, n): element-wise sums in double precision over arrays of any length.

    Null arrays and null elements add nothing; each position sums only the arrays long
    enough to have it. The per-position aggregation is combined in every task first.
    """
    elements = df.select(F.posexplode(col).alias("pos", "_q_x")).where(F.col("_q_x").isNotNull())
    return elements.groupBy(F.col("pos").cast("int").alias("pos")).agg(
        F.sum(F.col("_q_x").cast("double")).alias("total"), F.count(F.lit(1)).alias("n")
    )
