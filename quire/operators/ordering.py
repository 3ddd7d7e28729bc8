"""Positions in a total order, computed without funnelling rows through one task.

``with_global_index`` sorts with a range-partitioned shuffle, tags each row with its
partition and its place inside it, stores that once in the work folder (so every later
read sees the same partitions and lineage is cut), and adds the row counts of all earlier
partitions. Only one row per sorted partition ever meets in a single place.

``with_running_total`` adds up a column in the same way, and ``with_group_position``
numbers the rows of each group: a group that holds a third of all rows is spread over many
range partitions rather than one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.joins import join_null_safe
from quire.session import run_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _part() -> Column:
    return F.shiftright(F.col("_q_id"), _LOCAL_BITS)


def _sorted_once(df: DataFrame, order: list[Column | str], path: str) -> DataFrame:
    """``df`` sorted and stored with ``_q_id``, which rises in ``order`` and holds the partition."""
    tagged = df.orderBy(*order).withColumn("_q_id", F.monotonically_increasing_id())
    tagged.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def with_global_index(
    df: DataFrame,
    order: list[Column | str],
    index_col: str,
    base: int = 0,
    work_path: str | None = None,
) -> DataFrame:
    """Add ``index_col``: the row's position in ``order``, counting from ``base``.

    Rows equal in every order column are interchangeable and get distinct positions.
    """
    stored = _sorted_once(df, order, work_path or run_dir(df.sparkSession, "ordered-index"))
    local = F.col("_q_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = stored.groupBy(_part().alias("_q_part")).count()
    # One row per sorted partition; the running sum runs in a single task over that.
    earlier = Window.orderBy("_q_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_q_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_q_start"))
    indexed = stored.withColumn("_q_part", _part()).join(F.broadcast(starts), "_q_part")
    return indexed.withColumn(index_col, F.col("_q_start") + local + F.lit(base)).drop(
        "_q_id", "_q_part", "_q_start"
    )


def with_running_total(df: DataFrame, order: list[Column | str], amount: str, total_col: str) -> DataFrame:
    """Add ``total_col``: the sum of ``amount`` over all rows up to this one in ``order``.

    Rows should differ in ``order``, since equal ones can't be split over partitions.
    """
    stored = _sorted_once(df, order, run_dir(df.sparkSession, "running-total")).withColumn("_q_part", _part())
    earlier = Window.orderBy("_q_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = stored.groupBy("_q_part").agg(F.sum(amount).alias("_q_sum"))
    starts = sums.select("_q_part", F.coalesce(F.sum("_q_sum").over(earlier), F.lit(0)).alias("_q_start"))
    inside = F.sum(amount).over(Window.partitionBy("_q_part").orderBy("_q_id"))
    summed = stored.withColumn("_q_inside", inside).join(F.broadcast(starts), "_q_part")
    return summed.withColumn(total_col, F.col("_q_start") + F.col("_q_inside")).drop(
        "_q_id", "_q_part", "_q_start", "_q_inside"
    )


def with_group_position(df: DataFrame, group: list[str], order: list[Column | str], pos_col: str, base: int = 1) -> DataFrame:
    """Add ``pos_col``: the row's position inside its group in ``order``, from ``base``.

    The global position of each row minus the smallest global position of its group.
    """
    indexed = with_global_index(df, [*[F.col(g) for g in group], *order], "_q_g")
    firsts = indexed.groupBy(*group).agg(F.min("_q_g").alias("_q_first"))
    joined = join_null_safe(indexed, firsts, group)
    return joined.withColumn(pos_col, F.col("_q_g") - F.col("_q_first") + F.lit(base)).drop("_q_g", "_q_first")
