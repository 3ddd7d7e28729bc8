"""Sliding-window counts per key while a stream runs, told by their changes.

A key's count in a window differs from that in the window one slide earlier only where a pane
enters or leaves the window. Every micro-batch lands its counts per pane and reports the
changes at windows that have become complete, which they are once a record at or after their
end has come. Records later than that count too: the windows they change are reported again,
with a null count where nothing changes any more. A batch reads only the panes of the windows
it reports.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.windows import pane_start, window_changes
from quire.sinks.cells import timestamp_micros
from quire.streaming.runner import read_partials


def landed_panes(spark: SparkSession, work_dir: str, key: str) -> DataFrame:
    """(pane, key, n, batch): the counts per pane that ``change_reports`` has landed."""
    return read_partials(spark, f"{work_dir}/panes", f"pane timestamp, {key} string, n bigint, batch bigint")


def change_reports(work_dir: str, key: str, size_s: int, slide_s: int) -> Callable[[DataFrame, int], None]:
    """Micro-batches of (timestamp, key) to rows (window_start, key, n) in ``work_dir/reports``.

    Of several rows for the same window and key that of the latest batch holds. A batch that is
    tried again replaces its own folders.
    """
    slide, size = F.expr(f"interval {slide_s} seconds"), F.expr(f"interval {size_s} seconds")

    def report(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(pane_start("timestamp", slide_s).alias("pane"), key).agg(F.count("*").alias("n"))
        with timestamp_micros(batch.sparkSession):
            counts.write.mode("overwrite").parquet(f"{work_dir}/panes/batch={batch_id}")
        panes = landed_panes(batch.sparkSession, work_dir, key).where(F.col("batch") <= batch_id)
        new = F.col("batch") == batch_id
        # The last complete window before and after this batch, and the first one it changes.
        ends = panes.agg(
            (F.max(F.when(~new, F.col("pane"))) - size).alias("before"), (F.max("pane") - size).alias("now"),
            (F.min(F.when(new, F.col("pane"))) - size + slide).alias("changed"),
        ).select("now", "before", F.least("changed", F.col("before") + slide).alias("since"))
        # As plain values they are filters that skip the files of earlier panes.
        ends = ends.select(*[F.unix_micros(c).alias(c) for c in ends.columns]).first()
        at = lambda name: F.timestamp_micros(F.lit(ends[name]).cast("bigint"))
        since = lambda column, start: at("since").isNull() | (F.col(column) >= start)
        near = panes.where(since("pane", at("since") - slide))
        due = lambda rows, upto: rows.where((F.col("window_start") <= at(upto)) & since("window_start", at("since")))
        now = due(window_changes(near, [key], size_s, slide_s), "now")
        told = due(window_changes(near.where(~new), [key], size_s, slide_s), "before").withColumnRenamed("n", "told")
        both = now.join(told, ["window_start", key], "full").where(~F.col("n").eqNullSafe(F.col("told")))
        both.select("window_start", key, "n").write.mode("overwrite").parquet(f"{work_dir}/reports/batch={batch_id}")

    return report
