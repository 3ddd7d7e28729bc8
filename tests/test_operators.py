import datetime as dt

from pyspark.sql import functions as F

from quire.operators import cells as C
from quire.operators import offsets as O
from quire.plans import log_jobs
from quire.session import run_dir
from quire.sources.log import read_log
from quire.sources.tables import table_path
from quire.sources.text import text_scan

UTC = dt.timezone.utc


def test_text_scan_reads_lines_with_their_file(spark):
    folder = run_dir(spark, "text-scan")
    spark.createDataFrame([("a b",), ("c",)], "value string").coalesce(1).write.text(f"{folder}/one")
    spark.createDataFrame([("d\re",)], "value string").coalesce(1).write.text(f"{folder}/two")
    both = text_scan(spark, [f"{folder}/one", f"{folder}/two"], line_sep="\n").collect()
    assert sorted(r.value for r in both) == ["a b", "c", "d\re"]
    assert all(r.path.startswith("file:") and "/one/" in r.path or "/two/" in r.path for r in both)


def test_row_keys_count_rows_not_cells(spark):
    cells = spark.createDataFrame(
        [("r1", "fn", "a", dt.datetime(2026, 3, 1, tzinfo=UTC), bytearray(b"x")),
         ("r1", "fn", "b", dt.datetime(2026, 3, 1, tzinfo=UTC), bytearray(b"y")),
         ("r2", "fn", "a", dt.datetime(2026, 3, 1, tzinfo=UTC), bytearray(b"z"))],
        "row_key string, family string, qualifier string, ts timestamp, value binary",
    )
    assert C.row_keys(cells).count() == 2


def test_commit_from_bounds_equals_commit_from_records(spark, sf001):
    log = read_log(spark, table_path(sf001, "message_log")).where(F.col("topic") == "chatter")
    ledger = spark.read.parquet(table_path(sf001, "consumer_offsets")).select("group_id", "topic", "partition", "offset")
    bounds = O.offset_bounds(log.select("topic", "partition", "offset"))
    starts = O.resume_offsets(ledger, bounds, "wordcount-live", "chatter")
    from_records = O.next_offsets(O.records_from(log, starts), "wordcount-live")
    from_bounds = O.next_offsets_from_bounds(bounds, starts, "wordcount-live")
    assert sorted(from_records.collect()) == sorted(from_bounds.collect())
    assert sorted(log_jobs.offset_ledger_commit(spark, sf001).collect()) == sorted(
        O.commit_offsets(ledger, from_records).collect()
    )


def test_sketches_merge_exactly(spark):
    from quire.operators.sketches import approx_distinct, distinct_sketch, estimate_from_sketches

    words = spark.range(50000).select((F.col("id") % 20011).cast("string").alias("w"))
    whole = approx_distinct(words, "w").first().n_estimate
    halves = distinct_sketch(words.where("id % 2 = 0"), "w").unionByName(distinct_sketch(words.where("id % 2 = 1"), "w"))
    assert estimate_from_sketches(halves).first().n_estimate == whole
    assert abs(whole - 20011) <= 0.02 * 20011
    empty = spark.createDataFrame([], "sketch binary")
    assert estimate_from_sketches(empty).first().n_estimate == 0
