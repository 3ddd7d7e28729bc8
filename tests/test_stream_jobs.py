import pytest
from pyspark.sql import functions as F

from quire.plans import stream_jobs as J
from quire.plans.log_jobs import STREAM_RUNNING_SUM_SQL, WORD_MESSAGE_FORMAT_SQL
from quire.session import run_dir
from quire.sources.tables import table_path
from tests.compare import assert_same_rows

CASES = [
    (J.running_word_count, J.RUNNING_WORD_COUNT_SQL),
    (J.vocabulary_size, J.VOCABULARY_SIZE_SQL),
    (J.log_whitespace_word_count, J.LOG_WHITESPACE_WORD_COUNT_SQL),
    (J.log_message_count, J.LOG_MESSAGE_COUNT_SQL),
    (J.file_stream_normalized_word_count, J.FILE_STREAM_NORMALIZED_WORD_COUNT_SQL),
    (J.stream_spam_filter, J.STREAM_SPAM_FILTER_SQL),
    (J.spam_filtered_running_word_count, J.SPAM_FILTERED_RUNNING_WORD_COUNT_SQL),
    (J.topic_relay, J.TOPIC_RELAY_SQL),
    (J.stream_word_count_to_cells, J.STREAM_WORD_COUNT_TO_CELLS_SQL),
    (J.post_feed_to_cells, J.POST_FEED_TO_CELLS_SQL),
    (J.batch_interval_word_count, J.BATCH_INTERVAL_WORD_COUNT_SQL),
    (J.window_record_count, J.WINDOW_RECORD_COUNT_SQL),
    (J.window_line_concat, J.WINDOW_LINE_CONCAT_SQL),
    (J.sliding_window_word_count_small, J.SLIDING_WINDOW_WORD_COUNT_SMALL_SQL),
    (J.stream_running_sum_incremental, STREAM_RUNNING_SUM_SQL),  # the log is one file, so one batch
    (J.stream_running_sum, STREAM_RUNNING_SUM_SQL),
    (J.word_message_format, WORD_MESSAGE_FORMAT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_sliding_window_matches_sql(spark, sf0001):
    assert_same_rows(J.sliding_window_word_count(spark, sf0001), sf0001, J.SLIDING_WINDOW_WORD_COUNT_SQL)


def _split_log(spark, sf_dir, parts):
    """Copy the log into ``parts`` files, one per day range, in a fresh folder."""
    folder = run_dir(spark, "split-log")
    log = spark.read.parquet(table_path(sf_dir, "message_log"))
    day = F.dayofmonth("timestamp")
    for i in range(parts):
        lo, hi = 1 + i * 31 // parts, 1 + (i + 1) * 31 // parts
        log.where((day >= lo) & (day < hi)).coalesce(1).write.parquet(f"{folder}/part-{i:02d}")
    return folder


def test_multi_batch_equals_single_batch(spark, sf001):
    split = _split_log(spark, sf001, 4)
    src = run_dir(spark, "multi-src")
    for i in range(4):
        spark.read.parquet(f"{split}/part-{i:02d}").coalesce(1).write.mode("append").parquet(src)
    work = run_dir(spark, "multi-work")
    many = J.recoverable_running_word_count(spark, src, work, max_files_per_trigger=1)
    one = J.running_word_count(spark, sf001)
    assert sorted(many.collect()) == sorted(one.collect())
    from quire.session import list_dir
    versions = [n for n, d in list_dir(spark, f"{work}/counts") if d]
    assert len(versions) == 4


def test_restart_counts_each_record_once(spark, sf001):
    split = _split_log(spark, sf001, 4)
    src = run_dir(spark, "restart-src")
    work = run_dir(spark, "restart-work")
    for i in range(2):
        spark.read.parquet(f"{split}/part-{i:02d}").coalesce(1).write.mode("append").parquet(src)
    first = J.recoverable_running_word_count(spark, src, work, max_files_per_trigger=1)
    assert first.count() > 0
    for i in range(2, 4):
        spark.read.parquet(f"{split}/part-{i:02d}").coalesce(1).write.mode("append").parquet(src)
    again = J.recoverable_running_word_count(spark, src, work, max_files_per_trigger=1)
    once = J.running_word_count(spark, sf001)
    assert sorted(again.collect()) == sorted(once.collect())
    third = J.recoverable_running_word_count(spark, src, work)
    assert sorted(third.collect()) == sorted(once.collect())


def test_running_totals_go_on_between_batches(spark, sf0001):
    log = spark.read.parquet(table_path(sf0001, "message_log"))
    tables, work = run_dir(spark, "growing-log"), run_dir(spark, "running-totals")
    for part in range(3):
        log.where(F.col("offset") % 3 == part).coalesce(1).write.mode("append").parquet(table_path(tables, "message_log"))
        found = J.stream_running_sum_incremental(spark, tables, work, max_files_per_trigger=1)
    rows = found.toPandas().groupby("word")
    assert found.select("batch").distinct().count() == 3
    for _, word in rows:
        assert sorted(word["total"]) == list(range(1, len(word) + 1))
        assert word.sort_values("total")["batch"].is_monotonic_increasing
    assert found.count() == J.stream_running_sum(spark, sf0001).count()


def test_window_size_must_be_whole_slides(spark, sf001):
    with pytest.raises(ValueError):
        J.window_record_count(spark, sf001, size_s=25, slide_s=10)
