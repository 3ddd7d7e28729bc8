"""Streaming jobs that report while they run: word counts as they change, busy times, the health of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import tokens_literal
from quire.operators.windows import check_window, pane_start, window_changes
from quire.plans.sql_text import duck_java_split, duck_utf8
from quire.plans.stream_jobs import CHATTER, batch_interval_word_count
from quire.session import run_dir
from quire.sinks.cells import read_snapshot
from quire.sources.log import log_stream, topic_text
from quire.sources.tables import table_path
from quire.streaming.runner import drain, partial_batches, read_partials
from quire.streaming.sliding import change_reports, landed_panes


def word_count_changes(
    spark: SparkSession, root: str, size_s: int = 600, slide_s: int = 2, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """How often each chatter word occurred in the last ``size_s`` seconds, whenever that changes.

    While the stream runs, every micro-batch writes the changes at windows that have become
    complete, and corrections of earlier ones, to ``work_dir/reports``. The result covers all
    windows, those still open included, and comes from the counts per pane that the batches landed.
    """
    check_window(size_s, slide_s)
    work = work_dir or run_dir(spark, "word_count_changes")
    chatter = topic_text(log_stream(spark, table_path(root, "message_log"), max_files_per_trigger=max_files_per_trigger), CHATTER)
    words = chatter.select("timestamp", F.explode(tokens_literal("text")).alias("word"))
    drain(words, f"{work}/checkpoint", "append", change_reports(work, "word", size_s, slide_s))
    return window_changes(landed_panes(spark, work, "word"), ["word"], size_s, slide_s)


def reported_changes(spark: SparkSession, work_dir: str) -> DataFrame:
    """(window_start, word, n): what ``word_count_changes`` has reported so far, corrections applied."""
    rows = read_partials(spark, f"{work_dir}/reports", "window_start timestamp, word string, n bigint, batch bigint")
    return rows.groupBy("window_start", "word").agg(F.max_by("n", "batch").alias("n")).where(F.col("n").isNotNull())


def stream_counts_preview(spark: SparkSession, root: str, rows: int = 10, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Up to ``rows`` of the word counts of every one-second interval of the chatter stream.

    Counts are whole even where an interval's records come in several micro-batches; the rows
    shown are those of the smallest words.
    """
    counts = batch_interval_word_count(spark, root, work_dir or run_dir(spark, "stream_counts_preview"), max_files_per_trigger)
    place = F.row_number().over(Window.partitionBy("window_start").orderBy("word"))
    return counts.withColumn("_q_place", place).where(F.col("_q_place") <= rows).drop("_q_place")


def chatter_load_peaks(spark: SparkSession, root: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Chatter records per hour, with the hour's busiest half minute.

    Every micro-batch delivers its counts per half minute to ``work_dir/half_minutes``; records
    count in the half minute of their timestamp however late they come.
    """
    work = work_dir or run_dir(spark, "chatter_load_peaks")
    chatter = log_stream(spark, table_path(root, "message_log"), max_files_per_trigger=max_files_per_trigger).where(F.col("topic") == CHATTER)
    per_half_minute = lambda batch: batch.groupBy(pane_start("timestamp", 30).alias("start")).agg(F.count("*").alias("n"))
    drain(chatter, f"{work}/checkpoint", "append", partial_batches(f"{work}/half_minutes", per_half_minute))
    landed = read_partials(spark, f"{work}/half_minutes", "start timestamp, n bigint, batch bigint")
    half_minutes = landed.groupBy("start").agg(F.sum("n").alias("n"))
    busiest = F.max(F.struct("n", (-F.unix_micros("start")).alias("back")))
    hours = half_minutes.groupBy(pane_start("start", 3600).alias("hour_start")).agg(
        F.sum("n").alias("n_records"), F.count("*").alias("n_active"), busiest.alias("busiest")
    )
    return hours.select("hour_start", "n_records", "n_active", F.col("busiest.n").alias("peak"), F.timestamp_micros(-F.col("busiest.back")).alias("peak_start"))


def log_archive_health(spark: SparkSession, root: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive every log record and report the health of each topic partition.

    A micro-batch writes its records to ``work_dir/archive`` and its figures to ``work_dir/health``, from one read
    of the input; a batch tried again replaces its own. The result adds up the figures of all
    batches, also those before a restart with the same ``work_dir``.
    """
    work = work_dir or run_dir(spark, "log_archive_health")
    value = F.col("value")
    figures = [
        F.count("*").alias("n_records"), F.count_if(F.col("key").isNull()).alias("n_no_key"), F.count_if(value.isNull()).alias("n_no_value"),
        F.count_if(~F.is_valid_utf8(value.cast("string"))).alias("n_bad_text"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("value_bytes"), F.max("timestamp").alias("newest"),
    ]

    def archive(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{work}/archive/batch={batch_id}")
            batch.groupBy("topic", "partition").agg(*figures).write.mode("overwrite").parquet(f"{work}/health/batch={batch_id}")
        finally:
            batch.unpersist()

    log = log_stream(spark, table_path(root, "message_log"), max_files_per_trigger=max_files_per_trigger)
    drain(log, f"{work}/checkpoint", "append", archive)
    names = ["n_records", "n_no_key", "n_no_value", "n_bad_text", "value_bytes"]
    schema = f"topic string, partition int, {' bigint, '.join(names)} bigint, newest timestamp, batch bigint"
    health = read_partials(spark, f"{work}/health", schema)
    return health.groupBy("topic", "partition").agg(*[F.sum(n).alias(n) for n in names], F.max("newest").alias("newest"))


def saved_word_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """(word, n_saved, n_written): what a stopped running word count in ``work_dir`` keeps and last wrote.

    The first is read from the state store of its checkpoint, which the job resumes from; a
    count is null where the word is missing. Nothing is changed.
    """
    state = spark.read.format("statestore").load(f"{work_dir}/checkpoint")
    saved = state.select(F.col("key.word").alias("word"), F.col("value")[state.schema["value"].dataType.names[0]].alias("n_saved"))
    written = read_snapshot(spark, f"{work_dir}/counts", schema="word string, n bigint").withColumnRenamed("n", "n_written")
    return saved.join(written, "word", "full")


# ---- Expected-result SQL (DuckDB) stating what the jobs above return, with default parameters.

WORD_COUNT_CHANGES_SQL = f"""
with c as (select timestamp, {duck_utf8('value')} as text from message_log where topic = 'chatter' and value is not null),
t as (select floor(epoch_us(timestamp) / 2000000)::bigint * 2 as pane, unnest({duck_java_split('text', ' ')}) as word from c),
d as (select word, pane - 598 as start, 1 as change from t union all select word, pane + 2, -1 from t),
s as (select word, start, sum(change) as change from d group by word, start having sum(change) <> 0)
select to_timestamp(start) as window_start, word, sum(change) over (partition by word order by start)::bigint as n from s
"""

CHATTER_LOAD_PEAKS_SQL = """
with h as (select floor(epoch_us(timestamp) / 30000000)::bigint * 30 as start, count(*) as n from message_log where topic = 'chatter' group by 1)
select to_timestamp(start // 3600 * 3600) as hour_start, sum(n)::bigint as n_records, count(*)::bigint as n_active, max(n)::bigint as peak,
  to_timestamp(arg_min(start, (-n, start))) as peak_start
from h group by start // 3600
"""

LOG_ARCHIVE_HEALTH_SQL = f"""
select topic, partition, count(*)::bigint as n_records, (count(*) - count(key))::bigint as n_no_key, (count(*) - count(value))::bigint as n_no_value,
  count(*) filter (where value is not null and encode({duck_utf8('value')}) <> value)::bigint as n_bad_text,
  coalesce(sum(octet_length(value)), 0)::bigint as value_bytes, max(timestamp) as newest
from message_log group by topic, partition
"""
