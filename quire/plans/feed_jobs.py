"""Jobs that follow senders and posts through the message log: sessions, and the feed against the stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import decode_utf8
from quire.operators.cells import named_cells
from quire.operators.sessions import activity_spans, merged_spans, sessions
from quire.plans.sql_text import duck_utf8
from quire.plans.stream_jobs import CHATTER, POST_FEED
from quire.session import run_dir
from quire.sources.log import log_stream, read_log
from quire.sources.tables import read_table, table_path
from quire.streaming.runner import drain, partial_batches, read_partials


def sender_sessions(
    spark: SparkSession, root: str, gap_s: int = 1800, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each sender's chatter in sessions that end after ``gap_s`` seconds of silence.

    Records belong where their timestamps put them, however late they come, and a late one may
    join two sessions into one. Each micro-batch lands its activity per sender and span of time in
    ``work_dir/activity``; called again with the same ``work_dir`` and gap, the job goes on where it stopped.
    """
    work = work_dir or run_dir(spark, "sender_sessions")
    log = log_stream(spark, table_path(root, "message_log"), max_files_per_trigger=max_files_per_trigger)
    sent = log.where((F.col("topic") == CHATTER) & F.col("key").isNotNull())
    drain(sent, f"{work}/checkpoint", "append", partial_batches(f"{work}/activity", lambda batch: activity_spans(batch, "key", "timestamp", gap_s)))
    landed = read_partials(spark, f"{work}/activity", "key binary, span bigint, first bigint, last bigint, n_records bigint, batch bigint")
    return sessions(merged_spans(landed, "key"), "key", gap_s)


def post_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every post of the feed or the posts table, and whether both sides hold the same text.

    The newest record and the newest text version of a post are compared. Status is ``feed_only``,
    ``table_only``, ``same`` or ``differs``; the times are those of the record and the version.
    """
    feed = read_log(spark, table_path(root, "message_log")).where(F.col("topic") == POST_FEED)
    parts = feed.select("timestamp", "partition", "offset", F.split(decode_utf8("value"), r"\|", 3).alias("parts")).where(F.size("parts") == 3)
    announced = parts.select(F.col("parts")[0].alias("post_id"), F.struct("timestamp", "partition", "offset", F.col("parts")[2].alias("text")).alias("record"))
    newest = announced.where(F.col("post_id") != "").groupBy("post_id").agg(F.max("record").alias("record"))
    newest = newest.select("post_id", F.col("record.timestamp").alias("feed_ts"), F.col("record.text").alias("feed_text"))

    texts = named_cells(read_table(spark, root, "post_cells"), {"text": ("fn", "text")})
    stored = texts.groupBy(F.col("row_key").alias("post_id")).agg(F.max("ts").alias("table_ts"), decode_utf8(F.max_by("value", "ts")).alias("table_text"))

    same = F.when(F.col("feed_text").eqNullSafe(F.col("table_text")), "same").otherwise("differs")
    status = F.when(F.col("table_ts").isNull(), "feed_only").when(F.col("feed_ts").isNull(), "table_only").otherwise(same)
    return newest.join(stored, "post_id", "full").select("post_id", status.alias("status"), "feed_ts", "table_ts")


# ---- Expected-result SQL (DuckDB) stating what the jobs above return, with default parameters.

SENDER_SESSIONS_SQL = """
with r as (
  select key, timestamp, case when timestamp - lag(timestamp) over (partition by key order by timestamp) <= interval 30 minutes then 0 else 1 end as starts
  from message_log where topic = 'chatter' and key is not null),
s as (select key, timestamp, sum(starts) over (partition by key order by timestamp) as session from r)
select key, min(timestamp) as session_start, max(timestamp) as session_end, count(*)::bigint as n_records from s group by key, session
"""

POST_FEED_RECONCILIATION_SQL = f"""
with v as (select timestamp, partition, "offset", {duck_utf8('value')} as text from message_log where topic = 'post_feed' and value is not null),
p as (select *, strpos(text, '|') as a, strpos(substr(text, strpos(text, '|') + 1), '|') as b from v),
f as (
  select substr(text, 1, a - 1) as post_id, substr(text, a + b + 1) as text, timestamp as feed_ts from p where a > 1 and b > 0
  qualify row_number() over (partition by post_id order by timestamp desc, partition desc, "offset" desc) = 1),
t as (select row_key as post_id, {duck_utf8('arg_max(value, ts)')} as text, max(ts) as table_ts from post_cells where family = 'fn' and qualifier = 'text' group by row_key)
select coalesce(f.post_id, t.post_id) as post_id,
  case when t.post_id is null then 'feed_only' when f.post_id is null then 'table_only' when f.text = t.text then 'same' else 'differs' end as status, feed_ts, table_ts
from f full join t on f.post_id = t.post_id
"""
