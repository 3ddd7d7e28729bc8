"""Jobs over the posts and the feed that announces them: a word index, and the hottest topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import decode_utf8
from quire.operators import heat as H
from quire.operators import word_index as I
from quire.operators.cells import latest_cell
from quire.plans.sql_text import duck_utf8
from quire.plans.stream_jobs import COMPACT_EVERY, POST_FEED
from quire.session import new_version_folder, run_dir
from quire.sinks.cells import read_snapshot, write_snapshot
from quire.sources.log import log_stream
from quire.sources.tables import read_table, table_path
from quire.streaming.runner import change_set_batches, drain, read_change_table

DECAY = 0.9998
TOP = 100


def post_search_index(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every word of the newest post texts with the posts and places that hold it.

    The index is written to the new folder ``folder``; ``word_index.find_word`` and ``find_phrase``
    look words up there without reading the rest.
    """
    folder = folder or f"{run_dir(spark, 'post_search_index')}/index"
    texts = latest_cell(read_table(spark, root, "post_cells"), "fn", "text", "text")
    I.write_word_index(I.word_positions(texts, "row_key", "text"), folder)
    return I.read_word_index(spark, folder).select("word", "row_key", "positions")


def topic_records(feed: DataFrame, topics: DataFrame) -> DataFrame:
    """(timestamp, sub_id) of each feed record; the topic is null for records that name no post with one."""
    text = decode_utf8("value")
    named = feed.select("timestamp", F.when(F.instr(text, "|") > 0, F.substring_index(text, "|", 1)).alias("mid"))
    return named.join(topics.withColumnRenamed("row_key", "mid"), "mid", "left").select("timestamp", "sub_id")


def hot_topic_ranking(
    spark: SparkSession, root: str, decay: float = DECAY, top: int = TOP, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The ``top`` topics of greatest heat in the post feed, brought up to date after every micro-batch.

    Each record heats the topic of its post by ``decay`` to the power of its age in minutes.
    A micro-batch adds its sums per topic and period to a change set, so its cost follows what
    it brings, and writes the new ranking to ``work_dir/ranking/v=<batch>``. Called again with the same
    ``work_dir``, the job goes on where it stopped.
    """
    work = work_dir or run_dir(spark, "hot_topic_ranking")
    topics = latest_cell(read_table(spark, root, "post_cells"), "fn", "sub_id", "sub_id").where(F.col("sub_id").isNotNull())
    lookup = new_version_folder(spark, f"{work}/topics")
    topics.write.parquet(lookup)
    feed = log_stream(spark, table_path(root, "message_log"), max_files_per_trigger=max_files_per_trigger).where(F.col("topic") == POST_FEED)
    resolve = lambda parts: H.merged_heat(parts, "sub_id")
    keep = change_set_batches(f"{work}/heat", resolve, COMPACT_EVERY)

    def rank(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parts = H.heat_by_period(topic_records(batch, session.read.parquet(lookup)), "sub_id", "timestamp", decay)
        keep(parts, batch_id)
        heat = read_change_table(session, f"{work}/heat", resolve, parts.schema, upto=batch_id)
        write_snapshot(H.hottest(heat, "sub_id", decay, top), f"{work}/ranking", version=batch_id)

    drain(feed, f"{work}/checkpoint", "append", rank)
    return read_snapshot(spark, f"{work}/ranking", schema="sub_id string, n_records bigint, heat double")


# ---- Expected-result SQL (DuckDB) stating what the jobs above return, with default parameters.

POST_SEARCH_INDEX_SQL = f"""
with p as (select row_key, {duck_utf8('arg_max(value, ts)')} as text from post_cells where family = 'fn' and qualifier = 'text' group by row_key),
t as (select row_key, list_filter(list_transform(string_split(text, ' '), lambda x: lower(regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))), lambda x: x <> '') as words from p),
w as (select row_key, unnest(words) as word, unnest(range(0, len(words))) as position from t)
select word, row_key, list(position::integer order by position) as positions from w group by word, row_key
"""

HOT_TOPIC_RANKING_SQL = f"""
with f as (select timestamp, {duck_utf8('value')} as text from message_log where topic = 'post_feed'),
t as (select row_key, {duck_utf8('arg_max(value, ts)')} as sub_id from post_cells where family = 'fn' and qualifier = 'sub_id' group by row_key),
now as (select max(timestamp) as now from f)
select sub_id, count(*)::bigint as n_records, sum(pow(0.9998, (epoch_us(now) - epoch_us(timestamp)) / 60000000.0)) as heat
from f join t on strpos(text, '|') > 0 and row_key = substr(text, 1, strpos(text, '|') - 1), now
group by sub_id order by heat desc, sub_id limit 100
"""
