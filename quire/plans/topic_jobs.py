"""Jobs that describe the topics of the posts: their words, the mood around them, and sudden traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import tokens_normalized
from quire.operators.cells import cells_to_rows, latest_cell
from quire.plans.post_jobs import topic_records
from quire.plans.sql_text import duck_utf8
from quire.plans.stream_jobs import COMPACT_EVERY, POST_FEED
from quire.session import new_version_folder, run_dir
from quire.sinks.cells import read_snapshot, write_snapshot
from quire.sources.log import log_stream
from quire.sources.tables import read_table, table_path
from quire.streaming.runner import change_set_batches, drain, read_change_table

DAY_S, HOUR_S = 86_400, 3_600
MOODS = ["positive", "neutral", "negative"]


def _topics(spark: SparkSession, root: str) -> DataFrame:
    """(row_key, sub_id) of the posts that have a topic."""
    return latest_cell(read_table(spark, root, "post_cells"), "fn", "sub_id", "sub_id").where(F.col("sub_id").isNotNull())


def topic_keywords(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` words of each topic that are frequent in its posts and rare in other topics.

    A word scores its occurrences in the topic times the logarithm of the share of topics that
    have it, inverted. Words of all topics score 0 and are left out; equal scores go by the word.
    """
    posts = cells_to_rows(read_table(spark, root, "post_cells"), {"sub_id": ("fn", "sub_id"), "text": ("fn", "text")})
    words = posts.where(F.col("sub_id").isNotNull()).select("sub_id", F.explode(tokens_normalized("text")).alias("word"))
    folder = f"{run_dir(spark, 'topic_keywords')}/counts"
    words.groupBy("sub_id", "word").agg(F.count("*").alias("n")).write.parquet(folder)
    counts = spark.read.schema("sub_id string, word string, n bigint").parquet(folder)
    n_topics = counts.select(F.count_distinct("sub_id")).first()[0]
    spread = counts.groupBy("word").agg(F.count("*").alias("topics")).where(F.col("topics") < n_topics)
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.log(F.lit(float(n_topics)) / F.col("topics")))
    # Rounded, since scores that are equal may differ in their last digits.
    best_first = Window.partitionBy("sub_id").orderBy(F.desc(F.round("score", 9)), "word")
    return scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).select("sub_id", "rank", "word", "n", "score")


def topic_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Ratings of each topic's posts by mood and UTC day, with the balance and how it moved since the day before.

    The balance is the share of positive ratings less that of negative ones. Days without
    ratings have no row, and the change is against the nearest earlier day that has one.
    """
    ratings = read_table(spark, root, "post_ratings").where(F.col("sentiment").isin(MOODS))
    day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(DAY_S * 1_000_000)).cast("int"))
    per_post = ratings.groupBy("row_key", day.alias("day")).agg(*[F.count_if(F.col("sentiment") == m).alias(f"n_{m}") for m in MOODS])
    days = per_post.join(_topics(spark, root), "row_key").groupBy("sub_id", "day").agg(*[F.sum(f"n_{m}").alias(f"n_{m}") for m in MOODS])
    balance = (F.col("n_positive") - F.col("n_negative")) / (F.col("n_positive") + F.col("n_neutral") + F.col("n_negative"))
    before = F.lag("balance").over(Window.partitionBy("sub_id").orderBy("day"))
    return days.withColumn("balance", balance).withColumn("change", F.col("balance") - before)


def surges(hours: DataFrame, factor: float, least: int) -> DataFrame:
    """Rows of ``hours`` (sub_id, hour, n) that far exceed the 24 hours before them.

    ``hour`` is its start in seconds since 1970. A row stays if ``n`` is at least ``least`` and above
    ``factor`` times the hourly mean of the day before, hours without records included.
    """
    day_before = Window.partitionBy("sub_id").orderBy("hour").rangeBetween(-DAY_S, -1)
    compared = hours.withColumn("n_before", F.coalesce(F.sum("n").over(day_before), F.lit(0)))
    loud = compared.where((F.col("n") >= least) & (F.col("n") > factor * F.col("n_before") / 24))
    return loud.select("sub_id", F.timestamp_seconds("hour").alias("hour_start"), "n", "n_before")


def topic_surge_alarms(
    spark: SparkSession, root: str, factor: float = 3, least: int = 3, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Topics whose traffic in an hour of the post feed far exceeds that of the day before.

    Each micro-batch adds its records per topic and hour to a change set and writes the alarms as they
    then stand to ``work_dir/alarms/v=<batch>``; late records can raise alarms and take them back.
    Called again with the same ``work_dir``, the job goes on where it stopped.
    """
    work = work_dir or run_dir(spark, "topic_surge_alarms")
    lookup = new_version_folder(spark, f"{work}/topics")
    _topics(spark, root).write.parquet(lookup)
    feed = log_stream(spark, table_path(root, "message_log"), max_files_per_trigger=max_files_per_trigger).where(F.col("topic") == POST_FEED)
    resolve = lambda parts: parts.groupBy("sub_id", "hour").agg(F.sum("n").alias("n"))
    keep = change_set_batches(f"{work}/hours", resolve, COMPACT_EVERY)

    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        records = topic_records(batch, session.read.parquet(lookup)).where(F.col("sub_id").isNotNull())
        hour = F.floor(F.unix_micros("timestamp") / F.lit(HOUR_S * 1_000_000)) * HOUR_S
        counts = records.groupBy("sub_id", hour.alias("hour")).agg(F.count("*").alias("n"))
        keep(counts, batch_id)
        hours = read_change_table(session, f"{work}/hours", resolve, counts.schema, upto=batch_id)
        write_snapshot(surges(hours, factor, least), f"{work}/alarms", version=batch_id)

    drain(feed, f"{work}/checkpoint", "append", watch)
    return read_snapshot(spark, f"{work}/alarms", schema="sub_id string, hour_start timestamp, n bigint, n_before bigint")


# ---- Expected-result SQL (DuckDB) stating what the jobs above return, with default parameters.

_TOPICS_SQL = f"select row_key, {duck_utf8('arg_max(value, ts)')} as sub_id from post_cells where family = 'fn' and qualifier = 'sub_id' group by row_key"

TOPIC_KEYWORDS_SQL = f"""
with t as ({_TOPICS_SQL}),
p as (select row_key, {duck_utf8('arg_max(value, ts)')} as text from post_cells where family = 'fn' and qualifier = 'text' group by row_key),
w as (select sub_id, lower(regexp_replace(unnest(string_split(text, ' ')), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) as word from t join p using (row_key)),
c as (select sub_id, word, count(*)::bigint as n from w where word <> '' group by sub_id, word),
d as (select word, count(*) as topics from c group by word),
s as (select sub_id, word, n, n * ln((select count(distinct sub_id) from c) / topics::double) as score from c join d using (word))
select sub_id, row_number() over (partition by sub_id order by round(score, 9) desc, word)::integer as rank, word, n, score
from s where score > 0 qualify rank <= 20
"""

TOPIC_SENTIMENT_TREND_SQL = f"""
with t as ({_TOPICS_SQL}),
d as (
  select sub_id, (epoch_us(rated_at) // 86400000000)::integer as d, count(*) filter (where sentiment = 'positive')::bigint as n_positive,
    count(*) filter (where sentiment = 'neutral')::bigint as n_neutral, count(*) filter (where sentiment = 'negative')::bigint as n_negative
  from post_ratings join t using (row_key) where sentiment in ('positive', 'neutral', 'negative') group by all),
b as (select *, (n_positive - n_negative) / (n_positive + n_neutral + n_negative)::double as balance from d)
select sub_id, date '1970-01-01' + d as day, n_positive, n_neutral, n_negative, balance, balance - lag(balance) over (partition by sub_id order by d) as change from b
"""

TOPIC_SURGE_ALARMS_SQL = f"""
with t as ({_TOPICS_SQL}),
f as (select epoch_us(timestamp) // 3600000000 as hour, {duck_utf8('value')} as text from message_log where topic = 'post_feed'),
h as (select sub_id, hour, count(*)::bigint as n from f join t on strpos(text, '|') > 0 and row_key = substr(text, 1, strpos(text, '|') - 1) group by sub_id, hour),
b as (select *, coalesce(sum(n) over (partition by sub_id order by hour range between 24 preceding and 1 preceding), 0)::bigint as n_before from h)
select sub_id, to_timestamp(hour * 3600) as hour_start, n, n_before from b where n >= 3 and n > 3 * n_before / 24.0
"""
