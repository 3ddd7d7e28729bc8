"""Streaming jobs over the message log and the text files.

Each job reads its input with Structured Streaming, drains everything available, and
returns the final result as a batch DataFrame read from what the stream wrote. Progress,
state and outputs live in ``work_dir`` (a fresh folder below the session's work folder
unless the caller names one); running a job again with the same ``work_dir`` continues
from its checkpoint instead of starting over.

Three shapes recur:

* running totals (all-time word counts, message count, vocabulary size) are streaming
  aggregations or deduplications kept in the state store, emitted in complete or update
  mode and written per micro-batch as table versions or change sets;
* windowed counts accept records however late they arrive, so instead of holding every
  window open in the state store, each micro-batch is pre-aggregated into panes and
  landed; the final result rolls the landed panes up;
* mergeable summaries (HyperLogLog sketches, Misra-Gries counters) are landed per
  micro-batch and merged when read, and results ordered over the whole log (running
  totals per occurrence, window texts) land the decoded records and order them once.
Stateless maps (relay, word messages, blocklist filter) go to the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import (
    decode_utf8,
    encode_utf8,
    format_message,
    tokens_glued,
    tokens_literal,
    tokens_nonempty,
    tokens_normalized,
    tokens_whitespace,
)
from quire.operators import windows as W
from quire.operators.cells import rows_to_cells
from quire.operators.sketches import (
    counter_budget,
    distinct_sketch,
    estimate_from_sketches,
    frequent_from_summaries,
    item_summaries,
)
from quire.operators.words import running_word_totals
from quire.plans.sql_text import duck_java_split, duck_utf8
from quire.session import run_dir
from quire.sinks.cells import read_snapshot
from quire.sources.log import file_stream, log_stream, topic_text
from quire.sources.tables import table_path
from quire.streaming.runner import (
    change_set_batches,
    drain,
    latest_per_key,
    partial_batches,
    read_change_table,
    read_partials,
    snapshot_batches,
)

# Micro-batches between compactions of a keyed table's change sets into a base snapshot.
COMPACT_EVERY = 20

CHATTER = "chatter"
POST_FEED = "post_feed"


def _work(spark: SparkSession, job: str, work_dir: str | None) -> str:
    return work_dir or run_dir(spark, job)


def _log(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return log_stream(spark, table_path(root, "message_log"), max_files_per_trigger=max_files_per_trigger)


def _word_counts(tokens) -> callable:
    def count(df: DataFrame) -> DataFrame:
        return df.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    return count


def running_counts(stream: DataFrame, tokens: Column, work_dir: str) -> DataFrame:
    """All-time (word, n) counts of ``tokens`` over any stream, e.g. a Kafka topic.

    The counts live in the state store under ``work_dir/checkpoint``; after every
    micro-batch the whole state is written as table version ``work_dir/counts/v=<batch>``.
    Calling again with the same ``work_dir`` resumes from the saved offsets and counts.
    Returns the newest complete version.
    """
    counts = _word_counts(tokens)(stream)
    drain(counts, f"{work_dir}/checkpoint", "complete", snapshot_batches(f"{work_dir}/counts"))
    return read_snapshot(stream.sparkSession, f"{work_dir}/counts", schema="word string, n bigint")


# ---- Running totals -------------------------------------------------------------


def running_word_count(spark: SparkSession, root: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """All-time counts of chatter words with line feeds deleted, kept across restarts."""
    work = _work(spark, "running_word_count", work_dir)
    chatter = topic_text(_log(spark, root, max_files_per_trigger), CHATTER)
    return running_counts(chatter, tokens_glued("text"), work)


def recoverable_running_word_count(spark: SparkSession, log_path: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running chatter word counts over a log folder that survive stop and restart.

    Offsets and counts are saved in ``work_dir``; the first start reads from the
    earliest input, and a restart resumes from the saved progress, so every record is
    counted exactly once.
    """
    chatter = topic_text(log_stream(spark, log_path, max_files_per_trigger=max_files_per_trigger), CHATTER)
    return running_counts(chatter, tokens_glued("text"), work_dir)


def vocabulary_size(spark: SparkSession, root: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Number of distinct chatter words so far, reported after every micro-batch.

    Words are deduplicated in the state store and only first sightings are counted, so
    each micro-batch costs what it brings rather than the size of the vocabulary. The
    one-row count is appended to a history as (batch, n) after every micro-batch.
    """
    work = _work(spark, "vocabulary_size", work_dir)
    chatter = topic_text(_log(spark, root, max_files_per_trigger), CHATTER)
    words = chatter.select(F.explode(tokens_glued("text")).alias("word")).dropDuplicates(["word"])
    size = words.groupBy().agg(F.count(F.lit(1)).alias("n"))

    def report(batch: DataFrame, batch_id: int) -> None:
        batch.select("n").write.mode("overwrite").parquet(f"{work}/sizes/batch={batch_id}")

    drain(size, f"{work}/checkpoint", "complete", report)
    history = read_partials(spark, f"{work}/sizes", "n bigint, batch bigint")
    return history.orderBy(F.col("batch").desc()).limit(1).select("n")


def log_whitespace_word_count(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Counts of chatter words split at whitespace runs; changed counts are merged per batch."""
    work = _work(spark, "log_whitespace_word_count", work_dir)
    chatter = topic_text(_log(spark, root), CHATTER)
    counts = _word_counts(tokens_whitespace("text"))(chatter)
    resolve = latest_per_key(["word"])
    drain(counts, f"{work}/checkpoint", "update", change_set_batches(f"{work}/counts", resolve, COMPACT_EVERY))
    return read_change_table(spark, f"{work}/counts", resolve, "word string, n bigint")


def log_message_count(
    spark: SparkSession, root: str, topics: list[str] | None = None, work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running number of records of the given topics (nulls and retries included)."""
    work = _work(spark, "log_message_count", work_dir)
    wanted = [CHATTER, POST_FEED] if topics is None else topics
    log = _log(spark, root, max_files_per_trigger).where(F.col("topic").isin(wanted))
    counts = log.groupBy().agg(F.count(F.lit(1)).alias("n"))
    drain(counts, f"{work}/checkpoint", "complete", snapshot_batches(f"{work}/count"))
    return read_snapshot(spark, f"{work}/count", schema="n bigint")


def file_stream_normalized_word_count(spark: SparkSession, root: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lowercased, trimmed word counts over the text lines read as a file stream.

    Each file is read once; the stream stops when every present file is read.
    """
    work = _work(spark, "file_stream_normalized_word_count", work_dir)
    lines = file_stream(spark, table_path(root, "text_lines"), max_files_per_trigger=max_files_per_trigger).select("value")
    return running_counts(lines, tokens_normalized("value"), work)


# ---- Blocklist ------------------------------------------------------------------


def _blocked_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct blocklisted sender keys as UTF-8 bytes, comparable with record keys."""
    keys = spark.read.parquet(table_path(root, "spam_keys")).select(encode_utf8("sender_key").alias("_q_key")).distinct()
    return keys


def drop_blocked(stream: DataFrame, blocked: DataFrame) -> DataFrame:
    """Records whose key bytes equal no blocked key; null keys are kept.

    The list is joined to the stream as a static table; Spark broadcasts it while its size
    in bytes is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return stream.join(blocked, stream["key"] == blocked["_q_key"], "left_anti")


def stream_spam_filter(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Log records, all topics, minus those whose sender key is blocklisted."""
    work = _work(spark, "stream_spam_filter", work_dir)
    kept = drop_blocked(_log(spark, root), _blocked_keys(spark, root))
    drain(kept, f"{work}/checkpoint", "append", sink_format="parquet", sink_path=f"{work}/kept")
    return spark.read.parquet(f"{work}/kept")


def spam_filtered_running_word_count(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """All-time chatter word counts without records from blocklisted senders."""
    work = _work(spark, "spam_filtered_running_word_count", work_dir)
    chatter = topic_text(drop_blocked(_log(spark, root), _blocked_keys(spark, root)), CHATTER)
    return running_counts(chatter, tokens_glued("text"), work)


# ---- Relay and cell tables ------------------------------------------------------


def topic_relay(spark: SparkSession, root: str, source: str = CHATTER, target: str = "chatter_relay", work_dir: str | None = None) -> DataFrame:
    """Copy every record of ``source`` to ``target``, keeping the key and mapping the value.

    The value map is the identity on text: decoded from UTF-8 (invalid bytes become
    U+FFFD) and encoded again; nulls pass through. The target is a Parquet topic folder
    written by the exactly-once file sink, so a restart neither loses nor repeats records.
    """
    work = _work(spark, "topic_relay", work_dir)
    records = _log(spark, root).where(F.col("topic") == source)
    relayed = records.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.lit(target).alias("topic"),
        "key",
        encode_utf8(decode_utf8("value")).alias("value"),
    )
    drain(relayed, f"{work}/checkpoint", "append", sink_format="parquet", sink_path=f"{work}/topics/{target}")
    return spark.read.parquet(f"{work}/topics/{target}")


def stream_word_count_to_cells(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Keep each chatter word's all-time total in a cell table, one row per word.

    The streaming count emits changed totals per micro-batch; each becomes the cell
    ``cf:count`` of row ``word`` with the total as decimal text, replacing the old cell.
    The cell time is the newest record time of the word, so a replayed batch writes the
    same cells.
    """
    work = _work(spark, "stream_word_count_to_cells", work_dir)
    chatter = topic_text(_log(spark, root), CHATTER)
    counts = chatter.select(F.explode(tokens_nonempty("text")).alias("word"), "timestamp").groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("ts")
    )

    def as_cells(batch: DataFrame) -> DataFrame:
        return rows_to_cells(batch, "word", {"n": ("cf", "count")}, F.col("ts"))

    resolve = latest_per_key(["row_key"])
    upsert = change_set_batches(f"{work}/cells", resolve, COMPACT_EVERY)
    drain(counts, f"{work}/checkpoint", "update", lambda b, i: upsert(as_cells(b), i))
    schema = "row_key string, family string, qualifier string, ts timestamp, value binary"
    return read_change_table(spark, f"{work}/cells", resolve, schema).select("row_key", "family", "qualifier", "value")


def parse_post_feed(records: DataFrame) -> DataFrame:
    """Cells from ``mid|tags|text`` records: fn:tags always, fn:text when a second '|' exists.

    Values without '|' and empty mids are skipped; text keeps any further '|'.
    """
    v = F.col("text")
    first = F.instr(v, "|")
    rest = F.substring(v, first + 1, 2**31 - 1)
    second = F.instr(rest, "|")
    parsed = records.where(first > 0).select(
        F.substring(v, 1, first - 1).alias("row_key"),
        F.when(second > 0, F.substring(rest, 1, second - 1)).otherwise(rest).alias("tags"),
        F.when(second > 0, F.substring(rest, second + 1, 2**31 - 1)).alias("body"),
        "timestamp",
        "partition",
        "offset",
    ).where(F.col("row_key") != "")
    cells = F.array(
        F.struct(F.lit("tags").alias("q"), F.col("tags").alias("v")),
        F.struct(F.lit("text").alias("q"), F.col("body").alias("v")),
    )
    exploded = parsed.select("row_key", "timestamp", "partition", "offset", F.inline(cells)).where(F.col("v").isNotNull())
    return exploded.select(
        "row_key",
        F.lit("fn").alias("family"),
        F.col("q").alias("qualifier"),
        F.col("timestamp").alias("ts"),
        encode_utf8("v").alias("value"),
        "partition",
        "offset",
    )


def newest_cells(cells: DataFrame) -> DataFrame:
    """Per cell, the version with the greatest (ts, partition, offset)."""
    best = cells.groupBy("row_key", "family", "qualifier").agg(
        F.max(F.struct("ts", "partition", "offset", "value")).alias("_q_w")
    )
    return best.select(
        "row_key", "family", "qualifier",
        F.col("_q_w.ts").alias("ts"), F.col("_q_w.value").alias("value"),
        F.col("_q_w.partition").alias("partition"), F.col("_q_w.offset").alias("offset"),
    )


def post_feed_to_cells(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Upsert parsed post-feed records into a posts cell table keyed by post id.

    Per cell the newest record wins (greatest timestamp, then partition, then offset);
    since that rule is a maximum, merging a replayed batch changes nothing.
    """
    work = _work(spark, "post_feed_to_cells", work_dir)
    cells = parse_post_feed(topic_text(_log(spark, root), POST_FEED))

    def resolve(rows: DataFrame) -> DataFrame:
        return newest_cells(rows.drop("batch"))

    drain(cells, f"{work}/checkpoint", "append", change_set_batches(f"{work}/cells", resolve, COMPACT_EVERY))
    schema = "row_key string, family string, qualifier string, ts timestamp, value binary, partition int, offset bigint"
    return read_change_table(spark, f"{work}/cells", resolve, schema).select("row_key", "family", "qualifier", "ts", "value")


# ---- Windowed counts --------------------------------------------------------------


def batch_interval_word_count(spark: SparkSession, root: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Chatter word counts per one-second interval, each interval counted on its own.

    Every micro-batch lands its (interval, word) counts; late records add to their own
    interval in whichever batch they arrive.
    """
    work = _work(spark, "batch_interval_word_count", work_dir)
    chatter = topic_text(_log(spark, root, max_files_per_trigger), CHATTER)

    def per_interval(batch: DataFrame) -> DataFrame:
        toks = batch.select(W.pane_start("timestamp", 1).alias("window_start"), F.explode(tokens_literal("text")).alias("word"))
        return toks.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))

    drain(chatter, f"{work}/checkpoint", "append", partial_batches(f"{work}/intervals", per_interval))
    landed = read_partials(spark, f"{work}/intervals", "window_start timestamp, word string, n bigint, batch bigint")
    return landed.groupBy("window_start", "word").agg(F.sum("n").cast("bigint").alias("n"))


def sliding_window_word_count(spark: SparkSession, root: str, size_s: int = 600, slide_s: int = 2, work_dir: str | None = None) -> DataFrame:
    """Chatter word counts over windows of ``size_s`` seconds every ``slide_s`` seconds.

    Micro-batches land per-pane counts; the result rolls panes up into windows.
    """
    W.check_window(size_s, slide_s)
    work = _work(spark, "sliding_window_word_count", work_dir)
    chatter = topic_text(_log(spark, root), CHATTER)

    def per_pane(batch: DataFrame) -> DataFrame:
        toks = batch.select(W.pane_start("timestamp", slide_s).alias("pane"), F.explode(tokens_literal("text")).alias("word"))
        return toks.groupBy("pane", "word").agg(F.count(F.lit(1)).alias("n"))

    drain(chatter, f"{work}/checkpoint", "append", partial_batches(f"{work}/panes", per_pane))
    landed = read_partials(spark, f"{work}/panes", "pane timestamp, word string, n bigint, batch bigint")
    return W.roll_up_panes(landed, ["word"], size_s, slide_s)


def sliding_window_word_count_small(spark: SparkSession, root: str, size_s: int = 30, slide_s: int = 10, work_dir: str | None = None) -> DataFrame:
    """Chatter word counts over the last half minute every ten seconds, for quick looks at the stream."""
    return sliding_window_word_count(spark, root, size_s, slide_s, work_dir or run_dir(spark, "sliding_window_word_count_small"))


def window_record_count(spark: SparkSession, root: str, size_s: int = 30, slide_s: int = 10, work_dir: str | None = None) -> DataFrame:
    """Chatter records per window of ``size_s`` seconds every ``slide_s``; sizes must be whole slides."""
    W.check_window(size_s, slide_s)
    work = _work(spark, "window_record_count", work_dir)
    chatter = _log(spark, root).where(F.col("topic") == CHATTER)

    def per_pane(batch: DataFrame) -> DataFrame:
        return batch.groupBy(W.pane_start("timestamp", slide_s).alias("pane")).agg(F.count(F.lit(1)).alias("n"))

    drain(chatter, f"{work}/checkpoint", "append", partial_batches(f"{work}/panes", per_pane))
    landed = read_partials(spark, f"{work}/panes", "pane timestamp, n bigint, batch bigint")
    panes = landed.groupBy("pane").agg(F.sum("n").alias("n"))
    return W.roll_up_panes(panes, [], size_s, slide_s)


def approx_vocabulary_size(spark: SparkSession, root: str, lg_k: int = 16, work_dir: str | None = None) -> DataFrame:
    """Estimated number of distinct chatter words, in bounded memory across the stream.

    Every micro-batch lands one HyperLogLog sketch of its words (64 KiB at ``lg_k`` 16);
    sketches merge exactly, so the estimate over all batches is their union.
    """
    work = _work(spark, "approx_vocabulary_size", work_dir)
    chatter = topic_text(_log(spark, root), CHATTER)

    def sketch(batch: DataFrame) -> DataFrame:
        return distinct_sketch(batch.select(F.explode(tokens_glued("text")).alias("word")), "word", lg_k)

    drain(chatter, f"{work}/checkpoint", "append", partial_batches(f"{work}/sketches", sketch))
    landed = read_partials(spark, f"{work}/sketches", "sketch binary, batch bigint")
    return estimate_from_sketches(landed)


def approx_frequent_words(
    spark: SparkSession, root: str, share: float = 0.001, error: float = 0.0001, work_dir: str | None = None
) -> DataFrame:
    """Chatter words making up at least ``share`` of all tokens, counts within ``error``.

    Every micro-batch lands Misra-Gries summaries of at most ``1/error`` counters per
    task; the summaries of all batches merge into the report, so memory never depends
    on the number of distinct words.
    """
    work = _work(spark, "approx_frequent_words", work_dir)
    chatter = topic_text(_log(spark, root), CHATTER)
    k = counter_budget(error)

    def summarize(batch: DataFrame) -> DataFrame:
        return item_summaries(batch.select(F.explode(tokens_glued("text")).alias("word")), "word", k)

    drain(chatter, f"{work}/checkpoint", "append", partial_batches(f"{work}/summaries", summarize))
    landed = read_partials(spark, f"{work}/summaries", "item string, count bigint, is_total boolean, batch bigint")
    found = frequent_from_summaries(landed.drop("batch"), share, error)
    return found.select(F.col("item").alias("word"), F.col("n_estimate").cast("bigint"))


def word_message_format(
    spark: SparkSession, root: str, prefix: str = "I'm ", suffix: str = "!", work_dir: str | None = None
) -> DataFrame:
    """Every chatter word wrapped in a fixed sentence, with its record and token position.

    A stateless stream written by the exactly-once file sink.
    """
    work = _work(spark, "word_message_format", work_dir)
    chatter = topic_text(_log(spark, root), CHATTER)
    toks = chatter.select("partition", "offset", F.posexplode(tokens_literal("text")).alias("pos", "word"))
    messages = toks.select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"), format_message("word", prefix, suffix).alias("message")
    )
    drain(messages, f"{work}/checkpoint", "append", sink_format="parquet", sink_path=f"{work}/messages")
    return spark.read.parquet(f"{work}/messages")


def stream_running_sum(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """For every chatter word occurrence, the word's running count including it.

    The order is (timestamp, partition, offset, token position) over the whole log, and
    late records belong before records that arrived earlier, so micro-batches land the
    decoded records and the totals are numbered over everything landed.
    """
    work = _work(spark, "stream_running_sum", work_dir)
    chatter = topic_text(_log(spark, root), CHATTER).select("timestamp", "partition", "offset", "text")
    drain(chatter, f"{work}/checkpoint", "append", partial_batches(f"{work}/records"))
    landed = read_partials(spark, f"{work}/records", "timestamp timestamp, partition int, offset bigint, text string, batch bigint")
    return running_word_totals(landed)


def stream_running_sum_incremental(
    spark: SparkSession, root: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """For every chatter word occurrence, the word's running count, emitted batch by batch.

    A micro-batch numbers its own occurrences in (timestamp, partition, offset, position)
    order and adds what the word had before. The totals that it ends with are kept as a
    change set, so a batch costs what it brings, and a replayed batch starts from the
    totals of the batches before it. Rows once emitted never change.
    """
    work = _work(spark, "stream_running_sum_incremental", work_dir)
    chatter = topic_text(_log(spark, root, max_files_per_trigger), CHATTER).select("timestamp", "partition", "offset", "text")
    resolve = latest_per_key(["word"])
    keep = change_set_batches(f"{work}/kept", resolve, COMPACT_EVERY)

    def emit(batch: DataFrame, batch_id: int) -> None:
        session, out = batch.sparkSession, f"{work}/totals/batch={batch_id}"
        before = read_change_table(session, f"{work}/kept", resolve, "word string, seen bigint", upto=batch_id - 1)
        numbered = running_word_totals(batch).join(before, "word", "left")
        total = (F.col("total") + F.coalesce("seen", F.lit(0))).alias("total")
        numbered.select("partition", "offset", "pos", "word", total).write.mode("overwrite").parquet(out)
        keep(session.read.parquet(out).groupBy("word").agg(F.max("total").alias("seen")), batch_id)

    drain(chatter, f"{work}/checkpoint", "append", emit)
    emitted = read_partials(spark, f"{work}/totals", "partition int, offset bigint, pos int, word string, total bigint, batch bigint")
    return emitted.select(F.col("batch").cast("bigint"), "partition", "offset", "pos", "word", "total")


def window_line_concat(spark: SparkSession, root: str, size_s: int = 30, slide_s: int = 10, work_dir: str | None = None) -> DataFrame:
    """Chatter lines of each window joined with no separator, in (timestamp, partition, offset) order.

    Micro-batches land the decoded records; each pane's text is joined once and every
    window joins the texts of its panes.
    """
    W.check_window(size_s, slide_s)
    work = _work(spark, "window_line_concat", work_dir)
    chatter = topic_text(_log(spark, root), CHATTER).select("timestamp", "partition", "offset", "text")
    drain(chatter, f"{work}/checkpoint", "append", partial_batches(f"{work}/records"))
    landed = read_partials(spark, f"{work}/records", "timestamp timestamp, partition int, offset bigint, text string, batch bigint")
    return W.window_texts(W.pane_texts(landed, slide_s), size_s, slide_s)


# ---- Expected-result SQL (DuckDB) stating the final results of the jobs above.

_CHATTER = f"""
select timestamp, partition, "offset", key, {duck_utf8('value')} as text
from message_log where topic = 'chatter' and value is not null
"""

RUNNING_WORD_COUNT_SQL = f"""
with c as ({_CHATTER}),
t as (select unnest(string_split(replace(text, chr(10), ''), ' ')) as word from c)
select word, count(*)::bigint as n from t where word <> '' group by word
"""

VOCABULARY_SIZE_SQL = f"""
with c as ({_CHATTER}),
t as (select unnest(string_split(replace(text, chr(10), ''), ' ')) as word from c)
select count(distinct word)::bigint as n from t where word <> ''
"""

_WS = "[ \\t\\n\\x0B\\f\\r]"

LOG_WHITESPACE_WORD_COUNT_SQL = f"""
with c as ({_CHATTER}),
s as (select text, regexp_replace(text, '{_WS}+$', '') as stripped from c),
t as (select unnest(case when text = '' then ['']
                         when stripped = '' then []::varchar[]
                         else regexp_split_to_array(stripped, '{_WS}+') end) as word from s)
select word, count(*)::bigint as n from t group by word
"""

LOG_MESSAGE_COUNT_SQL = """
select count(*)::bigint as n from message_log where topic in ('chatter', 'post_feed')
"""

FILE_STREAM_NORMALIZED_WORD_COUNT_SQL = """
with t as (select lower(regexp_replace(unnest(string_split(value, ' ')), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) as word
           from text_lines)
select word, count(*)::bigint as n from t where word <> '' group by word
"""

STREAM_SPAM_FILTER_SQL = """
select * from message_log m
where m.key is null or not exists (select 1 from spam_keys s where encode(s.sender_key) = m.key)
"""

SPAM_FILTERED_RUNNING_WORD_COUNT_SQL = f"""
with c as ({_CHATTER}),
k as (select * from c where key is null or not exists (select 1 from spam_keys s where encode(s.sender_key) = c.key)),
t as (select unnest(string_split(replace(text, chr(10), ''), ' ')) as word from k)
select word, count(*)::bigint as n from t where word <> '' group by word
"""

TOPIC_RELAY_SQL = f"""
select partition as src_partition, "offset" as src_offset, 'chatter_relay' as topic, key,
       encode({duck_utf8('value')}) as value
from message_log where topic = 'chatter'
"""

STREAM_WORD_COUNT_TO_CELLS_SQL = f"""
with c as ({_CHATTER}),
t as (select unnest(string_split(text, ' ')) as word from c)
select word as row_key, 'cf' as family, 'count' as qualifier, encode(count(*)::varchar) as value
from t where word <> '' group by word
"""

POST_FEED_TO_CELLS_SQL = f"""
with c as (select timestamp, partition, "offset", {duck_utf8('value')} as v from message_log
           where topic = 'post_feed' and value is not null),
p as (select timestamp, partition, "offset", substr(v, 1, strpos(v, '|') - 1) as mid,
        substr(v, strpos(v, '|') + 1) as rest from c where strpos(v, '|') > 0),
q as (select timestamp, partition, "offset", mid,
        case when strpos(rest, '|') > 0 then substr(rest, 1, strpos(rest, '|') - 1) else rest end as tags,
        case when strpos(rest, '|') > 0 then substr(rest, strpos(rest, '|') + 1) end as body
      from p where mid <> ''),
cells as (select mid as row_key, 'fn' as family, 'tags' as qualifier, timestamp as ts, encode(tags) as value, partition, "offset" from q
          union all
          select mid, 'fn', 'text', timestamp, encode(body), partition, "offset" from q where body is not null),
r as (select *, row_number() over (partition by row_key, family, qualifier order by ts desc, partition desc, "offset" desc) as rn from cells)
select row_key, family, qualifier, ts, value from r where rn = 1
"""

BATCH_INTERVAL_WORD_COUNT_SQL = f"""
with c as ({_CHATTER}),
t as (select to_timestamp(floor(epoch_us(timestamp) / 1000000)::bigint) as window_start,
             unnest({duck_java_split('text', ' ')}) as word from c)
select window_start, word, count(*)::bigint as n from t group by window_start, word
"""


def _sliding_counts_sql(size_s: int, slide_s: int) -> str:
    return f"""
with c as ({_CHATTER}),
t as (select floor(epoch_us(timestamp) / {slide_s * 1000000})::bigint as pane, unnest({duck_java_split('text', ' ')}) as word from c),
p as (select pane, word, count(*) as n from t group by pane, word),
w as (select pane - unnest(range(0, {size_s // slide_s})) as ws, word, n from p)
select make_timestamptz(ws * {slide_s * 1000000}) as window_start, word, sum(n)::bigint as n from w group by ws, word
"""


SLIDING_WINDOW_WORD_COUNT_SQL = _sliding_counts_sql(600, 2)
SLIDING_WINDOW_WORD_COUNT_SMALL_SQL = _sliding_counts_sql(30, 10)

WINDOW_RECORD_COUNT_SQL = """
with p as (select floor(epoch_us(timestamp) / 10000000)::bigint as pane, count(*) as n
           from message_log where topic = 'chatter' group by 1),
w as (select pane - unnest(range(0, 3)) as ws, n from p)
select make_timestamptz(ws * 10000000) as window_start, sum(n)::bigint as n from w group by ws
"""

WINDOW_LINE_CONCAT_SQL = f"""
with c as ({_CHATTER}),
w as (select floor(epoch_us(timestamp) / 10000000)::bigint - unnest(range(0, 3)) as ws, timestamp, partition, "offset", text from c)
select make_timestamptz(ws * 10000000) as window_start,
       string_agg(text, '' order by timestamp, partition, "offset") as text
from w group by ws
"""
