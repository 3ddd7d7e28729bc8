"""Batch jobs over the message log and the consumer offset ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import decode_utf8, encode_utf8
from quire.operators import offsets as O
from quire.operators.ordering import with_global_index
from quire.plans.sql_text import duck_java_split, duck_utf8
from quire.session import new_version_folder, run_dir
from quire.sinks.cells import read_snapshot, write_snapshot
from quire.sinks.log import publish
from quire.sources.log import read_log
from quire.sources.tables import read_table, table_path

DEFAULT_GROUP = "wordcount-live"
DEFAULT_TOPIC = "chatter"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, table_path(root, "message_log"))


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consumer_offsets").select("group_id", "topic", "partition", "offset")


def log_offset_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and one-past-last offset and record count of every topic partition."""
    return O.offset_bounds(_log(spark, root).select("topic", "partition", "offset"))


def resume_offsets(spark: SparkSession, root: str, group: str = DEFAULT_GROUP, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Where ``group`` starts each partition of ``topic``: stored offset, never below the earliest."""
    bounds = O.offset_bounds(_log(spark, root).select("topic", "partition", "offset"))
    return O.resume_offsets(_ledger(spark, root), bounds, group, topic)


def _consume(spark: SparkSession, root: str, group: str, topic: str, work: str) -> str:
    """Emit the records of ``topic`` that ``group`` hasn't read yet, then commit; returns the output folder.

    Positions come from the newest ledger in ``work``, or from the stored consumer offsets
    on the first run. The records are written first and the new ledger after them, so a run
    that stops in between is repeated and loses nothing.
    """
    log = _log(spark, root).where(F.col("topic") == topic)
    ledger = read_snapshot(spark, f"{work}/ledger")
    if ledger is None:
        ledger = _ledger(spark, root)
    # One row per partition, used three times: computed once and kept in the work folder.
    bounds = O.offset_bounds(log.select("topic", "partition", "offset")).checkpoint()
    starts = O.resume_offsets(ledger, bounds, group, topic)
    batch = O.records_from(log, starts)
    emitted = batch.where(F.col("value").isNotNull()).select("partition", "offset", decode_utf8("value").alias("value"))
    out = new_version_folder(spark, f"{work}/emitted")
    emitted.write.mode("errorifexists").parquet(out)
    write_snapshot(O.commit_offsets(ledger, O.next_offsets_from_bounds(bounds, starts, group)), f"{work}/ledger")
    return out


def offset_ledger_commit(
    spark: SparkSession, root: str, group: str = DEFAULT_GROUP, topic: str = DEFAULT_TOPIC, work_dir: str | None = None
) -> DataFrame:
    """The stored ledger after ``group`` consumed every record of ``topic`` from its resume offsets."""
    work = work_dir or run_dir(spark, "offset_ledger_commit")
    _consume(spark, root, group, topic, work)
    return read_snapshot(spark, f"{work}/ledger")


def consumer_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each stored consumer position trails the end of its partition."""
    bounds = O.offset_bounds(_log(spark, root).select("topic", "partition", "offset"))
    return O.consumer_lag(_ledger(spark, root), bounds)


def offset_resumed_consumer(
    spark: SparkSession, root: str, group: str = DEFAULT_GROUP, topic: str = DEFAULT_TOPIC, work_dir: str | None = None
) -> DataFrame:
    """Records of ``topic`` with a payload, from ``group``'s resume offsets on; its positions move past them.

    Running again with the same ``work_dir`` gives only records that came since.
    """
    work = work_dir or run_dir(spark, "offset_resumed_consumer")
    return spark.read.parquet(_consume(spark, root, group, topic, work))


def redistribute_by_key(spark: SparkSession, root: str, n: int = 16, keys: list[str] | None = None) -> DataFrame:
    """The log in exactly ``n`` partitions: equal keys together, or evenly spread without keys."""
    log = _log(spark, root)
    cols = ["key"] if keys is None else keys
    return log.repartition(n, *cols) if cols else log.repartition(n)


def indexed_list_producer(
    spark: SparkSession, root: str, topic: str = "lines", folder: str | None = None, kafka_options: dict | None = None
) -> DataFrame:
    """Publish the text lines to ``topic``, keyed by their 0-based position in (path, line_no) order.

    Exact repeated rows are one entry. Positions come from a distributed sort, not from
    the driver. Returns the published records.
    """
    lines = read_table(spark, root, "text_lines").select("path", "line_no", "value").dropDuplicates(["path", "line_no"])
    indexed = with_global_index(lines, [F.col("path"), F.col("line_no")], "position")
    records = indexed.select(
        "position", encode_utf8(F.col("position").cast("string")).alias("key"), encode_utf8("value").alias("value")
    )
    target = folder or f"{run_dir(spark, 'indexed_list_producer')}/topics"
    publish(records, topic, target, kafka_options)
    if kafka_options:
        return records
    return spark.read.parquet(f"{target}/{topic}").select("position", "key", "value")


# ---- Expected-result SQL (DuckDB) stating what the jobs above return, with default parameters.

LOG_OFFSET_BOUNDS_SQL = """
select topic, partition, min("offset") as earliest, max("offset") + 1 as latest, count(*)::bigint as n_records
from message_log group by topic, partition
"""

_BOUNDS = 'select topic, partition, min("offset") as earliest, max("offset") + 1 as latest from message_log group by 1, 2'

RESUME_OFFSETS_SQL = f"""
with b as ({_BOUNDS}),
s as (select partition, "offset" as stored from consumer_offsets where group_id = 'wordcount-live' and topic = 'chatter')
select b.topic, b.partition, case when s.stored is null then b.earliest else greatest(s.stored, b.earliest) end as "offset"
from b left join s on b.partition = s.partition where b.topic = 'chatter'
"""

OFFSET_LEDGER_COMMIT_SQL = f"""
with r as ({RESUME_OFFSETS_SQL}),
c as (select 'wordcount-live' as group_id, m.topic, m.partition, max(m."offset") + 1 as "offset"
      from message_log m join r on m.topic = r.topic and m.partition = r.partition and m."offset" >= r."offset"
      group by m.topic, m.partition)
select group_id, topic, partition, "offset" from consumer_offsets o
where not exists (select 1 from c where c.group_id = o.group_id and c.topic = o.topic and c.partition = o.partition)
union all select * from c
"""

CONSUMER_LAG_REPORT_SQL = f"""
with b as ({_BOUNDS})
select o.group_id, o.topic, o.partition, o."offset" as stored, b.earliest, b.latest,
  greatest(o."offset", b.earliest) as start, greatest(b.latest - greatest(o."offset", b.earliest), 0)::bigint as lag
from consumer_offsets o join b on o.topic = b.topic and o.partition = b.partition
"""

OFFSET_RESUMED_CONSUMER_SQL = f"""
with r as ({RESUME_OFFSETS_SQL})
select m.partition, m."offset", {duck_utf8('m.value')} as value
from message_log m join r on m.topic = r.topic and m.partition = r.partition and m."offset" >= r."offset"
where m.value is not null
"""

REDISTRIBUTE_BY_KEY_SQL = "select * from message_log"

INDEXED_LIST_PRODUCER_SQL = """
with d as (select distinct path, line_no, value from text_lines),
p as (select (row_number() over (order by path, line_no) - 1)::bigint as position, value from d)
select position, encode(position::varchar) as key, encode(value) as value from p
"""

_CHATTER_TOKENS = f"""
with c as (select timestamp, partition, "offset", {duck_utf8('value')} as text from message_log
           where topic = 'chatter' and value is not null),
t as (select timestamp, partition, "offset", {duck_java_split('text', ' ')} as toks from c)
select timestamp, partition, "offset", unnest(toks) as word, unnest(generate_series(0, len(toks) - 1)) as pos from t
"""

WORD_MESSAGE_FORMAT_SQL = f"""
with t as ({_CHATTER_TOKENS})
select partition, "offset", pos::integer as pos, 'I''m ' || word || '!' as message from t
"""

STREAM_RUNNING_SUM_SQL = f"""
with t as ({_CHATTER_TOKENS})
select partition, "offset", pos::integer as pos, word,
  row_number() over (partition by word order by timestamp, partition, "offset", pos)::bigint as total
from t
"""
