"""Jobs over the wide-column exports: posts, users and user levels.

The tables are cell DataFrames (``row_key, family, qualifier, ts, value``). Time and key
filters run before any pivot so they reach the Parquet scan; each job then needs at most
one aggregation by row key or by cell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.codec import clean_int, decode_int32, key_suffix, parse_strict_time
from quire.functions.text import decode_utf8, tokens_normalized, utf16_length
from quire.operators import cells as C
from quire.operators.words import word_count
from quire.plans.sql_text import duck_utf16_length, duck_utf8
from quire.session import next_version, run_dir, version_folder
from quire.sinks.cells import write_snapshot
from quire.sinks.text import read_lines, text_sink_version
from quire.sources.tables import read_table

UTC = dt.timezone.utc
# Retention defaults of the user table: rows with a cell older than now - age expire.
RETENTION_NOW = dt.datetime(2026, 3, 20, tzinfo=UTC)
RETENTION_AGE = dt.timedelta(hours=18)
# The nine topic ids the topic extract keeps by default.
TOPIC_IDS = ["1000", "1001", "1002", "1003", "1005", "1008", "1013", "1021", "1034"]
# Named cells of a post and the field each becomes.
POST_FIELDS = {
    "sub_id": ("fn", "sub_id"),
    "mid": ("fn", "mid"),
    "text": ("fn", "text"),
    "created_at": ("fn", "created_at"),
}
EXTRACT_FIELDS = {k: POST_FIELDS[k] for k in ("sub_id", "mid", "text")}


def _cells(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name).select(*C.CELL_COLUMNS)


def level_code_histogram(
    spark: SparkSession, root: str, start: str | None = None, stop: str | None = None
) -> DataFrame:
    """Users per level code within a row-key range; level is the cell's first four bytes."""
    cells = C.key_range(_cells(spark, root, "level_cells"), start, stop)
    levels = C.latest_cell(cells, "info", "levelCode", "code", decode=False)
    return levels.groupBy(decode_int32("code").alias("level")).agg(F.count(F.lit(1)).alias("n"))


def task_user_prefix_histogram(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Users with a task type, counted by the first four characters of the id in their key.

    The id is the text after the first '_' (the whole key without one); ids of five
    characters or fewer are dropped. Writes ``(prefix,n)`` lines and returns the counts.
    """
    cells = _cells(spark, root, "user_cells")
    users = C.named_cells(cells, {"t": ("fn", "taskType")}).select("row_key").distinct()
    ids = users.select(key_suffix("row_key").alias("id")).where(F.length("id") > 5)
    counts = ids.groupBy(F.substring("id", 1, 4).alias("prefix")).agg(F.count(F.lit(1)).alias("n"))
    line = F.concat(F.lit("("), "prefix", F.lit(","), F.col("n").cast("string"), F.lit(")"))
    out = text_sink_version(counts, output or f"{run_dir(spark, 'task_user_prefix_histogram')}/prefixes", [line])
    pattern = r"(?s)^\((.*),([0-9]+)\)\z"
    return read_lines(spark, out).select(
        F.regexp_extract("value", pattern, 1).alias("prefix"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("n"),
    )


def cell_table_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct row keys of each wide-column table; cells, versions and copies do not matter."""
    parts = [
        read_table(spark, root, name).agg(C.row_count().alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in ("post_cells", "user_cells", "level_cells")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expired_row_purge(
    spark: SparkSession,
    root: str,
    now: dt.datetime = RETENTION_NOW,
    age: dt.timedelta = RETENTION_AGE,
    table_dir: str | None = None,
) -> DataFrame:
    """Delete every user row holding any cell older than ``now - age``.

    Writes the kept cells as a new snapshot of the table in ``table_dir``, the expired
    keys beside it, and the number of expired rows; returns the new snapshot.
    """
    base = table_dir or f"{run_dir(spark, 'expired_row_purge')}/user_cells"
    return spark.read.parquet(purge_snapshot(spark, _cells(spark, root, "user_cells"), now - age, base))


def purge_snapshot(spark: SparkSession, cells: DataFrame, cutoff: dt.datetime, base: str) -> str:
    """Write ``cells`` without the rows having a cell older than ``cutoff`` as a new version.

    The expired keys are computed once and stored first (``expired_keys/v=N``), then
    the table is anti-joined with the stored keys, whose size Spark knows when it picks
    the join. Their count goes to ``expired_count/v=N``. Returns the
    snapshot folder ``v=N``.
    """
    version = next_version(spark, base)
    label = version_folder("", version).lstrip("/")
    keys_path = f"{base}/expired_keys/{label}"
    C.expired_keys(cells, cutoff).write.mode("errorifexists").parquet(keys_path)
    expired = spark.read.parquet(keys_path)
    n = expired.count()
    kept = cells.join(expired, "row_key", "left_anti")
    path = write_snapshot(kept, base, version=version, cluster_by=["row_key"])
    spark.createDataFrame([(n,)], "expired_rows bigint").write.mode("errorifexists").json(f"{base}/expired_count/{label}")
    return path


def expired_row_keys(
    spark: SparkSession, root: str, now: dt.datetime = RETENTION_NOW, age: dt.timedelta = RETENTION_AGE
) -> DataFrame:
    """Rows the retention purge deletes, with their oldest cell time and cell count."""
    return C.expired_row_report(_cells(spark, root, "user_cells"), now - age)


def _post_fields(
    spark: SparkSession, root: str, fields: dict, start: dt.datetime | None, end: dt.datetime | None
) -> DataFrame:
    cells = C.time_range(_cells(spark, root, "post_cells"), start, end)
    return C.cells_to_rows(cells, fields)


def topic_post_extract(
    spark: SparkSession,
    root: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    ids: list[str] | None = None,
) -> DataFrame:
    """Posts of the given topic ids written in ``[start, end)``: sub_id, mid and text."""
    rows = _post_fields(spark, root, EXTRACT_FIELDS, start, end)
    wanted = TOPIC_IDS if ids is None else ids
    return rows.where(F.col("sub_id").isin(wanted)).select("row_key", "sub_id", "mid", "text")


def post_length_extract(
    spark: SparkSession,
    root: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    lo: int = 30,
    hi: int = 500,
) -> DataFrame:
    """Posts whose text is strictly between ``lo`` and ``hi`` UTF-16 code units long."""
    rows = _post_fields(spark, root, EXTRACT_FIELDS, start, end)
    n = utf16_length("text")
    return rows.where(F.col("text").isNotNull() & (n > lo) & (n < hi)).select("row_key", "sub_id", "mid", "text")


def cells_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row of text fields per post from its newest sub_id, mid, text and created_at cells."""
    return _post_fields(spark, root, POST_FIELDS, None, None).select(
        "row_key", "sub_id", "mid", "text", "created_at"
    )


def cell_key_range_scan(spark: SparkSession, root: str, start: str = "1", stop: str = "2") -> DataFrame:
    """Every stored cell version of the level table whose key lies in ``[start, stop)`` by bytes."""
    return C.key_range(_cells(spark, root, "level_cells"), start, stop)


def cell_time_range_scan(
    spark: SparkSession,
    root: str,
    start: dt.datetime = dt.datetime(2026, 3, 10, tzinfo=UTC),
    end: dt.datetime = dt.datetime(2026, 3, 17, tzinfo=UTC),
) -> DataFrame:
    """Post cell versions written in ``[start, end)``, exported copies collapsed."""
    return C.distinct_versions(C.time_range(_cells(spark, root, "post_cells"), start, end))


def cell_latest_versions(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Compact the posts table to the newest version of every cell, written as a new snapshot."""
    base = table_dir or f"{run_dir(spark, 'cell_latest_versions')}/post_cells"
    path = write_snapshot(C.latest_versions(_cells(spark, root, "post_cells")), base, cluster_by=["row_key"])
    return spark.read.parquet(path)


def user_cells_upsert(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Apply the batch of cell writes to the users table, as a new snapshot."""
    base = table_dir or f"{run_dir(spark, 'user_cells_upsert')}/user_cells"
    merged = C.upsert(_cells(spark, root, "user_cells"), read_table(spark, root, "user_cell_updates"))
    path = write_snapshot(merged, base, cluster_by=["row_key"])
    return spark.read.parquet(path)


def user_cell_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of every user cell, stored and written later, with the time each value held."""
    return C.history(_cells(spark, root, "user_cells"), read_table(spark, root, "user_cell_updates"))


def upsert_then_purge(
    spark: SparkSession,
    root: str,
    now: dt.datetime = RETENTION_NOW,
    age: dt.timedelta = RETENTION_AGE,
    table_dir: str | None = None,
) -> DataFrame:
    """Apply the cell writes, then delete every row still holding a cell older than ``now - age``."""
    base = table_dir or f"{run_dir(spark, 'upsert_then_purge')}/user_cells"
    merged_path = write_snapshot(
        C.upsert(_cells(spark, root, "user_cells"), read_table(spark, root, "user_cell_updates")), base
    )
    return spark.read.parquet(purge_snapshot(spark, spark.read.parquet(merged_path), now - age, base))


def user_age_clean(spark: SparkSession, root: str) -> DataFrame:
    """Each user's newest age cell as text and as an int (0 when blank, invalid or out of range)."""
    ages = C.latest_cell(_cells(spark, root, "user_cells"), "fn", "age", "age_text")
    return ages.select("row_key", "age_text", clean_int("age_text").alias("age"))


def cell_values_as_text(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct stored post cell version with its value decoded from UTF-8."""
    versions = C.distinct_versions(_cells(spark, root, "post_cells"))
    return versions.select("row_key", "family", "qualifier", "ts", decode_utf8("value").alias("text"))


def topic_post_counts(
    spark: SparkSession, root: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Posts per topic id among the newest sub_id cells written in ``[start, end)``."""
    cells = C.time_range(_cells(spark, root, "post_cells"), start, end)
    topics = C.latest_cell(cells, "fn", "sub_id", "sub_id")
    return topics.groupBy("sub_id").agg(F.count(F.lit(1)).alias("n_posts"))


def post_text_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Lowercased, trimmed word counts over the texts the length extract keeps."""
    texts = post_length_extract(spark, root).select("text")
    return word_count(texts, tokens_normalized("text"))


def post_created_at_parse(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Each post's newest created_at text and its instant read strictly in ``zone``."""
    created = C.latest_cell(_cells(spark, root, "post_cells"), "fn", "created_at", "created_text")
    return created.select("row_key", "created_text", parse_strict_time("created_text", zone).alias("created"))


# ---- Expected-result SQL (DuckDB) stating what the jobs above return, with default parameters.

def _latest(field: str, family: str, qualifier: str) -> str:
    return f"arg_max(value, ts) filter (where family = '{family}' and qualifier = '{qualifier}')"


_POST_ROWS = f"""
select row_key,
  {duck_utf8(_latest('sub_id', 'fn', 'sub_id'))} as sub_id,
  {duck_utf8(_latest('mid', 'fn', 'mid'))} as mid,
  {duck_utf8(_latest('text', 'fn', 'text'))} as text,
  {duck_utf8(_latest('created_at', 'fn', 'created_at'))} as created_at
from post_cells
where family = 'fn' and qualifier in ('sub_id', 'mid', 'text', 'created_at')
group by row_key
"""

_EXTRACT_ROWS = f"""
select row_key,
  {duck_utf8(_latest('sub_id', 'fn', 'sub_id'))} as sub_id,
  {duck_utf8(_latest('mid', 'fn', 'mid'))} as mid,
  {duck_utf8(_latest('text', 'fn', 'text'))} as text
from post_cells
where family = 'fn' and qualifier in ('sub_id', 'mid', 'text')
group by row_key
"""

LEVEL_CODE_HISTOGRAM_SQL = """
with c as (
  select row_key, arg_max(value, ts) as v from level_cells
  where family = 'info' and qualifier = 'levelCode' group by row_key),
u as (select case when octet_length(v) < 4 then error('short level cell')
                  else ('0x' || left(hex(v), 8))::bigint end as x from c)
select (case when x >= 2147483648 then x - 4294967296 else x end)::integer as level,
       count(*)::bigint as n
from u group by 1
"""

TASK_USER_PREFIX_SQL = """
with r as (select distinct row_key from user_cells where family = 'fn' and qualifier = 'taskType'),
i as (select case when strpos(row_key, '_') > 0 then substr(row_key, strpos(row_key, '_') + 1)
                  else row_key end as id from r)
select substr(id, 1, 4) as prefix, count(*)::bigint as n from i where length(id) > 5 group by 1
"""

CELL_TABLE_ROW_COUNT_SQL = """
select 'post_cells' as table_name, count(distinct row_key)::bigint as n_rows from post_cells
union all select 'user_cells', count(distinct row_key)::bigint from user_cells
union all select 'level_cells', count(distinct row_key)::bigint from level_cells
"""

_CUTOFF = "timestamptz '2026-03-19 06:00:00+00'"

EXPIRED_ROW_PURGE_SQL = f"""
select * from user_cells
where row_key not in (select row_key from user_cells where ts < {_CUTOFF})
"""

EXPIRED_ROW_KEYS_SQL = f"""
select row_key, min(ts) as oldest_ts, count(*)::bigint as n_cells
from user_cells group by row_key having min(ts) < {_CUTOFF}
"""

TOPIC_POST_EXTRACT_SQL = f"""
select * from ({_EXTRACT_ROWS})
where sub_id in ('1000', '1001', '1002', '1003', '1005', '1008', '1013', '1021', '1034')
"""

POST_LENGTH_EXTRACT_SQL = f"""
select * from ({_EXTRACT_ROWS})
where text is not null and {duck_utf16_length('text')} > 30 and {duck_utf16_length('text')} < 500
"""

CELLS_TO_ROWS_SQL = _POST_ROWS

CELL_KEY_RANGE_SCAN_SQL = """
select * from level_cells where row_key >= '1' and row_key < '2'
"""

CELL_TIME_RANGE_SCAN_SQL = """
select distinct * from post_cells
where ts >= timestamptz '2026-03-10 00:00:00+00' and ts < timestamptz '2026-03-17 00:00:00+00'
"""

CELL_LATEST_VERSIONS_SQL = """
select row_key, family, qualifier, max(ts) as ts, arg_max(value, ts) as value
from post_cells group by row_key, family, qualifier
"""

_UPSERTED = """
select row_key, family, qualifier, ts, value from (
  select *, row_number() over (
    partition by row_key, family, qualifier order by ts desc, src desc, seq desc nulls last) as rn
  from (select row_key, family, qualifier, ts, 0 as src, null::bigint as seq, value from user_cells
        union all
        select row_key, family, qualifier, ts, 1 as src, seq, value from user_cell_updates))
where rn = 1
"""

USER_CELLS_UPSERT_SQL = _UPSERTED

USER_CELL_HISTORY_SQL = """
with v as (
  select *, row_number() over (partition by row_key, family, qualifier, ts order by src desc, seq desc nulls last) as rn
  from (select row_key, family, qualifier, ts, 0 as src, null::bigint as seq, value from user_cells
        union all
        select row_key, family, qualifier, ts, 1 as src, seq, value from user_cell_updates))
select row_key, family, qualifier, ts as valid_from,
       lead(ts) over (partition by row_key, family, qualifier order by ts) as valid_to, value
from v where rn = 1
"""

UPSERT_THEN_PURGE_SQL = f"""
with u as ({_UPSERTED})
select * from u where row_key not in (select row_key from u where ts < {_CUTOFF})
"""

USER_AGE_CLEAN_SQL = f"""
with a as (
  select row_key, {duck_utf8('arg_max(value, ts)')} as age_text from user_cells
  where family = 'fn' and qualifier = 'age' group by row_key),
t as (select row_key, age_text,
        regexp_replace(age_text, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') as s from a)
select row_key, age_text,
  coalesce(case when regexp_full_match(s, '[+-]?[0-9]+') then try_cast(s as integer) end, 0) as age
from t
"""

CELL_VALUES_AS_TEXT_SQL = f"""
select row_key, family, qualifier, ts, {duck_utf8('value')} as text
from (select distinct * from post_cells)
"""

TOPIC_POST_COUNTS_SQL = f"""
with s as (
  select row_key, {duck_utf8('arg_max(value, ts)')} as sub_id from post_cells
  where family = 'fn' and qualifier = 'sub_id' group by row_key)
select sub_id, count(*)::bigint as n_posts from s group by sub_id
"""

POST_TEXT_WORD_COUNT_SQL = f"""
with p as ({POST_LENGTH_EXTRACT_SQL}),
t as (select lower(regexp_replace(unnest(string_split(text, ' ')), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) as word
      from p)
select word, count(*)::bigint as n from t where word <> '' group by word
"""

POST_CREATED_AT_PARSE_SQL = f"""
with c as (
  select row_key, {duck_utf8('arg_max(value, ts)')} as created_text from post_cells
  where family = 'fn' and qualifier = 'created_at' group by row_key),
p as (select row_key, created_text,
        case when regexp_full_match(created_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             then try_strptime(created_text, '%Y-%m-%d %H:%M:%S') end as t from c)
select row_key, created_text,
  case when strftime(t, '%Y-%m-%d %H:%M:%S') = created_text then timezone('UTC', t) end as created
from p
"""
