import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.functions.codec import clean_int, decode_int32, key_suffix, parse_strict_time, surrogate_key
from quire.functions.text import utf16_length
from quire.operators import cells as C
from quire.plans import cell_jobs as J
from tests.compare import assert_same_rows

UTC = dt.timezone.utc
CELL_SCHEMA = "row_key string, family string, qualifier string, ts timestamp, value binary"


def _ms(n):
    return dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=n)


def _cells(spark, rows):
    return spark.createDataFrame([(k, "fn", q, _ms(t), bytearray(v)) for k, q, t, v in rows], CELL_SCHEMA)


@pytest.fixture()
def edge_cells(spark):
    return _cells(spark, [
        ("old", "a", 50, b"x"),
        ("mixed", "a", 50, b"x"), ("mixed", "b", 150, b"y"),
        ("edge", "a", 100, b"x"),
        ("new", "a", 200, b"x"),
    ])


def test_retention_removes_whole_rows(spark, edge_cells):
    kept, expired = C.retention(edge_cells, _ms(100))
    assert sorted(r.row_key for r in expired.collect()) == ["mixed", "old"]
    assert sorted({r.row_key for r in kept.collect()}) == ["edge", "new"]
    assert edge_cells.agg(C.row_count()).first()[0] == 4


def test_time_range_is_per_cell(spark, edge_cells):
    got = C.time_range(edge_cells, _ms(100), _ms(200)).collect()
    assert sorted((r.row_key, r.qualifier) for r in got) == [("edge", "a"), ("mixed", "b")]


def test_upsert_saves_row_from_retention(spark, edge_cells):
    updates = spark.createDataFrame(
        [(1, "mixed", "fn", "a", _ms(160), bytearray(b"z"))],
        "seq long, row_key string, family string, qualifier string, ts timestamp, value binary",
    )
    merged = C.upsert(edge_cells, updates)
    mixed = {r.qualifier: bytes(r.value) for r in merged.where("row_key = 'mixed'").collect()}
    assert mixed == {"a": b"z", "b": b"y"}
    kept, _ = C.retention(merged, _ms(100))
    assert sorted({r.row_key for r in kept.collect()}) == ["edge", "mixed", "new"]


def test_upsert_tie_rules(spark):
    stored = _cells(spark, [("r", "a", 100, b"stored")])
    updates = spark.createDataFrame(
        [(5, "r", "fn", "a", _ms(100), bytearray(b"u5")), (3, "r", "fn", "a", _ms(100), bytearray(b"u3")),
         (9, "r", "fn", "a", _ms(90), bytearray(b"old"))],
        "seq long, row_key string, family string, qualifier string, ts timestamp, value binary",
    )
    (row,) = C.upsert(stored, updates).collect()
    assert bytes(row.value) == b"u5"


def test_key_range_is_byte_order(spark):
    df = _cells(spark, [("10", "a", 1, b""), ("1999-3", "a", 1, b""), ("2-1", "a", 1, b""), ("10-5", "a", 1, b"")])
    assert sorted(r.row_key for r in C.key_range(df, "1", "2").collect()) == ["10", "10-5", "1999-3"]


def test_scalar_fixtures(spark):
    df = spark.createDataFrame(
        [(" 12 ", "ab_123456", "a", "b"), ("+7", "123456", "", "a"), ("1.5", "ab_12345", "a", ""),
         ("2147483648", "x_y_z", "a", None), ("", "nokey", None, None), (None, "_lead", "", "")],
        "t string, k string, f1 string, f2 string",
    )
    got = df.select(clean_int("t").alias("i"), key_suffix("k").alias("s"), surrogate_key("f1", "f2").alias("h"),
                    F.expr("null").cast("string").alias("z")).collect()
    assert [r.i for r in got] == [12, 7, 0, 0, 0, 0]
    assert [r.s for r in got] == ["123456", "123456", "12345", "y_z", "nokey", "lead"]
    assert got[0].h == "d0726241020676b14aa6298ce6a18b21"
    import hashlib
    assert got[1].h == hashlib.md5(b"a").hexdigest()
    assert got[2].h == hashlib.md5(b"a|").hexdigest()
    assert got[3].h == hashlib.md5(b"a|null").hexdigest()


def test_decode_int32(spark):
    df = spark.createDataFrame([(bytearray.fromhex("00000003"),), (bytearray.fromhex("FFFFFFFF"),),
                                (bytearray.fromhex("0000000712345678"),)], "b binary")
    assert [r[0] for r in df.select(decode_int32("b")).collect()] == [3, -1, 7]
    short = spark.createDataFrame([(bytearray.fromhex("0001"),)], "b binary")
    with pytest.raises(Exception):
        short.select(decode_int32("b")).collect()


def test_utf16_length_bounds(spark):
    texts = ["x" * 30, "x" * 31, "x" * 499, "x" * 500, "\U0001F534" * 16]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(utf16_length("t")).collect()] == [30, 31, 499, 500, 32]


def test_strict_time_parse(spark):
    df = spark.createDataFrame([("2026-03-15 14:48:31",), ("2026/03/15 14:48",), (" 2026-03-15 14:48:31",),
                                ("2026-02-30 10:00:00",), ("2026-03-29 02:30:00",)], "t string")
    utc = [r[0] for r in df.select(parse_strict_time("t")).collect()]
    assert utc[0] == dt.datetime(2026, 3, 15, 14, 48, 31) and utc[1:4] == [None, None, None]
    berlin = [r[0] for r in df.select(parse_strict_time("t", "Europe/Berlin")).collect()]
    assert berlin[0] == dt.datetime(2026, 3, 15, 13, 48, 31)
    assert berlin[4] is None  # a clock time skipped by the switch to summer time


CASES = [
    (J.level_code_histogram, J.LEVEL_CODE_HISTOGRAM_SQL),
    (J.task_user_prefix_histogram, J.TASK_USER_PREFIX_SQL),
    (J.cell_table_row_count, J.CELL_TABLE_ROW_COUNT_SQL),
    (J.expired_row_purge, J.EXPIRED_ROW_PURGE_SQL),
    (J.expired_row_keys, J.EXPIRED_ROW_KEYS_SQL),
    (J.topic_post_extract, J.TOPIC_POST_EXTRACT_SQL),
    (J.post_length_extract, J.POST_LENGTH_EXTRACT_SQL),
    (J.cells_to_rows, J.CELLS_TO_ROWS_SQL),
    (J.cell_key_range_scan, J.CELL_KEY_RANGE_SCAN_SQL),
    (J.cell_time_range_scan, J.CELL_TIME_RANGE_SCAN_SQL),
    (J.cell_latest_versions, J.CELL_LATEST_VERSIONS_SQL),
    (J.user_cells_upsert, J.USER_CELLS_UPSERT_SQL),
    (J.user_cell_history, J.USER_CELL_HISTORY_SQL),
    (J.upsert_then_purge, J.UPSERT_THEN_PURGE_SQL),
    (J.user_age_clean, J.USER_AGE_CLEAN_SQL),
    (J.cell_values_as_text, J.CELL_VALUES_AS_TEXT_SQL),
    (J.topic_post_counts, J.TOPIC_POST_COUNTS_SQL),
    (J.post_text_word_count, J.POST_TEXT_WORD_COUNT_SQL),
    (J.post_created_at_parse, J.POST_CREATED_AT_PARSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_cell_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_purge_and_report_split_keys(spark, sf001):
    kept = {r.row_key for r in J.expired_row_purge(spark, sf001).select("row_key").distinct().collect()}
    gone = {r.row_key for r in J.expired_row_keys(spark, sf001).collect()}
    from quire.sources.tables import read_table
    everyone = {r.row_key for r in read_table(spark, sf001, "user_cells").select("row_key").distinct().collect()}
    assert kept.isdisjoint(gone) and kept | gone == everyone
