"""Three-batch streams: batch results must match counting the same rows at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.functions.text import tokens_literal
from quire.operators.cells import rows_to_cells
from quire.plans import stream_jobs as J
from quire.session import run_dir
from quire.sinks.cells import committed_versions, version_path
from quire.sources.generators import draw_words
from quire.sources.log import log_stream, topic_text
from quire.streaming.runner import drain
from quire.streaming.stateful import running_totals

LOG_SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


@pytest.fixture()
def three_batches(spark):
    """A tables folder whose message log holds one file per batch: 'a b a', 'b c', 'a'.

    The records are made up for the test.
    """
    root = run_dir(spark, "three-batches")
    for i, text in enumerate(["a b a", "b c", "a"]):
        row = ("chatter", 0, i, T0 + dt.timedelta(seconds=i), bytearray(b"snd-1"), bytearray(text.encode()))
        spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/message_log.parquet")
    return root


def _versions(spark, table_dir):
    return [spark.read.parquet(version_path(table_dir, v)) for v in committed_versions(spark, table_dir)]


def test_running_counts_per_batch(spark, three_batches):
    work = run_dir(spark, "fixture-running")
    final = J.running_word_count(spark, three_batches, work_dir=work, max_files_per_trigger=1)
    per_batch = [sorted((r.word, r.n) for r in v.collect()) for v in _versions(spark, f"{work}/counts")]
    assert per_batch == [[("a", 2), ("b", 1)], [("a", 2), ("b", 2), ("c", 1)], [("a", 3), ("b", 2), ("c", 1)]]
    assert sorted((r.word, r.n) for r in final.collect()) == per_batch[-1]


def test_vocabulary_and_message_count_per_batch(spark, three_batches):
    work = run_dir(spark, "fixture-vocab")
    assert J.vocabulary_size(spark, three_batches, work_dir=work, max_files_per_trigger=1).first().n == 3
    history = spark.read.parquet(f"{work}/sizes").orderBy("batch").collect()
    assert [r.n for r in history] == [2, 3, 3]
    work = run_dir(spark, "fixture-count")
    assert J.log_message_count(spark, three_batches, work_dir=work, max_files_per_trigger=1).first().n == 3
    assert [v.first().n for v in _versions(spark, f"{work}/count")] == [1, 2, 3]


def test_interval_counts_have_no_carry_over(spark, three_batches):
    got = J.batch_interval_word_count(spark, three_batches, max_files_per_trigger=1).collect()
    by_second = {}
    for r in got:
        by_second.setdefault(r.window_start, {})[r.word] = r.n
    assert [by_second[k] for k in sorted(by_second)] == [{"a": 2, "b": 1}, {"b": 1, "c": 1}, {"a": 1}]


def test_stateful_running_totals(spark, three_batches):
    work = run_dir(spark, "fixture-totals")
    stream = topic_text(log_stream(spark, f"{three_batches}/message_log.parquet", max_files_per_trigger=1), "chatter")
    toks = stream.select("offset", F.posexplode(tokens_literal("text")).alias("pos", "word"))
    totals = running_totals(toks, "word", ["offset", "pos"])
    drain(totals, f"{work}/checkpoint", "append", sink_format="parquet", sink_path=f"{work}/out")
    got = sorted((r.offset, r.pos, r.word, r.total) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [(0, 0, "a", 1), (0, 1, "b", 1), (0, 2, "a", 2), (1, 0, "b", 2), (1, 1, "c", 1), (2, 0, "a", 3)]


def test_rows_to_cells_and_word_draws(spark):
    rows = spark.createDataFrame([(1, "x", 5), (2, None, 7)], "id int, str string, num int")
    cells = rows_to_cells(rows, "id", {"str": ("c1", "str"), "num": ("c2", "num")}, F.lit(T0))
    got = sorted((r.row_key, r.family, r.qualifier, bytes(r.value)) for r in cells.collect())
    assert got == [("1", "c1", "str", b"x"), ("1", "c2", "num", b"5"), ("2", "c2", "num", b"7")]
    words = ["hello", "storm", "spark"]
    drawn = spark.range(3000).select(draw_words(F.col("id"), words).alias("w")).groupBy("w").count().collect()
    counts = {r.w: r["count"] for r in drawn}
    assert set(counts) == set(words) and min(counts.values()) > 800


def test_change_sets_compact_and_replay(spark):
    from quire.streaming.runner import change_set_batches, latest_per_key, read_change_table

    table = run_dir(spark, "change-sets")
    resolve = latest_per_key(["word"])
    write = change_set_batches(table, resolve, compact_every=2)
    schema = "word string, n bigint"
    batches = [[("a", 2), ("b", 1)], [("a", 2), ("b", 2), ("c", 1)], [("a", 3)], [("d", 1)]]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, schema), i)
    for i in (2, 3):  # replayed batches change nothing, whether they compact or not
        write(spark.createDataFrame(batches[i], schema), i)
    got = sorted(tuple(r) for r in read_change_table(spark, table, resolve, schema).collect())
    assert got == [("a", 3), ("b", 2), ("c", 1), ("d", 1)]
    assert committed_versions(spark, f"{table}/base") == [1, 3]
    at_two = sorted(tuple(r) for r in read_change_table(spark, table, resolve, schema, upto=2).collect())
    assert at_two == [("a", 3), ("b", 2), ("c", 1)]


def test_preview_per_batch(spark, three_batches):
    from quire.streaming.runner import preview_batches

    stream = log_stream(spark, f"{three_batches}/message_log.parquet", max_files_per_trigger=1)
    toks = topic_text(stream, "chatter").select("offset", F.explode(tokens_literal("text")).alias("word"))
    shown = preview_batches(toks, 2, run_dir(spark, "preview")).collect()
    per_batch = {}
    for r in shown:
        per_batch.setdefault(r.batch, []).append(r.word)
    assert sorted(len(v) for v in per_batch.values()) == [1, 2, 2]
    assert all(set(v) <= {"a", "b", "c"} for v in per_batch.values())


def test_restart_after_a_crash_on_a_compacting_batch(spark, three_batches):
    from quire.streaming.runner import change_set_batches, drain, latest_per_key, read_change_table

    work, resolve = run_dir(spark, "crashed-stream"), latest_per_key(["word"])
    write = change_set_batches(f"{work}/counts", resolve, compact_every=1)

    def crash(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped between output and commit")

    def run(sink):
        stream = log_stream(spark, f"{three_batches}/message_log.parquet", max_files_per_trigger=1)
        words = topic_text(stream, "chatter").select(F.explode(tokens_literal("text")).alias("word"))
        drain(words.groupBy("word").agg(F.count("*").alias("n")), f"{work}/checkpoint", "update", sink)

    with pytest.raises(Exception, match="between output and commit"):
        run(crash)
    run(write)
    got = {r.word: r.n for r in read_change_table(spark, f"{work}/counts", resolve, "word string, n bigint").collect()}
    log = topic_text(spark.read.parquet(f"{three_batches}/message_log.parquet"), "chatter")
    want = log.select(F.explode(tokens_literal("text")).alias("word")).groupBy("word").count().collect()
    assert got == {r.word: r["count"] for r in want}
