"""A topic read from any offset, and ingest runs that go on where the last one stopped; all records are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.plans.ingest import ingest_new_records
from quire.session import run_dir
from quire.sources.topic import TopicReader, topic_stream
from quire.streaming.runner import drain

LOG = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
DAY = dt.datetime(2026, 3, 1)


def deliver(spark, folder, offsets, topic="chatter", partition=0):
    rows = [(topic, partition, o, DAY, None, None if o % 5 == 0 else f"m{o}".encode()) for o in offsets]
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def folder(spark):
    path = f"{run_dir(spark, 'topics')}/log"
    deliver(spark, path, [3, 4, 7, 9])
    deliver(spark, path, range(20, 26), partition=1)
    deliver(spark, path, range(100), topic="other")
    return path


def read(spark, folder, work, start="earliest"):
    stream = topic_stream(spark, folder, "chatter", start, offsets_per_task=2)
    drain(stream, f"{work}/checkpoint", "append", lambda batch, i: batch.write.mode("overwrite").parquet(f"{work}/out/batch={i}"))
    try:
        return sorted((r.partition, r.offset) for r in spark.read.schema(f"{LOG}, batch long").parquet(f"{work}/out").collect())
    except Exception as error:
        assert "PATH_NOT_FOUND" in str(error)
        return []


def test_a_topic_starts_at_any_position_and_goes_on_from_its_checkpoint(spark, folder):
    works = {start: run_dir(spark, f"start-{n}") for n, start in enumerate(("earliest", "latest", "given"))}
    positions = {"earliest": "earliest", "latest": "latest", "given": {0: 7, 1: 1}}
    second = [(1, o) for o in range(20, 26)]
    got = {name: read(spark, folder, work, positions[name]) for name, work in works.items()}
    assert got == {"earliest": [(0, 3), (0, 4), (0, 7), (0, 9), *second], "latest": [], "given": [(0, 7), (0, 9), *second]}
    deliver(spark, folder, [11, 12])
    deliver(spark, folder, [5], partition=2)
    new = [(0, 11), (0, 12), (2, 5)]
    assert {name: read(spark, folder, work, positions[name]) for name, work in works.items()} == {k: sorted(v + new) for k, v in got.items()}


def test_gaps_between_offsets_make_no_tasks(spark, folder):
    far = 10**10
    deliver(spark, folder, [far, far + 1])
    reader = TopicReader({"path": folder, "topic": "chatter"})
    assert len(reader.partitions(reader.initialOffset(), reader.latestOffset())) <= 3
    got = read(spark, folder, run_dir(spark, "gaps"), {0: 9, 1: 25})
    assert got == [(0, 9), (0, far), (0, far + 1), (1, 25)]


def test_runs_neither_lose_nor_repeat_records(spark, folder):
    work = run_dir(spark, "ingest")
    ledger = spark.createDataFrame([("g", "chatter", 0, 1), ("g", "chatter", 1, 23), ("g", "gone", 0, 5), ("h", "chatter", 0, 8)], "group_id string, topic string, partition int, offset long")
    run = lambda: sorted(map(tuple, ingest_new_records(spark, folder, work, "g", "chatter", ledger).collect()))
    assert run() == [(0, 3, 10, 4, 4), (1, 23, 26, 3, 2)]
    assert run() == []
    deliver(spark, folder, [10, 14, 15])
    assert run() == [(0, 10, 16, 3, 1)]
    kept = spark.read.parquet(*[f"{work}/runs/v=0000000{n}/records" for n in (0, 2)])
    assert sorted(r.offset for r in kept.where(F.col("partition") == 0).collect()) == [3, 4, 7, 9, 14]
    last = spark.read.parquet(f"{work}/ledger/v=00000002")
    assert {tuple(r) for r in last.collect()} == {("g", "chatter", 0, 16), ("g", "chatter", 1, 26), ("g", "gone", 0, 5), ("h", "chatter", 0, 8)}
