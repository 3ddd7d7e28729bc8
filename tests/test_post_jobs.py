"""The word index and the hottest topics; all records are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.operators.heat import heat_by_period, hottest, merged_heat
from quire.operators.word_index import find_phrase, find_word, read_word_index, word_positions, write_word_index
from quire.plans import post_jobs
from quire.session import run_dir
from tests.compare import assert_same_rows

START = dt.datetime(2026, 3, 1)


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_index_equals_sql(spark, tables):
    assert_same_rows(post_jobs.post_search_index(spark, tables), tables, post_jobs.POST_SEARCH_INDEX_SQL)


def test_ranking_equals_sql(spark, tables):
    assert_same_rows(post_jobs.hot_topic_ranking(spark, tables), tables, post_jobs.HOT_TOPIC_RANKING_SQL)


def test_one_word_is_read_from_one_bucket(spark):
    texts = [("a", "The cat  saw the DOG"), ("b", "the dog saw\tthe cat"), ("c", None), ("d", "  "), ("e", "cat " * 5)]
    texts += [(f"n{k}", f"word{k} the") for k in range(200)]
    folder = f"{run_dir(spark, 'index')}/words"
    write_word_index(word_positions(spark.createDataFrame(texts, "id string, text string"), "id", "text"), folder, buckets=16)
    found = find_word(spark, folder, "CAT", buckets=16)
    assert {r.id: r.positions for r in found.collect()} == {"a": [1], "b": [3], "e": [0, 1, 2, 3, 4]}
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in scan and "EqualTo(word,cat)" in scan
    assert find_word(spark, folder, "absent", buckets=16).count() == 0
    assert {r.id: r.positions for r in find_phrase(spark, folder, "the Cat", buckets=16).collect()} == {"a": [0]}
    assert find_phrase(spark, folder, "", buckets=16).count() == 0
    assert read_word_index(spark, folder).where("id = 'a'").agg(F.sum(F.size("positions"))).first()[0] == 5


@pytest.mark.parametrize("decay", [0.9998, 0.5, 1.0])
def test_heat_added_up_in_parts_is_that_of_all_records(spark, decay):
    rows = [("ab"[k % 2], START + dt.timedelta(minutes=(k * 37) % 5000)) for k in range(300)] + [(None, START + dt.timedelta(minutes=5100))]
    records = spark.createDataFrame(rows, "topic string, at timestamp")
    parts = [heat_by_period(records.where(F.crc32(F.col("at").cast("string")) % 3 == k), "topic", "at", decay) for k in range(3)]
    got = {r.topic: (r.n_records, r.heat) for r in hottest(merged_heat(parts[0].union(parts[1]).union(parts[2]), "topic"), "topic", decay, 5).collect()}
    want = {t: sum(decay ** ((5100 - (k * 37) % 5000)) for k in range(300) if "ab"[k % 2] == t) for t in "ab"}
    assert {t: n for t, (n, _) in got.items()} == {"a": 150, "b": 150}
    assert {t: heat for t, (_, heat) in got.items()} == pytest.approx(want, rel=1e-9)


def test_ranking_over_batches_and_a_restart_equals_one_pass(spark, sf0001):
    tables = run_dir(spark, "feed")
    log = spark.read.parquet(f"{sf0001}/message_log.parquet")
    spark.read.parquet(f"{sf0001}/post_cells.parquet").write.parquet(f"{tables}/post_cells.parquet")
    first, second, third = log.randomSplit([1.0, 1.0, 1.0], seed=1)
    work = run_dir(spark, "ranking")
    first.coalesce(1).write.parquet(f"{tables}/message_log.parquet")
    second.coalesce(1).write.mode("append").parquet(f"{tables}/message_log.parquet")
    post_jobs.hot_topic_ranking(spark, tables, work_dir=work, max_files_per_trigger=1)
    third.coalesce(1).write.mode("append").parquet(f"{tables}/message_log.parquet")
    got = post_jobs.hot_topic_ranking(spark, tables, work_dir=work, max_files_per_trigger=1)
    assert spark.read.parquet(f"{work}/ranking").select("v").distinct().count() == 3
    assert_same_rows(got, sf0001, post_jobs.HOT_TOPIC_RANKING_SQL)
