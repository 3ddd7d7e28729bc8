import pytest
from pyspark.sql import functions as F

from quire.operators import offsets as O
from quire.plans import log_jobs as J
from quire.plans import stream_jobs
from tests.compare import assert_same_rows

CASES = [
    (J.log_offset_bounds, J.LOG_OFFSET_BOUNDS_SQL),
    (J.resume_offsets, J.RESUME_OFFSETS_SQL),
    (J.offset_ledger_commit, J.OFFSET_LEDGER_COMMIT_SQL),
    (J.consumer_lag_report, J.CONSUMER_LAG_REPORT_SQL),
    (J.offset_resumed_consumer, J.OFFSET_RESUMED_CONSUMER_SQL),
    (J.redistribute_by_key, J.REDISTRIBUTE_BY_KEY_SQL),
    (J.indexed_list_producer, J.INDEXED_LIST_PRODUCER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_log_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_resume_rule(spark):
    ledger = spark.createDataFrame(
        [("g", "t", 0, 5), ("g", "t", 1, 15), ("other", "t", 2, 99)], "group_id string, topic string, partition int, offset long"
    )
    bounds = spark.createDataFrame([("t", p, 10, 20) for p in range(3)], "topic string, partition int, earliest long, latest long")
    got = sorted((r.partition, r.offset) for r in O.resume_offsets(ledger, bounds, "g", "t").collect())
    assert got == [(0, 10), (1, 15), (2, 10)]


def test_commit_twice_is_stable(spark, sf001):
    first = J.offset_ledger_commit(spark, sf001)
    batch = spark.createDataFrame([("wordcount-live", "chatter", 0, 10**9)], "group_id string, topic string, partition int, offset long")
    once = O.commit_offsets(first, batch)
    twice = O.commit_offsets(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_redistribution_colocates_keys(spark, sf001):
    df = J.redistribute_by_key(spark, sf001, n=7)
    assert df.rdd.getNumPartitions() == 7
    tagged = df.withColumn("pid", F.spark_partition_id()).select("key", "pid").distinct().collect()
    seen = {}
    for r in tagged:
        key = None if r.key is None else bytes(r.key)
        seen.setdefault(key, set()).add(r.pid)
    assert all(len(p) == 1 for p in seen.values())
    even = J.redistribute_by_key(spark, sf001, n=5, keys=[])
    sizes = [r[1] for r in even.withColumn("pid", F.spark_partition_id()).groupBy("pid").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_approx_vocabulary_within_bound(spark, sf001):
    exact = stream_jobs.running_word_count(spark, sf001).count()
    est = stream_jobs.approx_vocabulary_size(spark, sf001).first()["n_estimate"]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_frequent_words_bounds(spark, sf001):
    exact = {r.word: r.n for r in stream_jobs.running_word_count(spark, sf001).collect()}
    n = sum(exact.values())
    share, error = 0.001, 0.0001
    got = {r.word: r.n_estimate for r in stream_jobs.approx_frequent_words(spark, sf001, share, error).collect()}
    for w, c in exact.items():
        if c >= share * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= (share - error) * n
        assert abs(exact[w] - est) <= error * n


def test_frequent_items_tight_summary(spark):
    # Many distinct items force pruning: k = 10 counters for 1000 distinct values.
    from quire.operators.sketches import frequent_items
    rows = [("hot",)] * 3000 + [("warm",)] * 1200 + [(f"w{i}",) for i in range(1000)] * 2
    df = spark.createDataFrame(rows, "w string").repartition(4)
    got = {r.item: r.n_estimate for r in frequent_items(df, "w", 0.2, 0.1).collect()}
    n = len(rows)
    assert "hot" in got and abs(got["hot"] - 3000) <= 0.1 * n
    assert all(w in ("hot", "warm") for w in got)
