"""Topics and senders followed through posts and log; all records are made up for the tests."""

import datetime as dt

import pytest

from quire.operators.sessions import activity_spans, merged_spans, sessions
from quire.plans import feed_jobs, topic_jobs
from quire.session import run_dir
from tests.compare import assert_same_rows

JOBS = {
    topic_jobs.topic_keywords: topic_jobs.TOPIC_KEYWORDS_SQL,
    topic_jobs.topic_sentiment_trend: topic_jobs.TOPIC_SENTIMENT_TREND_SQL,
    topic_jobs.topic_surge_alarms: topic_jobs.TOPIC_SURGE_ALARMS_SQL,
    feed_jobs.sender_sessions: feed_jobs.SENDER_SESSIONS_SQL,
    feed_jobs.post_feed_reconciliation: feed_jobs.POST_FEED_RECONCILIATION_SQL,
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_equal_sql(spark, request, job, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(job(spark, folder), folder, JOBS[job])


def test_late_records_join_sessions(spark):
    start = dt.datetime(2026, 3, 1)
    records = lambda *minutes: spark.createDataFrame([("a", start + dt.timedelta(minutes=m)) for m in minutes], "key string, at timestamp")
    parts = [activity_spans(records(*m), "key", "at", 600) for m in ((0, 5, 25), (15.0, 36), (46, 56.1))]
    found = lambda spans: sorted(((r.session_end - r.session_start).total_seconds() / 60, r.n_records) for r in sessions(merged_spans(spans, "key"), "key", 600).collect())
    assert found(parts[0]) == [(0, 1), (5, 2)]
    assert found(parts[0].union(parts[1])) == [(0, 1), (25, 4)]
    assert found(parts[2].union(parts[1]).union(parts[0])) == [(0, 1), (10, 2), (25, 4)]


def test_streams_over_batches_and_a_restart_equal_one_pass(spark, sf0001):
    tables = run_dir(spark, "feed")
    spark.read.parquet(f"{sf0001}/post_cells.parquet").write.parquet(f"{tables}/post_cells.parquet")
    works = {job: run_dir(spark, "work") for job in (topic_jobs.topic_surge_alarms, feed_jobs.sender_sessions)}
    for part in spark.read.parquet(f"{sf0001}/message_log.parquet").randomSplit([1.0, 1.0], seed=3):
        part.repartition(2).write.mode("append").parquet(f"{tables}/message_log.parquet")
        got = {job: job(spark, tables, work_dir=work, max_files_per_trigger=1) for job, work in works.items()}
    for job, rows in got.items():
        assert_same_rows(rows, sf0001, JOBS[job])


def test_surges_against_a_quiet_day(spark):
    hours = [("a", 3600 * h, 1) for h in range(24)] + [("a", 3600 * 24, 4), ("a", 3600 * 25, 3), ("b", 0, 2), ("c", 0, 3)]
    got = topic_jobs.surges(spark.createDataFrame(hours, "sub_id string, hour bigint, n bigint"), 3, 3).collect()
    assert {(r.sub_id, r.n, r.n_before) for r in got} == {("a", 4, 24), ("c", 3, 0)}
