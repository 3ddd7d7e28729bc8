"""Word counts reported as they change; all records are made up for the tests."""

import datetime as dt

import pytest

from quire.plans import live_jobs
from quire.plans.stream_jobs import batch_interval_word_count, running_word_count
from quire.session import run_dir
from quire.streaming import sliding
from tests.compare import assert_same_rows

LOG = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def deliver(spark, tables, records):
    rows = [("chatter", 0, n, START + dt.timedelta(seconds=s), None, text.encode()) for n, (s, text) in enumerate(records)]
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{tables}/message_log.parquet")


def plain_changes(records, size, slide, upto=10**9):
    found = {}
    for word in {w for _, text in records for w in text.split()}:
        times = [s for s, text in records for w in text.split() if w == word]
        before = 0
        for start in range(min(times) // slide * slide - size, max(times) + 2 * slide, slide):
            n = sum(start <= t < start + size for t in times)
            if n != before and start + size <= upto:
                found[START + dt.timedelta(seconds=start), word] = n
            before = n
    return found


def as_dict(rows):
    return {(r.window_start.astimezone(dt.timezone.utc) if r.window_start.tzinfo else r.window_start.replace(tzinfo=dt.timezone.utc), r.word): r.n for r in rows.collect()}


def test_changes_equal_sql(spark, sf0001):
    assert_same_rows(live_jobs.word_count_changes(spark, sf0001), sf0001, live_jobs.WORD_COUNT_CHANGES_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_peaks_and_log_health_equal_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(live_jobs.chatter_load_peaks(spark, tables), tables, live_jobs.CHATTER_LOAD_PEAKS_SQL)
    assert_same_rows(live_jobs.log_archive_health(spark, tables), tables, live_jobs.LOG_ARCHIVE_HEALTH_SQL)


def test_preview_shows_whole_counts_of_every_interval(spark, sf0001):
    shown = live_jobs.stream_counts_preview(spark, sf0001, rows=3)
    counts = batch_interval_word_count(spark, sf0001).cache()
    assert shown.exceptAll(counts).count() == 0
    want = {r.window_start: min(3, r["count"]) for r in counts.groupBy("window_start").count().collect()}
    assert {r.window_start: r["count"] for r in shown.groupBy("window_start").count().collect()} == want


def test_archive_and_figures_go_on_after_a_restart(spark):
    tables, work = run_dir(spark, "log"), run_dir(spark, "health")
    for records in ([(0, "a"), (5, "b")], [(3, "c")]):
        deliver(spark, tables, records)
        got = live_jobs.log_archive_health(spark, tables, work_dir=work).collect()
    assert [(r.n_records, r.n_no_key, r.value_bytes) for r in got] == [(3, 3, 3)]
    assert sorted(bytes(r.value) for r in spark.read.parquet(f"{work}/archive").collect()) == [b"a", b"b", b"c"]


def test_saved_counts_equal_the_written_ones(spark, sf0001):
    work = run_dir(spark, "audit")
    running_word_count(spark, sf0001, work_dir=work)
    audit = [sorted(live_jobs.saved_word_counts(spark, work).collect()) for _ in range(2)]
    assert audit[0] == audit[1] and len(audit[0]) > 100 and all(r.n_saved == r.n_written for r in audit[0])


def test_complete_windows_are_reported_and_late_records_correct_them(spark):
    tables, work = run_dir(spark, "log"), run_dir(spark, "changes")
    arrivals = [[(0, "a b"), (5, "a"), (31, "a")], [(3, "b a"), (90, "c")], [(13, "a"), (95, "b"), (200, "c")]]
    seen = []
    for records in arrivals:
        deliver(spark, tables, records)
        seen += records
        got = live_jobs.word_count_changes(spark, tables, 20, 10, work_dir=work, max_files_per_trigger=1)
        assert as_dict(got) == plain_changes(seen, 20, 10)
        assert as_dict(live_jobs.reported_changes(spark, work)) == plain_changes(seen, 20, 10, upto=max(s for s, _ in seen))


def test_a_batch_reads_only_the_panes_of_its_windows(spark, monkeypatch):
    tables, work, plans = run_dir(spark, "log"), run_dir(spark, "changes"), []
    changes = sliding.window_changes
    monkeypatch.setattr(sliding, "window_changes", lambda panes, *rest: plans.append(panes._jdf.queryExecution().executedPlan().toString()) or changes(panes, *rest))
    seen = []
    for records in ([], [(0, "a b"), (5, "a")], [], [(500, "a"), (490, "c")], [(495, "c")]):
        deliver(spark, tables, records)
        seen += records
        got = live_jobs.word_count_changes(spark, tables, 20, 10, work_dir=work)
        assert as_dict(got) == plain_changes(seen, 20, 10)
        assert as_dict(live_jobs.reported_changes(spark, work)) == plain_changes(seen, 20, 10, upto=max((s for s, _ in seen), default=0) // 10 * 10)
    assert len(plans) == 10 and all("Join" not in plan for plan in plans)
    assert all("GreaterThanOrEqual(pane," in plan for plan in plans[2:])
