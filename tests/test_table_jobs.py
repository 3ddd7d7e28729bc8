"""Tables in regions and buckets: results, and which parts a scan or a change touches."""

import datetime as dt

from pyspark.sql import functions as F

from quire.operators.cells import CELL_COLUMNS
from quire.plans import cell_jobs, table_jobs
from quire.session import run_dir
from quire.sinks import buckets
from quire.sinks.buckets import create_bucketed, merge_updates, read_bucketed
from quire.sinks.regions import read_key_range, write_regions
from tests.compare import assert_same_rows

CELLS = "row_key string, family string, qualifier string, ts timestamp, value binary"
DAY = dt.datetime(2026, 3, 1)


def test_regions_hold_all_cells_in_similar_parts(spark, sf001):
    folder = f"{run_dir(spark, 'regions')}/levels"
    found = sorted(table_jobs.level_table_regions(spark, sf001, folder=folder).collect())
    cells = spark.read.parquet(f"{sf001}/level_cells.parquet")
    assert [r.region for r in found] == list(range(len(found))) and len(found) <= 16
    largest = cells.groupBy("row_key").count().agg(F.max("count")).first()[0]
    for before, r in zip([None, *found], found):
        assert before is None or before.last_key < r.first_key
        counts = cells.where(F.col("row_key").between(r.first_key, r.last_key)).agg(F.count_distinct("row_key"), F.count("*")).first()
        assert tuple(counts) == (r.n_rows, r.n_cells) and 0 < r.n_cells <= 2 * cells.count() / 16 + largest
    assert sum(r.n_cells for r in found) == cells.count()
    scan = read_key_range(spark, folder, found[3].first_key, found[4].first_key)
    assert scan.exceptAll(cells).count() == 0 and scan.count() == found[3].n_cells
    files = read_key_range(spark, folder, "1", "10").select(F.input_file_name().alias("f")).distinct()
    assert files.count() < len(found)
    assert read_key_range(spark, folder).count() == cells.count()


def test_regions_of_few_and_of_huge_rows(spark):
    rows = [("b", "f", f"q{k}", DAY, b"") for k in range(50)] + [("a", "f", "q", DAY, b""), ("c", "f", "q", DAY, None)]
    found = write_regions(spark.createDataFrame(rows, CELLS), f"{run_dir(spark, 'regions')}/few", 4).orderBy("region").collect()
    assert [tuple(r) for r in found] == [(0, "a", "b", 2, 51), (1, "c", "c", 1, 1)]
    empty = f"{run_dir(spark, 'regions')}/none"
    assert write_regions(spark.createDataFrame([], CELLS), empty, 4).count() == 0


def test_daily_merges_end_in_the_upserted_table(spark, sf0001):
    table = f"{run_dir(spark, 'merge')}/users"
    days = table_jobs.user_table_daily_merge(spark, sf0001, table).collect()
    assert all(r.n_updates == r.n_inserted + r.n_replaced + r.n_lost for r in days)
    assert sum(r.n_updates for r in days) == spark.read.parquet(f"{sf0001}/user_cell_updates.parquet").count()
    assert_same_rows(read_bucketed(spark, table).select(*CELL_COLUMNS), sf0001, cell_jobs.USER_CELLS_UPSERT_SQL)


def test_an_update_writes_only_its_bucket(spark):
    table = f"{run_dir(spark, 'bucketed')}/t"
    cells = [(f"k{n}", "f", "q", DAY, b"old") for n in range(40)]
    create_bucketed(spark.createDataFrame(cells, CELLS), table, buckets=8)
    later, earlier = DAY + dt.timedelta(days=1), DAY - dt.timedelta(days=1)
    change = lambda *rows: merge_updates(spark, table, spark.createDataFrame(list(rows), f"{CELLS}, seq long"), buckets=8)
    written = lambda: sorted(read_bucketed(spark, table).select(F.regexp_extract(F.input_file_name(), "run=([0-9]+)", 1).alias("run"), "bucket").distinct().collect())
    assert change(("k3", "f", "q", later, b"new", 1), ("k3", "f", "q", later, b"newer", 2), ("k3", "f", "r", DAY, b"", 3)) == {
        "n_updates": 3, "n_inserted": 1, "n_replaced": 1, "n_lost": 1, "n_rows": 1,
    }
    assert [r.run for r in written()].count("1") == 1 and len(written()) == 8
    before = written()
    assert change(("k4", "f", "q", earlier, b"late", 4))["n_lost"] == 1 and written() == before
    got = {(r.row_key, r.qualifier): bytes(r.value) for r in read_bucketed(spark, table).collect()}
    assert got == {(f"k{n}", "q"): b"newer" if n == 3 else b"old" for n in range(40)} | {("k3", "r"): b""}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_daily_run_reads_only_the_updates_of_its_day(spark, monkeypatch):
    tables, plans = run_dir(spark, "daily"), []
    at = lambda day, key, value, seq=None: (key, "f", "q", day and DAY + dt.timedelta(days=day), value) + ((seq,) if seq else ())
    spark.createDataFrame([at(2, "a", b"old"), at(2, None, b"old"), at(2, "c", None)], CELLS).write.parquet(f"{tables}/user_cells.parquet")
    # "a" is written before its stored version, a null key (not counted as a row) later, "d" twice, and one update has no time.
    rows = [at(1, "a", b"late", 1), at(3, None, b"new", 2), at(3, "d", None, 3), at(3, "d", b"new", 4), at(None, "e", b"none", 5)]
    spark.createDataFrame(rows, f"{CELLS}, seq long").write.parquet(f"{tables}/user_cell_updates.parquet")
    merge = lambda spark, table, updates: plans.append(plan_of(updates)) or merge_updates(spark, table, updates)
    monkeypatch.setattr(table_jobs, "merge_updates", merge)
    table = f"{run_dir(spark, 'daily')}/users"
    got = table_jobs.user_table_daily_merge(spark, tables, table).collect()
    day = lambda n: (DAY + dt.timedelta(days=n)).date()
    assert [tuple(r) for r in got] == [(None, 0, 0, 0, 0, 0), (day(1), 1, 0, 0, 1, 0), (day(3), 3, 1, 1, 1, 1)]
    assert {r.row_key: r.value and bytes(r.value) for r in read_bucketed(spark, table).collect()} == {"a": b"old", None: b"new", "c": None, "d": b"new"}
    assert all("PartitionFilters: [isnotnull(day" in plan for plan in plans[1:])


def test_a_merge_shuffles_the_stored_cells_once(spark, monkeypatch):
    table, plans = f"{run_dir(spark, 'bucketed')}/t", []
    create_bucketed(spark.createDataFrame([(f"k{n}", "f", "q", DAY, b"old") for n in range(40)], CELLS), table)
    write = buckets._write
    monkeypatch.setattr(buckets, "_write", lambda cells, *rest: plans.append(plan_of(cells.groupBy("bucket").count())) or write(cells, *rest))
    merge_updates(spark, table, spark.createDataFrame([("k3", "f", "q", DAY, b"new", 1)], f"{CELLS}, seq long"))
    assert len(plans) == 1 and "Exchange" not in plans[0].split("InMemoryTableScan")[0]
