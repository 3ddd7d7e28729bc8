"""The physical plans jobs produce: pushed filters, shuffles and JVM-only evaluation."""

import re

from pyspark.sql import functions as F

from quire.functions.text import tokens_literal
from quire.operators import cells as C
from quire.operators.words import word_count
from quire.plans import cell_jobs, text_jobs
from quire.sources.tables import read_table

PYTHON_NODES = r"(BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF)"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cell_predicates_reach_the_scan(spark, sf001):
    cells = read_table(spark, sf001, "post_cells")
    rows = C.cells_to_rows(cells, cell_jobs.EXTRACT_FIELDS)
    plan = _plan(rows)
    assert "PushedFilters: [IsNotNull(family), EqualTo(family,fn), In(qualifier" in plan
    ranged = C.key_range(read_table(spark, sf001, "level_cells"), "1", "2")
    assert "GreaterThanOrEqual(row_key,1), LessThan(row_key,2)" in _plan(ranged)


def test_pivot_is_one_shuffle_with_partial_aggregation(spark, sf001):
    rows = C.cells_to_rows(read_table(spark, sf001, "post_cells"), cell_jobs.POST_FIELDS)
    plan = _plan(rows)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "partial_max_by" in plan
    assert not re.search(PYTHON_NODES, plan)


def test_word_count_combines_before_shuffle(spark, sf001):
    lines = read_table(spark, sf001, "text_lines").select("value")
    plan = _plan(word_count(lines, tokens_literal("value")))
    assert "partial_count" in plan and len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "ReadSchema: struct<value:string>" in plan
    assert not re.search(PYTHON_NODES, plan)


def test_text_reports_stay_in_the_jvm(spark, sf001):
    for df in (text_jobs.words_by_count_report(spark, sf001), text_jobs.line_fingerprints(spark, sf001),
               cell_jobs.post_text_word_count(spark, sf001)):
        assert not re.search(PYTHON_NODES, _plan(df))


def test_hot_group_spans_several_sort_partitions(spark):
    from quire.operators.ordering import with_group_position
    # One key holds half of the rows; the range sort behind positions must cut it into
    # several partitions, and positions must still run 1..n inside the key.
    rows = spark.range(200000).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id")).cast("int").alias("first"),
        (F.col("id") * 7919 % 100003).cast("int").alias("second"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = rows.orderBy("first", "second").select("first", F.spark_partition_id().alias("p"))
        assert spread.where("first = 1").select("p").distinct().count() > 1
        pos = with_group_position(rows, ["first"], [F.col("second")], "pos")
        hot = pos.where("first = 1").agg(F.min("pos"), F.max("pos"), F.count(F.lit(1)), F.countDistinct("pos")).first()
        assert tuple(hot) == (1, 100001, 100001, 100001)  # even ids and id 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
