"""Second runs in one work folder, sessions without settings, hot pairs and odd file names."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from quire.operators.pairs import observed_sum, secondary_sort
from quire.plans.cell_jobs import topic_post_extract
from quire.plans.log_jobs import offset_ledger_commit, offset_resumed_consumer
from quire.session import run_dir

PLAIN_SESSION = """
from pyspark.sql import SparkSession
from quire.session import run_dir
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
folder = run_dir(spark, "job")
spark.range(3).write.parquet(folder)
assert spark.read.parquet(folder).checkpoint().count() == 3
assert run_dir(spark, "job").split("/quire/")[0] == folder.split("/quire/")[0]
"""


def test_work_folder_without_any_setting(tmp_path):
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", PLAIN_SESSION], env=env, check=True, timeout=120)


def test_consumer_goes_on_where_it_stopped(spark, sf0001):
    work = run_dir(spark, "consumer")
    assert offset_resumed_consumer(spark, sf0001, work_dir=work).count() > 0
    assert offset_resumed_consumer(spark, sf0001, work_dir=work).count() == 0


def test_committing_twice_changes_nothing(spark, sf0001):
    work = run_dir(spark, "ledger")
    once = offset_ledger_commit(spark, sf0001, work_dir=work).collect()
    assert sorted(offset_ledger_commit(spark, sf0001, work_dir=work).collect()) == sorted(once)


def test_hot_pair_is_spread_over_tasks(spark):
    hot = spark.range(90_000).select(F.lit(7).alias("first"), F.lit(3).alias("second"))
    rest = spark.range(10_000).select((F.col("id") % 5 + 5).cast("int").alias("first"), (F.col("id") % 11).cast("int").alias("second"))
    rows = secondary_sort(hot.unionByName(rest).unionByName(spark.createDataFrame([(None, 1)], "first int, second int")))
    assert rows.withColumn("task", F.spark_partition_id()).groupBy("task").count().agg(F.max("count")).first()[0] < 70_000
    ends = rows.groupBy("first").agg(F.min("pos").alias("low"), F.max("pos").alias("high"), F.count_distinct("pos").alias("n"), F.count("*").alias("rows"))
    assert all(r.low == 1 and r.high == r.n == r.rows for r in ends.collect())
    seconds = [r.second for r in rows.where("first = 7").orderBy("pos").select("second").collect()]
    assert seconds == sorted(seconds) and len(seconds) == 92_000


def test_sum_without_pairs_is_zero(spark):
    watched, seen = observed_sum(spark.createDataFrame([], "second int"), "second")
    watched.collect()
    assert seen.get == {"total": 0, "pairs": 0}


def test_no_topic_ids_give_no_posts(spark, sf0001):
    assert topic_post_extract(spark, sf0001, ids=[]).count() == 0
