"""From raw documents to a training mix, one stored table after each stage.

Every stage is a function of (spark, docs, tables folder) over all rows that the stage
before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.benchmarks import without_benchmark_passages
from quire.llm.boilerplate import without_boilerplate
from quire.llm.jobs import learnt_languages
from quire.llm.languages import UNKNOWN, language
from quire.llm.mixing import mixed
from quire.llm.near_copies import without_near_copies
from quire.llm.stored import stored
from quire.sources.tables import read_table


def in_known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go."""
    return docs.where(language(F.col("text"), learnt_languages(docs))["lang_pred"] != UNKNOWN)


def without_template_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that stand all over their source."""
    return without_boilerplate(docs).drop("dropped_lines").withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, tables, "benchmark"))


def in_training_order(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with the weight of their source and their places in a training run."""
    return mixed(docs)


STAGES = [
    ("language", in_known_language),
    ("template_lines", without_template_lines),
    ("near_duplicates", one_of_each_copy),
    ("benchmark_passages", without_benchmark_items),
    ("source_mix", in_training_order),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
