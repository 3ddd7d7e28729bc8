from pyspark.sql import functions as F

from quire.functions.text import (
    tokens_glued,
    tokens_literal,
    tokens_normalized,
    tokens_whitespace,
)
from quire.plans import text_jobs
from quire.sources.text import line_slices
from tests.compare import assert_same_rows


def test_tokenizer_edge_cases(spark):
    rows = [("",), ("  ",), (" A  b  ",), ("a\nB c",), ("\tA \n",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(
        tokens_literal("v").alias("f1"),
        tokens_whitespace("v").alias("f2"),
        tokens_glued("v").alias("f3"),
        tokens_normalized("v").alias("f4"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ([""], [""], [], []),
        ([], [], [], []),
        (["", "A", "", "b"], ["", "A", "b"], ["A", "b"], ["a", "b"]),
        (["a\nB", "c"], ["a", "B", "c"], ["aB", "c"], ["a\nb", "c"]),
        (["\tA", "\n"], ["", "A"], ["\tA"], ["a"]),
        (None, None, None, None),
    ]


def test_underscore_and_prose_counts(spark):
    # Ten lines of which every second has a leading space and none holds '_'.
    text = "\n".join(("" if i % 2 == 0 else " ") + "hello world" for i in range(10))
    df = spark.createDataFrame([(1, text)], "id long, text string")
    lines = line_slices(df, "id", "text", 3)
    sizes = sorted(r["count"] for r in lines.groupBy("slice").count().collect())
    assert sizes == [3, 3, 4]
    toks = lines.select(F.explode(tokens_literal("value", "_")).alias("w")).groupBy("w").count()
    assert sorted((r.w, r["count"]) for r in toks.collect()) == [(" hello world", 5), ("hello world", 5)]


def test_line_word_count_matches_sql(spark, sf001):
    assert_same_rows(text_jobs.line_word_count_job(spark, sf001), sf001, text_jobs.LINE_TOKEN_COUNT_SQL)


def test_frequent_words_matches_sql(spark, sf001):
    assert_same_rows(text_jobs.frequent_words_report(spark, sf001), sf001, text_jobs.FREQUENT_WORDS_SQL)


def test_words_by_count_matches_sql(spark, sf001):
    assert_same_rows(text_jobs.words_by_count_report(spark, sf001), sf001, text_jobs.WORDS_BY_COUNT_SQL)


def test_underscore_matches_sql(spark, sf001):
    assert_same_rows(text_jobs.underscore_token_count(spark, sf001), sf001, text_jobs.UNDERSCORE_TOKEN_COUNT_SQL)


def test_fingerprints_match_sql(spark, sf001):
    assert_same_rows(text_jobs.line_fingerprints(spark, sf001), sf001, text_jobs.LINE_FINGERPRINTS_SQL)


def test_preview_is_bounded(spark, sf001):
    rows = text_jobs.result_preview(spark, sf001, 7).collect()
    assert len(rows) == 7


def test_rerun_adds_a_version_and_keeps_the_old_one(spark, sf0001):
    from quire.session import list_dir, run_dir

    out = run_dir(spark, "rerun-output")
    first = sorted(tuple(r) for r in text_jobs.line_word_count_job(spark, sf0001, out).collect())
    second = sorted(tuple(r) for r in text_jobs.line_word_count_job(spark, sf0001, out).collect())
    assert first == second
    versions = sorted(n for n, is_dir in list_dir(spark, out) if is_dir)
    assert versions == ["v=00000000", "v=00000001"]
    kept = spark.read.option("lineSep", "\n").text(f"{out}/v=00000000").count()
    assert kept == len(first)
