"""Jobs over text files stored one line per row (``text_lines``) and over documents.

Each job takes the folder holding the input tables and returns its result as a
DataFrame. Jobs that must leave files behind write them below the session's work
folder, or below an ``output`` folder the caller names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.codec import fingerprint
from quire.functions.text import chomp_cr, tokens_literal
from quire.operators.words import frequent_words, ranked_by_count, word_count, words_by_count
from quire.session import run_dir
from quire.sinks.text import read_lines, text_sink_version
from quire.sources.tables import read_table
from quire.sources.text import line_slices


def line_token_counts(spark: SparkSession, root: str, sep: str = " ") -> DataFrame:
    """(word, n) over every row of the text files, split Java-style at ``sep``.

    One trailing CR is removed from each line first; repeated rows count again.
    """
    lines = read_table(spark, root, "text_lines").select("value")
    return word_count(lines, tokens_literal(chomp_cr(F.col("value")), sep))


def line_word_count_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Count space-separated tokens of the text files and write ``word TAB n`` lines.

    The lines go to a new version folder of ``output``, which replaces earlier output
    for readers without deleting it. The returned DataFrame is the written output read
    back.
    """
    out = text_sink_version(line_token_counts(spark, root), output or f"{run_dir(spark, 'line_word_count_job')}/counts", ["word", "n"])
    parsed = read_lines(spark, out).select(
        F.regexp_extract("value", r"(?s)^(.*)\t([0-9]+)\z", 1).alias("word"),
        F.regexp_extract("value", r"(?s)^(.*)\t([0-9]+)\z", 2).cast("bigint").alias("n"),
    )
    return parsed


def frequent_words_report(spark: SparkSession, root: str, above: int = 5) -> DataFrame:
    """Tokens occurring more than ``above`` times, ranked by count then by word."""
    return ranked_by_count(frequent_words(line_token_counts(spark, root), above))


def words_by_count_report(spark: SparkSession, root: str, sep: str = "+++") -> DataFrame:
    """For each count, every token with exactly that count, byte-sorted and joined."""
    return words_by_count(line_token_counts(spark, root), sep)


def underscore_token_count(spark: SparkSession, root: str) -> DataFrame:
    """Token counts when lines are split at single underscores."""
    return line_token_counts(spark, root, sep="_")


def line_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """MD5 of every stored line, one row per (path, line_no).

    Rows are copies exactly when they agree on (path, line_no), so one row per key is
    kept; ``dropDuplicates`` aggregates partially before its shuffle.
    """
    lines = read_table(spark, root, "text_lines").select("path", "line_no", "value")
    once = lines.dropDuplicates(["path", "line_no"])
    return once.select("path", "line_no", fingerprint("value").alias("md5"))


def document_line_slices(spark: SparkSession, root: str, p: int = 3) -> DataFrame:
    """Cut every document into LF-separated lines and assign them to ``p`` contiguous slices."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_slices(docs, "doc_id", "text", p)


def result_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A handful of rows of the text lines; ``limit`` stops the scan once ``n`` are found."""
    return read_table(spark, root, "text_lines").select("path", "line_no", "value").limit(n)


# Expected-result SQL (DuckDB) for the token counts of the text files: one trailing CR removed,
# Java-style split at single spaces (trailing empty tokens dropped, "" gives one token).
LINE_TOKEN_COUNT_SQL = r"""
with l as (select regexp_replace(value, '\r$', '') as v from text_lines),
t as (
  select unnest(case when v = '' then ['']
                     when rtrim(v, ' ') = '' then []::varchar[]
                     else string_split(rtrim(v, ' '), ' ') end) as word
  from l)
select word, count(*)::bigint as n from t group by word
"""

# The same counts with the underscore as separator.
UNDERSCORE_TOKEN_COUNT_SQL = r"""
with l as (select regexp_replace(value, '\r$', '') as v from text_lines),
t as (
  select unnest(case when v = '' then ['']
                     when rtrim(v, '_') = '' then []::varchar[]
                     else string_split(rtrim(v, '_'), '_') end) as word
  from l)
select word, count(*)::bigint as n from t group by word
"""

# Tokens above five occurrences, ranked by count and then by word bytes.
FREQUENT_WORDS_SQL = r"""
with l as (select regexp_replace(value, '\r$', '') as v from text_lines),
t as (
  select unnest(case when v = '' then ['']
                     when rtrim(v, ' ') = '' then []::varchar[]
                     else string_split(rtrim(v, ' '), ' ') end) as word
  from l),
c as (select word, count(*)::bigint as n from t group by word having count(*) > 5)
select row_number() over (order by n, word)::bigint as rank, word, n from c
"""

# Tokens grouped by their count and joined in byte order with '+++'.
WORDS_BY_COUNT_SQL = r"""
with l as (select regexp_replace(value, '\r$', '') as v from text_lines),
t as (
  select unnest(case when v = '' then ['']
                     when rtrim(v, ' ') = '' then []::varchar[]
                     else string_split(rtrim(v, ' '), ' ') end) as word
  from l),
c as (select word, count(*)::bigint as n from t group by word)
select n, string_agg(word, '+++' order by word) as words, count(*)::bigint as n_words
from c group by n
"""

# MD5 of every stored line, one row per (path, line_no).
LINE_FINGERPRINTS_SQL = r"""
select distinct path, line_no, md5(value) as md5 from text_lines
"""
