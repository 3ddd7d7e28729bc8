"""The corpus operators run over whole tables: each job takes (spark, folder of the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.archives import capture_report, read_archives, write_archives
from quire.llm.benchmarks import benchmark_passages
from quire.llm.boilerplate import without_boilerplate
from quire.llm.divergence import source_divergence
from quire.llm.languages import LanguageModel, fit_languages, language
from quire.llm.main_text import fit_main_text, main_text
from quire.llm.metric_tree import largest_products
from quire.llm.mixing import mixed
from quire.llm.near_copies import near_copy_groups
from quire.llm.neighbours import nearest_neighbours
from quire.llm.personal import personal_data, span_report
from quire.llm.quality import fit_quality, quality_score
from quire.llm.sampling import held_out, label_sample
from quire.llm.vector_codes import vector_codes
from quire.session import run_dir
from quire.sources.tables import read_table


LABELLED_TEXTS = 4000  # of each label, to fit the quality model on
LANGUAGE_TEXTS = 500  # of each language, to fit the language model on


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, by a model fitted on labels outside the held-out third."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").where(~held_out("doc_id") & F.col("quality").isin(0, 1))
    chosen, shares = label_sample(labels, "quality", "doc_id", LABELLED_TEXTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id")
    weights = fit_quality(sample, "text", "quality", shares)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_template_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that stand all over its source."""
    return without_boilerplate(read_table(spark, tables, "documents"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The weight of every document's source and the document's places in a training run."""
    places = mixed(read_table(spark, tables, "documents"))
    return places.select("doc_id", "source", "weight", "places")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Length, digest and record type of every page, read back from archives written first."""
    folder = run_dir(spark, "archives")
    write_archives(read_table(spark, tables, "pages"), folder)
    return capture_report(read_archives(spark, folder))


def articles_of_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, tables, "pages")
    found = pages.select("page_id", "url", main_text(F.col("html"), fit_main_text(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def learnt_languages(docs: DataFrame) -> LanguageModel:
    """A language model fitted on documents of known language outside the held-out third."""
    sample, _ = label_sample(docs.where(~held_out("doc_id")), "lang", "doc_id", LANGUAGE_TEXTS)
    return fit_languages(sample, "text", "lang")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, and how certain it is."""
    docs = read_table(spark, tables, "documents")
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language(F.col("text"), learnt_languages(docs)).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return benchmark_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def personal_data_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return span_report(personal_data(read_table(spark, tables, "documents")))


def near_copies_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copy_groups(read_table(spark, tables, "documents"))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth vector."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def differences_of_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms each overuses."""
    return source_divergence(read_table(spark, tables, "documents"))


def best_vector_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 largest inner products of all vectors for every fiftieth vector, compared exactly."""
    vectors = read_table(spark, tables, "embeddings")
    return largest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """A code of eight bytes for every vector, with its error."""
    return vector_codes(read_table(spark, tables, "embeddings"))
