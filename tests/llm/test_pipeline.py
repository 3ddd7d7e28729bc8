"""The stages of the corpus pipeline, each on what the one before it kept; the added texts are made up for the test."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from quire.llm.stored import stored


def test_every_stage_takes_effect_and_keeps_other_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    leaked = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("text is not null").orderBy(F.desc(F.length("text"))).first().text
    texts = {9_000_001: "1234 5678", 9_000_002: f"before {leaked} after", 9_000_003: "one clean text of its own " * 3, 9_000_004: "One clean text of its own " * 3}
    added = spark.createDataFrame([(k, t, "en", "made", len(t)) for k, t in texts.items()], docs.schema)
    columns, docs, gone = docs.columns, docs.union(added), {}
    for name, stage in STAGES:
        kept = stored(stage(spark, docs, sf0001), name)
        gone[name] = set(texts) & ({r.doc_id for r in docs.select("doc_id").collect()} - {r.doc_id for r in kept.select("doc_id").collect()})
        assert kept.columns == columns or name == STAGES[-1][0]
        assert kept.count() > 0.5 * docs.count()
        docs = kept
    assert gone == {"language": {9_000_001}, "template_lines": set(), "near_duplicates": {9_000_004}, "benchmark_passages": {9_000_002}, "source_mix": set()}
    assert docs.where("size(places) = 0").count() == 0
