"""Model-based jobs over post texts: similarity groups and polarity scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import cells as C
from quire.operators.text_models import cluster_texts, score_polarity, train_polarity
from quire.sources.tables import read_table


def _post_texts(spark: SparkSession, root: str) -> DataFrame:
    cells = read_table(spark, root, "post_cells").select(*C.CELL_COLUMNS)
    return C.latest_cell(cells, "fn", "text", "text").where(F.col("text").isNotNull())


def post_text_clustering(spark: SparkSession, root: str, k: int = 16, seed: int = 7) -> DataFrame:
    """(row_key, cluster): posts grouped by the similarity of their newest text.

    TF-IDF vectors of the lowercased words, clustered by cosine k-means into ``k``
    groups; posts whose text has no words form cluster -1.
    """
    return cluster_texts(_post_texts(spark, root), "row_key", "text", k=k, seed=seed)


def labelled_documents(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, text, toxic): documents with a toxicity label; toxic texts count as negative."""
    docs = read_table(spark, root, "documents").select("doc_id", "text").where(F.col("text").isNotNull())
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(F.col("toxic").isNotNull())
    return docs.join(labels, "doc_id")


def post_sentiment_scoring(spark: SparkSession, root: str) -> DataFrame:
    """(row_key, score, negative): polarity of each post's newest text, in [-1, 1].

    The model learns from the labelled documents which words mark hostile text and
    scores every post with it; scores below 0 are more likely negative than not.
    """
    model = train_polarity(labelled_documents(spark, root), "text", "toxic")
    return score_polarity(model, _post_texts(spark, root), "text").select("row_key", "score", "negative")
