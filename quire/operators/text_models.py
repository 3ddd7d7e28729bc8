"""Text models on Spark ML: grouping similar texts and scoring their polarity.

Texts become hashed term-frequency vectors weighted by inverse document frequency, over
the same lowercased, trimmed tokens the word counts use. Hashing keeps the feature space
fixed (no vocabulary gathered on the driver), and all fitting is distributed:

* ``cluster_texts`` runs k-means with cosine distance, so texts sharing words fall into
  the same cluster whatever their length. No pairs of texts are ever formed.
* ``train_polarity`` fits a logistic regression on labelled texts; ``score_polarity``
  turns its probability into a score in [-1, 1], negative for texts like those labelled
  negative.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import tokens_normalized
from quire.session import run_dir

FEATURES = 1 << 16  # hashed term slots (held-out quality of the polarity model equals 2^18)


def _without_summaries(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """The fitted pipeline, saved to the work folder and loaded back.

    A freshly fitted model keeps its training summary, which refers to the session, and
    scoring closures capture the model; a loaded model carries no summary, so tasks get
    no session state. The saved model also stays available for later scoring runs.
    """
    path = run_dir(spark, "models")
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _featurizer(num_features: int) -> list:
    """Word presence per text (binary, so long texts do not drown short ones), IDF
    weighted and scaled to unit length."""
    return [
        HashingTF(inputCol="_q_tokens", outputCol="_q_tf", numFeatures=num_features, binary=True),
        IDF(inputCol="_q_tf", outputCol="_q_idf", minDocFreq=1),
        Normalizer(inputCol="_q_idf", outputCol="_q_features", p=2.0),
    ]


def _with_tokens(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("_q_tokens", tokens_normalized(F.col(text_col)))


def cluster_texts(
    df: DataFrame, id_col: str, text_col: str, k: int = 16, seed: int = 7, max_iter: int = 20,
    num_features: int = FEATURES,
) -> DataFrame:
    """(id, cluster): each text's cluster among ``k`` groups of similar word use.

    Texts without tokens get their own cluster id -1 rather than a random one. The
    assignments are written to the work folder, so the tokens cached for fitting are
    released before this returns.
    """
    tokens = _with_tokens(df.select(id_col, text_col), text_col)
    usable = tokens.where(F.size("_q_tokens") > 0).select(id_col, "_q_tokens")
    kmeans = KMeans(featuresCol="_q_features", predictionCol="cluster", k=k, seed=seed,
                    maxIter=max_iter, distanceMeasure="cosine")
    # Tokenized once: the IDF pass, the clustering passes and the assignment reuse it.
    usable = usable.persist(StorageLevel.MEMORY_AND_DISK)
    spark = df.sparkSession
    out = run_dir(spark, "clusters")
    try:
        model = _without_summaries(Pipeline(stages=[*_featurizer(num_features), kmeans]).fit(usable), spark)
        model.transform(usable).select(id_col, F.col("cluster").cast("int")).write.mode("errorifexists").parquet(out)
    finally:
        usable.unpersist()
    empty = tokens.where(F.size("_q_tokens") == 0).select(id_col, F.lit(-1).alias("cluster"))
    return spark.read.parquet(out).unionByName(empty)


def train_polarity(labelled: DataFrame, text_col: str, negative_col: str, num_features: int = FEATURES) -> PipelineModel:
    """Fit a model of how likely a text is negative, from rows flagged 1 (negative) or 0.

    Both classes weigh the same in the fit whatever their shares, so a rare negative
    class still moves the decision boundary; the class counts are one small aggregate.
    """
    rows = _with_tokens(labelled.select(text_col, F.col(negative_col).cast("double").alias("_q_label")), text_col)
    counts = {r["_q_label"]: r["count"] for r in rows.groupBy("_q_label").count().collect()}
    total = sum(counts.values())
    weight = F.lit(1.0)
    if len(counts) == 2:
        weight = F.when(F.col("_q_label") == 1.0, total / (2.0 * counts[1.0])).otherwise(total / (2.0 * counts[0.0]))
    rows = rows.withColumn("_q_weight", weight).select("_q_tokens", "_q_label", "_q_weight")
    # Tokenized once for the IDF pass and the regression's own cached instances.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    lr = LogisticRegression(featuresCol="_q_features", labelCol="_q_label", weightCol="_q_weight",
                            probabilityCol="_q_prob", maxIter=20, regParam=0.001, elasticNetParam=0.0)
    try:
        return _without_summaries(Pipeline(stages=[*_featurizer(num_features), lr]).fit(rows), labelled.sparkSession)
    finally:
        rows.unpersist()


def score_polarity(model: PipelineModel, df: DataFrame, text_col: str) -> DataFrame:
    """``df`` with ``score`` = 1 - 2 * P(negative), in [-1, 1], and ``negative`` = score < 0."""
    scored = model.transform(_with_tokens(df, text_col))
    p_negative = vector_to_array("_q_prob")[1]
    keep = [c for c in df.columns]
    return scored.select(*keep, (F.lit(1.0) - 2 * p_negative).alias("score")).withColumn(
        "negative", F.col("score") < 0
    )
