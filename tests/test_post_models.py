from pyspark.sql import functions as F

from quire.operators.text_models import cluster_texts, score_polarity, train_polarity
from quire.plans import post_models


def test_clusters_recover_separate_vocabularies(spark):
    # Made-up posts from three disjoint vocabularies, plus one post without words.
    vocab = [["apple", "pear", "plum", "fig"], ["rock", "stone", "pebble", "sand"], ["blue", "red", "green", "teal"]]
    rows = []
    for g, words in enumerate(vocab):
        for i in range(30):
            text = " ".join(words[(i + j) % 4] for j in range(3 + i % 3))
            rows.append((f"{g}-{i}", text.upper() if i % 5 == 0 else text))
    rows.append(("blank", "   "))
    df = spark.createDataFrame(rows, "row_key string, text string")
    got = {r.row_key: r.cluster for r in cluster_texts(df, "row_key", "text", k=3, seed=1).collect()}
    assert got.pop("blank") == -1
    groups = [{got[f"{g}-{i}"] for i in range(30)} for g in range(3)]
    assert all(len(s) == 1 for s in groups)
    assert len(set.union(*groups)) == 3


def test_polarity_held_out_accuracy(spark, sf001):
    labelled = post_models.labelled_documents(spark, sf001)
    fold = F.abs(F.xxhash64("doc_id")) % 5
    train, test = labelled.where(fold != 0), labelled.where(fold == 0)
    model = train_polarity(train, "text", "toxic")
    scored = score_polarity(model, test, "text")
    rows = scored.select("toxic", F.col("score") < 0).collect()
    truth = [bool(r[0]) for r in rows]
    guess = [bool(r[1]) for r in rows]
    accuracy = sum(t == g for t, g in zip(truth, guess)) / len(rows)
    majority = max(sum(truth), len(truth) - sum(truth)) / len(truth)
    assert accuracy > majority


def test_post_jobs_cover_every_post(spark, sf001):
    clusters = post_models.post_text_clustering(spark, sf001)
    scores = post_models.post_sentiment_scoring(spark, sf001)
    n = post_models._post_texts(spark, sf001).count()
    assert clusters.count() == n and clusters.select("row_key").distinct().count() == n
    assert scores.count() == n
    assert scores.where((F.col("score") < -1) | (F.col("score") > 1)).count() == 0
