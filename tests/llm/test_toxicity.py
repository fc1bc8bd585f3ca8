"""Held-out accuracy on the labelled documents, and odd rows made up for the test."""

from tests.conftest import data_dir
from tickerbook.llm.toxicity import score_documents


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_documents(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    rows = scored.where("held_out").join(labels, "doc_id").select("toxic", "predicted", "toxicity_score").collect()
    hits = sum(r.toxic and r.predicted for r in rows)
    assert hits >= 0.8 * sum(r.toxic for r in rows) and hits >= 0.7 * sum(r.predicted for r in rows)


def test_odd_rows(spark):
    texts = [(None, "nasty text"), (1, None), (2, ""), (3, "nasty nasty"), (3, "kind"), (4, "nasty " * 90000), (5, "kind words"), (6, "kind deeds"), (7, "so nasty")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in texts], "doc_id long, text string, toxic double")
    labels = spark.createDataFrame([(3, 1), (3, None), (5, 0), (6, 0), (7, 1), (9, 1), (None, 1), (2, None)], "doc_id long, toxic int")
    rows = score_documents(docs, labels, ("doc_id", "text")).collect()
    assert len(rows) == len(texts) and all(0 <= r.toxicity_score <= 1 for r in rows)
    assert all(r.predicted == 0 for r in score_documents(docs, labels.where("toxic = 0")).collect())
    assert all(r.predicted == 0 for r in score_documents(docs, labels.limit(0)).collect())
    assert score_documents(docs.limit(0), labels).count() == 0
