import numpy as np
from pyspark.sql import functions as F

from starlayer.llm import quality_model
from tests.llm.made_up import DOCUMENTS, documents


def test_scores_agree_with_held_out_labels(spark, sf001):
    path = f"{sf001}/../sf0.1"
    docs, labels = (spark.read.parquet(f"{path}/{name}.parquet") for name in ("documents", "labels"))
    scores = quality_model.score_texts(docs, annotations=labels.where("doc_id % 4 != 0"))
    rows = labels.where("doc_id % 4 = 0").join(scores.select("doc", "kept"), F.col("doc") == F.col("doc_id")).collect()
    assert len(rows) > 500
    clean = np.mean([r["kept"] for r in rows if r["quality"] == 1 and r["toxic"] == 0])
    toxic = np.mean([r["kept"] for r in rows if r["toxic"] == 1])
    poor = np.mean([r["kept"] for r in rows if r["quality"] == 0])
    assert clean >= 0.97 and toxic <= 0.1 and poor <= 0.1, (clean, toxic, poor)


def test_heuristics_alone_leave_clean_texts_alone(spark, sf001):
    path = f"{sf001}/../sf0.1"
    docs, labels = (spark.read.parquet(f"{path}/{name}.parquet") for name in ("documents", "labels"))
    rows = labels.join(quality_model.score_texts(docs).select("doc", "kept"), F.col("doc") == F.col("doc_id")).collect()
    clean = np.mean([r["kept"] for r in rows if r["quality"] == 1 and r["toxic"] == 0])
    toxic = np.mean([r["kept"] for r in rows if r["toxic"] == 1])
    assert clean >= 0.97 and toxic <= 0.4, (clean, toxic)


def test_copies_of_a_drawn_text_do_not_fill_the_sample(spark, monkeypatch):
    seen, fit = [], quality_model.fit_scorer
    monkeypatch.setattr(quality_model, "fit_scorer", lambda f, first, labels: seen.append(len(labels)) or fit(f, first, labels))
    docs = spark.range(9000).selectExpr("id as doc_id", "if(id % 3 = 0, 'one text with many copies', concat('text ', id div 40)) as text")
    quality_model.score_texts(docs, sample=4500)
    assert 0 < seen[0] <= 226


def test_label_model_recovers_accuracies():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.7
    wrong = np.array([0.05, 0.1, 0.2, 0.3])
    votes = np.where(rng.random((len(truth), 4)) < wrong, ~truth[:, None], truth[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.2] = quality_model.ABSTAIN
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = quality_model.label_model(patterns, counts, 0.8)[at.ravel()]
    assert ((good >= 0.5) == truth).mean() > 0.93


def test_odd_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame(documents(), DOCUMENTS)
    got = {r["doc"]: r["kept"] for r in quality_model.score_texts(docs).collect()}
    assert len(got) == docs.count() and not any(got[r[0]] for r in documents() if not (r[1] or "").strip())
    assert quality_model.score_texts(docs.limit(0)).count() == 0
