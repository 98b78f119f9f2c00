"""The quality classifier on held-out labels, and on texts without words."""

import os

import numpy as np

from urbanpulse.llm import jobs, quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = jobs.quality_scores(spark, folder)
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    for label in (0, 1):
        own = [r.predicted == label for r in rows if r.quality == label]
        assert np.mean(own) > 0.9, (label, len(own))


def test_pairs_are_learnt():
    rng = np.random.default_rng(1)
    x = np.zeros((400, quality.WORD_SLOTS + 11), np.float32)
    x[:, -2:] = rng.choice([0, 1], (400, 2))
    y = (x[:, -1] == x[:, -2]).astype(int)
    scores = quality.FactorisationMachine().fit(x, y).score(x)
    assert ((scores > 0.5) == y).mean() > 0.95


def test_odd_rows_get_a_score(spark, odd_docs):
    labels = spark.createDataFrame([(4, 1, 0), (12, 0, 0), (None, 1, 1), (3, None, 0)], "doc_id long, quality int, toxic int")
    for given in (labels, labels.limit(0)):
        rows = quality.with_quality(odd_docs, quality.fit_quality(odd_docs, given)).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert rows[0].doc._text == "mine"
