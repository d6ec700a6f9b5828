"""The quality classifier: held-out accuracy, and odd tables. Small texts are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from segmentflow.llm import queries
from segmentflow.llm.quality_classifier import Classifier, Features, learn, score_texts


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = queries.document_scores(spark, folder)
    assert scores.count() == queries.read(spark, folder, "documents").count()
    labels = queries.read(spark, folder, "labels")
    judged = scores.where("held_out").join(labels, "doc_id").groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("right")
    )
    assert all(r.right > 0.97 for r in judged.collect())


def test_descent_reaches_the_margin():
    """Two texts that differ in one n-gram end at margins of 1 and -1."""
    model = Classifier(np.array([1.0, -1.0, 0.5]), np.zeros(3))
    texts = [np.array([0, 2]), np.array([1, 2])]
    model.fit(texts * 20, [True, False] * 20)
    assert abs(model.margin(texts[0]) - 1) < 0.1 and abs(model.margin(texts[1]) + 1) < 0.1


def test_features():
    features = Features()
    assert len(features.of(None)) == len(features.of("")) == 0
    assert len(features.of("abcabc")) == 3  # abc, bca, cab
    assert set(features.of("abc")) < set(features.of("abcabc"))


def test_odd_tables(spark):
    kind = "doc_id string, text string, quality int, score int"
    rows = [(str(i), "good words come here" if i % 2 else "bad $$$ %%% bad", i % 2, 0) for i in range(20)]
    rows += [("x", None, None, 0), (None, "", 1, 0), ("long", "word " * 200_000, None, 0), ("x", None, None, 0), ("y", "z", 7, 0)]
    table = spark.createDataFrame(rows, kind)
    model = learn(table, table.drop("text"))
    scores = score_texts(table, model).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    found = {r.doc_id: r.score for r in scores}
    assert found["1"] > 0.5 > found["0"]
    none = learn(table, table.limit(0))
    assert {r.score for r in score_texts(table, none).collect()} == {0.5}
    assert score_texts(table.limit(0), model).count() == 0
