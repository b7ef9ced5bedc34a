"""The rule ensemble: held-out accuracy on the given documents, and small cases."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from wellspring.llm import quality


def test_held_out_accuracy(spark, sf01_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf01_dir, "labels.parquet")).collect()}
    rows = quality.quality_scores(spark, sf01_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert len(held) > 50 and np.mean([a == b for a, b in held]) > 0.97


def test_expression_equals_the_rules(spark):
    chance = np.random.default_rng(2)
    values = chance.random((600, len(quality.STATISTICS))).round(2)
    labels = ((values[:, 0] > 0.4) & (values[:, 3] <= 0.7)).astype(float)
    model = quality.fit_rules(values, labels)
    frame = spark.createDataFrame(values.tolist(), list(quality.STATISTICS))
    scores = np.array([r[0] for r in frame.select(model.score_of(F.struct("*"))).collect()])
    at = quality.STATISTICS.index
    total = model.base + sum(w * np.all([(values[:, at(n)] > b) == above for n, above, b in rule], axis=0)
                             for rule, w in model.weights.items())
    assert np.allclose(scores, 1 / (1 + np.exp(-total)))
    assert ((scores > 0.5) == labels).mean() > 0.97 and len(model.weights) < 60


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, 0.1), (2, "", 0.2), (None, "a b c", 0.3), (4, "x" * 200_000, 0.4), (4, "again", 0.5)],
                                      "doc_id long, text string, score double")
    for labels in ([], [(1, 1)], [(1, None), (2, 0), (None, 1), (4, 1)]):
        model = quality.learn_quality(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
        scored = quality.with_quality(documents, model)
        assert scored.columns == documents.columns
        rows = scored.collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows) and rows[0].score == rows[1].score
