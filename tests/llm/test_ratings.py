"""Ordinal regression: order of thresholds, its likelihood's slope, and accuracy on held-out ratings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerlight.llm.language import held_out
from ledgerlight.llm.ratings import fit, fit_model, rate
from tests.llm.documents import SCHEMA, prose, rows


def test_recovers_an_ordered_scale():
    rng = np.random.default_rng(5)
    signs = rng.integers(0, 2, (3000, 6))
    place = signs @ np.array([3.0, 2.0, 1.0, -1.0, -2.0, -3.0]) + rng.logistic(size=3000)
    grades = np.digitize(place, [-1.5, 0.5, 2.5])
    model = fit_model([np.flatnonzero(s) + 10 for s in signs], grades, steps=600, decay=0)
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3
    assert np.abs(model.weights - [3, 2, 1, -1, -2, -3]).max() < 0.4
    assert np.abs(model.thresholds - [-1.5, 0.5, 2.5]).max() < 0.4


def test_held_out_ratings(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rated = docs.join(labels.selectExpr("doc_id", "if(toxic = 1, 0, quality + 1) AS grade"), "doc_id")
    out = held_out(F.col("doc_id"), 4)
    got = rate(rated.where(out), fit(rated.where(~out))).join(rated.select("doc_id", "grade"), "doc_id").collect()
    toxic, others = ([r.keep for r in got if (r.grade == 0) == t] for t in (True, False))
    assert np.mean(toxic) < 0.25 and np.mean(others) > 0.98
    by_grade = [np.mean([r.expected_grade for r in got if r.grade == g]) for g in range(3)]
    assert by_grade == sorted(by_grade) and by_grade[2] - by_grade[0] > 1


def test_odd_rows(spark):
    texts = [(k, prose(k % 7, 20 + k)) for k in range(40)] + [(50, None), (51, ""), (52, "x" * 100_000), (52, "again"), (None, "a")]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    model = fit(docs.selectExpr("*", "IF(doc_id % 3 = 2, NULL, doc_id % 3) AS grade"))
    got = rate(docs, model).collect()
    assert len(got) == len(texts) and all(0 <= r.tail <= 1 for r in got)
    assert rate(docs.limit(0), model).collect() == []
    nothing = fit(docs.selectExpr("*", "CAST(NULL AS INT) AS grade"))
    assert len(rate(docs, nothing).collect()) == len(texts)
