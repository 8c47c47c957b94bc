"""Piece probabilities compared with listing all segmentations, and accuracy on held-out documents."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from ledgerlight.llm import language
from ledgerlight.llm.language import PieceModel, fit, held_out, predict, with_known_language
from tests.llm.documents import SCHEMA, prose, rows

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations(word: str):
    if not word:
        yield []
    for k in range(1, len(word) + 1):
        for rest in segmentations(word[k:]):
            yield [word[:k], *rest]


def test_forward_sums_over_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba", "▁a", "▁ab"]
    model = PieceModel(["x", "y"], pieces)
    model.weights = np.random.default_rng(1).random(model.weights.shape)
    one = lambda p: model._arcs([p])[0, len(p)][0]
    for word in ("▁abab", "▁babaab", "▁aéb"):
        for k in range(2):
            weight = lambda p: model.weights[one(p), k] if p in pieces or len(p) == 1 else 0.0
            total = sum(math.prod(map(weight, s)) for s in segmentations(word))
            assert model.forward([word])[0, k] == pytest.approx(math.log(total))


def test_fit_raises_the_likelihood():
    pieces = ["a", "b", "ab", "ba", "▁a", "▁ab"]
    counts = {"▁abab": np.array([5.0, 0.0]), "▁abba": np.array([1.0, 4.0]), "▁b": np.array([0.0, 9.0])}
    def total(m):
        return sum(float(m.forward([w])[0] @ n) for w, n in counts.items())
    before, seen = -math.inf, []
    for rounds in range(4):
        model = PieceModel(["x", "y"], pieces)
        model.fit(counts, rounds, prior=1e-9)
        seen.append(total(model))
    assert seen == sorted(seen) and seen[-1] > seen[0] > before


def test_held_out_documents_and_odd_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit(docs.where(~held_out(docs["doc_id"], 4)), VOCABULARY, sample=60)
    truth = {r.doc_id: r.lang for r in docs.where(held_out(docs["doc_id"], 4)).collect()}
    got = {r.doc_id: r for r in predict(docs, model).collect()}
    assert len(got) == docs.count()
    known = {i: lang for i, lang in truth.items() if got[i].lang_pred != "und"}
    assert sum(got[i].lang_pred == lang for i, lang in known.items()) > 0.97 * len(known) > 0.9 * len(truth)
    odd = [(1, None), (2, ""), (3, "12 -- 3_4"), (4, "é"), (5, "x" * 100_000), (6, prose(1, 50)), (6, prose(1, 50)), (None, "the and")]
    odd = spark.createDataFrame(rows(odd, None), SCHEMA)
    found = {r.doc_id: (r.lang_pred, r.score) for r in predict(odd, model).collect()}
    assert [found[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert all(found[i][0] in model.languages and 0 < found[i][1] <= 1 for i in (4, 5, 6, None))
    left = with_known_language(odd, model)
    assert left.columns == odd.columns and left.count() == 5


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(rows([(1, "text")], None), SCHEMA)
    model = fit(docs, VOCABULARY)
    assert [(r.lang_pred, r.score) for r in predict(docs, model).collect()] == [(language.UNKNOWN, 0.0)]
    assert predict(docs.limit(0), model).collect() == []
