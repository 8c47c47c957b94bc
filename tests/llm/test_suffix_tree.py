"""Scores and counts compared with a model that counts directly, and the model with the base on held-out text."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from ledgerlight.llm import suffix_tree
from ledgerlight.llm.language import held_out
from ledgerlight.llm.suffix_tree import LEAST_COUNT, LEAST_GAIN, SMOOTHING, codes_of, run_counts, runs_of, score, tokens_of
from tests.llm.documents import SCHEMA, prose, rows

TEXTS = [(k, prose(k, 40 + k)) for k in range(30)]
TEXTS += [(40, None), (41, ""), (42, " \n"), (43, "The THE the"), (43, "The THE the"), (None, "É é\x0bthe"), (44, prose(3, 60_000)), (45, "y" * 80_000)]


def slow_counts(texts, length: int = 1) -> Counter:
    grams = Counter()
    for _, t in texts:
        own = tokens_of(t and t.encode())
        grams.update(tuple(own[i : i + length]) for i in range(len(own) - length + 1))
    return grams


class SlowTree:
    """The suffix tree with plain dictionaries."""

    def __init__(self, texts):
        counts = [slow_counts(texts, k) for k in (1, 2, 3)]
        self.words, once = counts[0], sum(n == 1 for n in counts[0].values())
        self.size, self.unseen = self.words.total() + once + 1, once + 1
        self.kept: dict = {}
        for length in (1, 2):
            after = defaultdict(dict)
            for gram, n in counts[length].items():
                if n >= 2 and counts[length - 1][gram[:-1]] >= LEAST_COUNT:
                    after[gram[:-1]][gram[-1]] = n
            found = {}
            for context, own in after.items():
                total = counts[length - 1][context]
                rest, size = total - sum(own.values()), total + SMOOTHING
                share = (rest + SMOOTHING) / size
                gain = sum(n * math.log2(n / size / self.p(context[1:], w) + share) for w, n in own.items()) + rest * math.log2(share)
                if gain >= LEAST_GAIN:
                    found[context] = own, size, share
            self.kept |= found

    def p(self, context: tuple, word: bytes) -> float:
        if not context:
            return (self.words[word,] or self.unseen) / self.size
        shorter = self.p(context[1:], word)
        if context not in self.kept:
            return shorter
        own, size, share = self.kept[context]
        return own.get(word, 0) / size + share * shorter

    def score(self, text: str | None) -> float:
        own = tokens_of(text and text.encode())
        return sum(math.log10(self.p(tuple(own[max(0, i - 2) : i]), w)) for i, w in enumerate(own))


@pytest.mark.parametrize("shared", [2_000_000, 300, 0])
def test_scores_follow_their_definition(spark, monkeypatch, shared):
    monkeypatch.setattr(suffix_tree, "SHARED", shared)
    texts = [*TEXTS, *[(100 + k, "once upon a time there was once a time " + prose(k, 30)) for k in range(60)]]
    training = texts[::2]
    c = slow_counts(training)
    n, v = c.total(), len(c)
    tree = SlowTree(training)
    assert {len(context) for context in tree.kept} == {1, 2}
    want = []
    for i, t in texts:
        own = tokens_of(t and t.encode())
        base = sum(math.log10((c[w,] + 1) / (n + v + 1)) for w in own)
        want.append((i, len(own), sum(c[w,] > 0 for w in own), n, round(base, 4), round(tree.score(t), 4)))
    got = score(spark.createDataFrame(rows(texts), SCHEMA).repartition(4), spark.createDataFrame(rows(training), SCHEMA)).collect()
    got = [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4), round(r.score, 4)) for r in got]
    for one, other in zip(sorted(got, key=repr), sorted(want, key=repr), strict=True):
        assert one[:4] == other[:4]
        assert one[4:] == pytest.approx(other[4:], abs=2e-4)


def test_contexts_count_however_small_their_share(spark):
    """A phrase seen 30 times is learned from a corpus of half a million words."""
    phrase = "zig zag zog"
    training = [(k, f"{phrase} {prose(k, 20)}") for k in range(30)] + [(100 + k, "zog") for k in range(30)]
    training += [(1000 + k, prose(k, 25_000)) for k in range(20)]
    texts = spark.createDataFrame(rows([(1, phrase), (2, "zag zig zog")]), SCHEMA)
    right, wrong = (r.score for r in score(texts, spark.createDataFrame(rows(training), SCHEMA)).orderBy("doc_id").collect())
    assert right > wrong + 5


@pytest.mark.parametrize("length", [1, 2, 3])
def test_run_counts_are_true(spark, monkeypatch, length):
    monkeypatch.setattr(suffix_tree, "KEPT_RUNS", 1000)
    want = {}
    for gram, n in slow_counts(TEXTS, length).items():
        codes = codes_of(list(gram))
        parts = [codes] if length == 1 else [codes, codes[:-1], codes[1:]]
        want[tuple(int(runs_of(p, len(p))[0][0]) for p in parts)] = n
    got = run_counts(spark.createDataFrame(rows(TEXTS), SCHEMA), length).collect()
    assert {tuple(r)[:-1]: r.n for r in got} == want


def test_probabilities_sum_to_one(spark):
    training = rows([(k, "a b a c a b d . . a b") for k in range(40)] + [(99, "e f")])
    words = ["a", "b", "c", "d", ".", "e", "f", "unknown"]
    starts = ["a", "b", "a b", ". a", "e f", "none"]
    texts = [(k, t) for k, t in enumerate(dict.fromkeys([*starts, *(f"{s} {w}" for s in starts for w in words)]))]
    docs = spark.createDataFrame(training, SCHEMA)
    got = {r.doc_id: r.score for r in score(spark.createDataFrame(rows(texts), SCHEMA), docs).collect()}
    tree = SlowTree([(r[0], r[1]) for r in training])
    assert len(tree.kept) > 3
    for k, text in texts:
        assert got[k] == pytest.approx(tree.score(text))
    for start in starts:
        before = tuple(start.encode().split())
        assert math.fsum(tree.p(before, w) for w in [*(w.encode() for w in words), b"\n"]) == pytest.approx(1)


def test_held_out_texts_score_better_than_the_base(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = score(docs.where(held_out(docs["doc_id"], 7)), docs.where(~held_out(docs["doc_id"], 7))).collect()
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame(rows(TEXTS[:2]), SCHEMA), spark.createDataFrame([], SCHEMA)
    assert score(none, docs).collect() == []
    got = score(docs, none).first()
    assert (got.n_known, got.train_tokens, got.base_score) == (0, 0, 0.0)
