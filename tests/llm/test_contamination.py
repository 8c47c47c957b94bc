"""Benchmark windows compared with a search of every window in every document."""

from __future__ import annotations

import re

import pytest

from ledgerlight.llm.contamination import contamination, without_contamination
from tests.llm.documents import SCHEMA, prose, rows

ITEMS = [(k, prose(k, 20 + k, vocabulary=60)) for k in range(8)]
ITEMS += [(3, ITEMS[3][1]), (20, "only four words here"), (21, "solo"), (22, None), (23, " .. "), (None, prose(77, 15)), (24, ITEMS[2][1])]
ITEMS += [(25, "the the the the the the the the the the the the the the the"), (26, "Ünïcode wörds 12")]


def cut(text: str, a: int, b: int) -> str:
    return " ".join(text.split()[a:b])


DOCS = [
    (1, prose(50, 200, 60) + " " + cut(ITEMS[1][1], 2, 17) + " " + prose(51, 40)),
    (2, cut(ITEMS[1][1], 0, 12) + " gap " + cut(ITEMS[1][1], 13, 25)),
    (3, "the " * 40),
    (4, "ONLY four\nwords -- here! " * 3),
    (5, None),
    (6, ""),
    (7, "solo " + prose(52, 400)),
    (8, ITEMS[2][1] + ITEMS[2][1]),
    (9, prose(53, 40_000) + " " + ITEMS[4][1].upper() + " " + prose(54, 9)),
    (10, "wörds ünïcode wörds 12 ünïcode wörds 12"),
    (10, "x solo x"),
    (10, "x solo x"),
    (None, cut(ITEMS[13][1], 1, 14)),
    (11, prose(77, 15)),
]


def slow(text: str | None) -> tuple[int, int, list]:
    words_of = lambda t: re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    )
    words, hit, items = words_of(text), set(), set()
    for item, t in ITEMS:
        own = words_of(t)
        size = min(13, len(own))
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if size else ()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in windows:
                hit.update(range(k, k + size))
                items.add(item)
    return len(words), len(hit), sorted(items - {None})


@pytest.mark.parametrize("block_bytes", [64 << 20, 300])
def test_every_document_agrees_with_the_search(spark, monkeypatch, block_bytes):
    from ledgerlight.llm import contamination as module

    spans = module.benchmark_spans
    monkeypatch.setattr(module, "benchmark_spans", lambda *a, **k: spans(*a, **k, block_bytes=block_bytes))
    docs = spark.createDataFrame(rows(DOCS), SCHEMA)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r.item_ids), r.contaminated) for r in contamination(docs, items).collect()), key=repr)
    want = []
    for i, text in DOCS:
        n, hit, found = slow(text)
        want.append((i, n, hit, found, hit > 0 and 20 * hit >= n))
    assert got == sorted(want, key=repr)
    left = without_contamination(docs, items)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=repr) == sorted((w[0] for w in want if not w[4]), key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame(rows(DOCS), SCHEMA)
    none = spark.createDataFrame([], "item_id long, text string")
    assert not any(r.n_hit or r.contaminated for r in contamination(docs, none).collect())
    assert contamination(spark.createDataFrame([], SCHEMA), none).collect() == []
