"""Exact copies compared with grouping by the normalised text itself."""

from __future__ import annotations

import hashlib
import re

from ledgerlight.llm.copies import exact_copies, identifier_length, without_copies
from tests.llm.documents import SCHEMA, prose, rows

LONG = prose(1, 30_000)
TEXTS = [
    (5, "one two"),
    (3, "one \n two"),
    (3, "one \n two"),
    (9, "one two "),
    (None, "one\ttwo"),
    (4, None),
    (2, ""),
    (7, " \n"),
    (8, " "),
    (10, LONG),
    (1, LONG.replace(" ", "\r\n", 50)),
    (11, LONG + "."),
    (12, LONG[1:]),
    (None, "no id"),
    (None, "no id"),
    (13, "x" * 50_000),
    (14, "x" * 50_000),
    (15, "x" * 49_999),
]


def expected(texts):
    norm = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in texts]
    groups: dict[str, list] = {}
    for i, t in norm:
        groups.setdefault(t, []).append(i)
    first = {t: min(ids, key=lambda i: (i is None, i)) for t, ids in groups.items()}
    return sorted(
        ((i, first[t], len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in norm), key=repr
    )


def test_groups_equal_those_of_whole_texts(spark):
    docs = spark.createDataFrame(rows(TEXTS), SCHEMA)
    for lengths in ((16, 64), (1, 2, 64)):  # identifiers of one digit clash and must be widened
        got = exact_copies(docs, lengths).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == expected(TEXTS)
        kept = [(r.doc_id, r.text_sha256) for r in got if r.kept]
        assert len(kept) == len({sha for _, sha in kept}) == len({r.text_sha256 for r in got})
        assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_identifiers_grow_until_they_are_unique(spark):
    digests = spark.createDataFrame([("aabb",), ("aacc",), ("aabb",)], "digest string")
    assert identifier_length(digests, (2, 3, 4)) == 3
    assert identifier_length(digests, (1, 2, 4)) == 4


def test_filter_keeps_all_columns_and_one_row_per_text(spark):
    docs = spark.createDataFrame(rows(TEXTS), SCHEMA)
    left = without_copies(docs)
    assert left.columns == docs.columns
    got = [(r.doc_id, re.sub(r"\s+", " ", r.text or "")) for r in left.collect()]
    assert sorted(got, key=repr) == sorted({(e[1], t) for e, t in _by_text()}, key=repr)


def _by_text():
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in TEXTS]
    by_sha = {e[3]: e for e in expected(TEXTS)}
    return [(by_sha[hashlib.sha256(t.encode()).hexdigest()], t) for t in norm]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_copies(docs).collect() == []
    assert without_copies(docs).collect() == []
