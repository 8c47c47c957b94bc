"""The manifest against a tree that a few lines of Python build leaf by leaf."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerlight.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, hash string, tree long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tampered(row):
    return row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0


def climb(nodes, at):
    """The last hash over ``nodes`` and the other members' hashes met from place ``at``."""
    met = []
    while len(nodes) > 1:
        start = at - at % 16
        met += nodes[start:at] + nodes[at + 1 : start + 16]
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at //= 16
    return nodes[0], met


def model(rows):
    order = lambda v: (v is not None, v if v is not None else 0)
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (order(r[0]), leaf(r))) for s in sources]
    leaves = [[leaf(r) for r in g] for g in groups]
    subroots = [climb(g, 0)[0] for g in leaves]
    root = climb(subroots, 0)[0]
    out = []
    for s, group in enumerate(groups):
        for i, r in enumerate(group):
            other = leaf((*r[:4], r[4] and "".join(c.lower() if "A" <= c <= "Z" else c for c in r[4]))) if tampered(r) else leaf(r)
            folded_subroot, met = climb(leaves[s][:i] + [other] + leaves[s][i + 1 :], i)
            folded, above = climb(subroots[:s] + [folded_subroot] + subroots[s + 1 :], s)
            out.append((r[0], leaf(r), subroots[s], root, digest(*met, *above), folded, folded == root))
    return out


def documents(n, source):
    texts = ["Ärger À LA Carte", "", None, "no capitals", "X" * 5000]
    return [(i, source, [None, "en"][i % 2], i % 7 or None, texts[i % 5], "clash", 9) for i in range(n)]


CASES = {
    "one leaf": documents(1, "a"),
    "one source": documents(40, "a"),
    "several levels": documents(300, "a") + documents(17, "é") + documents(16, None) + documents(1, "z"),
    "many sources": [(i, f"s{i % 19}", "fr", 1, "Text", "", 0) for i in range(60)] + [(99, "", "fr", 1, "Alone", "", 0)],
    "odd rows": documents(3, "a") * 2 + [(None, None, None, None, None, None, None)] * 2,
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_equals_a_tree_built_leaf_by_leaf(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = manifest.manifest(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(model(rows), key=repr)


def test_empty_table(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA), F.lit(False)).collect() == []
