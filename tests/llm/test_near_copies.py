"""SimHash groups compared with all pairs of fingerprints."""

from __future__ import annotations

import random
import re

import xxhash

from ledgerlight.llm.near_copies import fingerprint, grid_points, links, near_copies, segment_counts, without_near_copies
from pyspark.sql import functions as F
from tests.llm.documents import SCHEMA, prose, rows


def slow_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: list[int], distance: int = 2) -> list[int]:
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_fingerprint_follows_its_definition():
    for text in (None, "", " \n", "One", "Ünd zwei", "a b c", "A\x0bB c\x85d e", prose(3, 900), "la " * 50_000):
        assert fingerprint(text and text.encode()) % (1 << 64) == slow_fingerprint(text)


def test_grid_distance_never_exceeds_bit_distance(spark):
    rng = random.Random(2)
    codes = [rng.getrandbits(64) - (1 << 63) for _ in range(50)] + [0, -1, 1, -(1 << 63)]
    got = spark.createDataFrame([(c,) for c in codes], "c long").select(
        "c", segment_counts(F.col("c")).alias("n"), grid_points(segment_counts(F.col("c"))).alias("near")
    )
    for r in got.collect():
        unpack = lambda v: [v >> s & 3 for s in range(0, 64, 2)]
        counts = [(r.c >> s & 3).bit_count() for s in range(0, 64, 2)]
        assert unpack(r.n) == counts
        assert sorted(sum(abs(a - b) for a, b in zip(unpack(p), counts, strict=True)) for p in r.near) == [0] + [1] * (
            len(r.near) - 1
        )
        assert len(set(r.near)) == 1 + sum(2 if n == 1 else 1 for n in counts)


def test_links_connect_exactly_what_all_pairs_connect(spark):
    rng = random.Random(7)
    prints = {0, -1}
    for _ in range(25):
        base = rng.getrandbits(64)
        for _ in range(12):  # a random walk: neighbours are close, ends are far apart
            for _ in range(rng.randint(1, 3)):
                base ^= 1 << rng.randrange(64)
            prints.add(base - (1 << 64) if base >> 63 else base)
    prints = sorted(prints)
    found = links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert all(((r.src ^ r.dst) % (1 << 64)).bit_count() <= 2 for r in found)
    label = {p: i for i, p in enumerate(prints)}
    for _ in prints:
        for r in found:
            label[r.src] = label[r.dst] = min(label[r.src], label[r.dst])
    assert [label[p] for p in prints] == components([p % (1 << 64) for p in prints])


def test_near_copies_of_documents(spark):
    base = prose(5, 3000).split()
    texts = [(100 + k, " ".join(base[:k] + ["changed"] + base[k + 1 :])) for k in range(12)]
    texts += [(50 + k, prose(20 + k, 60)) for k in range(10)]
    texts += [(7, None), (6, ""), (5, "\n"), (120, texts[0][1]), (120, texts[0][1]), (None, prose(99, 40))]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    got = near_copies(docs).collect()
    assert len(got) == len(texts)
    prints = [slow_fingerprint(t) for _, t in texts]
    label = components(prints)
    smallest = {g: min((texts[i][0] for i in range(len(texts)) if label[i] == g and texts[i][0] is not None), default=None) for g in label}
    want = [(texts[i][0], f"{prints[i]:016x}", smallest[label[i]]) for i in range(len(texts))]
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=repr) == sorted(want, key=repr)
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=repr) == sorted(set(smallest.values()), key=repr)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).collect() == []
