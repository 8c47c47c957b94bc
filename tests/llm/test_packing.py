"""Packing compared with whole-text tokenisation, capacities and the token count."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlight.llm.packing import Capacity, best_fit, pack
from ledgerlight.llm.tokens import WordIds
from tests.llm.documents import SCHEMA, prose, rows

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " \n", "Don't  stop it's 12.5%\x1c", "é ́x", "<|endoftext|> a<|startoftext|>b", "ΑΣ ΑΣ Σ", "漢字かな交じり文", "x" * 20_000]


def test_word_by_word_ids_equal_those_of_the_whole_text():
    whole, own = Tokenizer.from_file(PATH), WordIds(PATH)
    for text in [*ODD, prose(1, 5000), "\t".join(ODD)]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.of(text.encode()), "<u4").tolist() == ids


def first_fit(lengths: Counter, capacity: tuple) -> int:
    """Sequences that placing one piece at a time, longest first, into the first that has room takes."""
    left = np.empty((0, 3), np.int64)
    for length in sorted(lengths.elements(), reverse=True):
        need = np.array([length, 1, length * length])
        able = (left >= need).all(axis=1)
        if not able.any():
            left, able = np.vstack([left, capacity]), np.append(able, True)
        left[able.argmax()] -= need
    return len(left)


@pytest.mark.parametrize(
    "capacity",
    [
        Capacity(),
        Capacity(documents=3),
        Capacity(attention=2048 * 700, rule="dot"),
        Capacity(documents=5, attention=2048 * 900, weights=(1.0, 0.5, 0.5)),
    ],
)
def test_plan_respects_every_capacity(capacity):
    rng = random.Random(4)
    longest = int((capacity.attention or 2048**2) ** 0.5)
    lengths = Counter(min(longest, 1 + int(rng.paretovariate(0.8) * 60)) for _ in range(6000))
    plan = best_fit(dict(lengths), capacity)
    bins, runs = defaultdict(list), defaultdict(dict)
    for run in zip(plan.length, plan.rank, plan.per, plan.sequence, plan.offset, strict=True):
        runs[run[0]][run[1]] = run[2:]
    for length, n in lengths.items():
        starts = sorted(runs[length])
        for k in range(n):
            start = max(s for s in starts if s <= k)
            per, sequence, offset = runs[length][start]
            bins[sequence + (k - start) // per].append((offset + (k - start) % per * length, length))
    tokens, documents, attention = capacity.vector()
    assert sorted(bins) == list(range(plan.sequences))
    for items in bins.values():
        end = 0
        for offset, length in sorted(items):
            assert offset == end
            end += length
        assert end <= tokens and len(items) <= documents and sum(n * n for _, n in items) <= attention
    assert plan.sequences <= 1.01 * first_fit(lengths, (tokens, documents, attention))


def test_pieces_rebuild_every_document(spark):
    texts = [(k, t) for k, t in enumerate(ODD)] + [(20, None), (21, prose(2, 9000)), (21, "again"), (21, "again"), (None, "x y")]
    texts += [(100 + k, prose(k, 10 + 31 * k)) for k in range(60)]
    docs = spark.createDataFrame(rows(texts), SCHEMA).repartition(5)
    got = pack(docs, PATH, with_ids=True).collect()
    whole = Tokenizer.from_file(PATH)
    want = Counter()
    for i, t in texts:
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 2048):
            part = np.array(ids[k : k + 2048], "<u4")
            want[(i, k // 2048, k, len(part), zlib.crc32(part.tobytes()), tuple(part.tolist()))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)) for r in got) == want
    ends = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and len(ends) <= -(-sum(ends.values()) // 2048) + 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA), PATH).collect() == []
