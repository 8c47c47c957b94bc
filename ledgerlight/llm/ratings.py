"""Document quality by ordinal regression on graded ratings.

Ratings are ordered grades, and one set of weights on hashed words places every
text on a line; ordered thresholds cut the line into grades (a cumulative-link,
or proportional-odds, model). That gives a text's expected grade and the
probability that it reaches a given grade, by which texts are selected.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from ledgerlight.session import ship_package

BUCKETS = 1 << 22
# Tokens get a weight if they occur in so many rated texts, and if those texts'
# mean grade is so many standard errors away from that of all.
LEAST_TEXTS, LEAST_ERRORS = 5, 4.5
# Weights of words kept by a task before it starts over.
KEPT_WORDS = 500_000
# Bytes of a word's beginning.
STEMS = (4, 5, 6)
TOKENS = re.compile(rb"[a-z\x80-\xff]+|[^a-z\x80-\xff\x09-\x0d\x20]+")


def bucket(token: bytes) -> int:
    return zlib.crc32(token) % BUCKETS


def features(text: bytes | None) -> set[bytes]:
    """What weights attach to, each once a text.

    Words and symbol runs, the beginnings of longer words (which a word's other
    forms share), and tenths of how many tokens are symbols, new, and repeated
    at once.
    """
    tokens = TOKENS.findall((text or b"").lower())
    found = set(tokens)
    distinct = len(found)
    if n := len(tokens):
        symbols = sum(1 for t in tokens if not (t[0] >= 128 or 97 <= t[0] <= 122))
        again = sum(map(bytes.__eq__, tokens, tokens[1:]))
        found |= {b"\1" + t[:size] for t in found for size in STEMS if len(t) > size}
        found |= {b"\0%b%d" % (name, 10 * k // n) for name, k in ((b"s", symbols), (b"n", distinct), (b"r", again))}
    return found


@dataclass
class Model:
    """Weights of hashed tokens and the thresholds between ``len(thresholds) + 1`` grades."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def token_weight(self, token: bytes) -> float:
        own = bucket(token)
        at = int(np.searchsorted(self.buckets, own))
        return float(self.weights[at]) if at < len(self.buckets) and self.buckets[at] == own else 0.0

    def tails(self, place: float) -> np.ndarray:
        """Probabilities of reaching grade 1, 2 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - place, -50, 50)))


def fit_model(texts: list[np.ndarray], grades: np.ndarray, steps: int = 200, decay: float = 5e-5) -> Model:
    """Maximum likelihood by gradient steps with momentum scaling (Adam) over hashed texts."""
    top = int(grades.max(initial=1))
    known, columns = np.unique(np.concatenate([*texts, np.empty(0, np.int64)]), return_inverse=True)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    count = np.bincount(columns, minlength=len(known))
    apart = np.bincount(columns, (grades - grades.mean() if len(grades) else grades)[rows], len(known))
    telling = (count >= LEAST_TEXTS) & (np.abs(apart) >= LEAST_ERRORS * np.sqrt(count) * (grades.std() if len(grades) else 0))
    rows, columns = rows[telling[columns]], (np.cumsum(telling) - 1)[columns[telling[columns]]]
    n, size = max(len(texts), 1), int(telling.sum())
    # Thresholds are the first one and positive gaps, so they stay ordered.
    p = np.concatenate([np.zeros(size), [-1.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1 if texts else 1):
        gaps = np.exp(p[size + 1 :])
        cuts = np.concatenate([[-np.inf], p[size] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        place = np.bincount(rows, p[columns], n)
        below, above = (1 / (1 + np.exp(np.clip(place - cuts[grades + k], -50, 50))) for k in (0, 1))
        # The likelihood is above - below; each side's slope is s (1 - s).
        chance = np.maximum(above - below, 1e-12)
        lower, upper = below * (1 - below) / chance, above * (1 - above) / chance
        slope = np.empty_like(p)
        slope[:size] = np.bincount(columns, (upper - lower)[rows], size) / n + decay * p[:size]
        by_cut = (np.bincount(grades, lower, top + 2)[1 : top + 1] - np.bincount(grades + 1, upper, top + 2)[1 : top + 1]) / n
        slope[size] = by_cut.sum()
        slope[size + 1 :] = [by_cut[k:].sum() * g for k, g in enumerate(gaps, 1)]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        p -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    cuts = p[size] + np.concatenate([[0], np.cumsum(np.exp(p[size + 1 :]))])
    return Model(known[telling], p[:size], cuts)


def fit(rated: DataFrame, sample: int = 8000) -> Model:
    """Fit on at most ``sample`` rows of ``rated`` (``doc_id``, ``text``, ``grade`` from 0), in the order of a hash of the id.

    Rows without a grade or an id are left out.
    """
    ship_package(rated.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed = [sorted({bucket(t) for t in features(text.as_py())}) for text in batch.column("text")]
            own = [batch.column(c) for c in ("doc_id", "grade")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(hashed, pa.list_(pa.int64()))], ["doc_id", "grade", "buckets"])

    own = [StructField("grade", IntegerType()), StructField("buckets", ArrayType(LongType()))]
    schema = StructType([rated.schema["doc_id"], *own])
    known = rated.where("grade IS NOT NULL AND doc_id IS NOT NULL")
    ids = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most `sample` ids, so the texts stay where they are.
    texts = known.join(F.broadcast(ids), "doc_id", "left_semi").select(
        "doc_id", F.col("grade").cast("int").alias("grade"), F.col("text").cast("binary").alias("text")
    )
    chosen = texts.mapInArrow(run, schema).select("grade", "buckets").toArrow()
    return fit_model([np.array(b, np.int64) for b in chosen["buckets"].to_pylist()], np.array(chosen["grade"].to_pylist(), np.int64))


class _Weights(dict):
    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, token: bytes) -> float:
        if len(self) > KEPT_WORDS:
            self.clear()
        return self.setdefault(token, self.model.token_weight(token))


def rate(docs: DataFrame, model: Model, least_grade: int = 1) -> DataFrame:
    """Every row of ``docs`` with ``expected_grade``, ``tail`` and ``keep``.

    ``tail`` is the probability of at least ``least_grade``; texts with one of
    half or more are kept. Null and empty texts are rated by the thresholds
    alone. Only ``text`` decides; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(shared.value)
        for batch in batches:
            places = [sum(map(weights.__getitem__, features(t.as_py()))) for t in batch.column("text")]
            tails = np.array([shared.value.tails(p) for p in places]).reshape(len(places), -1)
            tail = tails[:, least_grade - 1]
            arrays = [pa.array(x) for x in (tails.sum(axis=1), tail, tail >= 0.5)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], schema.names)

    fields = [("expected_grade", DoubleType()), ("tail", DoubleType()), ("keep", BooleanType())]
    schema = StructType([docs.schema["doc_id"], *(StructField(n, t) for n, t in fields)])
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)
