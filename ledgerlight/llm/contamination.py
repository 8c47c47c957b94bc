"""Benchmark passages inside documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words (an item shorter
than one window is a window of its own), and a document is contaminated where
a whole window occurs. To find occurrences without trying every window
everywhere:

* a window is the set of its word shingles; a first pass counts how often each
  benchmark shingle occurs in the whole corpus;
* a document that contains a window contains all its shingles, so it is enough
  to look for one, its necessary prefix when shingles are ordered by rarity:
  the rarest. Windows with a shingle that occurs nowhere are done at once;
* where that shingle occurs, its place in the window says where the window
  would begin; it must lie within the document, and the words are compared.

Benchmark words are broadcast in blocks of bounded size; documents pass once
for each block, which is once for all but enormous benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ledgerlight.session import checkpoint_dir, ship_package

# Maps A-Z to a-z and every other ASCII character but digits and letters to a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


def shingle_codes(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and codes of the shingles made of known words only (ids above 0)."""
    if len(ids) < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    known = ids > 0
    whole = known[: len(ids) - size + 1].copy()
    for k in range(1, size):
        whole &= known[k : len(ids) - size + 1 + k]
    starts = np.flatnonzero(whole)
    codes = np.zeros(len(starts), np.uint64)
    for k in range(size):
        codes = codes * FACTOR + ids[starts + k].astype(np.uint64)
    return starts, codes


@dataclass
class Windows:
    """Distinct windows of one length: word ids, shingle size, and the items that hold each."""

    words: np.ndarray
    size: int
    items: list[list[int]]
    prefix: np.ndarray | None = None  # sorted codes of the rarest shingles
    window: np.ndarray | None = None  # the window of each
    place: np.ndarray | None = None  # the shingle's place in it


class Index:
    """Windows of a block of benchmark items, by length."""

    def __init__(self, items: list[tuple], window: int, shingle: int):
        self.item_ids = [i for i, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        found: dict[int, dict[tuple, list[int]]] = {}
        for at, (_, text) in enumerate(items):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            length = min(window, len(ids))
            for start in range(len(ids) - length + 1 if length else 0):
                holders = found.setdefault(length, {}).setdefault(tuple(ids[start : start + length]), [])
                if not holders or holders[-1] != at:
                    holders.append(at)
        self.windows = [
            Windows(np.array(list(w), np.int32), min(shingle, n), list(w.values())) for n, w in sorted(found.items())
        ]
        self.codes = {}
        for w in self.windows:
            codes = np.concatenate([shingle_codes(row, w.size)[1] for row in w.words])
            self.codes[w.size] = np.union1d(self.codes.get(w.size, np.empty(0, np.uint64)), codes)

    def ids(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))

    def choose_prefixes(self, counts: dict[int, np.ndarray]) -> None:
        """Keep each window's rarest shingle; windows with one that never occurs are dropped."""
        for w in self.windows:
            codes = np.array([shingle_codes(row, w.size)[1] for row in w.words])
            often = counts[w.size][np.searchsorted(self.codes[w.size], codes)]
            place = often.argmin(axis=1)
            possible = np.flatnonzero(often.min(axis=1))
            prefix = codes[possible, place[possible]]
            order = np.argsort(prefix, kind="stable")
            w.prefix, w.window, w.place = prefix[order], possible[order], place[possible][order]

    def occurrences(self, ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item position, first word, word after the last) of every window in a document, joined up per item."""
        starts_of: dict[int, list] = {}
        for w in self.windows:
            if not len(w.prefix):
                continue
            length = w.words.shape[1]
            at, codes = shingle_codes(ids, w.size)
            low = np.searchsorted(w.prefix, codes, "left")
            n = np.searchsorted(w.prefix, codes, "right") - low
            hit = np.repeat(np.flatnonzero(n), n[n > 0])
            nth = np.arange(len(hit)) - np.repeat(np.cumsum(n[n > 0]) - n[n > 0], n[n > 0])
            entry = low[hit] + nth
            start, window = at[hit] - w.place[entry], w.window[entry]
            inside = (start >= 0) & (start + length <= len(ids))
            start, window = start[inside], window[inside]
            same = (ids[start[:, None] + np.arange(length)] == w.words[window]).all(axis=1)
            for s, v in zip(start[same].tolist(), window[same].tolist(), strict=True):
                for item in w.items[v]:
                    starts_of.setdefault(item, []).append((s, s + length))
        for item, spans in starts_of.items():
            first, last = None, None
            for s, e in sorted(spans):
                if last is None or s > last:
                    if last is not None:
                        yield item, first, last
                    first, last = s, e
                last = max(last, e)
            yield item, first, last


def _shingle_counts(docs: DataFrame, index) -> dict[int, np.ndarray]:
    """How often each benchmark shingle occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        counts = {size: np.zeros(len(codes), np.int64) for size, codes in own.codes.items()}
        for batch in batches:
            for text in batch.column("text"):
                ids = own.ids(words_of(text.as_py()))
                for size, known in own.codes.items():
                    codes = shingle_codes(ids, size)[1]
                    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                    np.add.at(counts[size], at[known[at] == codes], 1)
        for size, n in counts.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), size, np.int32)), pa.array(at), pa.array(n[at])], ["size", "at", "n"]
            )

    rows = docs.mapInArrow(run, "size int, at long, n long").groupBy("size", "at").agg(F.sum("n").alias("n")).collect()
    total = {size: np.zeros(len(codes), np.int64) for size, codes in index.value.codes.items()}
    for r in rows:
        total[r["size"]][r["at"]] = r["n"]
    return total


def benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    shingle: int = 5,
    block_bytes: int = 64 << 20,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``n_words`` and ``spans``: the word ranges that benchmark windows cover.

    ``spans`` holds structs (``start``, ``stop``, ``item_id``), the ranges of
    one item joined where they touch. ``benchmark`` has ``item_id`` and
    ``text``. Null texts have no words and items without words no windows.
    Rows come back as often as they occur, with the columns named in ``keep``
    (all by default); columns of ``docs`` called ``n_words`` or ``spans`` are
    replaced.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    item_type = benchmark.schema["item_id"].dataType
    span = StructType(
        [StructField("start", IntegerType()), StructField("stop", IntegerType()), StructField("item_id", item_type)]
    )
    own = [c for c in docs.columns if c not in ("n_words", "spans")]
    keep = own if keep is None else keep
    out = docs.select(*own, F.lit(0).cast("long").alias("n_words"), F.array().cast(ArrayType(span)).alias("spans"))
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [(r[0], r[1]) for r in part.select("item_id", F.col("text").cast("binary")).distinct().collect()]
        index = Index(items, window, shingle)
        index.choose_prefixes(_shingle_counts(texts, spark.sparkContext.broadcast(index)))
        if block:
            out = out.checkpoint()
        last = block == blocks - 1
        out = _mark(out, spark.sparkContext.broadcast(index), keep if last else own)
    return out


def _mark(docs: DataFrame, index, keep: list[str]) -> DataFrame:
    schema = docs.select(*keep, "n_words", "spans").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        for batch in batches:
            n_words, spans = [], []
            for text, before in zip(batch.column("text").cast(pa.binary()), batch.column("spans"), strict=True):
                ids = own.ids(words_of(text.as_py()))
                n_words.append(len(ids))
                new = [{"start": a, "stop": b, "item_id": own.item_ids[i]} for i, a, b in own.occurrences(ids)]
                spans.append((before.as_py() or []) + new if new else before.as_py())
            kind = batch.schema.field("spans").type
            columns = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_words, pa.int64()), pa.array(spans, kind)], schema.names
            )

    return docs.mapInArrow(run, schema)


def covered_words(spans: Column) -> Column:
    """Number of words in the union of ``spans``."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("words"))
    add = lambda a, s: F.struct(
        F.greatest(a["reach"], s["stop"]).alias("reach"),
        (a["words"] + F.greatest(F.lit(0), s["stop"] - F.greatest(a["reach"], s["start"]))).alias("words"),
    )
    return F.aggregate(F.array_sort(spans), start, add, lambda a: a["words"])


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """At least one word in twenty lies in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per document: words, words inside benchmark windows, the items found, and the verdict.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (distinct, null
    ids left out) and ``contaminated``. See ``benchmark_spans`` for odd rows.
    """
    found = benchmark_spans(docs.select("doc_id", "text"), benchmark, window, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        covered_words(F.col("spans")).alias("n_hit"),
        F.array_compact(F.array_distinct("spans.item_id")).alias("item_ids"),
    ).withColumn("contaminated", is_contaminated(F.col("n_words"), F.col("n_hit")))


def without_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` without contaminated documents, all columns as they came."""
    packed = docs.select(F.struct("*").alias("doc"), "text")
    found = benchmark_spans(packed, benchmark, window, keep=["doc"])
    return found.where(~is_contaminated(F.col("n_words"), covered_words(F.col("spans")))).select("doc.*")
