"""Packing of documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the
sum of squared document lengths, what a block-diagonal mask computes). Pieces
are placed longest first, each into the open sequence that it fills best under
all three.

Only lengths matter for that choice, so it is made on the histogram of piece
lengths, which has at most as many rows as a sequence has tokens, however
large the corpus is. Sequences with equal contents so far are handled as one
class. The resulting plan says where the k-th piece of each length goes;
pieces learn their k from per-task counts, so no task sees more than its own.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ledgerlight.llm.tokens import word_ids
from ledgerlight.session import checkpoint_dir, ship_package

# Id after each document's own ids.
END = b"\0\0\0\0"


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how open sequences are ranked.

    ``documents`` and ``attention`` default to what ``tokens`` allows anyway.
    ``weights`` scale the three dimensions. ``rule`` is ``norm`` (the smallest
    remaining capacity wins) or ``dot`` (the best aligned with the piece wins).
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)


@dataclass
class Plan:
    """Runs of equal pieces: ``per`` of them go into each sequence from ``sequence`` on, from ``offset``."""

    length: list[int] = field(default_factory=list)
    rank: list[int] = field(default_factory=list)
    per: list[int] = field(default_factory=list)
    sequence: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)
    sequences: int = 0


def best_fit(lengths: dict[int, int], capacity: Capacity) -> Plan:
    """Place ``lengths`` (piece length to number of pieces), longest first."""
    full = capacity.vector()
    weights = np.array(capacity.weights) / full
    plan = Plan()
    left = np.empty((0, 3), np.int64)  # capacity left in each class of equal sequences
    first, size = np.empty(0, np.int64), np.empty(0, np.int64)
    for length in sorted(lengths, reverse=True):
        need = np.array([length, 1, length * length], np.int64)
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        todo, rank = lengths[length], 0
        while todo:
            fits = (left // need).min(axis=1)
            able = np.flatnonzero(fits)
            if len(able):
                after = (left[able] - fits[able, None] * need) * weights
                score = (after**2).sum(axis=1) if capacity.rule == "norm" else -(left[able] * weights) @ (need * weights)
                c = able[score.argmin()]
                per = int(fits[c])
            else:
                c, per = len(left), int((full // need).min())
                left, first = np.vstack([left, full]), np.append(first, plan.sequences)
                size = np.append(size, -(-todo // per))
                plan.sequences += int(size[c])
            filled, rest = min(todo // per, int(size[c])), 0
            if filled < size[c]:
                rest = todo - filled * per
            plan.length.append(length), plan.rank.append(rank), plan.per.append(per)
            plan.sequence.append(int(first[c])), plan.offset.append(int(full[0] - left[c, 0]))
            # The class falls apart into filled sequences, one with the rest, and untouched ones.
            parts = [(filled, per), (1 if rest else 0, rest), (int(size[c]) - filled - bool(rest), 0)]
            start, base, news = int(first[c]), left[c].copy(), []
            for n, items in parts:
                if n:
                    news.append((base - items * need, start, n))
                start += n
            left[c], first[c], size[c] = news[0]
            for vector, at, n in news[1:]:
                left, first, size = np.vstack([left, vector]), np.append(first, at), np.append(size, n)
            todo -= filled * per + rest
            rank += filled * per + rest
        room = (left > 0).all(axis=1)
        left, first, size = left[room], first[room], size[room]
    return plan


def pieces(docs: DataFrame, tokenizer: str, tokens: int = 2048, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document, at most ``tokens`` long.

    A document is its ids followed by id 0; null text counts as empty. Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked
    for, ``ids``; ``task`` and ``rank`` number pieces of one length in a task.
    """
    ship_package(docs.sparkSession)
    kinds = [("piece", IntegerType()), ("start", LongType()), ("length", LongType()), ("ids_crc32", LongType())]
    kinds += [("task", IntegerType()), ("rank", LongType())] + [("ids", ArrayType(IntegerType()))] * with_ids
    schema = StructType([docs.schema["doc_id"], *(StructField(n, t) for n, t in kinds)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, task, size = word_ids(tokenizer), Counter(), TaskContext.get().partitionId(), 4 * tokens
        for batch in batches:
            of, out, ids = [], [], []
            for row, text in enumerate(batch.column("text")):
                buffer = memoryview(words.of(text.as_py() or b"") + END)
                for k, at in enumerate(range(0, len(buffer), size)):
                    part = buffer[at : at + size]
                    length = len(part) // 4
                    of.append(row)
                    out.append((k, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
                    if with_ids:
                        ids.append(np.frombuffer(part, "<i4"))
            columns = np.array(out, np.int64).reshape(-1, 6).T
            arrays = [pa.array(c, pa.int32() if n in ("piece", "task") else pa.int64()) for (n, _), c in zip(kinds, columns, strict=False)]
            arrays += [pa.array(ids, pa.list_(pa.int32()))] * with_ids
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(of, pa.int64())), *arrays], schema.names)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer: str, capacity: Capacity | None = None, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    Documents longer than a sequence are cut into full pieces and a rest; all
    others stay whole. Sequences are filled without gaps. A null or empty text
    is one piece holding only the end id. Repeated rows are packed as often as
    they occur; other columns are ignored; an empty table gives no pieces.
    """
    capacity = capacity or Capacity()
    checkpoint_dir(docs.sparkSession)
    cut = pieces(docs, tokenizer, capacity.tokens, with_ids).checkpoint()
    # One row per task and length; the window below adds up tasks, not pieces.
    counts = cut.groupBy("length", "task").agg(F.count("*").alias("n")).checkpoint()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit(histogram, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = cut.join(bases, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("base")).drop("base", "task")
    return _placed(ranked, plan)


def _placed(ranked: DataFrame, plan: Plan) -> DataFrame:
    order = np.lexsort((plan.rank, plan.length))
    length, rank, per, sequence, offset = (
        np.array(x, np.int64)[order] for x in (plan.length, plan.rank, plan.per, plan.sequence, plan.offset)
    )
    # Runs by length and rank as one number; ranks stay below 2 ** 44.
    runs = (length << 44) + rank
    kept = [f for f in ranked.schema.fields if f.name != "rank"]
    schema = StructType([*kept, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, k = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(runs, (own << 44) + k, "right") - 1
            k = k - rank[at]
            places = [pa.array(sequence[at] + k // per[at]), pa.array(offset[at] + k % per[at] * own)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *places], schema.names)

    return ranked.mapInArrow(run, schema)
