"""Language-model scores from a probabilistic suffix tree over words.

The tree predicts the next word from the words before it. A context is kept
only if the words after it are distributed differently enough from those after
the context one word shorter; elsewhere the shorter one decides. Each context
smooths its distribution with that of the next shorter one, down to the words'
own shares of the corpus, where all words that training never saw count as one.

Contexts and followers are Spark tables that grow with the corpus. The log
probability of a text is a sum of one weight for each run of words in it:

- a word weighs its root probability;
- a kept context weighs the share it leaves to the shorter one;
- a follower of a kept context weighs what its own count adds to that.

So a text's runs are joined with the table of weights and summed. The most
frequent runs are also broadcast, which spares most look-ups and keeps any one
key of the join small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ledgerlight.session import checkpoint_dir, ship_package

# Words of context at most.
DEPTH = 2
# Occurrences from which a run of words may be a context. Followers seen once
# count towards the share of the shorter context.
LEAST_COUNT = 10
# Bits that a context must save, in all, over the one a word shorter.
LEAST_GAIN = 50.0
# Weight of the shorter context's distribution, in observations.
SMOOTHING = 5.0
# Weights that are broadcast, at most.
SHARED = 2_000_000
# Words and runs a task holds before it starts over or passes them on.
KEPT_WORDS, KEPT_RUNS = 500_000, 2_000_000
# 64-bit cells of the filter that spares look-ups; it never hides an entry.
CELLS = 1 << 21

# The end of a text is a token of its own; no word contains a line break.
END = b"\n"
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def tokens_of(text: bytes | None) -> list[bytes]:
    """A text's words, A-Z lower-cased, and the end token."""
    return [*(text or b"").lower().split(), END]


class _Codes(dict):
    """Words to odd 64-bit hash codes."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        return self.setdefault(word, int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True) | 1)


_CODES = _Codes()


def codes_of(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_CODES.__getitem__, tokens), np.int64, len(tokens))


def runs_of(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the runs of ``length`` words from each position on, and which of them lie within one text."""
    run, within, end = codes, np.ones(len(codes), bool), _CODES[END]
    for k in range(1, length):
        run = ((run[:-1].view(np.uint64) * FACTOR + codes[k:].view(np.uint64)) | np.uint64(1)).view(np.int64)
        within = within[:-1] & (codes[k - 1 : -1] != end)
    return run, within


def _filter(runs: DataFrame) -> np.ndarray:
    """A bit for each code in ``run``; different codes may share one."""
    cell = F.shiftright("run", 7).bitwiseAND(F.lit(CELLS - 1)).alias("cell")
    bit = F.expr("shiftleft(1L, cast(shiftright(run, 1) & 63 as int))")
    found = runs.groupBy(cell).agg(F.bit_or(bit).alias("bits")).toArrow()
    cells = np.zeros(CELLS, np.int64)
    cells[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return cells


def _passes(cells: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (cells[(codes >> 7) & (CELLS - 1)] >> ((codes >> 1) & 63) & 1).astype(bool)


def run_counts(docs: DataFrame, length: int, contexts: DataFrame | None = None) -> DataFrame:
    """How often each run of ``length`` words occurs in all of ``docs``.

    Returns ``run`` and ``n``; for two words or more also ``context``, the run
    without its last word, and ``shorter``, the run without its first. Runs
    whose context is not in ``contexts`` may be left out.
    """
    names = ["run", "context", "shorter"][: 3 if length > 1 else 1]
    known = docs.sparkSession.sparkContext.broadcast(_filter(contexts)) if contexts is not None else None

    def merged(held: list[list[np.ndarray]]) -> list[np.ndarray]:
        *codes, n = (np.concatenate(c) for c in zip(*held, strict=True))
        order = np.argsort(codes[0])
        run = codes[0][order]
        first = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]])) if len(run) else order
        return [*(c[order[first]] for c in codes), np.add.reduceat(n[order], first) if len(run) else n]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                codes = codes_of([w for text in part.column("text") for w in tokens_of(text.as_py())])
                found, within = runs_of(codes, length)
                columns = [found]
                if length > 1:
                    shorter = runs_of(codes, length - 1)[0]
                    columns += [shorter[:-1], shorter[1:]]
                if known:
                    within &= _passes(known.value, columns[1])
                held.append([*(c[within] for c in columns), np.ones(np.count_nonzero(within), np.int64)])
                size += len(held[-1][0])
                if size > KEPT_RUNS:
                    held = [merged(held)]
                    size = len(held[0][0])
                    if size > KEPT_RUNS // 2:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, held[0])), [*names, "n"])
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, merged(held))), [*names, "n"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    counts = texts.mapInArrow(run, ", ".join(f"{c} long" for c in [*names, "n"]))
    return counts.groupBy(*names).agg(F.sum("n").alias("n"))


@dataclass
class Tree:
    """Weights of runs of words, and the sizes of the training text.

    ``weights`` has ``run``, ``n`` (its count in training), ``known`` (1 for
    words), ``base`` and ``score``. A run may have several rows, which add up.
    """

    weights: DataFrame
    total: int
    distinct: int
    unseen: float


def grow(training: DataFrame) -> Tree:
    """The suffix tree of a corpus."""
    words = run_counts(training, 1).checkpoint()
    total, distinct, once = words.agg(F.sum("n"), F.count("*"), F.count(F.when(F.col("n") == 1, 1))).first()
    size = (total or 0) + once + 1  # what occurs once tells how much is still unseen
    unseen = (once + 1) / size
    none = F.lit(0).alias("known"), F.lit(0.0).alias("base")
    n = F.col("n")
    weights = words.select("run", "n", F.lit(1).alias("known"), F.log10(n + 1).alias("base"), F.log10(n / size / unseen).alias("score"))
    # Each run's last word has probability p after the words before it.
    level = words.select("run", "n", (n / size).alias("p"))
    for length in range(1, DEPTH + 1):
        contexts = level.where(n >= LEAST_COUNT).select("run", "n")
        followers = run_counts(training, length + 1, contexts).where(n >= 2).checkpoint()
        totals = contexts.select(F.col("run").alias("context"), F.col("n").alias("total"))
        seen = followers.groupBy("context").agg(F.sum("n").alias("seen")).join(totals, "context")
        share = (F.col("total") - F.col("seen") + SMOOTHING) / (F.col("total") + SMOOTHING)
        seen = seen.select("context", "total", (F.col("total") - F.col("seen")).alias("rest"), share.alias("share"))
        shorter = level.select(F.col("run").alias("shorter"), F.col("p").alias("before"))
        # How much likelier than after the shorter context.
        ratio = n / (F.col("total") + SMOOTHING) / F.col("before") + F.col("share")
        found = followers.join(seen, "context").join(shorter, "shorter").withColumn("ratio", ratio)
        found = found.select("run", "context", "n", "total", "rest", "share", "before", "ratio").checkpoint()
        gain = F.sum(n * F.log2("ratio")) + F.first("rest") * F.log2(F.first("share"))
        kept = found.groupBy("context").agg(F.first("total").alias("n"), F.first("share").alias("share"), gain.alias("gain"))
        kept = kept.where(F.col("gain") >= LEAST_GAIN).select("context", "n", "share").checkpoint()
        found = found.join(kept.select("context", F.lit(True).alias("kept")), "context", "left")
        own = F.when(F.col("kept"), F.log10(F.col("ratio") / F.col("share"))).otherwise(0.0)
        weights = weights.union(found.select("run", "n", *none, own.alias("score")))
        weights = weights.union(kept.select("context", "n", *none, F.log10("share").alias("score")))
        level = found.select("run", "n", (F.col("before") * F.when(F.col("kept"), F.col("ratio")).otherwise(1.0)).alias("p"))
    return Tree(weights.checkpoint(), total or 0, distinct, unseen)


def _most_frequent(weights: DataFrame) -> tuple[int, list[np.ndarray]]:
    """The least count from which all weights are shared, and those, added up by run and sorted."""
    step = F.floor(8 * F.log2("n")).alias("step")
    least, rows = 1 << 62, 0
    for r in sorted(weights.groupBy(step).agg(F.min("n").alias("n"), F.count("*").alias("rows")).collect(), reverse=True):
        rows += r["rows"]
        if rows > SHARED:
            break
        least = r["n"]
    table = weights.where(F.col("n") >= least).drop("n").toArrow()
    runs, at = np.unique(table["run"].to_numpy(), return_inverse=True)
    return least, [runs, *(np.bincount(at, table[c].to_numpy(), len(runs)) for c in ("known", "base", "score"))]


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``) under a model of ``training`` (``text``).

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (add-one unigram) and ``score``
    (suffix tree), both as log10 probabilities of the whole text. A null text
    is empty and still has its end token. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    tree = grow(training)
    least, frequent = _most_frequent(tree.weights)
    longer = tree.weights.where((F.col("known") == 0) & (F.col("score") != 0))
    shared = spark.sparkContext.broadcast((frequent, _filter(longer)))
    unseen = math.log10(tree.unseen)
    fields = [("row", LongType()), ("run", LongType()), ("n_tokens", LongType())]
    fields += [("known", DoubleType()), ("base", DoubleType()), ("score", DoubleType())]
    schema = StructType([docs.schema["doc_id"], *(StructField(n, t) for n, t in fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with each document's sums, and one for each of its rarer runs."""
        (runs, *weights), cells = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                texts = [tokens_of(text.as_py()) for text in part.column("text")]
                n_tokens = np.array([len(t) for t in texts])
                codes, of = codes_of([w for t in texts for w in t]), np.repeat(np.arange(len(texts)), n_tokens)
                sums = [np.zeros(len(texts)), np.zeros(len(texts)), n_tokens * unseen]
                # Codes of runs are odd, so the even ones of these rows match none.
                rows, keys = [np.arange(len(texts))], [2 * (row + np.arange(len(texts)))]
                for length in range(1, DEPTH + 2):
                    own, within = runs_of(codes, length)
                    at = np.flatnonzero(within & _passes(cells, own) if length > 1 else within)
                    own, text = own[at], of[at]
                    place = np.minimum(np.searchsorted(runs, own), max(len(runs) - 1, 0))
                    found = runs[place] == own if len(runs) else np.zeros(len(own), bool)
                    for total, w in zip(sums, weights, strict=True):
                        total += np.bincount(text[found], w[place[found]], len(texts))
                    rows.append(text[~found])
                    keys.append(own[~found])
                rows, keys = np.concatenate(rows), np.concatenate(keys)
                first = pa.array([*range(len(texts))], pa.int64())
                ids = pa.concat_arrays([part.column("doc_id").take(first), pa.nulls(len(rows) - len(texts), part.column("doc_id").type)])
                rest = np.arange(len(rows)) >= len(texts)
                sums = [pa.array(np.resize(s, len(rows)), mask=rest) for s in (n_tokens, *sums)]
                yield pa.RecordBatch.from_arrays([ids, pa.array(row + rows), pa.array(keys), *sums], schema.names)
                row += len(texts)

    parts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)
    rarer = tree.weights.where((F.col("n") < least) & ((F.col("known") == 1) | (F.col("score") != 0)))
    rarer = rarer.groupBy("run").agg(*(F.sum(c).alias(f"{c}_more") for c in ("known", "base", "score")))

    def both(name: str):
        return F.sum(F.coalesce(name, f"{name}_more"))

    return (
        parts.join(rarer, "run", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            both("known").cast("long").alias("n_known"),
            both("base").alias("base"),
            both("score").alias("score"),
        )
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(tree.total).cast("long").alias("train_tokens"),
            (F.col("base") - F.col("n_tokens") * math.log10(tree.total + tree.distinct + 1)).alias("base_score"),
            "score",
        )
    )
