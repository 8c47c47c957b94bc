"""Near copies of documents by SimHash fingerprints.

A document's fingerprint holds, for each of 64 bits, the majority among the
hashes of its word shingles; documents that share most shingles differ in few
bits. Two fingerprints are linked when they differ in at most two.

Finding those pairs works in two steps:

* Every fingerprint is mapped to the bit counts of its 32 two-bit segments.
  The Manhattan distance of two such vectors is never larger than the number
  of differing bits, so linked fingerprints lie at most two steps apart on
  the grid of vectors. Each fingerprint registers at its own grid point and at
  all points one step away; linked ones always meet at some point, and
  fingerprints that meet nobody (nearly all) are done.
* Where fingerprints meet, the bits decide: each lists the 64-bit codes of
  that grid point within one bit of itself. Two fingerprints share such a code
  exactly when they differ in at most two bits. At most 65 fingerprints share
  one code, and each is linked to the smallest of them, so a large family of
  near copies costs rows in proportion to its size, never pairs.

Connected components of the links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlight.operators.graph import min_labels
from ledgerlight.session import checkpoint_dir, ship_package

SEED = 42
# Shingles counted at once, which bounds the memory a long text takes.
BLOCK = 1 << 15

LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digest = partial(xxhash.xxh64_digest, seed=SEED)
    ones, n = np.zeros(64, np.int64), 0
    while block := b"".join(map(digest, islice(shingles, BLOCK))):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
        n += len(bits)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed 64 bits) of every document."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"]
            )

    schema = StructType([docs.schema["doc_id"], StructField("fingerprint", LongType())])
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def segment_counts(code: Column) -> Column:
    """Bit counts (0 to 2) of a 64-bit code's 32 two-bit segments, packed into 64 bits."""
    high, low = F.shiftrightunsigned(code, 1).bitwiseAND(F.lit(LOW_BITS)), code.bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _changed(value: Column, masks: list[int]) -> Column:
    """The value itself and the value with each mask's bits flipped."""
    flips = F.array(*(F.lit(_signed(m)).cast("long") for m in [0, *masks]))
    return F.transform(flips, lambda m: value.bitwiseXOR(m))


def grid_points(counts: Column) -> Column:
    """A packed count vector and all vectors at Manhattan distance one from it."""
    near = _changed(counts, [step << shift for shift in range(0, 64, 2) for step in (1, 3)])
    # A segment holds 0, 1 or 2 bits; flips that give it a 3 lie off the grid.
    return F.filter(near, lambda p: p.bitwiseAND(F.shiftrightunsigned(p, 1)).bitwiseAND(F.lit(LOW_BITS)) == 0)


def links(prints: DataFrame) -> DataFrame:
    """Links (``src``, ``dst``) between distinct fingerprints at most two bits apart.

    ``prints`` has one row per distinct ``fingerprint``. Not every close pair
    gets a link of its own, but any close pair is connected through links.
    """
    counts = segment_counts(F.col("fingerprint"))
    at_point = prints.select("fingerprint", F.explode(grid_points(counts)).alias("point"))
    met = at_point.withColumn("n", F.count("*").over(Window.partitionBy("point"))).where("n > 1")
    codes = F.filter(
        _changed(F.col("fingerprint"), [1 << bit for bit in range(64)]),
        lambda code: segment_counts(code) == F.col("point"),
    )
    shared = met.select("fingerprint", F.explode(codes).alias("code"))
    hub = F.min("fingerprint").over(Window.partitionBy("code"))
    pairs = shared.select(F.col("fingerprint").alias("src"), hub.alias("dst")).where("src != dst")
    return pairs.distinct().where("bit_count(src ^ dst) <= 2")


def near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints that differ in at most two bits; equal fingerprints
    are linked too. Texts without words (null, empty, white space) have
    fingerprint zero and form a group like any other. A null id never names a
    group unless the group has no other. Repeated rows are returned as often
    as they occur; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle_words).checkpoint()
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).checkpoint()
    groups = min_labels(links(firsts.select("fingerprint"))).select(F.col("node").alias("fingerprint"), "label")
    linked = firsts.join(groups, "fingerprint", "left")
    smallest = linked.where("label IS NOT NULL").groupBy("label").agg(F.min("first_id").alias("group_id"))
    owners = (
        linked.where("n > 1 OR label IS NOT NULL")
        .join(smallest, "label", "left")
        .select("fingerprint", F.coalesce("group_id", "first_id").alias("owner"))
    )
    return rows.join(owners, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("owner", "doc_id").alias("component_id"),
    )


def without_near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies: the smallest id.

    All columns come as they were. Of rows that repeat both id and text one stays.
    """
    groups = near_copies(docs, shingle_words)
    kept = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("_id"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_id"), F.sha2("text", 256).alias("_sha"))
    left = rows.alias("l").join(kept.alias("r"), F.expr("l._id <=> r._id"), "left_semi")
    return left.dropDuplicates(["_id", "_sha"]).select("doc.*")
