"""Exact copies of documents, found by content-defined chunk recipes.

A text is cut into chunks where its own sentences end, so equal passages give
equal chunks wherever they stand. Every chunk gets a short identifier, the
leading part of its SHA-256 digest, and a document is described by its recipe:
the ordered list of its chunks' identifiers. Documents with equal recipes are
equal texts. Only identifiers are shuffled; a long text never leaves the task
that reads it.

Short identifiers stand for whole chunks only if no two different chunks share
one. ``identifier_length`` verifies that on the distinct digests of the whole
corpus and returns a longer prefix where a clash shows up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.session import checkpoint_dir

# Runs of white space other than one single space; each becomes one space.
SPACE_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# A chunk ends with the first sentence end after 512 characters, or at 8192.
CHUNK = r"(?s).{512,8190}?[.!?;]\x20|.{1,8192}"

# Hex digits of an identifier, shortest first; 64 is the whole digest.
IDENTIFIER_LENGTHS = (16, 32, 64)


def normalised(text: Column) -> Column:
    """Text with every run of white space turned into one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def chunk_digests(text: Column) -> Column:
    """SHA-256 digests of a text's chunks, in order; none for an empty text."""
    return F.transform(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)), lambda c: F.sha2(c, 256))


def identifier_length(digests: DataFrame, lengths: tuple[int, ...] = IDENTIFIER_LENGTHS) -> int:
    """The first length whose prefixes tell all distinct digests apart.

    ``digests`` has one column ``digest``. The last length must be that of the
    whole digest, which needs no check.
    """
    for length in lengths[:-1]:
        prefix = F.substring("digest", 1, length)
        clashes = digests.distinct().groupBy(prefix).count().where("count > 1")
        if clashes.isEmpty():
            return length
    return lengths[-1]


def exact_copies(docs: DataFrame, lengths: tuple[int, ...] = IDENTIFIER_LENGTHS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its group of equal texts.

    Texts are equal when they are identical after white-space normalisation.
    Returns ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text).

    Null and empty texts are equal to each other. Null ids come last, so such a
    row stays only if its group has no id at all. Of rows that repeat both id
    and text exactly one is kept. Other columns are ignored; an empty table
    gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    text = normalised(F.col("text"))
    rows = (
        docs.select("doc_id", text.alias("text"))
        .select(
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            chunk_digests(F.col("text")).alias("digests"),
            F.monotonically_increasing_id().alias("row"),
        )
        .checkpoint()
    )
    length = identifier_length(rows.select(F.explode("digests").alias("digest")), lengths)
    recipe = F.array_join(F.transform("digests", lambda d: F.substring(d, 1, length)), "")
    # Joining on more than the grouping key gives the join shuffles of its own,
    # which adaptive execution can split where one text has very many copies.
    rows = rows.select("doc_id", "text_sha256", "row", recipe.alias("recipe"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    groups = (
        rows.groupBy("recipe")
        .agg(first.alias("first"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .withColumn("hash", F.xxhash64("recipe"))
    )
    alone = F.col("group_size").isNull()
    return rows.withColumn("hash", F.xxhash64("recipe")).join(groups, ["hash", "recipe"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without exact copies, all columns as they came.

    The row that stays is the one ``exact_copies`` marks as kept.
    """
    kept = exact_copies(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").alias("_id"), F.sha2(normalised(F.col("text")), 256).alias("_sha")
    )
    same = F.expr("l._id <=> r._id AND l._sha = r._sha")
    left = rows.alias("l").join(kept.alias("r"), same, "left_semi")
    return left.dropDuplicates(["_id", "_sha"]).select("doc.*")
