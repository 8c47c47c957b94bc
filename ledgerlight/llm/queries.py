"""Corpus operators applied to landed tables: functions ``(spark, folder) -> DataFrame``.

The folder holds ``documents``, ``pages``, ``benchmark``, ``labels`` and
``conversations`` as Parquet. Every query reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm import (
    archives,
    contamination,
    copies,
    language,
    main_text,
    manifest,
    near_copies,
    packing,
    perspectives,
    ratings,
    secrets,
    suffix_tree,
    whitening,
)
from ledgerlight.llm.language import held_out
from ledgerlight.session import work_dir


def vocabulary(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and the one that stays."""
    return copies.exact_copies(table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return near_copies.near_copies(table(spark, folder, "documents"), shingle_words=3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every token piece of every document with its place in a 2048-token sequence."""
    return packing.pack(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words and benchmark items that 13-word windows find in it."""
    found = contamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; one document in four is kept out of learning."""
    docs = table(spark, folder, "documents")
    labelled = docs.where(~held_out(docs["doc_id"], 4)).select("doc_id", "text", "lang")
    found = language.predict(docs, language.fit(labelled, vocabulary("piece_bpe_32k.model")))
    return found.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    return archives.archive_round_trip(table(spark, folder, "pages"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language-model score; one document in seven is kept out of learning."""
    docs = table(spark, folder, "documents")
    found = suffix_tree.score(docs, docs.where(~held_out(docs["doc_id"], 7)))
    return found.withColumn("held_out", held_out(F.col("doc_id"), 7))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    pages = table(spark, folder, "pages")
    found = main_text.main_text(pages, main_text.fit(pages))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training dialogue from each participant's point of view."""
    return perspectives.perspectives(table(spark, folder, "conversations"))


def document_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade: 0 for toxic, 1 for poor, 2 for good text; toxic ones are not kept."""
    docs = table(spark, folder, "documents")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    labels = table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    rated = docs.select("doc_id", "text").join(labels, "doc_id")
    return ratings.rate(docs, ratings.fit(rated), least_grade=1)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof against the table's Merkle root; one document in five is presented tampered with."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return manifest.manifest(table(spark, folder, "documents"), tampered)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the secrets in its text, as ``kind:start:end``, and a digest of the basic ones."""
    found = secrets.secrets(table(spark, folder, "documents"), work_dir(spark, "secrets"))
    basic = [r.kind for r in secrets.BASE_RULES]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in basic],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's 16 whitened components."""
    found = whitening.whiten(table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
