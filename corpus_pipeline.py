"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor left and the folder
of landed tables. All but the last return documents with the columns they came
with. ``run`` applies them in order to the ``documents`` table; every stage's
result is written to the shared folder and read again, so a later failure
repeats only its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.llm import contamination, copies, language, near_copies, packing
from ledgerlight.llm.queries import table, vocabulary
from ledgerlight.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts without a language: null, empty, or without a letter."""
    model = language.fit(docs, vocabulary("piece_bpe_32k.model"))
    return language.with_known_language(docs, model)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return copies.without_copies(docs)


def near_copy_groups(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_copies.without_near_copies(docs, shingle_words=3)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents with benchmark passages."""
    return contamination.without_contamination(docs, table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every token piece with its place in a training sequence."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("known language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copy_groups),
    ("benchmark passages", benchmark_passages),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
