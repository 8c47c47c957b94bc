"""Read landed logs with their declared schemas.

A landed batch may have been loaded twice, so a log can hold exact copies of
a record; rows with the same ``seq`` are one record and equal in every
column. ``distinct_records`` keeps one copy with a plain ``distinct`` over
the (already pruned) columns: a hash aggregate with no buffers, cheaper than
keeping the first row per ``seq``, which needs a sort-based aggregate. The
exchange hashes whole rows, so it is balanced however skewed the keys are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlight import schemas


def log_path(log_dir: str, name: str) -> str:
    return os.path.join(log_dir, f"{name}.parquet")


def read_log(spark: SparkSession, log_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One landed log, read with its declared schema (never inferred)."""
    schema = schemas.LOG_SCHEMAS[name]
    path = log_path(log_dir, name) if fmt == "parquet" else os.path.join(log_dir, name)
    return spark.read.schema(schema).format(fmt).load(path)


def stream_log(spark: SparkSession, path: str, name: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed-log folder read as a stream, with the log's declared schema."""
    reader = spark.readStream.schema(schemas.LOG_SCHEMAS[name]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: copies of a record are equal rows."""
    return df.distinct()


def keyed(df: DataFrame, key: str = "rec_key") -> DataFrame:
    """Records with a record key; null keys are skipped by keyed operators."""
    return df.where(df[key].isNotNull())
