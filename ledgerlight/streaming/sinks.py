"""Exactly-once micro-batch writers and readers of their tables."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.plans.tables import committed_runs, write_table

BATCH = "batch_id"


def drop_replays(stream: DataFrame) -> DataFrame:
    """Drop records already seen (same ``seq``) from a stream.

    Every seen ``seq`` stays in state, so a batch replayed at any later time is
    still recognised and no late record is dropped; the state grows with the log.
    """
    return stream.dropDuplicates(["seq"])


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH}={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replay."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def upsert_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending each batch's changed rows to ``path``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return write


def routed_writer(
    paths: dict[str, str], route_col: str = "kind", shapes: dict[str, Callable[[DataFrame], DataFrame]] | None = None
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each tagged row kind to its own table.

    ``shapes`` optionally reshapes a kind's rows before writing (for example
    into another log's layout). The batch is persisted once so the per-kind
    writes share one evaluation of the stateful operator's output.
    """
    shapes = shapes or {}

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for kind, path in paths.items():
                rows = df.where(F.col(route_col) == kind).drop(route_col)
                write_batch(shapes.get(kind, lambda d: d)(rows), path, batch_id)
        finally:
            df.unpersist()

    return write


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by a batch writer, with their batch id."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row per key, by the given order columns (largest last)."""
    last = F.max_by(F.struct(*[c for c in df.columns]), F.struct(*order))
    return df.groupBy(*keys).agg(last.alias("_r")).select("_r.*")


# Names the last batch that a snapshot covers, in each of its rows.
SNAPSHOT = "through_batch"


def _snapshot_root(table_dir: str) -> str:
    return table_dir.rstrip("/") + "_snapshots"


def _newest_snapshot(spark: SparkSession, table_dir: str, schema: T.StructType) -> tuple[DataFrame | None, int]:
    """The last complete snapshot and the batch it goes up to; None and -1 without one."""
    root = _snapshot_root(table_dir)
    snapshots = committed_runs(spark, root)
    if not snapshots:
        return None, -1
    with_mark = T.StructType([*schema.fields, T.StructField(SNAPSHOT, T.LongType())])
    rows = spark.read.schema(with_mark).parquet(f"{root}/run={snapshots[-1]}")
    return rows.drop(SNAPSHOT), rows.agg(F.coalesce(F.max(SNAPSHOT), F.lit(-1))).first()[0]


def read_upserts(spark: SparkSession, table_dir: str, keys: list[str], order: list[str], schema) -> DataFrame:
    """The upsert table: latest row per key from the newest snapshot and later batches.

    ``schema`` is the schema of the rows the writer appends (without the
    batch id). Batches are folders ``batch_id=<n>``. Batches and snapshots that
    are not complete do not count.
    """
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    rows, through = _newest_snapshot(spark, table_dir, with_batch)
    later = [batch_folder(table_dir, b) for b in committed_runs(spark, table_dir, BATCH) if b > through]
    batches = (
        spark.read.schema(with_batch).option("basePath", table_dir).parquet(*later)
        if later
        else spark.createDataFrame([], with_batch)
    )
    return latest_rows(batches if rows is None else rows.unionByName(batches), keys, [BATCH, *order])


def compact_upserts(spark: SparkSession, table_dir: str, keys: list[str], order: list[str], schema) -> str | None:
    """Fold every complete batch so far into a new snapshot; returns the folder of snapshots.

    A snapshot is a new version of a table of its own, so readers of the
    previous one are never disturbed, one that is broken off does not count, and
    running it again without new batches writes nothing. Old batch and snapshot
    folders can be removed by the table's owner once no reader uses them.
    """
    batches = committed_runs(spark, table_dir, BATCH)
    if not batches:
        return None
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    _, through = _newest_snapshot(spark, table_dir, with_batch)
    if batches[-1] > through:
        current = read_upserts(spark, table_dir, keys, order, schema)
        write_table(current.where(F.col(BATCH) <= batches[-1]).withColumn(SNAPSHOT, F.lit(batches[-1]).cast("long")), _snapshot_root(table_dir))
    return _snapshot_root(table_dir)
