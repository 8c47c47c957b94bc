"""Streaming decoder of raw wire records.

Each micro-batch is de-duplicated by ``seq`` against every record seen
before, classified JVM-side (see ``sources.wire``) and routed by
``foreachBatch``: typed rows per topic, rejects with their raw value to a
quarantine table, and one status row per record. Every output folder is
written per batch id, so a replayed batch replaces its own files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlight.session import shuffle_partitions, use_rocksdb_state
from ledgerlight.sources.logs import stream_log
from ledgerlight.sources.wire import TOPIC_FIELDS, decode_status, decoded_topic, parse_value, quarantine
from ledgerlight.streaming.sinks import drop_replays, read_batches, write_batch


def classify_stream(raw_stream: DataFrame) -> DataFrame:
    rows = drop_replays(raw_stream)
    return rows.withColumn("parsed", parse_value(F.col("value"))).withColumn(
        "status", decode_status(F.col("topic"), F.col("value"), F.col("parsed"))
    )


def _route(out_dir: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            write_batch(df.select("seq", "topic", "rec_key", "status"), os.path.join(out_dir, "status"), batch_id)
            write_batch(quarantine(df), os.path.join(out_dir, "quarantine"), batch_id)
            for topic in TOPIC_FIELDS:
                write_batch(decoded_topic(df, topic), os.path.join(out_dir, topic.replace("-", "_")), batch_id)
        finally:
            df.unpersist()

    return write


def start_decode_stream(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Decode what has landed, or, unless ``available_now``, go on as records land."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    use_rocksdb_state(spark)
    raw = stream_log(spark, raw_dir, "raw_records", max_files_per_trigger=max_files_per_trigger)
    with shuffle_partitions(spark, state_partitions):
        return (
            classify_stream(raw)
            .writeStream.foreachBatch(_route(out_dir))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


def decode_statuses(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "status")).select("seq", "topic", "rec_key", "status")
