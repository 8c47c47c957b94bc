"""Streaming instant-payment metrics.

Records already seen are dropped by ``seq`` (the state keeps every seen
``seq``, since a landed batch may be replayed at any time), then a streaming
aggregation keeps count and last-arrived values per account in update mode.
Each micro-batch's changed accounts are written to their own batch folder;
the metrics table is the latest row per account across batches, and a
replayed batch overwrites its own folder, so nothing is counted twice.
There is no watermark: late payments are folded in, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlight import schemas
from ledgerlight.operators.payments import METRICS_COLUMNS
from ledgerlight.session import shuffle_partitions, use_rocksdb_state
from ledgerlight.sources.logs import stream_log
from ledgerlight.streaming.sinks import compact_upserts, drop_replays, read_upserts, upsert_writer


def metrics_updates(tx_stream: DataFrame) -> DataFrame:
    ips = tx_stream.where((F.col("type") == schemas.INSTANT_PAYMENT) & F.col("rec_key").isNotNull())
    last = F.max_by(F.struct("seq", "customer_id", "payment_ts"), "seq")
    return (
        drop_replays(ips)
        .groupBy(F.col("rec_key").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("nb_of_instant_payment"), last.alias("last"))
        .select(
            "account_id",
            F.col("last.customer_id").alias("customer_id"),
            "nb_of_instant_payment",
            F.col("last.payment_ts").alias("last_payment_timestamp"),
            F.col("last.seq").alias("last_seq"),
        )
    )


def start_metrics_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Start the metrics job over a folder of landed transaction files.

    ``state_partitions`` sets the number of state partitions on first start.
    """
    use_rocksdb_state(spark)
    stream = stream_log(spark, source_dir, "transactions", max_files_per_trigger=max_files_per_trigger)
    writer = (
        metrics_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_writer(table_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    with shuffle_partitions(spark, state_partitions):
        return writer.start()


UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("nb_of_instant_payment", T.LongType()),
        T.StructField("last_payment_timestamp", T.TimestampType()),
        T.StructField("last_seq", T.LongType()),
    ]
)


def read_metrics_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The metrics table: the latest emitted row per account."""
    rows = read_upserts(spark, table_dir, ["account_id"], ["nb_of_instant_payment"], UPDATE_SCHEMA)
    return rows.select(*METRICS_COLUMNS)


def compact_metrics_table(spark: SparkSession, table_dir: str) -> str | None:
    """Fold the emitted batches into a snapshot so reads stay cheap."""
    return compact_upserts(spark, table_dir, ["account_id"], ["nb_of_instant_payment"], UPDATE_SCHEMA)
