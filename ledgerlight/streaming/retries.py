"""Streaming retry scheduler on a wall-clock tick.

Retry commands are de-duplicated by ``seq`` and dealt out by request id to a
``transformWithState`` processor with processing-time timers. The first
command for a request id is held in state until the next epoch-aligned tick of
the interval (30 s by default); later commands for the same request id are
dropped while it is held. When the timer fires, the held order is emitted under
its original record key, stamped with the tick time, and leaves the state, so
the same request can be held again.

The orders of a group of requests share one state entry and one timer for each
tick, and commands and orders cross to and from Python as JSON text, because calls
to the store for each request take longer than all else (``streaming.groups``).
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ledgerlight.functions.enums import conform
from ledgerlight.operators.retries import DEFAULT_INTERVAL_SECONDS
from ledgerlight.schemas import CARD_OFFER_DEFAULT, CARD_OFFERS
from ledgerlight.session import pickle_by_value, ship_package, shuffle_partitions, use_rocksdb_state
from ledgerlight.sources.logs import stream_log
from ledgerlight.streaming.groups import TEXT_ROWS, state_group
from ledgerlight.streaming.sinks import drop_replays, read_batches, upsert_writer

# An order in the state of its group.
HELD_ORDER = (
    "request_id string, seq long, rec_key string, card_type string, is_virtual boolean, attached_account_id string,"
    " holder_first_name string, holder_last_name string, tick_ms long"
)
HELD = "held"

RELEASED = T.StructType(
    [
        T.StructField("released_at", T.TimestampType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("rec_key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("is_virtual", T.BooleanType()),
        T.StructField("attached_account_id", T.StringType()),
        T.StructField("holder_first_name", T.StringType()),
        T.StructField("holder_last_name", T.StringType()),
    ]
)


class RetrySchedulerProcessor(StatefulProcessor):
    """Holds the first order per request id and releases it at the next tick, for a group of requests."""

    def __init__(self, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> None:
        self.interval_ms = interval_seconds * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getValueState(HELD, f"{HELD} string")

    def _orders(self) -> list[dict]:
        found = self.held.get()
        return json.loads(found[0]) if found else []

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        orders = self._orders()
        held, first = {o["request_id"] for o in orders}, {}
        for order in (json.loads(r.record) for r in rows):
            request = order["request_id"]
            if request not in held and (request not in first or order["seq"] < first[request]["seq"]):
                first[request] = order
        if first:
            now = timerValues.getCurrentProcessingTimeInMs()
            tick = (now // self.interval_ms + 1) * self.interval_ms
            self.held.update((json.dumps(orders + [{**order, "tick_ms": tick} for order in first.values()]),))
            self.handle.registerTimer(tick)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        orders, tick = self._orders(), expiredTimerInfo.getExpiryTimeInMs()
        due = [o for o in orders if o["tick_ms"] <= tick]
        if len(due) < len(orders):
            self.held.update((json.dumps([o for o in orders if o["tick_ms"] > tick]),))
        else:
            self.held.clear()
        for k in range(0, len(due), TEXT_ROWS):
            yield Row(found=json.dumps(due[k : k + TEXT_ROWS]))

    def close(self) -> None:
        pass


def scheduled_releases(
    commands: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    ship_package(commands.sparkSession)
    pickle_by_value(sys.modules[__name__])
    retryable = drop_replays(
        commands.where(
            F.col("rec_key").isNotNull() & F.col("to_retry").isNotNull() & F.col("to_retry.request_id").isNotNull()
        ),
    )
    order = F.struct(
        "to_retry.request_id", "seq", "rec_key",
        conform(F.col("to_retry.card_type"), CARD_OFFERS, CARD_OFFER_DEFAULT).alias("card_type"),
        *[f"to_retry.{name}" for name in ("is_virtual", "attached_account_id", "holder_first_name", "holder_last_name")],
    )
    texts = retryable.select(state_group(F.col("to_retry.request_id")).alias("state_group"), F.to_json(order).alias("record"))
    released = texts.groupBy("state_group").transformWithState(
        RetrySchedulerProcessor(interval_seconds), "found string", "Append", "ProcessingTime"
    )
    return released.select(F.inline(F.from_json("found", f"array<struct<{HELD_ORDER}>>"))).select(
        F.timestamp_millis("tick_ms").alias("released_at"), *RELEASED.fieldNames()[1:]
    )


def saved_orders(states: DataFrame) -> DataFrame:
    """The held orders in the saved states of a job, one row for each."""
    return states.select(F.inline(F.from_json(f"value.{HELD}", f"array<struct<{HELD_ORDER}>>")))


def start_retry_stream(
    spark: SparkSession,
    commands_dir: str,
    orders_dir: str,
    checkpoint: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    trigger_seconds: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run the scheduler; released orders are appended to ``orders_dir``."""
    use_rocksdb_state(spark)
    commands = stream_log(spark, commands_dir, "retry_commands")
    with shuffle_partitions(spark, state_partitions):
        return (
            scheduled_releases(commands, interval_seconds)
            .writeStream.foreachBatch(upsert_writer(orders_dir))
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=f"{trigger_seconds} seconds")
            .start()
        )


def released_orders(spark: SparkSession, orders_dir: str) -> DataFrame:
    schema = T.StructType(RELEASED.fields + [T.StructField("batch_id", T.LongType())])
    return read_batches(spark, orders_dir, schema).drop("batch_id")
