"""The retry scheduler: hold the first order per request id, re-send on a tick.

Ticks are shared, epoch-aligned multiples of the interval (30 s by default):
a command waits until the first tick strictly after its arrival, so one that
arrives exactly on a boundary waits a full interval. While an order is held,
later commands for the same request id are dropped; once released, the same
request can be held and released again at a later tick. There is no attempt
limit, and a later successful reply does not cancel a release.

Per (request id, tick) the held command is ``min_by(order, seq)``, which
Spark computes with partial aggregation, so a request repeated many times
costs one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight import schemas
from ledgerlight.functions.enums import conform
from ledgerlight.functions.time import MICROS_PER_SECOND, next_tick
from ledgerlight.sources.logs import distinct_records

DEFAULT_INTERVAL_SECONDS = 30

RELEASE_COLUMNS = [
    "released_at",
    "request_id",
    "rec_key",
    "seq",
    "card_type",
    "is_virtual",
    "attached_account_id",
    "holder_first_name",
    "holder_last_name",
]


def retryable(commands: DataFrame) -> DataFrame:
    """Commands that can be held: a key and an order with a request id."""
    return commands.where(
        F.col("rec_key").isNotNull() & F.col("to_retry").isNotNull() & F.col("to_retry.request_id").isNotNull()
    )


def _held(commands: DataFrame, group_cols) -> DataFrame:
    held = F.struct(
        "seq",
        "rec_key",
        "rec_ts",
        conform("to_retry.card_type", schemas.CARD_OFFERS, schemas.CARD_OFFER_DEFAULT).alias("card_type"),
        F.col("to_retry.is_virtual").alias("is_virtual"),
        F.col("to_retry.attached_account_id").alias("attached_account_id"),
        F.col("to_retry.holder_first_name").alias("holder_first_name"),
        F.col("to_retry.holder_last_name").alias("holder_last_name"),
    )
    return commands.groupBy(*group_cols).agg(
        F.min_by(held, "seq").alias("h"), F.count(F.lit(1)).alias("nb_commands")
    )


def release_retries(
    commands: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS, with_counts: bool = False
) -> DataFrame:
    """Orders released per (request id, tick): the first command of each."""
    cmds = retryable(commands)
    if with_counts:
        cmds = distinct_records(cmds)
    ticked = cmds.withColumn("released_at", next_tick("rec_ts", interval_seconds)).withColumn(
        "request_id", F.col("to_retry.request_id")
    )
    held = _held(ticked, ["request_id", "released_at"])
    cols = [
        "released_at",
        "request_id",
        "h.rec_key",
        "h.seq",
        "h.card_type",
        "h.is_virtual",
        "h.attached_account_id",
        "h.holder_first_name",
        "h.holder_last_name",
    ]
    if with_counts:
        cols.append("nb_commands")
    return held.select(*cols)


def pending_retries(commands: DataFrame, as_of, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Orders held at ``as_of`` and waiting for the next tick."""
    at = F.lit(as_of).cast("timestamp")
    tick = next_tick(at, interval_seconds)
    since = F.timestamp_micros(F.unix_micros(tick) - F.lit(interval_seconds * MICROS_PER_SECOND))
    waiting = retryable(commands).where((F.col("rec_ts") >= since) & (F.col("rec_ts") <= at))
    held = _held(waiting.withColumn("request_id", F.col("to_retry.request_id")), ["request_id"])
    return held.select(
        "request_id",
        "h.rec_key",
        "h.seq",
        "h.rec_ts",
        "h.card_type",
        "h.is_virtual",
        "h.attached_account_id",
        "h.holder_first_name",
        "h.holder_last_name",
        tick.alias("next_tick"),
    )


def repeated_retry_requests(commands: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Requests released at two or more ticks, with their command counts."""
    released = release_retries(commands, interval_seconds, with_counts=True)
    return (
        released.groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("nb_releases"),
            F.min("released_at").alias("first_release"),
            F.max("released_at").alias("last_release"),
            F.sum("nb_commands").cast("long").alias("nb_commands"),
        )
        .where(F.col("nb_releases") >= 2)
    )


def retry_releases_per_tick(commands: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Per tick: commands that arrived, orders released, customers involved."""
    cmds = distinct_records(retryable(commands))
    return cmds.groupBy(next_tick("rec_ts", interval_seconds).alias("tick")).agg(
        F.count(F.lit(1)).alias("nb_commands"),
        F.count_distinct("to_retry.request_id").alias("nb_released"),
        F.count_distinct("rec_key").alias("nb_customers"),
    )


def all_card_orders(first_orders: DataFrame, released: DataFrame) -> DataFrame:
    """First orders and re-sent orders, as one card-orders log."""
    cols = [
        "seq",
        "rec_key",
        "request_id",
        "card_type",
        "is_virtual",
        "attached_account_id",
        "holder_first_name",
        "holder_last_name",
    ]
    no_release = F.lit(None).cast("timestamp").alias("released_at")
    first = first_orders.select(F.lit("first").alias("origin"), *cols, no_release)
    retry = released.select(F.lit("retry").alias("origin"), *cols, "released_at")
    return first.unionByName(retry)


def first_releases(released: DataFrame) -> DataFrame:
    """Per request id, the first order re-sent for it and how many were."""
    order = ["rec_key", "seq", "card_type", "is_virtual", "attached_account_id", "holder_first_name", "holder_last_name"]
    return (
        released.groupBy("request_id")
        .agg(F.min_by(F.struct(*order), "seq").alias("first"), F.count(F.lit(1)).alias("nb_releases"))
        .select("request_id", "first.*", "nb_releases")
    )
