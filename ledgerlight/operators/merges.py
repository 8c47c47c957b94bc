"""Upserts of a new slice of records into existing tables.

Each merge is idempotent: merging the same slice twice leaves the table as
after the first merge. The metrics table keeps the largest ``seq`` folded in
per account (``last_seq``), so records already counted are skipped. The
customer view and the card table replace rows by key with values recomputed
or compared by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators import cards as card_ops
from ledgerlight.operators import customers as customer_ops
from ledgerlight.operators.payments import METRICS_COLUMNS, keyed_instant_payments


def metrics_state(tx: DataFrame) -> DataFrame:
    """The metrics table with the largest folded-in ``seq`` per account."""
    last = F.max_by(F.struct("seq", "customer_id", "payment_ts"), "seq")
    return (
        keyed_instant_payments(tx.select("seq", "rec_key", "type", "customer_id", "payment_ts"))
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


def merge_metrics(target: DataFrame, new_tx: DataFrame) -> DataFrame:
    """Fold a slice of transactions into a metrics table (with ``last_seq``)."""
    ips = keyed_instant_payments(new_tx.select("seq", "rec_key", "type", "customer_id", "payment_ts"))
    seen = target.select(F.col("account_id").alias("rec_key"), F.col("last_seq").alias("_seen"))
    fresh = ips.join(seen, "rec_key", "left").where(F.col("_seen").isNull() | (F.col("seq") > F.col("_seen")))
    delta = (
        fresh.groupBy(F.col("rec_key").alias("account_id"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max_by(F.struct("seq", "customer_id", "payment_ts"), "seq").alias("_last"),
        )
    )
    j = target.join(delta, "account_id", "full_outer")
    newer = F.col("_last").isNotNull()
    return j.select(
        "account_id",
        F.when(newer, F.col("_last.customer_id")).otherwise(F.col("customer_id")).alias("customer_id"),
        (F.coalesce("nb_of_instant_payment", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("nb_of_instant_payment"),
        F.when(newer, F.col("_last.payment_ts")).otherwise(F.col("last_payment_timestamp")).alias("last_payment_timestamp"),
        F.when(newer, F.col("_last.seq")).otherwise(F.col("last_seq")).alias("last_seq"),
    )


def metrics_table(state: DataFrame) -> DataFrame:
    return state.select(*METRICS_COLUMNS)


def merge_customer_view(
    target: DataFrame, customers: DataFrame, accounts: DataFrame, new_customers: DataFrame, new_accounts: DataFrame
) -> DataFrame:
    """Apply a slice's view changes to a view table, keyed by customer key.

    ``customers`` and ``accounts`` are the full logs (earlier records
    included), so a key that becomes live in the slice gets its whole list.
    Keys touched by the slice are recomputed; a key no longer live is deleted.
    """
    touched = (
        new_customers.where(F.col("rec_key").isNotNull())
        .select("rec_key")
        .unionByName(new_accounts.where(F.col("rec_key").isNotNull()).select("rec_key"))
        .distinct()
    )
    recomputed = customer_ops.customer_view(
        customers.join(touched, "rec_key", "left_semi"), accounts.join(touched, "rec_key", "left_semi")
    )
    untouched = target.join(touched.withColumnRenamed("rec_key", "customer_key"), "customer_key", "left_anti")
    return untouched.select(*customer_ops.VIEW_COLUMNS).unionByName(recomputed.select(*customer_ops.VIEW_COLUMNS))


def merge_current_cards(target: DataFrame, events: DataFrame, card_state: DataFrame) -> DataFrame:
    """Upsert card events into a card table by (holder, account).

    A new card is inserted with the names frozen in ``card_state``; an update
    replaces status and ``last_seq`` only when its ``seq`` is larger.
    """
    keys = ["holder_id", "attached_account_id"]
    latest = events.groupBy(*keys).agg(
        F.max_by(F.struct("seq", "order_status", "id", "card_type", "is_virtual"), "seq").alias("_e")
    )
    names = card_state.select(*keys, F.col("holder_first_name").alias("_fn"), F.col("holder_last_name").alias("_ln"))
    j = target.join(latest, keys, "full_outer").join(names, keys, "left")
    newer = F.col("_e").isNotNull() & (F.col("last_seq").isNull() | (F.col("_e.seq") > F.col("last_seq")))
    return j.select(
        *keys,
        F.coalesce("id", "_e.id").alias("id"),
        F.coalesce("card_type", "_e.card_type").alias("card_type"),
        F.coalesce("is_virtual", "_e.is_virtual").alias("is_virtual"),
        F.when(newer, F.col("_e.order_status")).otherwise(F.col("order_status")).alias("order_status"),
        F.coalesce("holder_first_name", "_fn").alias("holder_first_name"),
        F.coalesce("holder_last_name", "_ln").alias("holder_last_name"),
        F.when(newer, F.col("_e.seq")).otherwise(F.col("last_seq")).alias("last_seq"),
    ).select(*card_ops.CURRENT_CARD_COLUMNS)
