"""Retry jobs: technical errors to retry commands, commands to re-sent orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators import cards as card_ops
from ledgerlight.operators import retries as ops
from ledgerlight.plans.cards import card_state
from ledgerlight.plans.tables import committed_runs, read_runs, table_path, write_table
from ledgerlight.sources.logs import read_log

# The moment pending retries are listed at when no other is given.
DEFAULT_PENDING_AS_OF = "2026-03-16T12:00:10Z"


def release_retries(spark: SparkSession, log_dir: str, interval_seconds: int = ops.DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    return ops.release_retries(read_log(spark, log_dir, "retry_commands"), interval_seconds)


def pending_retries(spark: SparkSession, log_dir: str, as_of: str = DEFAULT_PENDING_AS_OF) -> DataFrame:
    return ops.pending_retries(read_log(spark, log_dir, "retry_commands"), as_of)


def repeated_retry_requests(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.repeated_retry_requests(read_log(spark, log_dir, "retry_commands"))


def retry_releases_per_tick(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.retry_releases_per_tick(read_log(spark, log_dir, "retry_commands"))


def retry_job(spark: SparkSession, log_dir: str, interval_seconds: int = ops.DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    commands = card_ops.retry_commands_from_replies(card_state(spark, log_dir).audited)
    return ops.release_retries(commands, interval_seconds)


def all_card_orders(spark: SparkSession, log_dir: str, interval_seconds: int = ops.DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    s = card_state(spark, log_dir)
    released = ops.release_retries(card_ops.retry_commands_from_replies(s.audited), interval_seconds)
    return ops.all_card_orders(card_ops.card_orders(s.cards), released)


def stuck_card_orders(spark: SparkSession, log_dir: str, interval_seconds: int = ops.DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Issued cards never updated by a status reply, with errors and last retry."""
    s = card_state(spark, log_dir)
    cards = s.cards
    applied = s.applied.select("holder_id", "attached_account_id").distinct()
    commands = card_ops.retry_commands_from_replies(s.audited)
    errors = commands.groupBy(
        F.col("rec_key").alias("holder_id"), F.col("to_retry.attached_account_id").alias("attached_account_id")
    ).agg(F.count(F.lit(1)).alias("nb_technical_errors"))
    releases = (
        ops.release_retries(commands, interval_seconds)
        .groupBy(F.col("rec_key").alias("holder_id"), "attached_account_id")
        .agg(F.max("released_at").alias("last_release"))
    )
    stuck = cards.join(applied, ["holder_id", "attached_account_id"], "left_anti")
    j = stuck.join(errors, ["holder_id", "attached_account_id"], "left").join(
        releases, ["holder_id", "attached_account_id"], "left"
    )
    return j.select(
        "holder_id",
        "attached_account_id",
        "id",
        "issued_at",
        F.coalesce("nb_technical_errors", F.lit(0)).cast("long").alias("nb_technical_errors"),
        "last_release",
    )


def resend_landed_retries(
    spark: SparkSession, log_dir: str, out_dir: str, interval_seconds: int = ops.DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """Append the orders that landed commands release to the card-orders log; returns the new ones.

    An order that an earlier run sent again at the same tick is not repeated.
    """
    path = table_path(out_dir, "resent_card_orders")
    released = release_retries(spark, log_dir, interval_seconds)
    runs = committed_runs(spark, path)
    if runs:
        released = released.join(read_runs(spark, path, *runs), ["request_id", "released_at"], "left_anti")
    return spark.read.parquet(write_table(released.select(*ops.RELEASE_COLUMNS), path))


def run_retry_job(
    spark: SparkSession,
    log_dir: str,
    out_dir: str,
    interval_seconds: int = ops.DEFAULT_INTERVAL_SECONDS,
    defaults: card_ops.CardDefaults = card_ops.CardDefaults(),
) -> dict[str, str]:
    """Write the retry commands and the released orders."""
    s = card_state(spark, log_dir, defaults)
    # The commands feed three outputs; replies are matched once.
    commands = card_ops.retry_commands_from_replies(s.audited).checkpoint()
    released = ops.release_retries(commands, interval_seconds)
    return {
        "retry_commands": write_table(commands, table_path(out_dir, "retry_commands")),
        "released_orders": write_table(released, table_path(out_dir, "released_orders")),
        "card_orders_log": write_table(
            ops.all_card_orders(card_ops.card_orders(s.cards), released), table_path(out_dir, "card_orders_log")
        ),
    }

