"""Card jobs: issue cards, apply replies, audit replies, keep the card table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators import cards as ops
from ledgerlight.operators import customers as customer_ops
from ledgerlight.plans.tables import committed_runs, read_runs, table_path, write_run, write_table
from ledgerlight.session import bucket_seconds, checkpoint_dir
from ledgerlight.sources.logs import read_log


@dataclass
class CardState:
    """The card job's inputs and the state derived from them."""

    customers: DataFrame
    accounts: DataFrame
    replies: DataFrame
    cards: DataFrame
    audited: DataFrame

    @property
    def applied(self) -> DataFrame:
        return ops.apply_replies(self.audited)


def card_state(spark: SparkSession, log_dir: str, defaults: ops.CardDefaults = ops.CardDefaults()) -> CardState:
    """The logs, the issued cards and the audited replies.

    The card table feeds both the reply match and every card output, so it
    is written once to the shared checkpoint folder (as the card job's state
    table) instead of being recomputed from the logs in each branch.
    """
    checkpoint_dir(spark)
    customers = read_log(spark, log_dir, "customers")
    accounts = read_log(spark, log_dir, "accounts")
    replies = read_log(spark, log_dir, "card_replies")
    cards = ops.issue_cards(
        customers, accounts, defaults=defaults, with_issue_ts=True, bucket_seconds=bucket_seconds(spark)
    ).checkpoint()
    return CardState(customers, accounts, replies, cards, ops.audited_replies(replies, cards))


def issue_cards(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.issue_cards(
        read_log(spark, log_dir, "customers"), read_log(spark, log_dir, "accounts"), bucket_seconds=bucket_seconds(spark)
    )


def card_issue_from_view_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Cards issued from the landed change log of the customer view."""
    log = read_log(spark, log_dir, "customers_with_accounts").withColumnRenamed("rec_key", "customer_key")
    return ops.issue_cards_from_view_log(log)


def issue_new_cards(spark: SparkSession, cards: DataFrame, out_dir: str) -> DataFrame:
    """Issue the cards whose pair has none from an earlier run; returns the new ones.

    ``cards`` are those that the logs read so far call for. New ones are added
    to ``issued_cards``, their orders to ``issued_card_orders`` and their events
    to ``issued_cards_log``, one folder for each run. A run that was broken off
    after issuing is completed by the next one from the cards it issued.
    """
    state = table_path(out_dir, "issued_cards")
    runs = committed_runs(spark, state)
    if runs:
        _log_issued(spark, out_dir, runs[-1])
        cards = ops.new_cards_only(cards, read_runs(spark, state, *runs))
    run = runs[-1] + 1 if runs else 0
    write_run(cards.select(*ops.CARD_COLUMNS), state, run)
    _log_issued(spark, out_dir, run)
    return read_runs(spark, state, run)


def _log_issued(spark: SparkSession, out_dir: str, run: int) -> None:
    issued = read_runs(spark, table_path(out_dir, "issued_cards"), run)
    logs = {"issued_card_orders": ops.card_orders(issued), "issued_cards_log": ops.to_card(issued).withColumn("rec_key", issued["holder_id"])}
    for name, rows in logs.items():
        path = table_path(out_dir, name)
        if run not in committed_runs(spark, path):
            write_run(rows, path, run)


def run_view_log_card_job(spark: SparkSession, log_dir: str, out_dir: str) -> DataFrame:
    """Issue cards for what the landed view log shows and no earlier run did; returns the new ones."""
    return issue_new_cards(spark, card_issue_from_view_log(spark, log_dir), out_dir)


def first_card_orders(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.card_orders(issue_cards(spark, log_dir))


def match_replies(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.match_replies(card_state(spark, log_dir).audited)


def reply_audit(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.reply_audit(card_state(spark, log_dir).audited)


def apply_replies(spark: SparkSession, log_dir: str) -> DataFrame:
    return card_state(spark, log_dir).applied


def strict_apply_replies(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.apply_replies(card_state(spark, log_dir).audited, strict=True)


def current_cards(spark: SparkSession, log_dir: str) -> DataFrame:
    s = card_state(spark, log_dir)
    return ops.current_cards(s.cards, s.applied)


def card_events(spark: SparkSession, log_dir: str) -> DataFrame:
    s = card_state(spark, log_dir)
    return ops.card_events(s.cards, s.applied)


def retry_commands_from_replies(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.retry_commands_from_replies(card_state(spark, log_dir).audited)


def card_status_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.card_status_counts(current_cards(spark, log_dir))


def card_status_history(spark: SparkSession, log_dir: str) -> DataFrame:
    s = card_state(spark, log_dir)
    return ops.card_status_history(s.cards, s.applied, s.audited)


def card_delivery_latency(spark: SparkSession, log_dir: str) -> DataFrame:
    s = card_state(spark, log_dir)
    return ops.card_delivery_latency(s.cards, s.applied, s.replies)


def cards_on_closed_accounts(spark: SparkSession, log_dir: str) -> DataFrame:
    s = card_state(spark, log_dir)
    return ops.cards_on_closed_accounts(
        ops.current_cards(s.cards, s.applied), customer_ops.latest_account_state(s.accounts)
    )


def error_reply_bursts(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.error_reply_bursts(read_log(spark, log_dir, "card_replies"))


def run_card_job(
    spark: SparkSession, log_dir: str, out_dir: str, defaults: ops.CardDefaults = ops.CardDefaults()
) -> dict[str, str]:
    """Write the card orders, the cards log, the card table and the audit table."""
    s = card_state(spark, log_dir, defaults)
    # The audited replies feed three outputs; they are written once.
    audited = s.audited.checkpoint()
    applied = ops.apply_replies(audited)
    return {
        "card_state": write_table(s.cards.select(*ops.CARD_COLUMNS), table_path(out_dir, "card_state")),
        "first_card_orders": write_table(ops.card_orders(s.cards), table_path(out_dir, "first_card_orders")),
        "cards_log": write_table(ops.card_events(s.cards, applied), table_path(out_dir, "cards_log")),
        "current_cards": write_table(ops.current_cards(s.cards, applied), table_path(out_dir, "current_cards")),
        "reply_audit": write_table(ops.reply_audit(audited), table_path(out_dir, "reply_audit")),
    }
