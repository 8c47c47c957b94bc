"""Run the four batch jobs over the landed logs and write every output.

Outputs go to ``out_dir`` (by default a folder under the session's shared
checkpoint folder named after the input folder), each replacing the same
input's earlier result, so running twice gives the same tables. Parameters
come from a ``RunConfig``.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators import cards as card_ops
from ledgerlight.operators import customers as customer_ops
from ledgerlight.operators import payments as payment_ops
from ledgerlight.operators import retries as retry_ops
from ledgerlight.plans.tables import read_table, table_path, write_table
from ledgerlight.session import bucket_seconds, checkpoint_dir
from ledgerlight.sources.logs import read_log

OUTPUT_CONF = "spark.ledgerlight.output.dir"
CONF_PREFIX = "spark.ledgerlight."


@dataclass(frozen=True)
class RunConfig:
    """Paths and parameters of a batch run."""

    log_dir: str
    out_dir: str
    retry_interval_seconds: int = retry_ops.DEFAULT_INTERVAL_SECONDS
    card_defaults: card_ops.CardDefaults = card_ops.CardDefaults()

    @classmethod
    def from_conf(cls, spark: SparkSession, log_dir: str | None = None) -> RunConfig:
        """Read ``spark.ledgerlight.*`` settings; unset ones take their defaults.

        Keys: ``log.dir``, ``output.dir``, ``retry.interval.seconds``,
        ``card.type``, ``card.virtual``, ``card.status``.
        """

        def get(name: str, default=None):
            return spark.conf.get(CONF_PREFIX + name, None) or default

        logs = log_dir or get("log.dir")
        if not logs:
            raise ValueError("no log folder given and spark.ledgerlight.log.dir is unset")
        base = card_ops.CardDefaults()
        return cls(
            log_dir=logs,
            out_dir=default_out_dir(spark, logs),
            retry_interval_seconds=int(get("retry.interval.seconds", retry_ops.DEFAULT_INTERVAL_SECONDS)),
            card_defaults=card_ops.CardDefaults(
                card_type=get("card.type", base.card_type),
                is_virtual=str(get("card.virtual", base.is_virtual)).lower() == "true",
                order_status=get("card.status", base.order_status),
            ),
        )


def _run_tag(log_dir: str) -> str:
    return "run-" + hashlib.sha1(os.path.abspath(log_dir).encode()).hexdigest()[:12]


def default_out_dir(spark: SparkSession, log_dir: str) -> str:
    """``<spark.ledgerlight.output.dir or checkpoint folder>/run-<hash of log_dir>``."""
    base = spark.conf.get(OUTPUT_CONF, None) or os.path.join(checkpoint_dir(spark), "ledgerlight-output")
    return os.path.join(base, _run_tag(log_dir))


def run_all(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Write the seven outputs; return (output_name, nb_rows) per output."""
    tx = read_log(spark, config.log_dir, "transactions")
    customers = read_log(spark, config.log_dir, "customers")
    accounts = read_log(spark, config.log_dir, "accounts")
    replies = read_log(spark, config.log_dir, "card_replies")

    bucket = bucket_seconds(spark)
    written: dict[str, str] = {}
    out = config.out_dir
    written["instant_payment_metrics"] = write_table(
        payment_ops.instant_payment_metrics(tx), table_path(out, "instant_payment_metrics")
    )
    written["metrics_log"] = write_table(payment_ops.metrics_changelog(tx, bucket), table_path(out, "metrics_log"))
    written["customer_view"] = write_table(customer_ops.customer_view(customers, accounts), table_path(out, "customer_view"))
    written["customer_view_log"] = write_table(
        customer_ops.customer_view_changelog(customers, accounts, bucket), table_path(out, "customer_view_log")
    )
    # The card state is written once and read back by the card and retry jobs.
    cards_path = write_table(
        card_ops.issue_cards(customers, accounts, defaults=config.card_defaults, bucket_seconds=bucket), table_path(out, "card_state")
    )
    cards = read_table(spark, cards_path)
    audited_path = write_table(card_ops.audited_replies(replies, cards), table_path(out, "_audited_replies"))
    audited = read_table(spark, audited_path)
    applied = card_ops.apply_replies(audited)
    written["cards_log"] = write_table(card_ops.card_events(cards, applied), table_path(out, "cards_log"))
    written["reply_audit"] = write_table(card_ops.reply_audit(audited), table_path(out, "reply_audit"))
    commands = card_ops.retry_commands_from_replies(audited)
    released = retry_ops.release_retries(commands, config.retry_interval_seconds)
    written["card_orders_log"] = write_table(
        retry_ops.all_card_orders(card_ops.card_orders(cards), released), table_path(out, "card_orders_log")
    )
    counts = [
        read_table(spark, path).agg(F.count(F.lit(1)).alias("nb_rows")).select(F.lit(name).alias("output_name"), "nb_rows")
        for name, path in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def metrics_pipeline(spark: SparkSession, config: RunConfig) -> dict[str, str]:
    """Transactions to the metrics table and the metrics log."""
    from ledgerlight.plans.payments import run_metrics_job

    return run_metrics_job(spark, config.log_dir, config.out_dir)


def customer_view_pipeline(spark: SparkSession, config: RunConfig) -> dict[str, str]:
    """Customers and accounts to the view table and the view log."""
    from ledgerlight.plans.customers import run_customer_view_job

    return run_customer_view_job(spark, config.log_dir, config.out_dir)


def card_pipeline(spark: SparkSession, config: RunConfig) -> dict[str, str]:
    """View changes and replies to card orders, the cards log and the card table."""
    from ledgerlight.plans.cards import run_card_job

    return run_card_job(spark, config.log_dir, config.out_dir, config.card_defaults)


def retry_pipeline(spark: SparkSession, config: RunConfig) -> dict[str, str]:
    """Technical errors to retry commands and re-sent card orders."""
    from ledgerlight.plans.retries import run_retry_job

    return run_retry_job(
        spark, config.log_dir, config.out_dir, config.retry_interval_seconds, config.card_defaults
    )


def batch_run_all(spark: SparkSession, log_dir: str) -> DataFrame:
    return run_all(spark, RunConfig.from_conf(spark, log_dir))
