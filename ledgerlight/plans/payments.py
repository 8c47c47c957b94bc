"""Payment-metrics jobs over the transactions log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators import merges, payments, sketches
from ledgerlight.plans.tables import read_table, table_path, update_table, write_table
from ledgerlight.session import bucket_seconds
from ledgerlight.sources.logs import read_log


def _tx(spark: SparkSession, log_dir: str) -> DataFrame:
    return read_log(spark, log_dir, "transactions")


def instant_payment_metrics(spark: SparkSession, log_dir: str) -> DataFrame:
    return payments.instant_payment_metrics(_tx(spark, log_dir))


def metrics_changelog(spark: SparkSession, log_dir: str) -> DataFrame:
    return payments.metrics_changelog(_tx(spark, log_dir), bucket_seconds(spark))


def backdated_instant_payments(spark: SparkSession, log_dir: str) -> DataFrame:
    return payments.backdated_instant_payments(_tx(spark, log_dir))


def instant_payments_by_customer(spark: SparkSession, log_dir: str) -> DataFrame:
    return payments.instant_payments_by_customer(_tx(spark, log_dir))


def daily_instant_payments(spark: SparkSession, log_dir: str) -> DataFrame:
    return payments.daily_instant_payments(_tx(spark, log_dir))


def top_instant_payment_accounts(spark: SparkSession, log_dir: str) -> DataFrame:
    return payments.top_instant_payment_accounts(_tx(spark, log_dir), 100)


def instant_payment_amounts(spark: SparkSession, log_dir: str) -> DataFrame:
    return payments.instant_payment_amounts(_tx(spark, log_dir))


def approx_daily_paying_accounts(spark: SparkSession, log_dir: str) -> DataFrame:
    return sketches.approx_daily_paying_accounts(_tx(spark, log_dir))


def approx_payment_delay_quantiles(spark: SparkSession, log_dir: str) -> DataFrame:
    return sketches.approx_payment_delay_quantiles(_tx(spark, log_dir))


def approx_heavy_accounts(spark: SparkSession, log_dir: str) -> DataFrame:
    return sketches.approx_heavy_accounts(_tx(spark, log_dir))


def payments_with_holder(spark: SparkSession, log_dir: str) -> DataFrame:
    return payments.payments_with_holder(
        _tx(spark, log_dir), read_log(spark, log_dir, "customers"), bucket_seconds(spark)
    )


def run_metrics_job(spark: SparkSession, log_dir: str, out_dir: str) -> dict[str, str]:
    """Write the metrics table and the metrics log, replacing earlier results."""
    tx = _tx(spark, log_dir)
    state = update_table(spark, table_path(out_dir, "metrics_state"), lambda _: merges.metrics_state(tx))
    return {
        "instant_payment_metrics": write_table(
            merges.metrics_table(state), table_path(out_dir, "instant_payment_metrics")
        ),
        "metrics_log": write_table(
            payments.metrics_changelog(tx, bucket_seconds(spark)), table_path(out_dir, "metrics_log")
        ),
    }


def merge_new_payments(spark: SparkSession, new_tx: DataFrame, out_dir: str) -> DataFrame:
    """Fold a later slice of transactions into the metrics that ``run_metrics_job`` wrote.

    The slice's new records must arrive after those already folded in (a cut of
    the log at some ``seq``); records seen before are skipped.
    """
    state = update_table(
        spark,
        table_path(out_dir, "metrics_state"),
        lambda t: merges.metrics_state(new_tx) if t is None else merges.merge_metrics(t, new_tx),
    )
    write_table(merges.metrics_table(state), table_path(out_dir, "instant_payment_metrics"))
    return read_metrics(spark, out_dir)


def read_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, table_path(out_dir, "instant_payment_metrics"))
