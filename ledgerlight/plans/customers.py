"""Customer-view jobs over the customers and accounts logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators import customers as ops
from ledgerlight.plans.tables import table_path, write_table
from ledgerlight.session import bucket_seconds
from ledgerlight.sources.logs import read_log

# The moment the view is taken at when no other is given.
DEFAULT_VIEW_AS_OF = "2026-03-16T00:00:00Z"


def _logs(spark: SparkSession, log_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_log(spark, log_dir, "customers"), read_log(spark, log_dir, "accounts")


def latest_customers(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.latest_customers(read_log(spark, log_dir, "customers"))


def accounts_per_customer(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.accounts_per_customer(read_log(spark, log_dir, "accounts"))


def customer_view(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.customer_view(*_logs(spark, log_dir))


def customer_view_changelog(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.customer_view_changelog(*_logs(spark, log_dir), bucket_seconds=bucket_seconds(spark))


def customer_view_as_of(spark: SparkSession, log_dir: str, as_of: str = DEFAULT_VIEW_AS_OF) -> DataFrame:
    c, a = _logs(spark, log_dir)
    return ops.customer_view_as_of(c, a, as_of)


def latest_account_state(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.latest_account_state(read_log(spark, log_dir, "accounts"))


def orphan_account_lists(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.orphan_account_lists(*_logs(spark, log_dir))


def customer_account_summary(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.customer_account_summary(*_logs(spark, log_dir))


def balance_by_currency(spark: SparkSession, log_dir: str) -> DataFrame:
    return ops.balance_by_currency(read_log(spark, log_dir, "accounts"))


def run_customer_view_job(spark: SparkSession, log_dir: str, out_dir: str) -> dict[str, str]:
    """Write the view table and the view change log, replacing earlier ones."""
    c, a = _logs(spark, log_dir)
    return {
        "customer_view": write_table(ops.customer_view(c, a), table_path(out_dir, "customer_view")),
        "customer_view_log": write_table(
            ops.customer_view_changelog(c, a, bucket_seconds=bucket_seconds(spark)),
            table_path(out_dir, "customer_view_log"),
        ),
    }


def customer_view_entries(spark: SparkSession, log_dir: str) -> DataFrame:
    """The customer view with one row per account event instead of a nested list."""
    return ops.customer_view_entries(*_logs(spark, log_dir), bucket_seconds=bucket_seconds(spark))
