"""Reports across logs: data quality, enum values, account groups, overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators import customers as customer_ops
from ledgerlight.operators import graph, quality
from ledgerlight.operators.payments import instant_payment_metrics
from ledgerlight.sources.logs import read_log


def conform_records(spark: SparkSession, log_dir: str) -> DataFrame:
    logs = quality.read_logs(spark, log_dir, ["transactions", "accounts", "card_replies", "retry_commands"])
    return quality.conform_records(logs)


def log_quality_report(spark: SparkSession, log_dir: str) -> DataFrame:
    return quality.log_quality_report(quality.read_logs(spark, log_dir, quality.QUALITY_LOGS))


def shared_account_groups(spark: SparkSession, log_dir: str) -> DataFrame:
    return graph.shared_account_groups(read_log(spark, log_dir, "transactions"), read_log(spark, log_dir, "accounts"))


def customer_payment_overview(spark: SparkSession, log_dir: str) -> DataFrame:
    metrics = instant_payment_metrics(read_log(spark, log_dir, "transactions"))
    return customer_ops.customer_payment_overview(
        read_log(spark, log_dir, "customers"), read_log(spark, log_dir, "accounts"), metrics
    )
