"""Load landed log files into clean typed logs, quarantining unusable records.

Each loader keeps one copy per ``seq``, sets a record aside with a reason
when it cannot be used (``null_key`` first, then ``null_value``), applies the
enum defaults, and keeps all other text byte for byte. ``split_ingest``
returns both halves so a job can write the log and the quarantine table from
one scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight import schemas
from ledgerlight.functions.enums import conform
from ledgerlight.plans.tables import table_path, write_table
from ledgerlight.sources.logs import distinct_records, read_log

REASON = "reject_reason"


def _any_null(*cols: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _reason(null_value: Column) -> Column:
    return F.when(F.col("rec_key").isNull(), F.lit("null_key")).when(null_value, F.lit("null_value"))


RULES: dict[str, tuple[Callable[[], Column], dict[str, Callable[[], Column]]]] = {
    "transactions": (
        lambda: _any_null("customer_id", "type", "label", "amount", "amount.value", "amount.currency", "payment_ts"),
        {"type": lambda: conform("type", schemas.TRANSACTION_TYPES, schemas.TRANSACTION_TYPE_DEFAULT)},
    ),
    "customers": (
        lambda: ~F.col("is_tombstone") & _any_null("id", "first_name", "last_name"),
        {},
    ),
    "accounts": (
        lambda: _any_null("type", "account_id", "balance", "balance.value", "balance.currency", "status"),
        {
            "type": lambda: conform("type", schemas.ACCOUNT_TYPES, schemas.ACCOUNT_TYPE_DEFAULT),
            "status": lambda: conform("status", schemas.ACCOUNT_STATUSES, schemas.ACCOUNT_STATUS_DEFAULT),
        },
    ),
    "card_replies": (
        lambda: _any_null("request_id", "order_status"),
        {"order_status": lambda: conform("order_status", schemas.ORDER_STATUSES, schemas.ORDER_STATUS_DEFAULT)},
    ),
}


def split_ingest(df: DataFrame, log: str) -> tuple[DataFrame, DataFrame]:
    """(clean typed log, rejected records with their reason) for one log."""
    null_value, conformers = RULES[log]
    tagged = distinct_records(df).withColumn(REASON, _reason(null_value()))
    clean_cols = [conformers[c]().alias(c) if c in conformers else F.col(c) for c in df.columns]
    clean = tagged.where(F.col(REASON).isNull()).select(*clean_cols)
    rejects = tagged.where(F.col(REASON).isNotNull())
    return clean, rejects


def ingest(spark: SparkSession, log_dir: str, log: str) -> DataFrame:
    return split_ingest(read_log(spark, log_dir, log), log)[0]


def ingest_transactions(spark: SparkSession, log_dir: str) -> DataFrame:
    return ingest(spark, log_dir, "transactions")


def ingest_customers(spark: SparkSession, log_dir: str) -> DataFrame:
    return ingest(spark, log_dir, "customers")


def ingest_accounts(spark: SparkSession, log_dir: str) -> DataFrame:
    return ingest(spark, log_dir, "accounts")


def ingest_card_replies(spark: SparkSession, log_dir: str) -> DataFrame:
    return ingest(spark, log_dir, "card_replies")


def run_ingest_job(spark: SparkSession, log_dir: str, log: str, out_dir: str) -> dict[str, str]:
    """Write the typed log and its quarantine table, replacing earlier output."""
    tagged_clean, tagged_rejects = split_ingest(read_log(spark, log_dir, log), log)
    return {
        log: write_table(tagged_clean, table_path(out_dir, log)),
        f"{log}_quarantine": write_table(tagged_rejects, table_path(out_dir, f"{log}_quarantine")),
    }
