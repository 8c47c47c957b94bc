"""Data-quality reports over the landed logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight import schemas
from ledgerlight.functions.decimals import is_plain_decimal
from ledgerlight.functions.enums import conform
from ledgerlight.sources.logs import distinct_records, read_log

# (log, column label, column expression, symbols, default) for every enum.
ENUM_COLUMNS = [
    ("transactions", "type", "type", schemas.TRANSACTION_TYPES, schemas.TRANSACTION_TYPE_DEFAULT),
    ("accounts", "type", "type", schemas.ACCOUNT_TYPES, schemas.ACCOUNT_TYPE_DEFAULT),
    ("accounts", "status", "status", schemas.ACCOUNT_STATUSES, schemas.ACCOUNT_STATUS_DEFAULT),
    ("card_replies", "order_status", "order_status", schemas.ORDER_STATUSES, schemas.ORDER_STATUS_DEFAULT),
    ("retry_commands", "card_type", "to_retry.card_type", schemas.CARD_OFFERS, schemas.CARD_OFFER_DEFAULT),
]

QUALITY_LOGS = ("transactions", "customers", "accounts", "card_replies", "retry_commands")


def conform_records(logs: dict[str, DataFrame]) -> DataFrame:
    """Every enum value found, the value its schema default gives, and counts.

    All enum columns are unioned first, so the whole report is one
    de-duplication and one grouping, whatever the number of logs.
    """
    values = reduce(
        DataFrame.unionByName,
        [
            logs[log].select(
                F.lit(log).alias("table_name"),
                F.lit(label).alias("column_name"),
                "seq",
                F.col(expr).alias("original"),
            )
            for log, label, expr, _, _ in ENUM_COLUMNS
        ],
    ).where(F.col("original").isNotNull())
    counts = (
        distinct_records(values)
        .groupBy("table_name", "column_name", "original")
        .agg(F.count(F.lit(1)).alias("nb_records"))
    )
    conformed = F.lit(None).cast("string")
    for log, label, _, symbols, default in ENUM_COLUMNS:
        here = (F.col("table_name") == log) & (F.col("column_name") == label)
        conformed = F.when(here, conform("original", symbols, default)).otherwise(conformed)
    return counts.select("table_name", "column_name", "original", conformed.alias("conformed"), "nb_records")


def _unknown(expr: str, symbols) -> Column:
    c = F.col(expr)
    return c.isNotNull() & ~c.isin(*symbols)


def _unreadable(expr: str) -> Column:
    return F.col(expr).isNotNull() & ~is_plain_decimal(expr)


def _record_flags(log: str) -> dict[str, Column]:
    """Per-record flags of the checks that apply to a log."""
    if log == "transactions":
        return {
            "null_values": F.col("customer_id").isNull()
            & F.col("type").isNull()
            & F.col("label").isNull()
            & F.col("amount").isNull()
            & F.col("payment_ts").isNull(),
            "unknown_symbols": _unknown("type", schemas.TRANSACTION_TYPES),
            "unreadable_amounts": _unreadable("amount.value"),
        }
    if log == "customers":
        return {
            "null_values": ~F.col("is_tombstone")
            & F.col("id").isNull()
            & F.col("first_name").isNull()
            & F.col("last_name").isNull(),
        }
    if log == "accounts":
        return {
            "unknown_symbols": _unknown("type", schemas.ACCOUNT_TYPES) | _unknown("status", schemas.ACCOUNT_STATUSES),
            "unreadable_amounts": _unreadable("balance.value"),
        }
    if log == "card_replies":
        return {"unknown_symbols": _unknown("order_status", schemas.ORDER_STATUSES)}
    if log == "retry_commands":
        return {
            "null_values": F.col("to_retry").isNull(),
            "unknown_symbols": _unknown("to_retry.card_type", schemas.CARD_OFFERS),
        }
    raise ValueError(log)


FLAG_NAMES = ("null_values", "unknown_symbols", "unreadable_amounts")


def _flags(df: DataFrame, log: str) -> DataFrame:
    checks = _record_flags(log)
    return df.select(
        F.lit(log).alias("table_name"),
        "seq",
        F.col("rec_key").isNull().alias("null_keys"),
        *[F.coalesce(checks[name], F.lit(False)).alias(name) if name in checks else F.lit(False).alias(name)
          for name in FLAG_NAMES],
    )


def log_quality_report(logs: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check, nb) for every check that applies to a log.

    Each row of every log is reduced to its ``seq`` and boolean flags; one
    hash aggregate over (log, seq, flags) counts copies (copies give equal
    flags), and one more sums the flags per log.
    """
    flags = reduce(DataFrame.unionByName, [_flags(logs[name], name) for name in QUALITY_LOGS])
    per_record = flags.groupBy(*flags.columns).agg(F.count(F.lit(1)).alias("_copies"))
    totals = per_record.groupBy("table_name").agg(
        F.sum("_copies").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count(F.when(F.col("null_keys"), 1)).alias("null_keys"),
        *[F.count(F.when(F.col(name), 1)).alias(name) for name in FLAG_NAMES],
    )
    # A log without rows reports 0 for each of its checks.
    names = flags.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, QUALITY_LOGS))).alias("table_name"))
    totals = names.join(totals, "table_name", "left").na.fill(0)
    applies = {name: list(_record_flags(name)) for name in QUALITY_LOGS}
    checks = [
        F.when(
            F.lit(True) if check in ("rows", "repeated_rows", "null_keys")
            else F.col("table_name").isin(*[t for t, names in applies.items() if check in names]),
            F.struct(F.lit(check).alias("check"), F.col(check).cast("long").alias("nb")),
        )
        for check in ("rows", "repeated_rows", "null_keys", *FLAG_NAMES)
    ]
    stacked = totals.select("table_name", F.explode(F.array(*checks)).alias("c")).where(F.col("c").isNotNull())
    return stacked.select("table_name", "c.check", "c.nb")


def read_logs(spark: SparkSession, log_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_log(spark, log_dir, n) for n in names}
