"""Instant-payment metrics over the transactions log.

The metrics log is keyed by the record key, which is the **account** id; the
customer named on a payment travels along as a value. "Last" always means
last to arrive (largest ``seq``), never latest payment time, so the reported
payment time can move backwards when an old payment arrives late.

Every aggregate here groups by account after a balanced de-duplication on
``seq``; Spark's partial aggregation then collapses a hot account's rows on
the map side before the shuffle on the account id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight import schemas
from ledgerlight.functions.decimals import AMOUNT_TYPE, amount_decimal, is_plain_decimal
from ledgerlight.functions.time import seconds_between, utc_date
from ledgerlight.operators.ordered import DEFAULT_BUCKET_SECONDS, Fill, fill, running_count
from ledgerlight.sources.logs import distinct_records

METRICS_COLUMNS = ["account_id", "customer_id", "nb_of_instant_payment", "last_payment_timestamp"]


def instant_payments(tx: DataFrame) -> DataFrame:
    """Transactions whose type is exactly the instant-payment symbol."""
    return tx.where(F.col("type") == F.lit(schemas.INSTANT_PAYMENT))


def keyed_instant_payments(tx: DataFrame) -> DataFrame:
    """One row per instant-payment record with a record key."""
    return distinct_records(instant_payments(tx).where(F.col("rec_key").isNotNull()))


def instant_payment_metrics(tx: DataFrame) -> DataFrame:
    """Per account: instant-payment count and the last-arrived customer and time."""
    last = F.max_by(F.struct("customer_id", "payment_ts"), "seq")
    return (
        keyed_instant_payments(tx.select("seq", "rec_key", "type", "customer_id", "payment_ts"))
        .groupBy(F.col("rec_key").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("nb_of_instant_payment"), last.alias("last"))
        .select(
            "account_id",
            F.col("last.customer_id").alias("customer_id"),
            "nb_of_instant_payment",
            F.col("last.payment_ts").alias("last_payment_timestamp"),
        )
    )


def metrics_changelog(tx: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The account's metric as it stood after each instant payment."""
    ips = instant_payments(tx.select("seq", "rec_key", "rec_ts", "type", "customer_id", "payment_ts")).where(
        F.col("rec_key").isNotNull()
    )
    counted = running_count(ips, ["rec_key"], out="nb_of_instant_payment", bucket_seconds=bucket_seconds)
    return counted.select(
        "seq",
        F.col("rec_key").alias("account_id"),
        "customer_id",
        "nb_of_instant_payment",
        F.col("payment_ts").alias("last_payment_timestamp"),
    )


def backdated_instant_payments(tx: DataFrame) -> DataFrame:
    """Accounts whose last-arrived payment time is older than their latest one."""
    per_account = (
        keyed_instant_payments(tx.select("seq", "rec_key", "type", "payment_ts"))
        .groupBy(F.col("rec_key").alias("account_id"))
        .agg(
            F.max_by("payment_ts", "seq").alias("last_payment_timestamp"),
            F.max("payment_ts").alias("max_payment_timestamp"),
            F.count(F.lit(1)).alias("nb_of_instant_payment"),
        )
    )
    return per_account.where(F.col("last_payment_timestamp") < F.col("max_payment_timestamp")).select(
        "account_id",
        "last_payment_timestamp",
        "max_payment_timestamp",
        seconds_between("max_payment_timestamp", "last_payment_timestamp").alias("lag_seconds"),
        "nb_of_instant_payment",
    )


def instant_payments_by_customer(tx: DataFrame) -> DataFrame:
    """Instant-payment metrics grouped by the customer named on the payment."""
    ips = distinct_records(
        instant_payments(tx.select("seq", "rec_key", "rec_ts", "type", "customer_id", "payment_ts")).where(
            F.col("customer_id").isNotNull()
        )
    )
    return ips.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("nb_of_instant_payment"),
        F.count_distinct("rec_key").alias("nb_of_accounts"),
        F.max_by("payment_ts", "seq").alias("last_payment_timestamp"),
        F.min("rec_ts").alias("first_seen"),
    )


def daily_instant_payments(tx: DataFrame) -> DataFrame:
    """Per account and UTC payment day: instant payments and late arrivals."""
    ips = keyed_instant_payments(
        tx.select("seq", "rec_key", "rec_ts", "type", "payment_ts").where(F.col("payment_ts").isNotNull())
    )
    day = utc_date("payment_ts")
    return (
        ips.groupBy(F.col("rec_key").alias("account_id"), day.alias("payment_day"))
        .agg(
            F.count(F.lit(1)).alias("nb_of_instant_payment"),
            F.count(F.when(utc_date("rec_ts") > day, F.lit(1))).alias("late_arrivals"),
        )
    )


def top_instant_payment_accounts(tx: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` accounts with the most instant payments, ranked 1..n.

    Ties go to the smaller account id in binary order. The sort is a
    per-partition top-n merged on one task, so at most ``n`` rows per
    partition move; ``share`` divides by the total, a scalar subquery.
    """
    counts = (
        keyed_instant_payments(tx.select("seq", "rec_key", "type"))
        .groupBy(F.col("rec_key").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("nb_of_instant_payment"))
    )
    total = counts.select(F.sum("nb_of_instant_payment")).scalar()
    top = counts.orderBy(F.desc("nb_of_instant_payment"), F.asc("account_id")).limit(n)
    ranked = top.agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("nb_of_instant_payment")).alias("neg"), "account_id", "nb_of_instant_payment"))
        ).alias("rows")
    ).select(F.posexplode("rows").alias("pos", "row"))
    return ranked.select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("row.account_id").alias("account_id"),
        F.col("row.nb_of_instant_payment").alias("nb_of_instant_payment"),
        (F.col("row.nb_of_instant_payment") / total).cast("double").alias("share"),
    )


def instant_payment_amounts(tx: DataFrame) -> DataFrame:
    """Per account and currency: exact total of readable amounts, and counts."""
    ips = keyed_instant_payments(tx.select("seq", "rec_key", "type", "amount"))
    readable = is_plain_decimal("amount.value")
    return ips.groupBy(F.col("rec_key").alias("account_id"), F.col("amount.currency").alias("currency")).agg(
        F.sum(amount_decimal("amount.value")).cast(AMOUNT_TYPE).alias("total_amount"),
        F.count(F.when(readable, F.lit(1))).alias("nb_readable"),
        F.count(F.when(~readable, F.lit(1))).alias("nb_unreadable"),
    )



def payments_with_holder(
    tx: DataFrame, customers: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Every payment with the profile its customer had when the payment arrived.

    The profile is the last record of the customer before the payment; it is
    null where there is none, where that record deletes the customer, and where
    the payment names no customer. The lookup works on arrival buckets, so the
    payments of a busy customer are spread over many tasks.
    """
    payment = F.struct(F.col("rec_key").alias("account_id"), "type", "amount", "payment_ts")
    payments = distinct_records(tx.select("seq", "rec_ts", "customer_id", payment.alias("payment")))
    profile = F.struct(F.col("seq").alias("profile_seq"), "is_tombstone", "first_name", "last_name")
    profiles = customers.where(F.col("rec_key").isNotNull()).select(
        "seq", "rec_ts", F.col("rec_key").alias("customer_id"), profile.alias("profile")
    )
    named = fill(
        payments.where(F.col("customer_id").isNotNull()).unionByName(profiles, allowMissingColumns=True),
        ["customer_id"],
        [Fill("holder", "profile")],
        bucket_seconds=bucket_seconds,
    ).where(F.col("payment").isNotNull())
    unnamed = payments.where(F.col("customer_id").isNull())
    holder = F.when(~F.col("holder.is_tombstone"), F.col("holder"))
    return (
        named.drop("profile")
        .unionByName(unnamed, allowMissingColumns=True)
        .withColumn("holder", holder)
        .select(
            "seq", "payment.account_id", "customer_id", "payment.type", "payment.amount", "payment.payment_ts",
            "holder.profile_seq", "holder.first_name", "holder.last_name",
        )
    )
