"""Approximate reports over the transactions log, each in one bounded pass.

* distinct paying accounts per day: HyperLogLog++ (``approx_count_distinct``);
* payment-delay quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy accounts: Misra-Gries summaries built per partition in a vectorised
  pandas function and summed across partitions (mergeable summaries:
  Agarwal et al., PODS 2012). With ``k`` counters a summary undercounts any
  account by at most N/(k+1), summed over partitions as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight import schemas
from ledgerlight.functions.enums import conform
from ledgerlight.functions.time import seconds_between, utc_date
from ledgerlight.operators.payments import keyed_instant_payments
from ledgerlight.session import checkpoint_dir, ship_package
from ledgerlight.sources.logs import distinct_records


def approx_daily_paying_accounts(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC arrival day: estimated distinct paying accounts, exact records."""
    ips = keyed_instant_payments(tx.select("seq", "rec_key", "rec_ts", "type"))
    return ips.groupBy(utc_date("rec_ts").alias("day")).agg(
        F.approx_count_distinct("rec_key", rsd).cast("double").alias("approx_accounts"),
        F.count(F.lit(1)).alias("nb_records"),
    )


def approx_payment_delay_quantiles(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per conformed transaction type: approximate p50, p90, p99 of the delay.

    The delay is arrival time minus payment time in seconds. The rank error
    of ``percentile_approx`` is at most n/accuracy.
    """
    rows = distinct_records(
        tx.select("seq", "rec_ts", "type", "payment_ts").where(
            F.col("payment_ts").isNotNull() & F.col("type").isNotNull()
        )
    )
    delay = seconds_between("rec_ts", "payment_ts")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy(conform("type", schemas.TRANSACTION_TYPES, schemas.TRANSACTION_TYPE_DEFAULT).alias("type"))
        .agg(F.count(F.lit(1)).alias("nb_records"), q.alias("q"))
        .select(
            "type",
            "nb_records",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("account_id", T.StringType()), T.StructField("count", T.LongType()), T.StructField("rows", T.LongType())]
)


def _misra_gries(k: int):
    def reduce(counts: pd.Series) -> pd.Series:
        if len(counts) <= k:
            return counts
        top = counts.nlargest(k + 1)
        cut = top.iloc[-1]
        kept = top.iloc[:k] - cut
        return kept[kept > 0]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = counts.add(batch["rec_key"].value_counts(), fill_value=0).astype("int64")
            if len(counts) > 4 * k:
                counts = reduce(counts)
        counts = reduce(counts)
        out = pd.DataFrame({"account_id": counts.index.astype(object), "count": counts.values.astype("int64")})
        out["rows"] = 0
        # One extra row per partition carries the partition's record count.
        total = pd.DataFrame({"account_id": [None], "count": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return summarise


def approx_heavy_accounts(tx: DataFrame, share: float = 0.01, counters: int = 1999) -> DataFrame:
    """Accounts holding at least ``share`` of all instant payments.

    Every account at or above the share is returned, and none more than
    N/(counters+1) below it; ``est_count`` undercounts by at most that much.
    """
    ips = keyed_instant_payments(tx.select("seq", "rec_key", "type")).select("rec_key")
    ship_package(tx.sparkSession)
    summaries = ips.mapInPandas(_misra_gries(counters), _SUMMARY_SCHEMA)
    # The merged summaries hold at most ``counters`` rows per input partition;
    # they are written once so the total N and the filter read the same rows
    # instead of running the summaries twice.
    checkpoint_dir(tx.sparkSession)
    merged = (
        summaries.groupBy("account_id").agg(F.sum("count").alias("est"), F.sum("rows").alias("rows")).checkpoint()
    )
    n = merged.where(F.col("account_id").isNull()).select(F.first("rows")).scalar()
    slack = 1.0 / (counters + 1)
    return merged.where(
        F.col("account_id").isNotNull() & (F.col("est") >= (F.lit(share) - F.lit(slack)) * n)
    ).select(
        "account_id",
        F.col("est").cast("double").alias("est_count"),
        (F.col("est") / n).cast("double").alias("est_share"),
    )

