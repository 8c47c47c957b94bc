"""Per-key computations in arrival order that stay balanced under skew.

A window partitioned by the record key alone sends every record of a key to
one task; one busy account can hold a large share of a log. These helpers
split each key's records into arrival-time buckets (``rec_ts`` never falls
when ``seq`` rises, so buckets follow ``seq``), compute within each
(key, bucket) with a window, and fold in a carry from the key's earlier (or
later) buckets. The carry table has at most one row per (key, bucket), so a
hot key costs one small row per bucket instead of one giant window.

Only one large shuffle happens, on (key, bucket). The per-bucket summaries
are aggregated from the input with partial aggregation, so the second read
of the input moves one row per (key, bucket) and map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.time import tick_start

BUCKET = "_arrival_bucket"

# Width of an arrival bucket. One key's records within this span are handled
# by one task; keys busier than that are spread over many tasks.
DEFAULT_BUCKET_SECONDS = 300


def with_bucket(df: DataFrame, ts_col: str = "rec_ts", bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return df.withColumn(BUCKET, tick_start(ts_col, bucket_seconds))


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    out: str,
    order: str = "seq",
    ts_col: str = "rec_ts",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Adds ``out``: the 1-based position of each record among its key's records.

    Copies of a record (equal rows) are dropped inside the same window pass,
    so the input needs no de-duplication shuffle of its own. Keys must be
    non-null.
    """
    keys = list(keys)
    b = with_bucket(df, ts_col, bucket_seconds)
    within = Window.partitionBy(*keys, BUCKET).orderBy(order)
    ranked = b.select(
        "*",
        F.dense_rank().over(within).alias("_pos_in_bucket"),
        F.lag(order).over(within).alias("_previous"),
    ).where(F.col("_previous").isNull() | (F.col("_previous") != F.col(order)))
    per_bucket = b.groupBy(*keys, BUCKET).agg(F.count_distinct(order).alias("_bucket_rows"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *keys, BUCKET, F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)).alias("_rows_before")
    )
    return (
        ranked.join(carry, [*keys, BUCKET])
        .withColumn(out, (F.col("_pos_in_bucket") + F.col("_rows_before")).cast("long"))
        .drop("_pos_in_bucket", "_rows_before", "_previous", BUCKET)
    )


@dataclass(frozen=True)
class Fill:
    """One as-of lookup among a key's rows in arrival order.

    ``direction='last'``: the latest non-null ``value`` at or before the row
    (strictly before when ``inclusive`` is false). ``direction='next'``: the
    earliest non-null ``value`` at or after the row (strictly after when not
    inclusive).
    """

    out: str
    value: str
    direction: str = "last"
    inclusive: bool = True


def fill(
    df: DataFrame,
    keys: Sequence[str],
    fills: Sequence[Fill],
    order: str = "seq",
    ts_col: str = "rec_ts",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """As-of lookups within each key, computed in one window pass.

    Keys must be non-null. Works for any value type, structs included. Copies
    of a record do not change any lookup, so the input may hold them.
    """
    keys = list(keys)
    b = with_bucket(df, ts_col, bucket_seconds)
    # "Next" is "last" seen from the end: a frame that grows costs one step a row,
    # one that shrinks is read anew for every row.
    base = Window.partitionBy(*keys, BUCKET)
    orders = {"last": F.asc, "next": F.desc}
    cols: list[Column] = []
    for f in fills:
        frame = base.orderBy(orders[f.direction](order)).rowsBetween(Window.unboundedPreceding, 0 if f.inclusive else -1)
        cols.append(F.last(f.value, ignorenulls=True).over(frame).alias(f"_in_{f.out}"))
    windowed = b.select("*", *cols)

    summaries = []
    for f in fills:
        has = F.when(F.col(f.value).isNotNull(), F.col(order))
        agg = F.max_by(f.value, has) if f.direction == "last" else F.min_by(f.value, has)
        summaries.append(agg.alias(f"_b_{f.out}"))
    per_bucket = b.groupBy(*keys, BUCKET).agg(*summaries)

    by_key = Window.partitionBy(*keys)
    carries = []
    for f in fills:
        frame = by_key.orderBy(orders[f.direction](BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
        carries.append(F.last(f"_b_{f.out}", ignorenulls=True).over(frame).alias(f"_c_{f.out}"))
    carry = per_bucket.select(*keys, BUCKET, *carries)

    joined = windowed.join(carry, [*keys, BUCKET])
    for f in fills:
        joined = joined.withColumn(f.out, F.coalesce(F.col(f"_in_{f.out}"), F.col(f"_c_{f.out}")))
    drop = [BUCKET] + [f"_in_{f.out}" for f in fills] + [f"_c_{f.out}" for f in fills]
    return joined.drop(*drop)
