"""Streaming customer view: profile and account-list state per customer.

Customer and account records arrive on two streams. They are tagged,
unioned and dealt out by customer to one ``transformWithState`` processor,
which skips copies (``streaming.groups``). Spark does not deliver a key's
rows in ``seq`` order, so the processor sorts each key's rows of a
micro-batch before applying them; records take effect in ``seq`` order as
long as the streams are cut at the same ``seq`` boundaries.

State per key: the latest profile (a tombstone included), and the account
entries in arrival order. After each micro-batch the processor emits the
key's last change, if any: the live row with its whole list, or a tombstone
when a live row disappeared.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlight import schemas
from ledgerlight.operators.customers import VIEW_COLUMNS, account_entry
from ledgerlight.session import pickle_by_value, ship_package, shuffle_partitions, use_rocksdb_state
from ledgerlight.sources.logs import stream_log
from ledgerlight.streaming import groups
from ledgerlight.streaming.groups import CustomerGroupProcessor, Record

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("customer_key", T.StringType()),
        T.StructField("is_tombstone", T.BooleanType()),
        T.StructField("id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("accounts", T.ArrayType(schemas.ACCOUNT_ENTRY)),
    ]
)

def tag_view_inputs(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers and accounts as one keyed stream of tagged records, account events as JSON."""
    c = customers.where(F.col("rec_key").isNotNull()).select(
        "seq", "rec_key", "rec_ts", F.lit("c").alias("kind"), "is_tombstone", "id", "first_name", "last_name",
        F.lit(None).cast("string").alias("entry"),
    )
    all_null = (
        F.col("type").isNull() & F.col("account_id").isNull() & F.col("balance").isNull() & F.col("status").isNull()
    )
    a = accounts.where(F.col("rec_key").isNotNull() & ~all_null).select(
        "seq",
        "rec_key",
        "rec_ts",
        F.lit("a").alias("kind"),
        F.lit(None).cast("boolean").alias("is_tombstone"),
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("first_name"),
        F.lit(None).cast("string").alias("last_name"),
        F.to_json(account_entry()).alias("entry"),
    )
    return c.unionByName(a)


class CustomerViewProcessor(CustomerGroupProcessor):
    """Keeps each customer's profile and account list; emits view changes.

    Lists are kept and emitted as the JSON text of their events, with commas between.
    """

    def apply(self, key, state: dict, records: list) -> Iterator[Record]:
        profile = state.get("profile")
        entries = [state["entries"]] if "entries" in state else []

        def live() -> bool:
            return profile is not None and not profile[0] and len(entries) > 0

        was_live = live()
        change = None
        for r in records:
            if r.kind == "c":
                profile = (bool(r.is_tombstone), r.id, r.first_name, r.last_name)
            else:
                entries.append(r.entry)
            now_live = live()
            if now_live:
                change = (r.seq, False)
            elif was_live:
                change = (r.seq, True)
            was_live = now_live

        state["profile"] = profile
        if entries:
            state["entries"] = ",".join(entries)
        if change is None:
            return
        seq, tombstone = change
        _, *names = (None,) * 4 if tombstone else profile
        yield Record(
            seq=seq, customer_key=key, is_tombstone=tombstone, id=names[0], first_name=names[1], last_name=names[2],
            accounts=None if tombstone else f"[{state['entries']}]",
        )


def view_changes(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """The view-change stream: the last change per key per micro-batch."""
    ship_package(customers.sparkSession)
    pickle_by_value(groups)
    pickle_by_value(sys.modules[__name__])
    return groups.apply_by_group(tag_view_inputs(customers, accounts), CustomerViewProcessor(), CHANGE_SCHEMA)


def start_customer_view_stream(
    spark: SparkSession,
    customers_dir: str,
    accounts_dir: str,
    log_dir: str,
    checkpoint: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append view changes to a view log folder until the inputs are consumed."""
    use_rocksdb_state(spark)
    customers = stream_log(spark, customers_dir, "customers")
    accounts = stream_log(spark, accounts_dir, "accounts")
    with shuffle_partitions(spark, state_partitions):
        return (
            view_changes(customers, accounts)
            .writeStream.format("parquet")
            .option("path", log_dir)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )


def view_from_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The customer view table: the last change per key, when it is live."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(log_dir)
    last = changes.groupBy("customer_key").agg(F.max_by(F.struct(*CHANGE_SCHEMA.fieldNames()), "seq").alias("r"))
    return last.select("r.*").where(~F.col("is_tombstone")).select(*VIEW_COLUMNS)
