"""A customer view log without repeated lists, for customers with long histories.

Each record that changes a customer's row of the view gives one log row: the
profile as it is then, or a tombstone, and only the account events that the view
had not shown before. Events of a customer who has no live profile wait in state and
come with the profile. So every account event is written once, and what a batch
costs does not depend on how long a live customer's history is.

State per customer: the profile, the last ``seq`` applied and the waiting events.

Card replies pass through the same log. The log's batches are committed whole, so
a job that reads it finds replies and view changes in step.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlight.operators.customers import VIEW_COLUMNS, account_entry, account_lists, has_content, latest_by_key
from ledgerlight.schemas import AMOUNT
from ledgerlight.session import pickle_by_value, ship_package, shuffle_partitions, use_rocksdb_state
from ledgerlight.streaming import groups
from ledgerlight.streaming.groups import CustomerGroupProcessor, Record
from ledgerlight.streaming.landing import stream_cuts

ENTRY = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("balance", AMOUNT),
        T.StructField("status", T.StringType()),
    ]
)
CHANGE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("rec_key", T.StringType()),
        T.StructField("rec_ts", T.TimestampType()),
        T.StructField("is_tombstone", T.BooleanType()),
        T.StructField("id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("accounts", T.ArrayType(ENTRY)),
    ]
)
# A row is a view change unless it carries a reply.
LOG_SCHEMA = T.StructType(
    [
        *CHANGE.fields,
        T.StructField("is_reply", T.BooleanType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
    ]
)

NAMES = ("id", "first_name", "last_name")


class ViewLogProcessor(CustomerGroupProcessor):
    """Turns a customer's records into view changes with only new account events.

    Events wait and are emitted as JSON text, with commas between.
    """

    def apply(self, key, state: dict, records: list) -> Iterator[Record]:
        has_accounts, deleted = state.get("has_accounts", False), state.get("is_tombstone", True)
        names = {n: state.get(n) for n in NAMES}
        waiting = [state.pop("waiting")] if state.get("waiting") else []
        for r in records:
            was_live = has_accounts and not deleted
            if r.entry is None:
                deleted, names = bool(r.is_tombstone), {n: getattr(r, n) for n in NAMES}
            else:
                has_accounts = True
                waiting.append(r.entry)
            is_live = has_accounts and not deleted
            if is_live or was_live:
                shown = names if is_live else dict.fromkeys(NAMES)
                yield Record(
                    seq=r.seq, rec_key=key, rec_ts=r.rec_ts, is_tombstone=not is_live, **shown, accounts=f"[{','.join(waiting)}]"
                )
                waiting = []
        state.update(has_accounts=has_accounts, is_tombstone=deleted, **names)
        if waiting:
            state["waiting"] = ",".join(waiting)


def customers_so_far(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """The state that earlier records would have left.

    Needs each customer's latest profile record and all account events. Accounts of
    a customer without a live profile wait for one.
    """
    texts = F.transform("events", lambda e: F.to_json(_flat(e)))
    lists = account_lists(accounts).select("rec_key", F.array_join(texts, ",").alias("waiting"))
    profiles = latest_by_key(customers).select("rec_key", "is_tombstone", *NAMES)
    deleted = F.coalesce("is_tombstone", F.lit(True))
    return groups.group_states(profiles.join(lists, "rec_key", "full_outer").select(
        "rec_key", F.col("waiting").isNotNull().alias("has_accounts"), deleted.alias("is_tombstone"), *NAMES,
        F.when(deleted, F.col("waiting")).alias("waiting"),
    ))


def _flat(event: Column) -> Column:
    return F.struct(event["seq"].alias("seq"), *[event["entry"][f].alias(f) for f in ENTRY.fieldNames()[1:]])


def view_log(records: DataFrame, so_far: DataFrame | None = None) -> DataFrame:
    """The view changes, and the replies, of a stream of landed cuts.

    ``so_far`` (``customers_so_far``) stands for the records before the first cut.
    """
    ship_package(records.sparkSession)
    pickle_by_value(groups)
    pickle_by_value(sys.modules[__name__])
    keyed = records.where(F.col("rec_key").isNotNull())
    is_account = F.col("log") == "accounts"
    entry = F.struct("seq", account_entry()["type"].alias("type"), "account_id", "balance", account_entry()["status"].alias("status"))
    tagged = keyed.where((F.col("log") == "customers") | (is_account & has_content())).select(
        "seq", "rec_key", "rec_ts", "is_tombstone", "id", "first_name", "last_name", F.when(is_account, F.to_json(entry)).alias("entry")
    )
    changes = groups.apply_by_group(tagged, ViewLogProcessor(), CHANGE, so_far)
    replies = records.where(F.col("log") == "card_replies").select("seq", "rec_key", "rec_ts", "request_id", "order_status")
    return (
        changes.withColumn("is_reply", F.lit(False))
        .unionByName(replies.withColumn("is_reply", F.lit(True)), allowMissingColumns=True)
        .select(*LOG_SCHEMA.fieldNames())
    )


def start_view_log(
    spark: SparkSession,
    landing: str,
    log_dir: str,
    checkpoint: str,
    trigger_seconds: int | None = None,
    state_partitions: int | None = None,
    so_far: DataFrame | None = None,
) -> StreamingQuery:
    """Extend the view log by every cut landed; without a trigger, stop when all are consumed."""
    use_rocksdb_state(spark)
    trigger = {"processingTime": f"{trigger_seconds} seconds"} if trigger_seconds else {"availableNow": True}
    with shuffle_partitions(spark, state_partitions):
        return (
            view_log(stream_cuts(spark, landing, "customers", "accounts", "card_replies"), so_far)
            .writeStream.format("parquet")
            .option("path", log_dir)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


def view_entries(spark: SparkSession, log_dir: str) -> DataFrame:
    """One row per account event of a live customer, with the customer's latest profile."""
    changes = spark.read.schema(LOG_SCHEMA).parquet(log_dir).where(~F.col("is_reply"))
    profile = F.max_by(F.struct("is_tombstone", "id", "first_name", "last_name"), "seq").alias("p")
    live = changes.groupBy("rec_key").agg(profile).where(~F.col("p.is_tombstone"))
    entries = changes.select("rec_key", F.explode("accounts").alias("entry"))
    return live.join(entries, "rec_key").select(
        F.col("rec_key").alias("customer_key"), "entry.seq", "p.id", "p.first_name", "p.last_name", "entry.type",
        "entry.account_id", "entry.balance", "entry.status",
    )


def view_table(spark: SparkSession, log_dir: str) -> DataFrame:
    """The customer view: each live customer with the list of their account events."""
    entry = F.struct("seq", F.struct("type", "account_id", "balance", "status").alias("entry"))
    lists = view_entries(spark, log_dir).groupBy("customer_key", "id", "first_name", "last_name")
    return lists.agg(F.array_sort(F.collect_list(entry)).alias("l")).select(
        *VIEW_COLUMNS[:-1], F.transform("l", lambda e: e["entry"]).alias("accounts")
    )
