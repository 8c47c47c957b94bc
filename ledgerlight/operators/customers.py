"""The customer view: latest profiles joined with account event lists.

Customers are an upsert log keyed by customer id, where a tombstone deletes
the key. Accounts are an append-only event log keyed by the customer id; an
updated or closed account appears again as a new entry, nothing is replaced.
The view joins the two on the record key (not on the profile's id) and needs
both sides: a live profile and at least one account event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight import schemas
from ledgerlight.functions.decimals import AMOUNT_TYPE, amount_decimal, is_plain_decimal
from ledgerlight.functions.enums import conform
from ledgerlight.operators.ordered import DEFAULT_BUCKET_SECONDS, Fill, fill, running_count
from ledgerlight.sources.logs import distinct_records

VIEW_COLUMNS = ["customer_key", "id", "first_name", "last_name", "accounts"]


def conformed_account_type() -> Column:
    return conform("type", schemas.ACCOUNT_TYPES, schemas.ACCOUNT_TYPE_DEFAULT)


def conformed_account_status() -> Column:
    return conform("status", schemas.ACCOUNT_STATUSES, schemas.ACCOUNT_STATUS_DEFAULT)


def account_entry() -> Column:
    """An account event as a list entry, enum defaults applied."""
    return F.struct(
        conformed_account_type().alias("type"),
        F.col("account_id"),
        F.col("balance"),
        conformed_account_status().alias("status"),
    )


def has_content() -> Column:
    """Whether an account record carries anything."""
    return F.coalesce("type", "account_id", "status").isNotNull() | F.col("balance").isNotNull()


def _with_content(accounts: DataFrame) -> DataFrame:
    """Keyed account records that carry anything (copies not removed)."""
    return accounts.where(F.col("rec_key").isNotNull() & has_content())


def account_events(accounts: DataFrame) -> DataFrame:
    """Keyed account records that carry anything: one row per record."""
    return distinct_records(_with_content(accounts))


def latest_by_key(log: DataFrame, key: str = "rec_key", order: str = "seq") -> DataFrame:
    """An upsert log read as a table: the last record per non-null key.

    Tombstones stay in the result so callers can tell deleted keys apart;
    ``latest_customers`` drops them.
    """
    columns = [c for c in log.columns if c != key]
    last = F.max_by(F.struct(*columns), order)
    return log.where(F.col(key).isNotNull()).groupBy(key).agg(last.alias("_last")).select(key, "_last.*")


def latest_profiles(customers: DataFrame) -> DataFrame:
    """Per customer key, its last customer record, tombstones included."""
    last = F.max_by(F.struct("seq", "is_tombstone", "id", "first_name", "last_name"), "seq")
    return (
        customers.where(F.col("rec_key").isNotNull())
        .groupBy(F.col("rec_key").alias("customer_key"))
        .agg(last.alias("p"))
        .select("customer_key", "p.*")
    )


def latest_customers(customers: DataFrame) -> DataFrame:
    """Each customer's latest profile; deleted customers are absent."""
    return latest_profiles(customers).where(~F.col("is_tombstone")).select(
        "customer_key", "id", "first_name", "last_name", "seq"
    )


def accounts_per_customer(accounts: DataFrame) -> DataFrame:
    """Per customer key, every account event in arrival order, copies kept."""
    events = account_events(accounts).select("rec_key", "seq", account_entry().alias("entry"))
    lists = events.groupBy(F.col("rec_key").alias("customer_key")).agg(
        F.array_sort(F.collect_list(F.struct("seq", "entry"))).alias("l")
    )
    return lists.select(
        "customer_key",
        F.transform("l", lambda e: e["entry"]).alias("accounts"),
        F.size("l").cast("long").alias("nb_events"),
    )


def account_entries(accounts: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The account lists in normalised form: one row per event with its position.

    ``position`` is the 1-based place of the event in its key's list (arrival
    order, copies skipped). Unlike the nested list, no row holds a whole
    key's history, and positions are computed per arrival bucket, so a
    customer with a large share of all events is spread over many tasks.
    """
    events = _with_content(accounts).select("seq", "rec_key", "rec_ts", account_entry().alias("entry"))
    numbered = running_count(events, ["rec_key"], out="position", bucket_seconds=bucket_seconds)
    return numbered.select(F.col("rec_key").alias("customer_key"), "position", "seq", "entry")


def customer_view_entries(
    customers: DataFrame, accounts: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """The customer view in normalised form: one row per account event of a live customer.

    Columns: customer_key, id, first_name, last_name, position, seq and the
    entry's fields. Nesting it by key (ordered by position) gives
    ``customer_view``. Profiles are one row per key, so the join's only skew
    is on the entries side, which adaptive execution splits.
    """
    entries = account_entries(accounts, bucket_seconds)
    profiles = latest_customers(customers).drop("seq")
    return profiles.join(entries, "customer_key", "inner").select(
        "customer_key", "id", "first_name", "last_name", "position", "seq", "entry.*"
    )


def customer_view(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Live profiles joined on the record key with their account event lists.

    Both sides are aggregated by the customer key, so the join reuses their
    hash partitioning and adds no shuffle of its own.
    """
    profiles = latest_customers(customers)
    lists = accounts_per_customer(accounts)
    return profiles.join(lists, "customer_key", "inner").select(*VIEW_COLUMNS)


def customer_view_as_of(customers: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """The customer view over records that arrived at or before ``as_of``."""
    cutoff = F.lit(as_of).cast("timestamp")
    return customer_view(customers.where(F.col("rec_ts") <= cutoff), accounts.where(F.col("rec_ts") <= cutoff))


def account_lists(accounts: DataFrame) -> DataFrame:
    """Per customer key, every account event with its ``seq``, in arrival order."""
    events = account_events(accounts).select("rec_key", F.struct("seq", account_entry().alias("entry")).alias("event"))
    return events.groupBy("rec_key").agg(F.array_sort(F.collect_list("event")).alias("events"))


def customer_view_changelog(
    customers: DataFrame, accounts: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """The view's change log: the joined row after each record that changes it."""
    return view_changes(customers, accounts, account_lists(accounts), bucket_seconds=bucket_seconds)


def view_changes(
    customers: DataFrame,
    accounts: DataFrame,
    lists: DataFrame,
    earlier: DataFrame | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """The view's changes through the given records.

    Customers and accounts are merged in ``seq`` order per key. After each
    record the key is live when its latest profile is not a tombstone and it
    has an account event. A live key gives a row with the profile and the
    account list so far; a key that was live just before gives a tombstone.

    ``lists`` holds each key's account events up to the last record
    (``account_lists``), each list built once; a change takes its part of it.
    ``earlier`` holds the last profile record that a key had before these
    records. Profiles are looked up per arrival bucket, so the records of a busy
    customer are spread over many tasks. Each row carries its whole list, as the
    log's format requires: a key with n events emits O(n^2) list entries.
    """
    profile = F.struct("is_tombstone", "id", "first_name", "last_name").alias("profile")
    columns = ["seq", "rec_key", "rec_ts"]
    records = distinct_records(customers.where(F.col("rec_key").isNotNull()).select(*columns, profile, F.lit(False).alias("is_account")))
    events = distinct_records(_with_content(accounts).select(*columns)).withColumn("is_account", F.lit(True))
    changes = records.unionByName(events, allowMissingColumns=True)
    if earlier is not None:
        changes = changes.unionByName(earlier.select(*columns, profile), allowMissingColumns=True)
    filled = fill(
        changes, ["rec_key"], [Fill("now", "profile"), Fill("before", "profile", inclusive=False)], bucket_seconds=bucket_seconds
    ).where(F.col("is_account").isNotNull())
    so_far = F.filter(F.coalesce("events", F.array().cast(lists.schema["events"].dataType)), lambda e: e["seq"] <= F.col("seq"))
    rows = filled.join(lists, "rec_key", "left").withColumn("events", so_far)
    live = F.coalesce(~F.col("now.is_tombstone"), F.lit(False)) & (F.size("events") > 0)
    was_live = F.coalesce(~F.col("before.is_tombstone"), F.lit(False)) & (F.size("events") > F.col("is_account").cast("int"))
    rows = rows.withColumn("live", live).where(F.col("live") | was_live)
    return rows.select(
        "seq",
        F.col("rec_key").alias("customer_key"),
        (~F.col("live")).alias("is_tombstone"),
        *[F.when(F.col("live"), F.col(f"now.{c}")).alias(c) for c in ("id", "first_name", "last_name")],
        F.when(F.col("live"), F.transform("events", lambda e: e["entry"])).alias("accounts"),
    )


def latest_account_state(accounts: DataFrame) -> DataFrame:
    """Per (customer key, account id): latest event, event count, first/last arrival."""
    rows = distinct_records(
        accounts.where(F.col("rec_key").isNotNull() & F.col("account_id").isNotNull())
    )
    last = F.max_by(F.struct(conformed_account_type().alias("type"), "balance", conformed_account_status().alias("status")), "seq")
    return (
        rows.groupBy(F.col("rec_key").alias("customer_key"), "account_id")
        .agg(
            last.alias("last"),
            F.count(F.lit(1)).alias("nb_events"),
            F.min("rec_ts").alias("first_seen"),
            F.max("rec_ts").alias("last_seen"),
        )
        .select(
            "customer_key", "account_id", "last.type", "last.balance", "last.status", "nb_events", "first_seen", "last_seen"
        )
    )


def orphan_account_lists(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customer keys with account events but no live profile, and why."""
    acc = (
        distinct_records(_with_content(accounts).select("seq", "rec_key"))
        .groupBy(F.col("rec_key").alias("customer_key"))
        .agg(F.count(F.lit(1)).alias("nb_account_records"), F.max("seq").alias("last_account_seq"))
    )
    prof = latest_profiles(customers).select("customer_key", "is_tombstone")
    j = acc.join(prof, "customer_key", "left")
    return j.where(F.col("is_tombstone").isNull() | F.col("is_tombstone")).select(
        "customer_key",
        F.when(F.col("is_tombstone").isNull(), F.lit("never_seen")).otherwise(F.lit("deleted")).alias("reason"),
        "nb_account_records",
        "last_account_seq",
    )


def customer_account_summary(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per live customer: distinct accounts, current accounts and closed ones."""
    view_keys = latest_customers(customers).join(
        account_events(accounts).select(F.col("rec_key").alias("customer_key")).distinct(), "customer_key", "left_semi"
    )
    state = latest_account_state(accounts).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("nb_accounts"),
        F.count(F.when(F.col("type") == schemas.CURRENT_ACCOUNT, 1)).alias("nb_current_accounts"),
        F.count(F.when(F.col("status") == schemas.CLOSED, 1)).alias("nb_closed"),
    )
    j = view_keys.join(state, "customer_key", "left")
    return j.select(
        "customer_key",
        "first_name",
        "last_name",
        F.coalesce("nb_accounts", F.lit(0)).cast("long").alias("nb_accounts"),
        F.coalesce("nb_current_accounts", F.lit(0)).cast("long").alias("nb_current_accounts"),
        F.coalesce("nb_closed", F.lit(0)).cast("long").alias("nb_closed"),
    )


def balance_by_currency(accounts: DataFrame) -> DataFrame:
    """Total latest balance per currency over accounts that are not closed."""
    open_accounts = latest_account_state(accounts).where(F.col("status") != F.lit(schemas.CLOSED))
    readable = is_plain_decimal("balance.value")
    return open_accounts.groupBy(F.col("balance.currency").alias("currency")).agg(
        F.sum(amount_decimal("balance.value")).cast(AMOUNT_TYPE).alias("total_balance"),
        F.count(F.lit(1)).alias("nb_accounts"),
        F.count(F.when(~readable, 1)).alias("nb_unreadable"),
    )


def customer_payment_overview(customers: DataFrame, accounts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per customer-view row: instant-payment activity over its accounts.

    A view row's accounts are the distinct account ids among its key's
    account events, so this works on distinct (customer, account) pairs and
    never builds the per-customer lists.
    """
    pairs = (
        _with_content(accounts)
        .where(F.col("account_id").isNotNull())
        .select(F.col("rec_key").alias("customer_key"), "account_id")
        .distinct()
    )
    view_keys = latest_customers(customers).join(
        _with_content(accounts).select(F.col("rec_key").alias("customer_key")).distinct(), "customer_key", "left_semi"
    )
    per_key = (
        pairs.join(metrics, "account_id", "left")
        .groupBy("customer_key")
        .agg(
            F.count(F.lit(1)).alias("nb_accounts"),
            F.count("nb_of_instant_payment").alias("nb_paying_accounts"),
            F.sum("nb_of_instant_payment").alias("nb_instant_payments"),
            F.max("last_payment_timestamp").alias("last_payment_timestamp"),
        )
    )
    j = view_keys.select("customer_key", "first_name", "last_name").join(per_key, "customer_key", "left")
    return j.select(
        "customer_key",
        "first_name",
        "last_name",
        F.coalesce("nb_accounts", F.lit(0)).cast("long").alias("nb_accounts"),
        F.coalesce("nb_paying_accounts", F.lit(0)).cast("long").alias("nb_paying_accounts"),
        F.coalesce("nb_instant_payments", F.lit(0)).cast("long").alias("nb_instant_payments"),
        "last_payment_timestamp",
    )
