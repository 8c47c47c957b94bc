"""Card issue, card-order replies and the card table.

A (customer, current account) pair gets one card, ever, the first time the
pair shows up as a ``CURRENT_ACCOUNT`` entry in a live customer-view row.
Card ids are deterministic (MD5 of ``customer@account``) so a replayed task
or batch mints the same id.

Issue is computed without building account lists: after the pair's first
current-account event ``a`` the key has an account, so the card is issued at
``a`` when the profile is live then, and otherwise at the next live
(non-tombstone) profile record after ``a``. Both lookups are as-of fills
over the customer's records in arrival order (see ``ordered``).

Replies name their card as ``customer@account@card``. A reply is matched to
the card of (its key, the account part) issued before it arrived; a wrong
card part is reported but the reply still applies, unless strict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight import schemas
from ledgerlight.functions.enums import conform
from ledgerlight.functions.ids import card_id, composite_id, split_id
from ledgerlight.operators.customers import conformed_account_type
from ledgerlight.operators.ordered import DEFAULT_BUCKET_SECONDS, Fill, fill
from ledgerlight.sources.logs import distinct_records

CARD_COLUMNS = [
    "seq",
    "id",
    "holder_id",
    "attached_account_id",
    "card_type",
    "is_virtual",
    "order_status",
    "holder_first_name",
    "holder_last_name",
]
CURRENT_CARD_COLUMNS = [
    "holder_id",
    "attached_account_id",
    "id",
    "card_type",
    "is_virtual",
    "order_status",
    "holder_first_name",
    "holder_last_name",
    "last_seq",
]
ORDER_COLUMNS = [
    "request_id",
    "card_type",
    "is_virtual",
    "attached_account_id",
    "holder_first_name",
    "holder_last_name",
]

OUTCOMES = ("malformed", "key_mismatch", "unknown_card", "card_id_mismatch", "ok")


@dataclass(frozen=True)
class CardDefaults:
    """Values a newly issued card and its first order take."""

    card_type: str = schemas.NEW_CARD_TYPE
    is_virtual: bool = schemas.NEW_CARD_IS_VIRTUAL
    order_status: str = schemas.NEW_CARD_STATUS


def issue_cards(
    customers: DataFrame,
    accounts: DataFrame,
    with_issue_ts: bool = False,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    defaults: CardDefaults = CardDefaults(),
) -> DataFrame:
    """One card per (customer key, current account), at its first live view row."""
    # min_by and the as-of lookups ignore copies of a record, so neither log
    # needs a de-duplication shuffle here.
    first_current = (
        accounts.where(
            F.col("rec_key").isNotNull()
            & (conformed_account_type() == schemas.CURRENT_ACCOUNT)
            & F.col("account_id").isNotNull()
        )
        .groupBy("rec_key", "account_id")
        .agg(F.min("seq").alias("seq"), F.min_by("rec_ts", "seq").alias("rec_ts"))
    )
    prof = F.struct("seq", "rec_ts", "is_tombstone", "first_name", "last_name")
    cust = customers.where(F.col("rec_key").isNotNull()).select(
        "rec_key",
        "seq",
        "rec_ts",
        F.lit(None).cast("string").alias("account_id"),
        prof.alias("profile"),
        F.when(~F.col("is_tombstone"), prof).alias("live_profile"),
    )
    points = first_current.select(
        "rec_key",
        "seq",
        "rec_ts",
        "account_id",
        F.lit(None).cast(cust.schema["profile"].dataType).alias("profile"),
        F.lit(None).cast(cust.schema["profile"].dataType).alias("live_profile"),
    )
    filled = fill(
        cust.unionByName(points),
        ["rec_key"],
        [Fill("now", "profile", "last", True), Fill("next_live", "live_profile", "next", False)],
        bucket_seconds=bucket_seconds,
    ).where(F.col("account_id").isNotNull())
    # Issued at the account event itself when the profile is live then (names
    # from that profile), else at the next live profile record (its names).
    live_now = F.col("now").isNotNull() & ~F.col("now.is_tombstone")
    at_event = F.struct(
        "seq", "rec_ts", F.col("now.first_name").alias("first_name"), F.col("now.last_name").alias("last_name")
    )
    at_next_profile = F.struct(
        F.col("next_live.seq").alias("seq"),
        F.col("next_live.rec_ts").alias("rec_ts"),
        F.col("next_live.first_name").alias("first_name"),
        F.col("next_live.last_name").alias("last_name"),
    )
    issued = filled.select(
        "rec_key",
        "account_id",
        F.when(live_now, at_event).when(F.col("next_live").isNotNull(), at_next_profile).alias("at"),
    ).where(F.col("at").isNotNull())
    cols = [
        F.col("at.seq").alias("seq"),
        *new_card(F.col("rec_key"), F.col("account_id"), F.col("at.first_name"), F.col("at.last_name"), defaults),
    ]
    if with_issue_ts:
        cols.append(F.col("at.rec_ts").alias("issued_at"))
    return issued.select(*cols)


def card_orders(cards: DataFrame) -> DataFrame:
    """The order sent to the issuer for each new card, keyed by the holder.

    ``request_id`` is ``holder@account@card``, joined without escaping.
    """
    return cards.select(
        "seq",
        F.col("holder_id").alias("rec_key"),
        composite_id("holder_id", "attached_account_id", "id").alias("request_id"),
        "card_type",
        "is_virtual",
        "attached_account_id",
        "holder_first_name",
        "holder_last_name",
    )


def new_cards_only(cards: DataFrame, existing: DataFrame) -> DataFrame:
    """Cards whose (holder, account) pair has no card in ``existing`` yet."""
    return cards.join(
        existing.select("holder_id", "attached_account_id"), ["holder_id", "attached_account_id"], "left_anti"
    ).select(*CARD_COLUMNS)


def conformed_order_status(c: str = "order_status") -> Column:
    return conform(c, schemas.ORDER_STATUSES, schemas.ORDER_STATUS_DEFAULT)


def status_replies(replies: DataFrame) -> DataFrame:
    """Replies that can change a card: every status but a technical error."""
    return replies.where(conformed_order_status() != F.lit(schemas.TECHNICAL_ERROR))


def error_replies(replies: DataFrame) -> DataFrame:
    """Technical-error replies, which feed the retry job."""
    return replies.where(F.col("order_status") == F.lit(schemas.TECHNICAL_ERROR))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Adds the request id's parts and whether the reply is well formed.

    Well formed: exactly three parts after trailing empty parts are dropped,
    the first equal to the record key. ``account_part`` and ``card_part``
    are set whenever there are three parts.
    """
    parts = split_id("request_id")
    n_parts = F.when(F.col("request_id").isNotNull(), F.size(parts))
    three = F.coalesce(n_parts == 3, F.lit(False))
    return replies.select(
        "*",
        three.alias("three_parts"),
        F.when(three, F.get(parts, 0)).alias("customer_part"),
        F.when(three, F.get(parts, 1)).alias("account_part"),
        F.when(three, F.get(parts, 2)).alias("card_part"),
    ).withColumn(
        "well_formed", F.col("three_parts") & F.coalesce(F.col("customer_part") == F.col("rec_key"), F.lit(False))
    )


def keep_current_accounts(view: DataFrame) -> DataFrame:
    """View rows with only their current-account entries, in list order."""
    return view.withColumn(
        "accounts", F.filter("accounts", lambda a: a["type"] == F.lit(schemas.CURRENT_ACCOUNT))
    )


def drop_empty_accounts(view: DataFrame) -> DataFrame:
    """View rows whose account list is not empty."""
    return view.where(F.size("accounts") > 0)


def explode_accounts(view: DataFrame) -> DataFrame:
    """One row per list entry, with the customer's key and names."""
    return view.select(
        "seq", "customer_key", "first_name", "last_name", F.posexplode("accounts").alias("position", "account")
    )


def new_card(
    holder_id: Column, account_id: Column, first_name: Column, last_name: Column, defaults: CardDefaults = CardDefaults()
) -> list[Column]:
    """Columns of a newly issued card: basic, virtual, order in progress by default."""
    return [
        card_id(holder_id, account_id).alias("id"),
        holder_id.alias("holder_id"),
        account_id.alias("attached_account_id"),
        F.lit(defaults.card_type).alias("card_type"),
        F.lit(defaults.is_virtual).alias("is_virtual"),
        F.lit(defaults.order_status).alias("order_status"),
        first_name.alias("holder_first_name"),
        last_name.alias("holder_last_name"),
    ]


def issue_cards_from_view_log(
    view_log: DataFrame, existing: DataFrame | None = None, defaults: CardDefaults = CardDefaults()
) -> DataFrame:
    """Cards issued from a customer-view change log, as the card job reads it.

    Keeps live rows, their current-account entries, one row per entry, and
    the first (smallest ``seq``) row per (customer, account); pairs already
    in ``existing`` get no new card. Every row carries its whole list, so
    this reads O(n^2) entries for a key with n events; ``issue_cards``
    gives the same cards from the logs without lists.
    """
    live = drop_empty_accounts(keep_current_accounts(view_log.where(~F.col("is_tombstone") & F.col("customer_key").isNotNull())))
    entries = explode_accounts(live).where(F.col("account.account_id").isNotNull())
    first = entries.groupBy("customer_key", F.col("account.account_id").alias("account_id")).agg(
        F.min_by(F.struct("seq", "first_name", "last_name"), "seq").alias("at")
    )
    cards = first.select(
        F.col("at.seq").alias("seq"),
        *new_card(F.col("customer_key"), F.col("account_id"), F.col("at.first_name"), F.col("at.last_name"), defaults),
    )
    return cards if existing is None else new_cards_only(cards, existing)


def audited_replies(replies: DataFrame, cards: DataFrame) -> DataFrame:
    """Every reply record with its parsed parts, matched card and outcome.

    The match is an equi-join on (holder, account) with the condition that
    the card was issued before the reply. Cards are unique per pair, so a
    busy customer only skews the probe side, which adaptive execution splits.
    """
    r = parse_replies(distinct_records(replies.select("seq", "rec_key", "rec_ts", "request_id", "order_status")))
    c = cards.select(
        F.col("holder_id").alias("_holder"),
        F.col("attached_account_id").alias("_account"),
        F.col("seq").alias("_card_seq"),
        F.struct(*[F.col(x) for x in CARD_COLUMNS if x != "seq"]).alias("card"),
    )
    j = r.join(
        c,
        (r["rec_key"] == c["_holder"])
        & (r["account_part"] == c["_account"])
        & (c["_card_seq"] < r["seq"])
        & r["well_formed"],
        "left",
    )
    key_ok = F.coalesce(F.col("rec_key") == F.col("customer_part"), F.lit(False))
    outcome = (
        F.when(~F.col("three_parts"), F.lit("malformed"))
        .when(~key_ok, F.lit("key_mismatch"))
        .when(F.col("card").isNull(), F.lit("unknown_card"))
        .when(~F.coalesce(F.col("card_part") == F.col("card.id"), F.lit(False)), F.lit("card_id_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "seq", "rec_key", "rec_ts", "request_id", "order_status", "account_part", "card_part", "card", outcome.alias("outcome")
    )


def reply_audit(audited: DataFrame) -> DataFrame:
    """Each reply with the first problem it has, or ok."""
    return audited.select("seq", "rec_key", "request_id", "order_status", "outcome")


def match_replies(audited: DataFrame) -> DataFrame:
    """Well-formed replies whose first part is their key, with the card they answer."""
    return audited.where(F.col("outcome").isin("unknown_card", "card_id_mismatch", "ok")).select(
        "seq",
        "rec_key",
        "account_part",
        "card_part",
        F.col("card.id").alias("matched_card_id"),
        F.when(F.col("card").isNotNull(), F.col("card_part") == F.col("card.id")).alias("card_id_matches"),
    )


def apply_replies(audited: DataFrame, strict: bool = False) -> DataFrame:
    """An updated card per status reply that matches a card.

    Technical errors never change a card. A reply with a wrong card part still
    applies unless ``strict``.
    """
    ok = ["ok"] if strict else ["ok", "card_id_mismatch"]
    return status_replies(audited.where(F.col("outcome").isin(*ok))).select(
        "seq",
        "card.id",
        "card.holder_id",
        "card.attached_account_id",
        "card.card_type",
        "card.is_virtual",
        conformed_order_status().alias("order_status"),
        "card.holder_first_name",
        "card.holder_last_name",
    )


def current_cards(cards: DataFrame, applied: DataFrame) -> DataFrame:
    """Each issued card with the status of the last reply applied to it."""
    last = applied.groupBy("holder_id", "attached_account_id").agg(
        F.max_by(F.struct("order_status", "seq"), "seq").alias("last")
    )
    j = cards.join(last, ["holder_id", "attached_account_id"], "left")
    return j.select(
        "holder_id",
        "attached_account_id",
        "id",
        "card_type",
        "is_virtual",
        F.coalesce(F.col("last.order_status"), F.col("order_status")).alias("order_status"),
        "holder_first_name",
        "holder_last_name",
        F.coalesce(F.col("last.seq"), F.col("seq")).alias("last_seq"),
    )


def to_card(card_states: DataFrame) -> DataFrame:
    """The public card event: the card state without the holder's names."""
    return card_states.drop("holder_first_name", "holder_last_name")


def card_events(cards: DataFrame, applied: DataFrame) -> DataFrame:
    """The public cards log: new cards and status updates, without names."""
    merged = to_card(cards.select(*CARD_COLUMNS).unionByName(applied.select(*CARD_COLUMNS)))
    return merged.select("seq", F.col("holder_id").alias("rec_key"), *merged.columns[1:])


def retry_commands_from_replies(audited: DataFrame) -> DataFrame:
    """A retry command per technical-error reply that matches a card.

    The order is rebuilt from the card as issued and keeps the reply's own
    request id, even when its card part is wrong.
    """
    return error_replies(audited.where(F.col("outcome").isin("ok", "card_id_mismatch"))).select(
        "seq",
        "rec_key",
        "rec_ts",
        F.struct(
            F.col("request_id"),
            F.col("card.card_type").alias("card_type"),
            F.col("card.is_virtual").alias("is_virtual"),
            F.col("card.attached_account_id").alias("attached_account_id"),
            F.col("card.holder_first_name").alias("holder_first_name"),
            F.col("card.holder_last_name").alias("holder_last_name"),
        ).alias("to_retry"),
    )


def card_status_counts(current: DataFrame) -> DataFrame:
    return current.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("nb_cards"), F.count_distinct("holder_id").alias("nb_customers")
    )


def card_status_history(cards: DataFrame, applied: DataFrame, audited: DataFrame) -> DataFrame:
    """Per card: statuses in order, starting with IN_PROGRESS; technical errors."""
    hist = applied.groupBy("holder_id", "attached_account_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "order_status"))).alias("h")
    )
    errors = (
        audited.where(
            F.col("outcome").isin("ok", "card_id_mismatch")
            & (conformed_order_status() == F.lit(schemas.TECHNICAL_ERROR))
        )
        .groupBy(F.col("card.holder_id").alias("holder_id"), F.col("card.attached_account_id").alias("attached_account_id"))
        .agg(F.count(F.lit(1)).alias("nb_technical_errors"))
    )
    j = cards.join(hist, ["holder_id", "attached_account_id"], "left").join(
        errors, ["holder_id", "attached_account_id"], "left"
    )
    statuses = F.concat(
        F.array(F.lit(schemas.NEW_CARD_STATUS)),
        F.coalesce(F.transform("h", lambda e: e["order_status"]), F.array().cast("array<string>")),
    )
    return j.select(
        "holder_id",
        "attached_account_id",
        "id",
        statuses.alias("statuses"),
        F.coalesce("nb_technical_errors", F.lit(0)).cast("long").alias("nb_technical_errors"),
        F.array_contains(statuses, schemas.DELIVERED).alias("delivered"),
    )


def card_delivery_latency(cards_with_ts: DataFrame, applied: DataFrame, replies: DataFrame) -> DataFrame:
    """Per delivered card: issue time, first delivery reply time, latency."""
    delivered = (
        applied.where(F.col("order_status") == F.lit(schemas.DELIVERED))
        .groupBy("holder_id", "attached_account_id")
        .agg(F.min("seq").alias("delivery_seq"))
    )
    reply_ts = distinct_records(replies.select("seq", "rec_ts")).withColumnRenamed("seq", "delivery_seq")
    j = cards_with_ts.join(delivered, ["holder_id", "attached_account_id"]).join(reply_ts, "delivery_seq")
    return j.select(
        "holder_id",
        "attached_account_id",
        "issued_at",
        F.col("rec_ts").alias("delivered_at"),
        ((F.unix_micros("rec_ts") - F.unix_micros("issued_at")) / 1_000_000).cast("double").alias("latency_seconds"),
    )


def cards_on_closed_accounts(current: DataFrame, account_state: DataFrame) -> DataFrame:
    closed = account_state.where(F.col("status") == F.lit(schemas.CLOSED)).select(
        F.col("customer_key").alias("holder_id"),
        F.col("account_id").alias("attached_account_id"),
        F.col("last_seen").alias("closed_seen_at"),
    )
    return current.join(closed, ["holder_id", "attached_account_id"]).select(
        "holder_id", "attached_account_id", "id", "order_status", "closed_seen_at"
    )


def error_reply_bursts(replies: DataFrame) -> DataFrame:
    """Request ids with two or more technical-error replies."""
    errs = distinct_records(
        replies.where((F.col("order_status") == F.lit(schemas.TECHNICAL_ERROR)) & F.col("request_id").isNotNull())
    )
    return (
        errs.groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("nb_errors"),
            F.min("rec_ts").alias("first_error"),
            F.max("rec_ts").alias("last_error"),
            F.count_distinct("rec_key").alias("nb_keys"),
        )
        .where(F.col("nb_errors") >= 2)
    )
