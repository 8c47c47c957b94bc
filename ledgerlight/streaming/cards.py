"""Streaming card lifecycle: one processor, one card state per customer.

Customer, account and reply records are tagged, unioned and dealt out by customer
to one ``transformWithState`` processor, which applies each customer's rows in
``seq`` order, skips copies (``streaming.groups``), and keeps:

* the latest profile and the number of account events (liveness of the
  customer's view row);
* current accounts waiting for the customer to become live;
* the cards, one per account id, with their status.

It emits tagged rows: ``card`` (a new card), ``order`` (its order), ``event``
(the public card log: new cards and applied replies), ``retry`` (a retry
command per matching technical error) and ``audit`` (every reply with its
outcome). ``foreachBatch`` routes each kind to its own table, one folder per
batch id, so a replayed batch overwrites its own output.

Card ids are deterministic, so the streaming and batch jobs mint the same
ids. Replies without a record key can never match a card and are only audited.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlight import schemas
from ledgerlight.schemas import ORDER_STATUSES, ORDER_STATUS_DEFAULT, TECHNICAL_ERROR
from ledgerlight.operators.cards import CARD_COLUMNS, CURRENT_CARD_COLUMNS, CardDefaults
from ledgerlight.operators.customers import conformed_account_type
from ledgerlight.session import pickle_by_value, ship_package, shuffle_partitions, use_rocksdb_state
from ledgerlight.sources.logs import stream_log
from ledgerlight.streaming import groups
from ledgerlight.streaming.groups import CustomerGroupProcessor, Record
from ledgerlight.streaming.sinks import read_batches, routed_writer

KINDS = ("card", "order", "event", "retry", "audit")

OUTPUT = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("rec_key", T.StringType()),
        T.StructField("rec_ts", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("holder_id", T.StringType()),
        T.StructField("attached_account_id", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("is_virtual", T.BooleanType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("holder_first_name", T.StringType()),
        T.StructField("holder_last_name", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)

# A card in the state of its customer.
CARD_STATE = "account_id string, seq long, id string, order_status string, first_name string, last_name string"


def tag_card_inputs(
    customers: DataFrame, accounts: DataFrame, replies: DataFrame
) -> DataFrame:
    """The three logs as one stream of tagged records."""
    s, b = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    c = customers.where(F.col("rec_key").isNotNull()).select(
        "seq", "rec_key", "rec_ts", F.lit("c").alias("kind"), "is_tombstone", "first_name", "last_name",
        s.alias("account_id"), b.alias("is_current"), s.alias("request_id"), s.alias("order_status"),
    )
    all_null = (
        F.col("type").isNull() & F.col("account_id").isNull() & F.col("balance").isNull() & F.col("status").isNull()
    )
    a = accounts.where(F.col("rec_key").isNotNull() & ~all_null).select(
        "seq", "rec_key", "rec_ts", F.lit("a").alias("kind"), b.alias("is_tombstone"), s.alias("first_name"),
        s.alias("last_name"), "account_id", (conformed_account_type() == schemas.CURRENT_ACCOUNT).alias("is_current"),
        s.alias("request_id"), s.alias("order_status"),
    )
    r = replies.select(
        "seq", "rec_key", "rec_ts", F.lit("r").alias("kind"), b.alias("is_tombstone"), s.alias("first_name"),
        s.alias("last_name"), s.alias("account_id"), b.alias("is_current"), "request_id", "order_status",
    )
    return c.unionByName(a).unionByName(r)


def _card_id(holder: str, account: str) -> str:
    return hashlib.md5(f"{holder}@{account}".encode("utf-8")).hexdigest()


def _split_id(request_id: str) -> list[str]:
    parts = request_id.split("@")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _conform_status(status):
    return status if status in ORDER_STATUSES else ORDER_STATUS_DEFAULT


class CardProcessor(CustomerGroupProcessor):
    """Issues cards and applies replies to a customer's cards, which are held by account id."""

    def __init__(self, defaults: CardDefaults = CardDefaults()) -> None:
        self.new_card = {"card_type": defaults.card_type, "is_virtual": defaults.is_virtual}
        self.new_status = defaults.order_status

    def _issue(self, cards: dict, key: str, account_id: str, seq: int, rec_ts, first: str, last: str) -> Iterator[Record]:
        cid = _card_id(key, account_id)
        cards[account_id] = dict(
            account_id=account_id, seq=seq, id=cid, order_status=self.new_status, first_name=first, last_name=last
        )
        card = dict(
            seq=seq, rec_key=key, rec_ts=rec_ts, id=cid, holder_id=key, attached_account_id=account_id,
            order_status=self.new_status, holder_first_name=first, holder_last_name=last, **self.new_card,
        )
        yield Record(card, kind="card")
        yield Record(card, kind="order", request_id=f"{key}@{account_id}@{cid}")
        yield Record(card, kind="event")

    def _reply(self, cards: dict, key, r) -> Iterator[Record]:
        audit = dict(seq=r.seq, rec_key=key, request_id=r.request_id, order_status=r.order_status)
        parts = _split_id(r.request_id) if r.request_id is not None else None
        if parts is None or len(parts) != 3:
            yield Record(audit, kind="audit", outcome="malformed")
            return
        if key is None or parts[0] != key:
            yield Record(audit, kind="audit", outcome="key_mismatch")
            return
        account = parts[1]
        card = cards.get(account)
        if card is None or card["seq"] >= r.seq:
            yield Record(audit, kind="audit", outcome="unknown_card")
            return
        yield Record(audit, kind="audit", outcome="ok" if parts[2] == card["id"] else "card_id_mismatch")
        fields = dict(
            id=card["id"], holder_id=key, attached_account_id=account, holder_first_name=card.get("first_name"),
            holder_last_name=card.get("last_name"), **self.new_card,
        )
        if r.order_status == TECHNICAL_ERROR:
            yield Record(fields, kind="retry", seq=r.seq, rec_key=key, rec_ts=r.rec_ts, request_id=r.request_id)
            return
        new_status = _conform_status(r.order_status)
        if new_status == TECHNICAL_ERROR:
            return
        card["order_status"] = new_status
        yield Record(fields, kind="event", seq=r.seq, rec_key=key, order_status=new_status)


class CardLifecycleProcessor(CardProcessor):
    """Issues cards, applies replies and emits retries from a customer's own records."""

    def apply(self, key, state: dict, records: list) -> Iterator[Record]:
        cards = {c["account_id"]: c for c in state.get("cards", [])}
        # Accounts that wait for the customer to become live, in order.
        pending = dict.fromkeys(state.get("pending", []))
        tomb, first, last, n_acc = state.get("profile", (None, None, None, 0))
        for r in records:
            if r.kind == "c":
                tomb, first, last = bool(r.is_tombstone), r.first_name, r.last_name
                if not tomb and n_acc > 0:
                    for account_id in pending:
                        yield from self._issue(cards, key, account_id, r.seq, r.rec_ts, first, last)
                    pending.clear()
            elif r.kind == "a":
                n_acc += 1
                if r.is_current and r.account_id is not None and r.account_id not in cards:
                    if tomb is False:
                        yield from self._issue(cards, key, r.account_id, r.seq, r.rec_ts, first, last)
                    else:
                        pending.setdefault(r.account_id)
            else:
                yield from self._reply(cards, key, r)
        state.update(profile=(tomb, first, last, n_acc), pending=list(pending), cards=list(cards.values()))


class CardsFromViewLogProcessor(CardProcessor):
    """Issues cards for the accounts that a view log shows, and applies the replies it carries."""

    def apply(self, key, state: dict, records: list) -> Iterator[Record]:
        cards = {c["account_id"]: c for c in state.get("cards", [])}
        for r in records:
            if r.is_reply:
                yield from self._reply(cards, key, r)
                continue
            for account_id in r.current_accounts:
                if account_id not in cards:
                    yield from self._issue(cards, key, account_id, r.seq, r.rec_ts, r.first_name, r.last_name)
        state["cards"] = list(cards.values())


def cards_so_far(current: DataFrame) -> DataFrame:
    """A batch run's card table as the state to start from."""
    card = F.struct(
        F.col("attached_account_id").alias("account_id"), F.col("last_seq").alias("seq"), "id", "order_status",
        F.col("holder_first_name").alias("first_name"), F.col("holder_last_name").alias("last_name"),
    )
    return groups.group_states(
        current.groupBy(F.col("holder_id").alias("rec_key")).agg(F.collect_list(card).alias("cards"))
    )


def saved_cards(states: DataFrame) -> DataFrame:
    """The cards in the saved states of a job, one row for each with its ``rec_key``."""
    customers = F.from_json(F.col(f"value.{groups.STATE}"), f"array<struct<rec_key: string, cards: array<struct<{CARD_STATE}>>>>")
    return states.select(F.inline(customers)).select("rec_key", F.inline("cards"))


def start_cards_from_view_log(
    spark: SparkSession,
    view_log: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger_seconds: int | None = None,
    state_partitions: int | None = None,
    defaults: CardDefaults = CardDefaults(),
    so_far: DataFrame | None = None,
) -> StreamingQuery:
    """Run the card flow on a stream of view changes and replies (``streaming.view_log``).

    Without a trigger it stops when the log is consumed.
    """
    use_rocksdb_state(spark)
    ship_package(spark)
    pickle_by_value(groups)
    pickle_by_value(sys.modules[__name__])
    trigger = {"processingTime": f"{trigger_seconds} seconds"} if trigger_seconds else {"availableNow": True}
    current = F.filter("accounts", lambda a: (a["type"] == schemas.CURRENT_ACCOUNT) & a["account_id"].isNotNull())
    changes = view_log.select(
        "seq", "rec_key", "rec_ts", "first_name", "last_name", "is_reply", "request_id", "order_status",
        F.transform(current, lambda a: a["account_id"]).alias("current_accounts"),
    )
    with shuffle_partitions(spark, state_partitions):
        return (
            groups.apply_by_group(changes, CardsFromViewLogProcessor(defaults), OUTPUT, so_far)
            .writeStream.foreachBatch(routed_writer(output_paths(out_dir), shapes={"retry": _as_retry_commands}))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


def card_lifecycle(
    customers: DataFrame, accounts: DataFrame, replies: DataFrame, defaults: CardDefaults = CardDefaults()
) -> DataFrame:
    ship_package(customers.sparkSession)
    pickle_by_value(groups)
    pickle_by_value(sys.modules[__name__])
    return groups.apply_by_group(tag_card_inputs(customers, accounts, replies), CardLifecycleProcessor(defaults), OUTPUT)


def _as_retry_commands(rows: DataFrame) -> DataFrame:
    """Retry rows in the retry-commands log layout, so the scheduler can read them."""
    order = F.struct(
        "request_id", "card_type", "is_virtual", "attached_account_id", "holder_first_name", "holder_last_name"
    )
    return rows.select("seq", "rec_key", "rec_ts", order.alias("to_retry"))


def output_paths(out_dir: str) -> dict[str, str]:
    return {kind: f"{out_dir}/{kind}" for kind in KINDS}


def start_card_stream(
    spark: SparkSession,
    customers_dir: str,
    accounts_dir: str,
    replies_dir: str,
    out_dir: str,
    checkpoint: str,
    state_partitions: int | None = None,
    defaults: CardDefaults = CardDefaults(),
) -> StreamingQuery:
    """Run the card flow over landed folders until the inputs are consumed."""
    use_rocksdb_state(spark)
    c = stream_log(spark, customers_dir, "customers")
    a = stream_log(spark, accounts_dir, "accounts")
    r = stream_log(spark, replies_dir, "card_replies")
    with shuffle_partitions(spark, state_partitions):
        return (
            card_lifecycle(c, a, r, defaults)
            .writeStream.foreachBatch(routed_writer(output_paths(out_dir), shapes={"retry": _as_retry_commands}))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def _read(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    schema = T.StructType([f for f in OUTPUT.fields if f.name != "kind"] + [T.StructField("batch_id", T.LongType())])
    return read_batches(spark, output_paths(out_dir)[kind], schema)


def issued_cards(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, "card").select(*CARD_COLUMNS)


def card_orders_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The card orders sent for new cards."""
    return _read(spark, out_dir, "order").select(
        "seq", "rec_key", "request_id", "card_type", "is_virtual", "attached_account_id", "holder_first_name",
        "holder_last_name",
    )


def card_events_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The public cards log: new cards and applied replies, without names."""
    return _read(spark, out_dir, "event").select(
        "seq", "rec_key", "id", "holder_id", "attached_account_id", "card_type", "is_virtual", "order_status"
    )


def retry_commands_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Retry commands: the rebuilt order under the reply's key and request id.

    The folder has the retry-commands log layout (one sub-folder per batch),
    so ``streaming.retries`` can read it as its input.
    """
    schema = T.StructType(list(schemas.RETRY_COMMANDS.fields) + [T.StructField("batch_id", T.LongType())])
    return read_batches(spark, output_paths(out_dir)["retry"], schema).drop("batch_id")


def audit_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, "audit").select("seq", "rec_key", "request_id", "order_status", "outcome")


def card_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The card table: issued values with the latest applied status."""
    cards = issued_cards(spark, out_dir)
    events = _read(spark, out_dir, "event")
    last = events.groupBy("holder_id", "attached_account_id").agg(
        F.max_by(F.struct("order_status", "seq"), "seq").alias("last")
    )
    return cards.join(last, ["holder_id", "attached_account_id"], "left").select(
        "holder_id",
        "attached_account_id",
        "id",
        "card_type",
        "is_virtual",
        F.coalesce("last.order_status", "order_status").alias("order_status"),
        "holder_first_name",
        "holder_last_name",
        F.coalesce("last.seq", "seq").alias("last_seq"),
    ).select(*CURRENT_CARD_COLUMNS)

