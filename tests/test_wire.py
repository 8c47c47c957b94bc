"""Wire decoding against a record-at-a-time Python decoder; encoding round trip."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from ledgerlight.functions.time import epoch_millis
from ledgerlight.sources import wire
from ledgerlight.sources.logs import read_log
from ledgerlight import schemas


def _kind_ok(value, kind) -> bool:
    if kind == wire.STR:
        return isinstance(value, str)
    if kind == wire.INT:
        return isinstance(value, int) and not isinstance(value, bool)
    if kind == wire.BOOL:
        return isinstance(value, bool)
    shape, fields = kind
    if shape == "optional_object" and value is None:
        return True
    if shape == "optional_array":
        return isinstance(value, list) and all(isinstance(e, dict) and _fields_ok(e, fields) for e in value)
    return isinstance(value, dict) and _fields_ok(value, fields)


def _fields_ok(obj: dict, fields: dict) -> bool:
    for name, kind in fields.items():
        optional = isinstance(kind, tuple) and kind[0].startswith("optional")
        if name not in obj:
            if optional:
                continue
            return False
        if not _kind_ok(obj[name], kind):
            return False
    return True


def python_status(topic, value) -> str:
    if value is None:
        return "tombstone" if topic == "customers" else "null_value"
    try:
        obj = json.loads(value)
    except ValueError:
        return "rejected"
    if not isinstance(obj, dict) or topic not in wire.TOPIC_FIELDS:
        return "rejected"
    return "decoded" if _fields_ok(obj, wire.TOPIC_FIELDS[topic]) else "rejected"


def test_decode_matches_python_decoder(spark, data_root):
    for folder in ("sf0.01", "odd"):
        raw = read_log(spark, os.path.join(data_root, folder), "raw_records")
        got = {r.seq: r.status for r in wire.decode_records(raw).collect()}
        want = {r.seq: python_status(r.topic, r.value) for r in raw.collect()}
        assert got == want


def test_decode_edge_values(spark):
    # Made-up wire values for the test: valid, trailing junk, wrong kinds, missing lists.
    rows = [
        (1, "customers", '{"id":"C1","firstName":"A","lastName":"B"}'),
        (2, "customers", '{"id":"C1","firstName":"A","lastName":"B"} tail'),
        (3, "customers", '{"id":"C1","firstName":"A","lastName":"B"}{"x":1}'),
        (4, "customers", '{"id":1,"firstName":"A","lastName":"B"}'),
        (5, "customers-with-accounts", '{"id":"C1","firstName":"A","lastName":"B"}'),
        (6, "retry-commands", '{"toRetry":null}'),
        (7, "retry-commands", "{}"),
        (8, "card-orders", '{"requestId":"r","cartType":"GOLD","isVirtual":"yes","attachedAccountId":"a",'
            '"holderFirstName":"f","holderLastName":"l"}'),
        (9, "transactions", '{"customerId":"c","type":"DEBIT","label":"l","amount":{"value":"1","currency":"EUR"},'
            '"timestamp":1.5}'),
        (10, "customers", None),
        (11, "accounts", None),
        (12, "customers", '{"id":"C1","firstName":"A","lastName":"B","extra":[1,2]}'),
    ]
    raw = spark.createDataFrame([(s, t, "k", None, v) for s, t, v in rows], schemas.RAW_RECORDS)
    got = {r.seq: r.status for r in wire.decode_records(raw).collect()}
    assert got == {s: python_status(t, v) for s, t, v in rows}
    assert got[2] == "rejected" and got[5] == "decoded" and got[7] == "decoded" and got[12] == "decoded"


def test_encode_round_trip(spark, sf001):
    tx = read_log(spark, sf001, "transactions")
    enc = wire.encode_transactions(tx)
    back = {r.seq: r.value for r in enc.collect()}
    rows = {r.seq: r for r in tx.where(F.col("rec_key").isNotNull()).collect()}
    assert set(back) == set(rows)
    for seq, value in back.items():
        r = rows[seq]
        if value is None:
            assert r.customer_id is None and r.type is None and r.amount is None and r.payment_ts is None
            continue
        obj = json.loads(value)
        assert set(obj) == {"customerId", "type", "label", "amount", "timestamp"}
        assert obj["customerId"] == r.customer_id and obj["type"] == r.type and obj["label"] == r.label
        if r.payment_ts is not None:
            micros = int(r.payment_ts.timestamp() * 1_000_000)
            assert obj["timestamp"] == micros // 1000


def test_every_input_topic_round_trips_through_the_wire(spark, odd):
    from ledgerlight.operators import cards, customers
    from ledgerlight.sources.logs import distinct_records

    c = distinct_records(read_log(spark, odd, "customers").where(F.col("rec_key").isNotNull()))
    a = distinct_records(read_log(spark, odd, "accounts").where(F.col("rec_key").isNotNull()))
    r = distinct_records(read_log(spark, odd, "card_replies").where(F.col("rec_key").isNotNull()))
    tx = distinct_records(read_log(spark, odd, "transactions").where(F.col("rec_key").isNotNull()))
    view = customers.customer_view(read_log(spark, odd, "customers"), read_log(spark, odd, "accounts")).select(
        F.lit(1).cast("long").alias("seq"), F.col("customer_key").alias("rec_key"), "*")
    orders = cards.card_orders(cards.issue_cards(read_log(spark, odd, "customers"), read_log(spark, odd, "accounts")))
    cases = [
        ("transactions", tx, None),
        ("customers", c, F.col("is_tombstone")),
        ("accounts", a, None),
        ("card-orders-reply", r, None),
        ("customers-with-accounts", view, None),
        ("card-orders", orders, None),
    ]
    for topic, typed, tomb in cases:
        encoded = wire.encode_topic(typed, topic, tomb).withColumn("topic", F.lit(topic)).withColumn(
            "rec_ts", F.current_timestamp())
        raw = encoded.select("seq", "topic", "rec_key", "rec_ts", "value")
        classified = wire.classify_records(raw)
        complete = typed
        for name in wire.ENCODED_FIELDS[topic]:
            complete = complete.where(F.col(name).isNotNull())
        if topic == "customers-with-accounts":
            complete = complete.where(F.forall("accounts", lambda e: e["type"].isNotNull() & e["account_id"].isNotNull()
                                               & e["balance"]["value"].isNotNull() & e["balance"]["currency"].isNotNull()
                                               & e["status"].isNotNull()))
        decoded = wire.decoded_topic(classified, topic).drop("rec_ts")
        fields = [c for c in decoded.columns if c not in ("seq", "rec_key")]
        source = complete.unionByName(typed.where(tomb)) if tomb is not None else complete
        want = source.select(
            "seq", "rec_key",
            *[F.timestamp_millis(epoch_millis(f)).alias(f) if f == "payment_ts" else F.col(f) for f in fields],
        )
        got_rows = sorted(map(repr, decoded.select("seq", "rec_key", *fields).collect()))
        want_rows = sorted(map(repr, want.collect()))
        if topic in ("customers-with-accounts", "card-orders"):
            got_rows, want_rows = sorted(set(got_rows)), sorted(set(want_rows))
        assert got_rows == want_rows, topic
