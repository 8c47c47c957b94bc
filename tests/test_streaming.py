"""Streaming jobs equal their batch forms after restarts and a replayed round."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlight.operators import cards, customers, payments
from ledgerlight.session import work_dir
from ledgerlight.sources.logs import read_log
from ledgerlight.streaming import cards as card_stream
from ledgerlight.streaming import customer_view as view_stream
from ledgerlight.streaming import metrics as metrics_stream
from tests.helpers import spark_rows

ROUNDS = 3


def land(logs: dict, base: str):
    """Land each log in seq-range rounds; the last round repeats the first."""
    seqs = None
    for df in logs.values():
        seqs = df.select("seq") if seqs is None else seqs.unionByName(df.select("seq"))
    lo, hi = seqs.agg(F.min("seq"), F.max("seq")).first()
    width = (hi - lo) // ROUNDS + 1
    for k in range(ROUNDS):
        for name, df in logs.items():
            part = df.where(((F.col("seq") - lo) / width).cast("long") == k)
            if k == ROUNDS - 1:
                part = part.unionByName(df.where(((F.col("seq") - lo) / width).cast("long") == 0))
            part.write.parquet(os.path.join(base, name, f"r{k}"))
        yield


def run(q):
    q.awaitTermination(300)
    assert not q.isActive
    assert q.exception() is None


@pytest.fixture(scope="module")
def logs(spark, odd):
    return {n: read_log(spark, odd, n) for n in ("transactions", "customers", "accounts", "card_replies")}


def test_metrics_stream_equals_batch(spark, logs):
    base = work_dir(spark, "test-metrics")
    for _ in land({"transactions": logs["transactions"]}, os.path.join(base, "in")):
        run(metrics_stream.start_metrics_stream(
            spark, os.path.join(base, "in", "transactions", "*"), os.path.join(base, "t"), os.path.join(base, "ck")))
    got = metrics_stream.read_metrics_table(spark, os.path.join(base, "t"))
    assert spark_rows(got) == spark_rows(payments.instant_payment_metrics(logs["transactions"]))


def test_customer_view_stream_equals_batch(spark, logs):
    base = work_dir(spark, "test-view")
    inp = os.path.join(base, "in")
    for _ in land({"customers": logs["customers"], "accounts": logs["accounts"]}, inp):
        run(view_stream.start_customer_view_stream(
            spark, os.path.join(inp, "customers", "*"), os.path.join(inp, "accounts", "*"),
            os.path.join(base, "log"), os.path.join(base, "ck")))
    got = view_stream.view_from_log(spark, os.path.join(base, "log"))
    assert spark_rows(got) == spark_rows(customers.customer_view(logs["customers"], logs["accounts"]))


def test_card_stream_equals_batch(spark, logs):
    base = work_dir(spark, "test-cards")
    inp = os.path.join(base, "in")
    three = {k: logs[k] for k in ("customers", "accounts", "card_replies")}
    out = os.path.join(base, "out")
    for _ in land(three, inp):
        run(card_stream.start_card_stream(
            spark, os.path.join(inp, "customers", "*"), os.path.join(inp, "accounts", "*"),
            os.path.join(inp, "card_replies", "*"), out, os.path.join(base, "ck")))
    issued = cards.issue_cards(logs["customers"], logs["accounts"])
    audited = cards.audited_replies(logs["card_replies"], issued)
    applied = cards.apply_replies(audited)
    assert spark_rows(card_stream.issued_cards(spark, out)) == spark_rows(issued)
    assert spark_rows(card_stream.audit_labels(spark, out)) == spark_rows(cards.reply_audit(audited))
    assert spark_rows(card_stream.card_table(spark, out)) == spark_rows(cards.current_cards(issued, applied))
    assert spark_rows(card_stream.card_orders_log(spark, out)) == spark_rows(cards.card_orders(issued))
    assert spark_rows(card_stream.card_events_log(spark, out)) == spark_rows(cards.card_events(issued, applied))
    assert spark_rows(card_stream.retry_commands_log(spark, out)) == spark_rows(cards.retry_commands_from_replies(audited))


def test_compacted_metrics_table_reads_the_same(spark, logs):
    base = work_dir(spark, "test-metrics-compact")
    table = os.path.join(base, "t")
    rounds = land({"transactions": logs["transactions"]}, os.path.join(base, "in"))
    for k, _ in enumerate(rounds):
        run(metrics_stream.start_metrics_stream(
            spark, os.path.join(base, "in", "transactions", "*"), table, os.path.join(base, "ck")))
        if k == 1:
            first = metrics_stream.compact_metrics_table(spark, table)
            assert metrics_stream.compact_metrics_table(spark, table) == first
    got = metrics_stream.read_metrics_table(spark, table)
    assert spark_rows(got) == spark_rows(payments.instant_payment_metrics(logs["transactions"]))
    metrics_stream.compact_metrics_table(spark, table)
    assert spark_rows(metrics_stream.read_metrics_table(spark, table)) == spark_rows(got)


def test_card_stream_retries_feed_the_scheduler(spark, logs):
    import time

    from ledgerlight.streaming import retries as retry_stream

    base = work_dir(spark, "test-retry-chain")
    inp = os.path.join(base, "in")
    three = {k: logs[k] for k in ("customers", "accounts", "card_replies")}
    out = os.path.join(base, "out")
    for _ in land(three, inp):
        run(card_stream.start_card_stream(
            spark, os.path.join(inp, "customers", "*"), os.path.join(inp, "accounts", "*"),
            os.path.join(inp, "card_replies", "*"), out, os.path.join(base, "ck")))
    commands = card_stream.retry_commands_log(spark, out)
    expected = {r[0] for r in commands.select("to_retry.request_id").distinct().collect()}
    assert expected
    orders = os.path.join(base, "orders")
    q = retry_stream.start_retry_stream(
        spark, os.path.join(out, "retry", "*"), orders, os.path.join(base, "ck-retry"), interval_seconds=2)
    try:
        deadline = time.time() + 120
        while time.time() < deadline:
            time.sleep(1)
            assert q.exception() is None
            if os.path.exists(orders) and retry_stream.released_orders(spark, orders).count() >= len(expected):
                break
    finally:
        q.stop()
    released = retry_stream.released_orders(spark, orders).collect()
    assert sorted(r.request_id for r in released) == sorted(expected)


def test_state_stores_write_without_counting_their_rows(spark, logs):
    base = work_dir(spark, "test-metrics-rows")
    logs["transactions"].write.parquet(os.path.join(base, "in", "r0"))
    query = metrics_stream.start_metrics_stream(
        spark, os.path.join(base, "in", "*"), os.path.join(base, "t"), os.path.join(base, "ck"), state_partitions=2)
    run(query)
    stores = query.recentProgress[0]["stateOperators"]
    assert all(s["numRowsUpdated"] > 0 for s in stores)
    assert [s["numRowsTotal"] for s in stores] == [0, 0]
