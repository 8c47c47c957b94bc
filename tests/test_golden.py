"""Small hand-worked logs with their expected results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlight import schemas
from ledgerlight.operators import cards, customers, payments, retries
from ledgerlight.functions.ids import card_id, split_id

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def tx_rows(spark, rows):
    data = [
        (seq, key, ts(seq), cust, typ, "label", ("1.00", "EUR"), pay)
        for seq, key, cust, typ, pay in rows
    ]
    return spark.createDataFrame(data, schemas.TRANSACTIONS)


def test_metrics_follow_arrival_not_payment_time(spark):
    ip = schemas.INSTANT_PAYMENT
    tx = tx_rows(
        spark,
        [
            (1, "A1", "C1", ip, ts(0)),
            (2, "A1", "C1", "CARD_PAYMENT", ts(5)),
            (3, "A2", "C1", ip, ts(6)),
            (4, "A1", "C2", ip, ts(-60)),
            (5, None, "C1", ip, ts(60)),
            (4, "A1", "C2", ip, ts(-60)),
            (6, "A2", "C1", "instant_payment_transfer", ts(7)),
        ],
    )
    got = {r.account_id: (r.customer_id, r.nb_of_instant_payment, r.last_payment_timestamp)
           for r in payments.instant_payment_metrics(tx).collect()}
    assert got == {"A1": ("C2", 2, ts(-60)), "A2": ("C1", 1, ts(6))}
    log = [(r.seq, r.account_id, r.nb_of_instant_payment) for r in payments.metrics_changelog(tx).orderBy("seq").collect()]
    assert log == [(1, "A1", 1), (3, "A2", 1), (4, "A1", 2)]
    back = payments.backdated_instant_payments(tx).collect()
    assert [(r.account_id, r.lag_seconds) for r in back] == [("A1", 3600.0)]


def view_logs(spark):
    cur, pea = "CURRENT_ACCOUNT", "PEA"
    bal = ("10.00", "EUR")
    acc = spark.createDataFrame(
        [
            (1, "C1", ts(1), cur, "a1", bal, "ACTIVE"),
            (3, "C1", ts(3), pea, "a2", bal, "ACTIVE"),
            (4, "C1", ts(4), cur, "a1", bal, "CLOSED"),
            (7, "C1", ts(7), cur, "a3", bal, "CLOSED"),
            (7, "C1", ts(7), cur, "a3", bal, "CLOSED"),
        ],
        schemas.ACCOUNTS,
    )
    cust = spark.createDataFrame(
        [
            (2, "C1", ts(2), False, "C1", "Old", "X"),
            (5, "C1", ts(5), False, "C1", "New", "X"),
            (6, "C1", ts(6), True, None, None, None),
            (8, "C1", ts(8), False, "C1", "Back", "X"),
            (9, "C2", ts(9), False, "C2", "Solo", "Y"),
        ],
        schemas.CUSTOMERS,
    )
    return cust, acc


def test_view_changelog_and_card_issue(spark):
    cust, acc = view_logs(spark)
    log = customers.customer_view_changelog(cust, acc).orderBy("seq").collect()
    assert [(r.seq, r.is_tombstone, r.first_name, [a.account_id for a in r.accounts or []]) for r in log] == [
        (2, False, "Old", ["a1"]),
        (3, False, "Old", ["a1", "a2"]),
        (4, False, "Old", ["a1", "a2", "a1"]),
        (5, False, "New", ["a1", "a2", "a1"]),
        (6, True, None, []),
        (8, False, "Back", ["a1", "a2", "a1", "a3"]),
    ]
    issued = cards.issue_cards(cust, acc).orderBy("seq").collect()
    assert [(r.seq, r.attached_account_id, r.holder_first_name) for r in issued] == [(2, "a1", "Old"), (8, "a3", "Back")]
    view = customers.customer_view(cust, acc).collect()
    assert [(r.customer_key, r.first_name, len(r.accounts)) for r in view] == [("C1", "Back", 4)]


def test_reply_outcomes_and_status(spark):
    cust, acc = view_logs(spark)
    issued = cards.issue_cards(cust, acc)
    k = issued.where(F.col("attached_account_id") == "a1").select(card_id("holder_id", "attached_account_id")).first()[0]
    replies = spark.createDataFrame(
        [
            (10, "C1", ts(10), f"C1@a1@{k}", "DELIVERED"),
            (11, "C1", ts(11), f"C1@a1@{k}@", "ORDERED"),
            (12, "C1", ts(12), "C1@a1@wrong", "DELIVERED"),
            (13, "C1", ts(13), "C1@a1", "ORDERED"),
            (14, "C1", ts(14), "C1@a1@", "ORDERED"),
            (15, "C2", ts(15), f"C1@a1@{k}", "ORDERED"),
            (16, "C1", ts(16), f"C1@a2@{k}", "ORDERED"),
            (17, "C1", ts(17), f"C1@a1@{k}", "TECHNICAL_ERROR"),
            (18, None, ts(18), None, "ORDERED"),
        ],
        schemas.CARD_REPLIES,
    )
    audited = cards.audited_replies(replies, issued)
    outcomes = {r.seq: r.outcome for r in cards.reply_audit(audited).collect()}
    assert outcomes == {
        10: "ok", 11: "ok", 12: "card_id_mismatch", 13: "malformed", 14: "malformed",
        15: "key_mismatch", 16: "unknown_card", 17: "ok", 18: "malformed",
    }
    applied = cards.apply_replies(audited)
    assert sorted(r.seq for r in applied.collect()) == [10, 11, 12]
    assert sorted(r.seq for r in cards.apply_replies(audited, strict=True).collect()) == [10, 11]
    current = {r.attached_account_id: (r.order_status, r.last_seq) for r in cards.current_cards(issued, applied).collect()}
    assert current == {"a1": ("DELIVERED", 12), "a3": ("IN_PROGRESS", 8)}
    retry = cards.retry_commands_from_replies(audited).collect()
    assert [(r.seq, r.to_retry.holder_first_name, r.to_retry.request_id) for r in retry] == [(17, "Old", f"C1@a1@{k}")]


def test_split_id_drops_trailing_empty_parts(spark):
    df = spark.createDataFrame([("c@a@k@",), ("c@@k",), ("c@a@",), ("@",)], "r string")
    got = [r[0] for r in df.select(split_id("r")).collect()]
    assert got == [["c", "a", "k"], ["c", "", "k"], ["c", "a"], [""]]


def test_retry_tick_holds_first_command_per_interval(spark):
    base = dt.datetime(2026, 3, 1, 0, 0, 0)

    def cmd(seq, sec, req):
        order = None if req is None else (req, "GOLD", True, "a1", "F", "L")
        return (seq, "C1", base + dt.timedelta(seconds=sec), order)

    log = spark.createDataFrame(
        [cmd(1, 5, "R1"), cmd(2, 20, "R1"), cmd(3, 29, "R2"), cmd(4, 30, "R1"), cmd(5, 40, None)],
        schemas.RETRY_COMMANDS,
    )
    got = sorted((r.request_id, r.seq, (r.released_at - base).seconds, r.card_type) for r in retries.release_retries(log).collect())
    assert got == [("R1", 1, 30, "UNKNOW"), ("R1", 4, 60, "UNKNOW"), ("R2", 3, 30, "UNKNOW")]


def test_cards_from_the_view_log_equal_cards_from_the_logs(spark, odd):
    from ledgerlight.sources.logs import read_log
    from tests.helpers import spark_rows

    c, a = read_log(spark, odd, "customers"), read_log(spark, odd, "accounts")
    from_log = cards.issue_cards_from_view_log(customers.customer_view_changelog(c, a))
    assert spark_rows(from_log.select(*cards.CARD_COLUMNS)) == spark_rows(cards.issue_cards(c, a))
    again = cards.issue_cards_from_view_log(customers.customer_view_changelog(c, a), existing=cards.issue_cards(c, a))
    assert again.count() == 0


def test_latest_by_key_keeps_tombstones(spark):
    cust, _ = view_logs(spark)
    latest = {r.rec_key: (r.seq, r.is_tombstone) for r in customers.latest_by_key(cust).collect()}
    assert latest == {"C1": (8, False), "C2": (9, False)}


def test_publish_records_lands_a_readable_log(spark):
    import os

    from ledgerlight.session import work_dir
    from ledgerlight.sources.logs import read_log
    from ledgerlight.sources.publish import land_records

    # Made-up payments keyed by account for the test.
    payload = spark.createDataFrame(
        [("A1", 1, "C1", schemas.INSTANT_PAYMENT, "shop", ("2.50", "EUR"), ts(1))],
        "account string, n long, customer_id string, type string, label string, "
        "amount struct<value:string,currency:string>, payment_ts timestamp",
    )
    base = work_dir(spark, "publish")
    land_records(payload.drop("account", "n").withColumn("k", F.lit("A1")).withColumn("s", F.lit(1)),
                 "transactions", os.path.join(base, "transactions.parquet"), key="k", seq="s", ts=F.lit(ts(2)))
    landed = read_log(spark, base, "transactions").collect()
    assert [(r.seq, r.rec_key, r.customer_id, r.amount.value) for r in landed] == [(1, "A1", "C1", "2.50")]
