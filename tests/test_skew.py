"""A key holding a third of all records, spread over many arrival buckets.

The skew-safe operators must give exactly what a plain per-key window (or a
record-at-a-time model) gives, across bucket boundaries and with copies.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlight import schemas
from ledgerlight.operators import cards, customers, payments
from tests.helpers import spark_rows

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
BUCKET_SECONDS = 60


def synthetic_transactions(spark, n=3000, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if i % 3 == 0 else f"A{rnd.randrange(200)}"
        typ = schemas.INSTANT_PAYMENT if rnd.random() < 0.7 else "DEBIT"
        rows.append((i + 1, key, T0 + dt.timedelta(seconds=7 * i), f"C{rnd.randrange(50)}", typ, "x",
                     ("1.00", "EUR"), T0 + dt.timedelta(seconds=7 * i - rnd.randrange(10_000))))
    rows += rows[::17]  # repeated loads
    return spark.createDataFrame(rows, schemas.TRANSACTIONS)


def test_running_count_matches_plain_window_on_a_hot_key(spark):
    tx = synthetic_transactions(spark)
    got = payments.metrics_changelog(tx, bucket_seconds=BUCKET_SECONDS)
    ips = payments.keyed_instant_payments(tx)
    want = ips.select(
        "seq",
        F.col("rec_key").alias("account_id"),
        "customer_id",
        F.row_number().over(Window.partitionBy("rec_key").orderBy("seq")).cast("long").alias("nb_of_instant_payment"),
        F.col("payment_ts").alias("last_payment_timestamp"),
    )
    assert spark_rows(got) == spark_rows(want)
    assert got.where(F.col("account_id") == "HOT").count() > 500


def view_model(events):
    """Record-at-a-time model of the view change log for one merged log."""
    state, out = {}, []
    for seq, kind, key, payload in sorted(set(events)):
        s = state.setdefault(key, {"profile": None, "accounts": []})
        was = s["profile"] is not None and not s["profile"][0] and bool(s["accounts"])
        if kind == "c":
            s["profile"] = payload
        else:
            s["accounts"].append(payload)
        now = s["profile"] is not None and not s["profile"][0] and bool(s["accounts"])
        if now:
            out.append((seq, key, False, s["profile"][1], tuple(a[1] for a in s["accounts"])))
        elif was:
            out.append((seq, key, True, None, None))
    return out


def test_view_changelog_and_cards_on_a_hot_customer(spark):
    rnd = random.Random(9)
    cust_rows, acc_rows, events = [], [], []
    for seq in range(1, 1501):
        ts = T0 + dt.timedelta(seconds=11 * seq)
        key = "HOT" if seq % 3 else f"C{rnd.randrange(40)}"
        if rnd.random() < 0.25:
            tomb = rnd.random() < 0.2
            name = None if tomb else f"N{seq}"
            cust_rows.append((seq, key, ts, tomb, None if tomb else key, name, None if tomb else "L"))
            events.append((seq, "c", key, (tomb, name)))
        else:
            typ = schemas.CURRENT_ACCOUNT if rnd.random() < 0.5 else "PEA"
            acc = f"a{rnd.randrange(30)}"
            acc_rows.append((seq, key, ts, typ, acc, ("5", "EUR"), "ACTIVE"))
            events.append((seq, "a", key, (typ, acc)))
    c = spark.createDataFrame(cust_rows + cust_rows[::5], schemas.CUSTOMERS)
    a = spark.createDataFrame(acc_rows + acc_rows[::7], schemas.ACCOUNTS)
    log = customers.customer_view_changelog(c, a, bucket_seconds=BUCKET_SECONDS)
    got = sorted(
        (r.seq, r.customer_key, r.is_tombstone, r.first_name, None if r.accounts is None else tuple(x.account_id for x in r.accounts))
        for r in log.collect()
    )
    assert got == sorted(view_model(events))

    issued = cards.issue_cards(c, a, bucket_seconds=BUCKET_SECONDS)
    first_live = {}
    for seq, key, tomb, name, accs in sorted(view_model(events)):
        if tomb:
            continue
        for kind_acc in [e for e in events if e[2] == key and e[1] == "a" and e[0] <= seq]:
            typ, acc = kind_acc[3]
            if typ == schemas.CURRENT_ACCOUNT and (key, acc) not in first_live:
                first_live[(key, acc)] = (seq, name)
    want = sorted((k, acc, seq, name) for (k, acc), (seq, name) in first_live.items())
    assert sorted((r.holder_id, r.attached_account_id, r.seq, r.holder_first_name) for r in issued.collect()) == want


def test_normalised_view_nests_back_to_the_view(spark, odd):
    from ledgerlight.sources.logs import read_log

    c, a = read_log(spark, odd, "customers"), read_log(spark, odd, "accounts")
    entries = customers.customer_view_entries(c, a, bucket_seconds=BUCKET_SECONDS)
    nested = entries.groupBy("customer_key", "id", "first_name", "last_name").agg(
        F.array_sort(F.collect_list(F.struct("position", F.struct("type", "account_id", "balance", "status").alias("e"))))
        .alias("l")
    ).select("customer_key", "id", "first_name", "last_name", F.transform("l", lambda x: x["e"]).alias("accounts"))
    assert spark_rows(nested) == spark_rows(customers.customer_view(c, a))
    positions = entries.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("m"))
    assert positions.where("n != m").count() == 0


def test_bucket_width_setting_does_not_change_results(spark, odd):
    from ledgerlight.plans import customers as customer_jobs
    from ledgerlight.plans import payments as payment_jobs

    default_log = spark_rows(customer_jobs.customer_view_changelog(spark, odd))
    default_metrics = spark_rows(payment_jobs.metrics_changelog(spark, odd))
    spark.conf.set("spark.ledgerlight.bucket.seconds", "20")
    try:
        assert spark_rows(customer_jobs.customer_view_changelog(spark, odd)) == default_log
        assert spark_rows(payment_jobs.metrics_changelog(spark, odd)) == default_metrics
    finally:
        spark.conf.unset("spark.ledgerlight.bucket.seconds")
