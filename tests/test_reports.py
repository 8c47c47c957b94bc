"""Reports checked against brute-force Python versions over the same rows."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

from ledgerlight import schemas
from ledgerlight.operators import graph, payments, quality, sketches
from ledgerlight.plans import reports
from ledgerlight.sources import wire
from ledgerlight.sources.logs import read_log
from tests.test_wire import python_status

PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def records(df):
    return {r.seq: r for r in df.collect()}


def test_shared_account_groups_match_union_find(spark, odd):
    tx, acc = read_log(spark, odd, "transactions"), read_log(spark, odd, "accounts")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in tx.collect():
        if r.rec_key is not None and r.customer_id is not None:
            union((0, r.customer_id), (1, r.rec_key))
    for r in acc.collect():
        if r.rec_key is not None and r.account_id is not None:
            union((0, r.rec_key), (1, r.account_id))
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {}
    for members in groups.values():
        custs = sorted(n[1].encode("utf-8") for n in members if n[0] == 0)
        accs = [n for n in members if n[0] == 1]
        if len(custs) >= 2:
            for c in custs:
                want[c.decode()] = (custs[0].decode(), len(custs), len(accs))
    got = {r.customer_id: (r.group_id, r.nb_customers, r.nb_accounts)
           for r in graph.shared_account_groups(tx, acc).collect()}
    assert got == want


def test_approximate_reports_stay_within_their_bounds(spark, sf001):
    tx = read_log(spark, sf001, "transactions")
    rows = records(tx).values()
    ips = [r for r in rows if r.rec_key is not None and r.type == schemas.INSTANT_PAYMENT]
    n = len(ips)

    by_day = defaultdict(set)
    for r in ips:
        by_day[r.rec_ts.date()].add(r.rec_key)
    for r in sketches.approx_daily_paying_accounts(tx).collect():
        exact = len(by_day[r.day])
        assert abs(r.approx_accounts - exact) <= 0.05 * exact

    counts = Counter(r.rec_key for r in ips)
    heavy = {r.account_id: r.est_count for r in sketches.approx_heavy_accounts(tx).collect()}
    for acc, c in counts.items():
        if c >= 0.01 * n:
            assert acc in heavy
        if c < 0.009 * n:
            assert acc not in heavy
    for acc, est in heavy.items():
        assert abs(est - counts[acc]) <= 0.001 * n

    delays = defaultdict(list)
    for r in rows:
        if r.payment_ts is not None and r.type is not None:
            t = r.type if r.type in schemas.TRANSACTION_TYPES else schemas.TRANSACTION_TYPE_DEFAULT
            delays[t].append((r.rec_ts - r.payment_ts).total_seconds())
    for r in sketches.approx_payment_delay_quantiles(tx).collect():
        d = sorted(delays[r.type])
        assert r.nb_records == len(d)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * len(d)), 1), len(d))
            hi = min(max(math.ceil((q + 0.01) * len(d)), 1), len(d))
            assert d[lo - 1] - 1e-6 <= v <= d[hi - 1] + 1e-6


def test_top_accounts_ranks_and_shares(spark, odd):
    tx = read_log(spark, odd, "transactions")
    ips = [r for r in records(tx).values() if r.rec_key is not None and r.type == schemas.INSTANT_PAYMENT]
    counts = Counter(r.rec_key for r in ips)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r.rank, r.account_id, r.nb_of_instant_payment, round(r.share, 12))
           for r in payments.top_instant_payment_accounts(tx).orderBy("rank").collect()]
    assert got == [(i + 1, a, c, round(c / len(ips), 12)) for i, (a, c) in enumerate(ranked)]


def test_metrics_from_raw_records_match_a_python_decoder(spark, odd):
    raw = read_log(spark, odd, "raw_records")
    per = defaultdict(list)
    for r in records(raw).values():
        if r.topic != "transactions" or r.rec_key is None or r.value is None:
            continue
        try:
            obj = json.loads(r.value)
        except ValueError:
            continue
        if python_status(r.topic, r.value) != "decoded":
            continue
        if obj["type"] == schemas.INSTANT_PAYMENT:
            per[r.rec_key].append((r.seq, obj["customerId"], obj["timestamp"]))
    want = {}
    for key, items in per.items():
        seq, cust, ms = max(items)
        want[key] = (cust, len(items), ms)
    got = {}
    for r in wire.metrics_from_raw_records(spark, odd).collect():
        got[r.account_id] = (r.customer_id, r.nb_of_instant_payment,
                             int(r.last_payment_timestamp.timestamp() * 1000))
    assert got == want


def test_log_quality_report_matches_python_counts(spark, odd):
    got = {(r.table_name, r.check): r.nb for r in reports.log_quality_report(spark, odd).collect()}
    tx_all = read_log(spark, odd, "transactions").collect()
    tx = {r.seq: r for r in tx_all}.values()
    assert got[("transactions", "rows")] == len(tx_all)
    assert got[("transactions", "repeated_rows")] == len(tx_all) - len(tx)
    assert got[("transactions", "null_keys")] == sum(r.rec_key is None for r in tx)
    assert got[("transactions", "unknown_symbols")] == sum(
        r.type is not None and r.type not in schemas.TRANSACTION_TYPES for r in tx)
    assert got[("transactions", "unreadable_amounts")] == sum(
        r.amount is not None and r.amount.value is not None and not PLAIN.fullmatch(r.amount.value) for r in tx)
    assert got[("transactions", "null_values")] == sum(
        r.customer_id is None and r.type is None and r.label is None and r.amount is None and r.payment_ts is None
        for r in tx)
    acc = {r.seq: r for r in read_log(spark, odd, "accounts").collect()}.values()
    assert got[("accounts", "unknown_symbols")] == sum(
        (r.type is not None and r.type not in schemas.ACCOUNT_TYPES)
        or (r.status is not None and r.status not in schemas.ACCOUNT_STATUSES) for r in acc)
    assert ("accounts", "null_values") not in got and ("card_replies", "null_values") not in got
    assert {t for t, _ in got} == set(quality.QUALITY_LOGS)


def test_account_groups_on_a_long_chain(spark):
    # Made-up links for the test: customer i shares account i with customer i+1.
    n = 120
    tx = spark.createDataFrame(
        [(2 * i, f"acct{i:04d}", None, f"cust{i:04d}", "DEBIT", "x", ("1", "EUR"), None) for i in range(n)]
        + [(2 * i + 1, f"acct{i:04d}", None, f"cust{i + 1:04d}", "DEBIT", "x", ("1", "EUR"), None) for i in range(n)],
        schemas.TRANSACTIONS,
    )
    acc = spark.createDataFrame([], schemas.ACCOUNTS)
    rows = graph.shared_account_groups(tx, acc).collect()
    assert len(rows) == n + 1
    assert {(r.group_id, r.nb_customers, r.nb_accounts) for r in rows} == {("cust0000", n + 1, n)}
