"""Random small logs against a record-at-a-time model of the card flow."""

from __future__ import annotations

import datetime as dt
import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlight import schemas
from ledgerlight.operators import cards

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
KEYS = ["C1", "C2"]
ACCOUNTS = ["a1", "a2", "a@3"]
TYPES = ["CURRENT_ACCOUNT", "PEA", "current_account"]
STATUSES = ["ORDERED", "DELIVERED", "TECHNICAL_ERROR", "lost"]


def card_id(key, acc):
    return hashlib.md5(f"{key}@{acc}".encode()).hexdigest()


customer_event = st.tuples(st.just("c"), st.sampled_from(KEYS), st.booleans(), st.sampled_from(["Ann", "Bob", "Cy"]))
account_event = st.tuples(st.just("a"), st.sampled_from(KEYS), st.sampled_from(TYPES), st.sampled_from(ACCOUNTS))
reply_event = st.tuples(
    st.just("r"),
    st.sampled_from(KEYS + [None]),
    st.sampled_from(["good", "wrong_card", "short", "trailing", "other_key"]),
    st.tuples(st.sampled_from(KEYS), st.sampled_from(ACCOUNTS), st.sampled_from(STATUSES)),
)
logs = st.lists(st.one_of(customer_event, account_event, reply_event), min_size=1, max_size=25)


def request_id(kind, key, acc):
    cid = card_id(key, acc)
    return {
        "good": f"{key}@{acc}@{cid}",
        "wrong_card": f"{key}@{acc}@{cid[:8]}",
        "short": f"{key}@{acc}",
        "trailing": f"{key}@{acc}@{cid}@@",
        "other_key": f"X{key}@{acc}@{cid}",
    }[kind]


def model(events):
    state = {}
    issued, outcomes, current = {}, {}, {}
    for seq, ev in events:
        if ev[0] in ("c", "a"):
            s = state.setdefault(ev[1], {"profile": None, "accounts": []})
            if ev[0] == "c":
                s["profile"] = None if ev[2] else ev[3]
                s["seen"] = True
            else:
                s["accounts"].append((ev[2] if ev[2] in schemas.ACCOUNT_TYPES else "UNKNOWN", ev[3]))
            if s.get("seen") and s["profile"] is not None and s["accounts"]:
                for typ, acc in s["accounts"]:
                    if typ == "CURRENT_ACCOUNT" and (ev[1], acc) not in issued:
                        issued[(ev[1], acc)] = (seq, s["profile"])
                        current[(ev[1], acc)] = ("IN_PROGRESS", seq)
        else:
            _, key, kind, (rkey, acc, status) = ev
            rid = request_id(kind, rkey, acc)
            parts = rid.rstrip("@").split("@")
            if len(parts) != 3:
                out = "malformed"
            elif key is None or parts[0] != key:
                out = "key_mismatch"
            elif (key, parts[1]) not in issued or issued[(key, parts[1])][0] >= seq:
                out = "unknown_card"
            elif parts[2] != card_id(key, parts[1]):
                out = "card_id_mismatch"
            else:
                out = "ok"
            outcomes[seq] = out
            if out in ("ok", "card_id_mismatch"):
                conformed = status if status in schemas.ORDER_STATUSES else "UNKNOWN"
                if conformed != "TECHNICAL_ERROR":
                    current[(key, parts[1])] = (conformed, seq)
    return issued, outcomes, current


def frames(spark, events):
    cust, acc, rep = [], [], []
    for seq, ev in events:
        ts = T0 + dt.timedelta(seconds=37 * seq)
        if ev[0] == "c":
            tomb = ev[2]
            cust.append((seq, ev[1], ts, tomb, None if tomb else ev[1], None if tomb else ev[3], None if tomb else "L"))
        elif ev[0] == "a":
            acc.append((seq, ev[1], ts, ev[2], ev[3], ("1", "EUR"), "ACTIVE"))
        else:
            _, key, kind, (rkey, a, status) = ev
            rep.append((seq, key, ts, request_id(kind, rkey, a), status))
    # Every third record is landed twice, and rows are reversed.
    cust, acc, rep = [rows[::-1] + rows[::3] for rows in (cust, acc, rep)]
    return (
        spark.createDataFrame(cust, schemas.CUSTOMERS),
        spark.createDataFrame(acc, schemas.ACCOUNTS),
        spark.createDataFrame(rep, schemas.CARD_REPLIES),
    )


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(logs)
def test_card_flow_matches_the_model(spark, log):
    events = list(enumerate(log, start=1))
    issued, outcomes, current = model(events)
    c, a, r = frames(spark, events)
    got_cards = cards.issue_cards(c, a, bucket_seconds=60)
    got_issued = {(x.holder_id, x.attached_account_id): (x.seq, x.holder_first_name) for x in got_cards.collect()}
    assert got_issued == issued
    audited = cards.audited_replies(r, got_cards)
    assert {x.seq: x.outcome for x in cards.reply_audit(audited).collect()} == outcomes
    table = cards.current_cards(got_cards, cards.apply_replies(audited)).collect()
    assert {(x.holder_id, x.attached_account_id): (x.order_status, x.last_seq) for x in table} == current
