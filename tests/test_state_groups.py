"""A batch reads and writes the state of a whole group of customers once, and copies change nothing."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import Row

from ledgerlight.streaming import cards, customer_view, groups, retries, view_log


class CountedState:
    """A value state that counts its calls."""

    def __init__(self) -> None:
        self.value, self.calls = None, 0

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value) -> None:
        self.calls += 1
        self.value = value


def run(processor, batches: list) -> list:
    """The rows that each batch emits for one group; two state calls are allowed for each batch."""
    state = CountedState()
    processor.init(SimpleNamespace(getValueState=lambda name, schema: state))
    found = [list(processor.handleInputRows((0,), iter(batch), None)) for batch in batches]
    assert state.calls == 2 * len(batches)
    return found


# Customers and accounts made up for these tests.
CUSTOMERS = [f"C{n}" for n in range(50)]


def record(seq: int, key: str, **values) -> Row:
    return Row(seq=seq, rec_key=key, rec_ts=None, **values)


def test_cards_of_a_group():
    accounts = [record(n, c, kind="a", account_id="A", is_current=True) for n, c in enumerate(CUSTOMERS)]
    profiles = [record(100 + n, c, kind="c", is_tombstone=False, first_name="F", last_name=None) for n, c in enumerate(CUSTOMERS)]
    waiting, issued, again = run(cards.CardLifecycleProcessor(), [accounts, profiles + accounts, profiles])
    assert waiting == again == []
    assert [(r.rec_key, r.seq) for r in issued if r.kind == "card"] == [(c, 100 + n) for n, c in enumerate(CUSTOMERS)]


def test_view_of_a_group():
    accounts = [record(n, c, kind="a", entry=f'{{"account_id":"{n}"}}') for n, c in enumerate(CUSTOMERS)]
    profiles = [record(100 + n, c, kind="c", is_tombstone=False, id=c, first_name="F", last_name=None) for n, c in enumerate(CUSTOMERS)]
    waiting, live, again = run(customer_view.CustomerViewProcessor(), [accounts, profiles + accounts, profiles])
    assert waiting == again == []
    assert [(r.customer_key, r.accounts) for r in live] == [(c, f'[{{"account_id":"{n}"}}]') for n, c in enumerate(CUSTOMERS)]


def test_view_log_of_a_group():
    accounts = [record(n, c, entry=f'{{"seq":{n}}}') for n, c in enumerate(CUSTOMERS)]
    profiles = [record(100 + n, c, entry=None, is_tombstone=False, id=c, first_name="F", last_name=None) for n, c in enumerate(CUSTOMERS)]
    deleted = record(200, "C0", entry=None, is_tombstone=True, id=None, first_name=None, last_name=None)
    waiting, live, again, last = run(view_log.ViewLogProcessor(), [accounts, profiles + accounts, profiles, [deleted]])
    assert waiting == again == []
    assert [(r.rec_key, r.accounts) for r in live] == [(c, f'[{{"seq":{n}}}]') for n, c in enumerate(CUSTOMERS)]
    assert [(r.rec_key, r.is_tombstone, r.accounts) for r in last] == [("C0", True, "[]")]


def test_rows_cross_as_text(monkeypatch):
    """All that a batch changes in a group comes back as few texts, not as a row of many values for each change."""
    monkeypatch.setattr(groups, "TEXT_ROWS", 40)
    accounts = [record(n, c, entry=f'{{"seq":{n}}}') for n, c in enumerate(CUSTOMERS)]
    profiles = [record(100 + n, c, entry=None, is_tombstone=False, id='"é\n', first_name="F", last_name=None) for n, c in enumerate(CUSTOMERS)]
    texts = [Row(record=json.dumps(r.asDict())) for r in accounts + profiles]
    (emitted,) = run(groups.TextProcessor(view_log.ViewLogProcessor(), ["accounts"]), [texts])
    assert len(emitted) == 2
    rows = [row for r in emitted for row in json.loads(r.found)]
    assert rows == [
        {"seq": 100 + n, "rec_key": c, "is_tombstone": False, "id": '"é\n', "first_name": "F", "accounts": [{"seq": n}]}
        for n, c in enumerate(CUSTOMERS)
    ]


def test_held_orders_of_a_group():
    """Many requests cost two state calls and one timer; a request that is held is not held twice."""
    state, timers = CountedState(), []
    state.clear = lambda: state.update(None)
    processor = retries.RetrySchedulerProcessor(30)
    processor.init(SimpleNamespace(getValueState=lambda name, schema: state, registerTimer=timers.append))

    def land(seqs: range, now: int) -> None:
        orders = [Row(record=json.dumps({"request_id": f"R{seq % 50}", "seq": seq})) for seq in seqs]
        assert list(processor.handleInputRows((0,), iter(orders), SimpleNamespace(getCurrentProcessingTimeInMs=lambda: now))) == []

    def released(tick: int) -> list:
        found = processor.handleExpiredTimer((0,), None, SimpleNamespace(getExpiryTimeInMs=lambda: tick))
        return [(o["request_id"], o["seq"], o["tick_ms"]) for r in found for o in json.loads(r.found)]

    land(range(139, 99, -1), 1_000)
    assert (state.calls, timers) == (2, [30_000])
    land(range(200, 250), 31_000)
    assert (state.calls, timers) == (4, [30_000, 60_000])
    assert sorted(released(30_000)) == sorted((f"R{n}", 100 + n, 30_000) for n in range(40))
    assert sorted(released(60_000)) == sorted((f"R{n}", 200 + n, 60_000) for n in range(40, 50))
    assert released(90_000) == []


def test_records_of_a_group_go_together(monkeypatch):
    monkeypatch.setattr(groups, "HELD_RECORDS", 6)
    batches = [pa.RecordBatch.from_pydict({"state_group": [1, 2, 1], "record": [f'{{"n":{k}}}', "{}", f'{{"n":{-k}}}']}) for k in range(1, 4)]
    got = [(r["state_group"], json.loads(f"[{r['record']}]")) for b in groups.together(iter(batches)) for r in b.to_pylist()]
    assert got == [(1, [{"n": 1}, {"n": -1}, {"n": 2}, {"n": -2}]), (2, [{}, {}]), (1, [{"n": 3}, {"n": -3}]), (2, [{}])]
