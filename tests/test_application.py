"""The linked streaming jobs give the batch jobs' rows, wherever the logs are cut and the jobs stopped."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from ledgerlight.operators import cards, customers, payments
from ledgerlight.session import work_dir
from ledgerlight.sources.logs import read_log
from ledgerlight.streaming.application import Application
from ledgerlight.streaming.landing import land_cut
from ledgerlight.streaming.view_log import view_entries
from tests.helpers import spark_rows


def test_linked_jobs_equal_batch(spark, odd):
    logs = {n: read_log(spark, odd, n) for n in ("transactions", "customers", "accounts", "card_replies")}
    base = work_dir(spark, "application")
    app = Application(f"{base}/landing", f"{base}/out", trigger_seconds=1, retry_interval_seconds=2, state_partitions=2)
    first, second = logs["accounts"].approxQuantile("seq", [0.3, 0.5], 0.01)
    # The last cut repeats the first.
    cuts = [F.col("seq") <= first, F.col("seq").between(first + 1, second), (F.col("seq") > second) | (F.col("seq") <= first)]
    for k, cut in enumerate(cuts):
        land_cut(spark, {n: df.where(cut) for n, df in logs.items()}, app.landing)
        if k == 1:
            continue  # two cuts are taken in at once after the stop
        jobs = app.start(spark)
        app.consume(spark, jobs)
        while k == 2 and not app.all_resent(spark):
            assert jobs["retries"].exception() is None
            time.sleep(1)
        for job in jobs.values():
            job.stop()

    issued = cards.issue_cards(logs["customers"], logs["accounts"])
    audited = cards.audited_replies(logs["card_replies"], issued)
    applied = cards.apply_replies(audited)
    commands = cards.retry_commands_from_replies(audited)
    expected = {
        "instant_payment_metrics": payments.instant_payment_metrics(logs["transactions"]),
        "customer_view": customers.customer_view(logs["customers"], logs["accounts"]),
        "current_cards": cards.current_cards(issued, applied),
        "card_events": cards.card_events(issued, applied),
        "first_card_orders": cards.card_orders(issued),
        "reply_audit": cards.reply_audit(audited),
        "retry_commands_from_replies": commands,
        "retried_requests": commands.select("to_retry.request_id").distinct(),
    }
    found = app.outputs(spark)
    for name, rows in expected.items():
        assert spark_rows(found[name].select(*rows.columns)) == spark_rows(rows), name
    # The view log holds every account event once.
    entries = view_entries(spark, f"{app.out}/view_log")
    wanted = customers.customer_view_entries(logs["customers"], logs["accounts"]).select(*entries.columns)
    assert spark_rows(entries) == spark_rows(wanted)
