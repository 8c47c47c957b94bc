"""The table-writing jobs write what the queries return, and re-runs replace."""

from __future__ import annotations

import os

from ledgerlight.plans import cards, customers, payments, retries, run_all
from ledgerlight.plans.tables import read_table
from ledgerlight.session import work_dir
from ledgerlight.sources import ingest, wire
from tests.helpers import spark_rows


def test_batch_jobs_write_their_tables(spark, odd):
    out = work_dir(spark, "jobs")
    written = {}
    written.update(payments.run_metrics_job(spark, odd, out))
    written.update(customers.run_customer_view_job(spark, odd, out))
    written.update(cards.run_card_job(spark, odd, out))
    written.update(retries.run_retry_job(spark, odd, out))
    expected = {
        "instant_payment_metrics": payments.instant_payment_metrics(spark, odd),
        "metrics_log": payments.metrics_changelog(spark, odd),
        "customer_view": customers.customer_view(spark, odd),
        "customer_view_log": customers.customer_view_changelog(spark, odd),
        "card_state": cards.issue_cards(spark, odd),
        "first_card_orders": cards.first_card_orders(spark, odd),
        "cards_log": cards.card_events(spark, odd),
        "current_cards": cards.current_cards(spark, odd),
        "reply_audit": cards.reply_audit(spark, odd),
        "retry_commands": cards.retry_commands_from_replies(spark, odd),
        "released_orders": retries.retry_job(spark, odd),
        "card_orders_log": retries.all_card_orders(spark, odd),
    }
    for name, df in expected.items():
        got = read_table(spark, written[name]).select(*df.columns)
        assert spark_rows(got) == spark_rows(df), name


def test_run_all_twice_gives_the_same_tables(spark, odd):
    config = run_all.RunConfig(log_dir=odd, out_dir=work_dir(spark, "run-all"))
    first = {r.output_name: r.nb_rows for r in run_all.run_all(spark, config).collect()}
    second = {r.output_name: r.nb_rows for r in run_all.run_all(spark, config).collect()}
    assert first == second
    assert first["reply_audit"] == cards.reply_audit(spark, odd).count()
    assert first["card_orders_log"] == retries.all_card_orders(spark, odd).count()


def test_loaders_write_logs_and_quarantine(spark, odd):
    out = work_dir(spark, "loaders")
    for log in ("transactions", "customers", "accounts", "card_replies"):
        paths = ingest.run_ingest_job(spark, odd, log, out)
        clean = read_table(spark, paths[log])
        rejected = read_table(spark, paths[f"{log}_quarantine"])
        distinct = spark.read.parquet(os.path.join(odd, f"{log}.parquet")).select("seq").distinct().count()
        assert clean.count() + rejected.count() == distinct
        assert set(r.reject_reason for r in rejected.select("reject_reason").distinct().collect()) <= {"null_key", "null_value"}
    decoded = wire.run_decode_job(spark, odd, os.path.join(out, "decoded"))
    statuses = wire.decode_records_query(spark, odd)
    assert read_table(spark, decoded["quarantine"]).count() == statuses.where("status = 'rejected'").count()
    assert read_table(spark, decoded["transactions"]).count() == statuses.where(
        "topic = 'transactions' and status = 'decoded'").count()
    encoded = wire.run_encode_job(spark, odd, os.path.join(out, "encoded"))
    assert spark.read.json(encoded).count() == wire.encode_records(spark, odd).count()


def test_command_line_runs_a_job(spark, odd):
    from ledgerlight.__main__ import main

    out = work_dir(spark, "cli")
    main(["job", "reply_audit", "--log-dir", odd, "--out", out])
    assert read_table(spark, out).count() == cards.reply_audit(spark, odd).count()


def test_run_config_reads_session_settings(spark, odd):
    keys = {
        "spark.ledgerlight.retry.interval.seconds": "60",
        "spark.ledgerlight.card.type": "PREMIUM",
        "spark.ledgerlight.card.virtual": "false",
    }
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        config = run_all.RunConfig.from_conf(spark, odd)
        assert config.retry_interval_seconds == 60
        assert config.card_defaults.card_type == "PREMIUM" and config.card_defaults.is_virtual is False
        assert config.card_defaults.order_status == "IN_PROGRESS"
        assert config.out_dir.endswith(run_all._run_tag(odd))
    finally:
        for k in keys:
            spark.conf.unset(k)
