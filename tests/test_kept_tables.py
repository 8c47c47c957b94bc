"""Tables that later runs extend, and records sent back to their topics."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerlight.operators.payments import payments_with_holder
from ledgerlight.operators.quality import QUALITY_LOGS, log_quality_report
from ledgerlight.plans import cards, payments, retries
from ledgerlight.plans.tables import read_runs, read_table, update_table, write_table
from ledgerlight.session import work_dir
from ledgerlight.sources import archive, publish, wire
from ledgerlight.sources.logs import read_log
from ledgerlight.streaming import sinks
from tests.helpers import spark_rows


def test_later_runs_issue_only_new_cards(spark, odd):
    every_card = cards.issue_cards(spark, odd)
    out = work_dir(spark, "issue")
    middle = every_card.agg(F.percentile_approx("seq", 0.5)).first()[0]
    first = cards.issue_new_cards(spark, every_card.where(F.col("seq") <= middle), out)
    second = cards.issue_new_cards(spark, every_card, out)
    assert first.count() > 0 and second.count() > 0
    assert spark_rows(first.union(second)) == spark_rows(every_card)
    assert cards.issue_new_cards(spark, every_card, out).count() == 0
    orders = read_runs(spark, f"{out}/issued_card_orders", 0, 1, 2)
    assert spark_rows(orders) == spark_rows(cards.first_card_orders(spark, odd))
    assert "holder_last_name" not in read_runs(spark, f"{out}/issued_cards_log", 0).columns


def test_view_log_job_and_landed_retries_add_nothing_twice(spark, odd):
    out = work_dir(spark, "append")
    for job, want in (
        (cards.run_view_log_card_job, cards.card_issue_from_view_log(spark, odd)),
        (retries.resend_landed_retries, retries.release_retries(spark, odd)),
    ):
        assert spark_rows(job(spark, odd, out).select(*want.columns)) == spark_rows(want)
        assert job(spark, odd, out).isEmpty()


def test_raw_metrics_job_writes_table_and_quarantine(spark, odd):
    written = wire.run_raw_metrics_job(spark, odd, work_dir(spark, "raw"))
    metrics = read_table(spark, written["instant_payment_metrics"])
    assert spark_rows(metrics) == spark_rows(wire.metrics_from_raw_records(spark, odd))
    rejected = wire.decode_records_query(spark, odd).where("status = 'rejected' AND topic = 'transactions'")
    assert read_table(spark, written["transactions_quarantine"]).count() == rejected.count() > 0


def test_archive_takes_each_record_once(spark, odd, tmp_path):
    log = read_log(spark, odd, "accounts")
    path = str(tmp_path)
    every = spark_rows(log.distinct())
    early, late = log.where("pmod(seq, 3) = 0"), log.where("pmod(seq, 3) < 2")
    assert archive.archive_log(spark, late, path, "accounts")
    # A landing that was broken off: some of its files, and no sign of success.
    early.withColumn("arrival_day", F.to_date("rec_ts")).write.partitionBy("arrival_day").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/accounts/run=1")
    assert archive.archive_log(spark, log, path, "accounts")
    assert archive.archive_log(spark, early, path, "accounts") is None
    assert archive.archive_log(spark, log.where("false"), path, "accounts") is None
    held = archive.read_archive(spark, path, "accounts")
    assert spark_rows(held.drop("arrival_day")) == every
    days = sorted({r.arrival_day for r in held.select("arrival_day").distinct().collect()})
    some = archive.read_archive(spark, path, "accounts", days[1], days[2])
    assert {f.split("arrival_day=")[1][:10] for (f,) in some.select(F.input_file_name()).distinct().collect()} == set(map(str, days[1:3]))
    plan = some._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(arrival_day" in plan


def test_payments_merge_into_the_table_of_the_batch_job(spark, odd):
    out = work_dir(spark, "metrics")
    want = spark_rows(payments.instant_payment_metrics(spark, odd))
    payments.run_metrics_job(spark, odd, out)
    tx = read_log(spark, odd, "transactions")
    assert spark_rows(payments.merge_new_payments(spark, tx, out)) == want
    # A made-up payment that arrives after all others.
    late = tx.where("rec_key IS NOT NULL AND type = 'INSTANT_PAYMENT_TRANSFER'").limit(1).withColumn("seq", F.lit(2 * 10**18))
    late = spark.createDataFrame(late.collect(), tx.schema)
    for _ in range(2):
        merged = payments.merge_new_payments(spark, late, out)
        assert merged.agg(F.sum("nb_of_instant_payment")).first()[0] == sum(count for _, _, count, _ in want) + 1


def test_broken_off_update_leaves_the_last_version(spark):
    path = work_dir(spark, "table")
    update_table(spark, path, lambda _: spark.range(3))
    try:
        update_table(spark, path, lambda t: t.select(F.raise_error(F.lit("stopped")).cast("long").alias("id")))
    except Exception as error:
        assert "stopped" in str(error)
    assert [r.id for r in update_table(spark, path, lambda t: t.selectExpr("id + 1 AS id")).orderBy("id").collect()] == [1, 2, 3]


def test_failed_rerun_leaves_the_earlier_table(spark):
    path = work_dir(spark, "table")
    write_table(spark.range(5), path)
    with pytest.raises(Exception, match="stopped"):
        write_table(spark.range(9).select(F.raise_error(F.lit("stopped")).alias("id")), path)
    assert read_table(spark, path).count() == 5
    write_table(spark.range(7), path)
    assert read_table(spark, path).count() == 7


def break_off(spark, table, schema):
    """What a writing job leaves that ends while it moves its files: some files, and no sign of success."""
    rows = spark.createDataFrame([("A", 99, 0)], schema)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(table)
    os.mkdir(f"{table}/_temporary")


def test_compaction_broken_off_changes_nothing(spark):
    path = work_dir(spark, "upserts")
    schema = spark.range(0).selectExpr("'' AS account", "id AS n").schema
    with_batch = "account string, n long, batch_id long"
    read = lambda: sorted((r.account, r.n) for r in sinks.read_upserts(spark, path, ["account"], ["n"], schema).collect())
    compact = lambda: sinks.compact_upserts(spark, path, ["account"], ["n"], schema)
    sinks.write_batch(spark.createDataFrame([("A", 1), ("B", 1)], schema), path, 0)
    break_off(spark, f"{path}_snapshots/run=0", with_batch)
    assert read() == [("A", 1), ("B", 1)]
    compact()
    assert read() == [("A", 1), ("B", 1)]
    sinks.write_batch(spark.createDataFrame([("A", 2)], schema), path, 1)
    break_off(spark, f"{path}_snapshots/run=2", with_batch)
    assert read() == [("A", 2), ("B", 1)]
    # A batch that is still being written is neither read nor taken for compacted.
    break_off(spark, f"{path}/batch_id=2", "account string, n long, other long")
    compact()
    assert read() == [("A", 2), ("B", 1)]
    sinks.write_batch(spark.createDataFrame([("B", 3)], schema), path, 2)
    assert read() == [("A", 2), ("B", 3)]


def test_empty_logs_report_zeros(spark, odd):
    logs = {name: read_log(spark, odd, name) for name in QUALITY_LOGS}
    full = log_quality_report(logs).collect()
    empty = log_quality_report({name: log.where("false") for name, log in logs.items()}).collect()
    assert {(r.table_name, r.check) for r in empty} == {(r.table_name, r.check) for r in full}
    assert {r.nb for r in empty} == {0}


def test_published_values_give_back_the_columns(spark, odd):
    records = {(r.topic, r.seq): r for r in publish.publish_records(spark, odd).collect()}
    epoch = dt.datetime(1970, 1, 1)
    expected = {}
    for log, topic in publish.TOPICS.items():
        for r in read_log(spark, odd, log).collect():
            key, a = r.rec_key, r.asDict(recursive=True)
            if log == "transactions":
                ms = None if r.payment_ts is None else (r.payment_ts - epoch) // dt.timedelta(milliseconds=1)
                value = {"customerId": r.customer_id, "type": r.type, "label": r.label, "amount": a["amount"], "timestamp": ms}
            elif log == "customers":
                value = None if r.is_tombstone else {"id": r.id, "firstName": r.first_name, "lastName": r.last_name}
            elif log == "accounts":
                value = {"type": r.type, "accountId": r.account_id, "balance": a["balance"], "status": r.status}
            else:
                value = {"requestId": r.request_id, "orderStatus": r.order_status}
                if key is None and r.request_id is not None:
                    key = r.request_id.split("@")[0]
            if log != "customers" and not any(v is not None for v in value.values()):
                value = None
            if key is not None:
                expected[topic, r.seq] = (key, value)
    assert {k: (r.rec_key, r.value and json.loads(r.value)) for k, r in records.items()} == expected


def test_payment_takes_the_profile_known_at_its_arrival(spark):
    # Made-up records of one customer: named, renamed, deleted.
    at = "timestamp_seconds(seq * 200) AS rec_ts"
    customers = spark.sql(f"""SELECT seq, 'C' AS rec_key, {at}, name IS NULL AS is_tombstone, name AS id,
        name AS first_name, name AS last_name FROM VALUES (2, 'Ann'), (4, 'Anne'), (4, 'Anne'), (6, NULL) AS t(seq, name)""")
    tx = spark.sql(f"""SELECT seq, 'A' AS rec_key, {at}, customer AS customer_id, 'DEBIT' AS type, 'x' AS label,
        named_struct('value', '1', 'currency', 'EUR') AS amount, CAST(NULL AS TIMESTAMP) AS payment_ts
        FROM VALUES (1, 'C'), (3, 'C'), (3, 'C'), (5, 'C'), (7, 'C'), (8, NULL), (9, 'c') AS t(seq, customer)""")
    got = {r.seq: (r.profile_seq, r.first_name) for r in payments_with_holder(tx, customers).collect()}
    none = (None, None)
    assert got == {1: none, 3: (2, "Ann"), 5: (4, "Anne"), 7: none, 8: none, 9: none}
