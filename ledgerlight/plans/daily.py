"""All batch jobs on a daily schedule: each run reads one day's records and extends the outputs.

A run takes the records that arrived on one UTC day, together with the state that
the last run left, and writes what they add: new versions of the metrics and the
customer table, and the day's rows of each log. What a run costs follows from the
day's records and the size of the tables, not from the length of the logs.

Every output goes to a new folder. The run ledger, written last, names the folders of
a day and their row counts. Readers follow the ledger, so a run that is broken off
changes no output, and all outputs of a day appear together. A day that the ledger
has is not run again.

Several days are read from an archive of the landed logs, split by arrival day, so
that a run opens no file of another day.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators import cards as card_ops
from ledgerlight.operators import customers as customer_ops
from ledgerlight.operators import merges
from ledgerlight.operators import payments as payment_ops
from ledgerlight.operators import retries as retry_ops
from ledgerlight.plans.run_all import RunConfig
from ledgerlight.plans.tables import committed_runs, read_runs, write_run
from ledgerlight.session import bucket_seconds, work_dir
from ledgerlight.sources import archive
from ledgerlight.sources.logs import read_log

LOGS = ("transactions", "customers", "accounts", "card_replies")

# Tables are replaced by each run; logs grow by a folder. ``cards`` is kept for later runs.
TABLES = ("instant_payment_metrics", "customer_view")
OUTPUT_LOGS = ("metrics_log", "customer_view_log", "cards_log", "card_orders_log", "reply_audit")
KEPT = ("cards",)

LEDGER = "run_day date, output_name string, nb_rows long, folder string"

SECONDS_A_DAY = 86_400

EVENT_LIST = "array<struct<seq:long,entry:struct<type:string,account_id:string,balance:struct<value:string,currency:string>,status:string>>>"
SCHEMAS = {
    "instant_payment_metrics": "account_id string, customer_id string, nb_of_instant_payment long, last_payment_timestamp timestamp, last_seq long",
    "customer_view": f"rec_key string, profile struct<seq:long,is_tombstone:boolean,id:string,first_name:string,last_name:string>, events {EVENT_LIST}",
    "cards": "seq long, id string, holder_id string, attached_account_id string, card_type string, is_virtual boolean, "
    "order_status string, holder_first_name string, holder_last_name string",
}


def read_ledger(spark: SparkSession, out_dir: str) -> list[Row]:
    """One row for each output of each completed day: its folder and row count."""
    days = committed_runs(spark, f"{out_dir}/days")
    return read_runs(spark, f"{out_dir}/days", *days).collect() if days else []


def _folders(ledger: list[Row], name: str) -> list[str]:
    """The folders that hold an output: the last one of a table, all of a log."""
    folders = [r.folder for r in sorted(ledger, key=lambda r: r.run_day) if r.output_name == name]
    return folders[-1:] if name in TABLES else folders


def _kept(spark: SparkSession, ledger: list[Row], name: str) -> DataFrame:
    """State as earlier runs left it; empty before the first."""
    folders = _folders(ledger, name)
    return spark.read.schema(SCHEMAS[name]).parquet(*folders) if folders else spark.createDataFrame([], SCHEMAS[name])


def is_live() -> Column:
    """Whether a row of the customer table is in the customer view."""
    return F.coalesce(~F.col("profile.is_tombstone"), F.lit(False)) & (F.size("events") > 0)


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """An output after the last completed day, with the columns that ``run_all`` writes."""
    rows = spark.read.parquet(*_folders(read_ledger(spark, out_dir), name))
    if name == "instant_payment_metrics":
        return merges.metrics_table(rows)
    if name == "customer_view":
        return rows.where(is_live()).select(
            F.col("rec_key").alias("customer_key"), "profile.id", "profile.first_name", "profile.last_name",
            F.transform("events", lambda e: e["entry"]).alias("accounts"),
        )
    return rows


def merge_customers(table: DataFrame, customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """The customer table after a day: last profile records replaced, account events added to the lists."""
    last = F.max_by(F.struct("seq", "is_tombstone", "id", "first_name", "last_name"), "seq").alias("new_profile")
    profiles = customers.where(F.col("rec_key").isNotNull()).groupBy("rec_key").agg(last)
    lists = customer_ops.account_lists(accounts).withColumnRenamed("events", "new_events")
    none = F.array().cast(table.schema["events"].dataType)
    return table.join(profiles, "rec_key", "full_outer").join(lists, "rec_key", "full_outer").select(
        "rec_key", F.coalesce("new_profile", "profile").alias("profile"),
        F.concat(F.coalesce("events", none), F.coalesce("new_events", none)).alias("events"),
    )


def waiting_accounts(table: DataFrame, day_start: Column) -> DataFrame:
    """Account events of customers who are not in the view yet, as records that arrived before the day."""
    entries = table.where(~is_live()).select("rec_key", F.inline("events"))
    return entries.select("seq", "rec_key", (day_start - F.expr("INTERVAL 1 MICROSECOND")).alias("rec_ts"), "entry.*")


def day_records(spark: SparkSession, config: RunConfig, day: dt.date, name: str, archived: bool) -> DataFrame:
    """A log's records that arrived on one day, from the archive or by a search through the landed log."""
    if archived:
        return archive.read_archive(spark, archive_dir(config), name, day, day).drop(archive.DAY)
    start, end = (F.lit(f"{d}T00:00:00Z").cast("timestamp") for d in (day, day + dt.timedelta(days=1)))
    return read_log(spark, config.log_dir, name).where((F.col("rec_ts") >= start) & (F.col("rec_ts") < end))


def archive_dir(config: RunConfig) -> str:
    return f"{config.out_dir}/archive"


def run_day(
    spark: SparkSession, config: RunConfig, day: dt.date, ledger: list[Row] | None = None, archived: bool = False
) -> list[Row]:
    """Fold one day's records into all outputs; returns the ledger afterwards.

    Days are run in order. A day that was completed before changes nothing. The
    retry interval must divide a day, so that no tick gathers commands of two days.
    """
    ledger = read_ledger(spark, config.out_dir) if ledger is None else ledger
    done = {r.run_day for r in ledger}
    if day in done:
        return ledger
    if done and day != max(done) + dt.timedelta(days=1):
        raise ValueError(f"{day} does not follow {max(done)}, the last day that was run")
    if SECONDS_A_DAY % config.retry_interval_seconds:
        raise ValueError("the retry interval must divide a day")

    start = F.lit(f"{day}T00:00:00Z").cast("timestamp")
    tx, customers, accounts, replies = (day_records(spark, config, day, name, archived) for name in LOGS)
    metrics, table, cards = (_kept(spark, ledger, name) for name in (*TABLES, *KEPT))
    bucket = bucket_seconds(spark)
    before_day = (start - F.expr("INTERVAL 1 MICROSECOND")).alias("rec_ts")
    keys = customers.select("rec_key").unionByName(accounts.select("rec_key"))
    touched = table.join(keys, "rec_key", "left_semi")
    earlier = touched.where("profile IS NOT NULL").select("rec_key", before_day, "profile.*")
    returning = table.join(customers, "rec_key", "left_semi")

    def write(name: str, rows: DataFrame, counted: Column = F.lit(True)) -> Row:
        folder = f"{config.out_dir}/{name}/{day:%Y%m%d}-{uuid.uuid4().hex[:8]}"
        seen = Observation()
        rows.observe(seen, F.count(F.when(counted, 1)).alias("rows")).write.parquet(folder)
        return Row(run_day=day, output_name=name, nb_rows=seen.get["rows"], folder=folder)

    before = metrics.select("account_id", F.col("nb_of_instant_payment").alias("before"))
    metrics_log = payment_ops.metrics_changelog(tx, bucket).join(before, "account_id", "left")
    total = F.col("nb_of_instant_payment") + F.coalesce("before", F.lit(0))
    issued = card_ops.issue_cards(
        customers.unionByName(earlier), accounts.unionByName(waiting_accounts(returning, start)),
        defaults=config.card_defaults, bucket_seconds=bucket,
    )
    with ThreadPoolExecutor() as pool:
        first = [
            pool.submit(write, "instant_payment_metrics", merges.merge_metrics(metrics, tx)),
            pool.submit(write, "metrics_log", metrics_log.withColumn("nb_of_instant_payment", total).select(
                "seq", *payment_ops.METRICS_COLUMNS)),
            pool.submit(write, "customer_view", merge_customers(table, customers, accounts), is_live()),
            pool.submit(write, "cards", card_ops.new_cards_only(issued, cards)),
        ]
        written = [job.result() for job in first]
        _, _, customer_table, new = (spark.read.parquet(w.folder) for w in written)
        lists = customer_table.select("rec_key", "events").join(keys, "rec_key", "left_semi")
        changes = customer_ops.view_changes(customers, accounts, lists, earlier, bucket)
        view_log = pool.submit(write, "customer_view_log", changes)
        audited_dir = work_dir(spark, "audited-replies")
        card_ops.audited_replies(replies, cards.unionByName(new)).write.parquet(audited_dir)
        audited = spark.read.parquet(audited_dir)
        released = retry_ops.release_retries(card_ops.retry_commands_from_replies(audited), config.retry_interval_seconds)
        last = [
            pool.submit(write, "cards_log", card_ops.card_events(new, card_ops.apply_replies(audited))),
            pool.submit(write, "card_orders_log", retry_ops.all_card_orders(card_ops.card_orders(new), released)),
            pool.submit(write, "reply_audit", card_ops.reply_audit(audited)),
        ]
        written += [job.result() for job in (view_log, *last)]
    write_run(spark.createDataFrame(written, LEDGER).coalesce(1), f"{config.out_dir}/days", int(f"{day:%Y%m%d}"))
    return ledger + written


def arrival_days(spark: SparkSession, log_dir: str) -> list[dt.date]:
    """Every UTC day from the first record of the four logs to the last."""
    times = reduce(DataFrame.unionByName, [read_log(spark, log_dir, name).select("rec_ts") for name in LOGS])
    first, last = times.agg(F.min(F.unix_micros("rec_ts")), F.max(F.unix_micros("rec_ts"))).first()
    if first is None:
        return []
    first, last = ((dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=t)).date() for t in (first, last))
    return [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]


def run_days(spark: SparkSession, config: RunConfig, days: list[dt.date]) -> DataFrame:
    """Run the given days in order; returns run_day, output_name and nb_rows of all days so far."""
    ledger = read_ledger(spark, config.out_dir)
    if not set(days) <= {r.run_day for r in ledger}:
        for name in LOGS:
            archive.archive_log(spark, read_log(spark, config.log_dir, name), archive_dir(config), name)
    for day in days:
        ledger = run_day(spark, config, day, ledger, archived=True)
    outputs = spark.createDataFrame(ledger, LEDGER)
    return outputs.where(F.col("output_name").isin(*TABLES, *OUTPUT_LOGS)).drop("folder")


def daily_run(spark: SparkSession, log_dir: str) -> DataFrame:
    """All days of the landed logs, one run after the other, into new outputs."""
    config = RunConfig.from_conf(spark, log_dir)
    config = replace(config, out_dir=work_dir(spark, "daily"))
    return run_days(spark, config, arrival_days(spark, log_dir))
