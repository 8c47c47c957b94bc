"""Daily runs end with the rows of one run over the whole logs; repeated and broken-off days change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlight.plans import daily, run_all
from ledgerlight.plans.tables import read_table
from ledgerlight.session import work_dir
from ledgerlight.sources.logs import read_log
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def few_days(spark, odd):
    """The odd logs with time running six times as fast, so that they span few days."""
    folder = work_dir(spark, "few-days")
    for name in daily.LOGS:
        log = read_log(spark, odd, name)
        fast = F.timestamp_micros(F.lit(1_772_000_000_000_000) + F.expr("(unix_micros(rec_ts) - 1772000000000000) div 9"))
        log.withColumn("rec_ts", fast).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_equals_one_run_over_everything(spark, few_days):
    config = run_all.RunConfig(log_dir=few_days, out_dir=work_dir(spark, "daily"))
    whole = run_all.RunConfig(log_dir=few_days, out_dir=work_dir(spark, "whole"))
    counts = {r.output_name: r.nb_rows for r in run_all.run_all(spark, whole).collect()}
    days = daily.arrival_days(spark, few_days)
    assert 2 < len(days) < 8

    daily.run_days(spark, config, days[:2])
    # A run that is broken off leaves folders that no ledger names.
    spark.range(3).write.parquet(f"{config.out_dir}/cards_log/broken-off")
    found = daily.run_days(spark, config, days).collect()
    assert len(found) == 7 * len(days)
    for name in (*daily.TABLES, *daily.OUTPUT_LOGS):
        rows = read_table(spark, f"{whole.out_dir}/{name}")
        assert spark_rows(daily.read_output(spark, config.out_dir, name).select(*rows.columns)) == spark_rows(rows), name
        of_days = [r.nb_rows for r in sorted(found, key=lambda r: r.run_day) if r.output_name == name]
        assert (of_days[-1] if name in daily.TABLES else sum(of_days)) == counts[name], name

    before = sorted(map(tuple, found))
    assert sorted(map(tuple, daily.run_days(spark, config, days[-1:]).collect())) == before
    with pytest.raises(ValueError, match="does not follow"):
        daily.run_day(spark, config, days[-1] + dt.timedelta(days=2))


def test_a_run_reads_only_its_day(spark, few_days):
    config = run_all.RunConfig(log_dir=few_days, out_dir=work_dir(spark, "one-day"))
    first, second, *_ = daily.arrival_days(spark, few_days)
    daily.run_days(spark, config, [first])
    for name in daily.LOGS:
        # Made up for the test: a file of the first day that fails any run that opens it.
        with open(f"{daily.archive_dir(config)}/{name}/run=0/arrival_day={first}/part-unreadable.parquet", "w") as f:
            f.write("no parquet file")
        rows = daily.day_records(spark, config, second, name, archived=True)
        landed = daily.day_records(spark, config, second, name, archived=False).distinct()
        assert spark_rows(rows) == spark_rows(landed)
