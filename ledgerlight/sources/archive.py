"""An archive of landed logs, split by the day that records arrived.

Each landing adds a run folder to its log's archive, holding only the records that
the archive did not have, below one folder for each day. A run counts once it is
complete, so a landing that is broken off can simply be repeated. Readers name a range of
days and open no file of another day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight import schemas
from ledgerlight.functions.time import utc_date
from ledgerlight.plans.tables import committed_runs, new_run
from ledgerlight.session import work_dir
from ledgerlight.sources.logs import distinct_records, read_log

DAY = "arrival_day"


def read_archive(
    spark: SparkSession, archive: str, log: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """A log's archived records of the days from ``first`` to ``last``, with ``arrival_day``."""
    schema = T.StructType([*schemas.LOG_SCHEMAS[log].fields, T.StructField(DAY, T.DateType())])
    folders = [f"{archive}/{log}/run={run}" for run in committed_runs(spark, f"{archive}/{log}")]
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{archive}/{log}").parquet(*folders).drop("run")
    if first is not None:
        rows = rows.where(F.col(DAY) >= F.lit(first))
    return rows if last is None else rows.where(F.col(DAY) <= F.lit(last))


def archive_log(spark: SparkSession, records: DataFrame, archive: str, log: str) -> str | None:
    """Add a landing's new records to a log's archive; returns the new folder, None if there is nothing new.

    Only the archived days that the landing touches are read. Days are written in
    files of balanced size, however many records one has.
    """
    dated = distinct_records(records).withColumn(DAY, utc_date("rec_ts"))
    first, last = records.agg(F.min(utc_date("rec_ts")), F.max(utc_date("rec_ts"))).first()
    if first is None:
        return None
    known = read_archive(spark, archive, log, first, last).select(DAY, "seq")
    new = dated.join(known, [DAY, "seq"], "left_anti").select(*records.columns, DAY)
    if committed_runs(spark, f"{archive}/{log}") and new.isEmpty():
        return None
    folder = new_run(spark, f"{archive}/{log}")
    new.hint("rebalance", DAY).write.partitionBy(DAY).parquet(folder)
    return folder


def archive_report(spark: SparkSession, archive: str) -> DataFrame:
    """Per log and day: how many records the archive holds, and their first and last ``seq``."""
    counts = [
        read_archive(spark, archive, log)
        .groupBy(F.lit(log).alias("log_name"), DAY)
        .agg(F.count("*").alias("nb_records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        for log in schemas.LOG_SCHEMAS
    ]
    return reduce(DataFrame.unionByName, counts)


def archive_logs(spark: SparkSession, log_dir: str, archive: str | None = None) -> DataFrame:
    """Archive all landed logs, by default into a new archive, and report what it holds."""
    archive = archive or work_dir(spark, "archive")
    for log in schemas.LOG_SCHEMAS:
        archive_log(spark, read_log(spark, log_dir, log), archive, log)
    return archive_report(spark, archive)
