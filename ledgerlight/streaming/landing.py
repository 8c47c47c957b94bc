"""Landed cuts of several logs that a stream sees all at once.

A cut holds the records of every log from one ``seq`` value to the next. It is
written under a hidden name and renamed when complete, so a stream that reads
several logs never meets a record before one of another log that came earlier.
The store must rename folders atomically, as HDFS and local disks do.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlight import schemas

LOG = "log"


def land_cut(spark: SparkSession, logs: dict[str, DataFrame], landing: str) -> str:
    """Land the next cut of the named logs; returns its folder."""
    name = f"cut={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for log, rows in logs.items():
        rows.write.parquet(f"{landing}/_{name}/{LOG}={log}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    hidden, target = path(f"{landing}/_{name}"), path(f"{landing}/{name}")
    if not hidden.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(hidden, target):
        raise RuntimeError(f"could not rename {hidden} to {target}")
    return f"{landing}/{name}"


def cuts_of(landing: str, *logs: str) -> str:
    """A path pattern for the landed files of the named logs."""
    return f"{landing}/cut=*/{LOG}={{{','.join(logs)}}}"


def stream_cuts(spark: SparkSession, landing: str, *logs: str) -> DataFrame:
    """The named logs as one stream, with the columns of all; ``log`` says which one a row is of."""
    fields = {f.name: f for log in logs for f in schemas.LOG_SCHEMAS[log].fields}
    schema = T.StructType([*fields.values(), T.StructField("cut", T.StringType()), T.StructField(LOG, T.StringType())])
    return spark.readStream.schema(schema).option("basePath", landing).parquet(cuts_of(landing, *logs))
