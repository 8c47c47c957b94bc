"""Writing output tables and logs so that a re-run replaces, never doubles."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


# Output files hold at most this many rows, so one busy partition does not
# produce a single huge file.
MAX_RECORDS_PER_FILE = 5_000_000


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the table at ``path`` with ``df``; returns the new version's folder.

    Each version has a folder of its own and counts once it is complete. A job
    that fails, or is broken off while its files are moved into place, leaves
    the earlier version readable. The table's owner removes versions that
    nobody reads any more.
    """
    target = new_run(df.sparkSession, path)
    df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).format(fmt).save(target)
    return target


def new_run(spark: SparkSession, path: str) -> str:
    """A folder for the next run under ``path``, after all complete and broken-off ones."""
    return f"{path}/run={1 + max(_numbers(spark, f'{path}/run=*'), default=-1)}"


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Append ``df`` to the table at ``path``."""
    df.write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).format(fmt).save(path)
    return path


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The last complete version of a table, or the rows of a plain folder."""
    versions = committed_runs(spark, path)
    return spark.read.format(fmt).load(f"{path}/run={versions[-1]}" if versions else path)


def _numbers(spark: SparkSession, pattern: str, depth: int = 0) -> list[int]:
    """The numbers in folder names like ``run=3``, which stand ``depth`` above what ``pattern`` finds."""
    glob = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = [f.getPath() for f in glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(glob) or []]
    return sorted(int((p.getParent() if depth else p).getName().split("=")[1]) for p in found)


def committed_runs(spark: SparkSession, path: str, name: str = "run") -> list[int]:
    """Numbers of the runs whose rows are complete under ``path``, in order."""
    return _numbers(spark, f"{path}/{name}=*/_SUCCESS", 1)


def write_run(df: DataFrame, path: str, run: int) -> None:
    """Write one run's rows to their own folder; repeating the run replaces them."""
    df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(f"{path}/run={run}")


def read_runs(spark: SparkSession, path: str, *runs: int) -> DataFrame:
    return spark.read.parquet(*[f"{path}/run={run}" for run in runs])


def update_table(spark: SparkSession, path: str, make: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Replace the table at ``path`` by ``make(current table)`` and return it.

    ``make`` gets None when there is no table yet. A job that is broken off
    leaves the last version as it was.
    """
    versions = committed_runs(spark, path)
    current = read_runs(spark, path, versions[-1]) if versions else None
    return spark.read.parquet(write_table(make(current), path))


def table_path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)
