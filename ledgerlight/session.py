"""Spark session settings and the shared working folder.

Jobs never pick a machine-local folder on their own: intermediate tables and
streaming checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is missing (a laptop or a
test run) is a private folder created and registered for the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC time, adaptive execution with skew-join
# splitting, and the RocksDB state store that transformWithState needs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Commit only the changes of each micro-batch instead of full snapshots.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Keeping count of a store's rows costs a look-up for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlight", **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that can change on a live session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    use_rocksdb_state(spark)
    return spark


def use_rocksdb_state(spark: SparkSession) -> None:
    """Stateful processors with map state need the RocksDB state store.

    Applies to queries started afterwards; a query restarted from a
    checkpoint keeps the provider it was created with.
    """
    for key in (
        "spark.sql.streaming.stateStore.providerClass",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows",
    ):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; set to a fresh private folder only
    when the session has no such setting (as in tests on one machine).
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="ledgerlight-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return _as_path(base)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    base = checkpoint_dir(spark)
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def _as_path(uri: str) -> str:
    return uri[len("file:") :] if uri.startswith("file:") else uri


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per session.

    Jobs with Python code on executors (pandas functions, stateful
    processors) need the package there. Clusters usually install it or pass
    it with ``--py-files``; otherwise a zip of the package is written to the
    shared checkpoint folder (through Hadoop's file system, so any shared
    store works) and added with ``addPyFile``, which copies it to every
    executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_ledgerlight_shipped", False):
        return
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("ledgerlight", os.path.relpath(full, package_dir)))
    target = _join(checkpoint_dir(spark), f"ledgerlight-{uuid.uuid4().hex[:12]}.zip")
    _write_bytes(spark, target, buffer.getvalue())
    sc.addPyFile(target)
    sc._ledgerlight_shipped = True


def _join(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


def _write_bytes(spark: SparkSession, uri: str, data: bytes) -> None:
    """Write a small file to any Hadoop-supported location."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def pickle_by_value(module) -> None:
    """Serialise a module's processor classes by value.

    Spark starts a Python process on the driver to check a stateful
    processor's state schema; that process may not see this package. Sending
    the processor's code by value (cloudpickle) removes the need to import it.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle partitions for queries started inside the block.

    A streaming query fixes the number of its state partitions when it first
    starts (restarts keep the number stored in the checkpoint), so this sets
    it for that start only and restores the session's value afterwards.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def bucket_seconds(spark: SparkSession, default: int = 300) -> int:
    """Arrival-bucket width for order-dependent jobs (``spark.ledgerlight.bucket.seconds``)."""
    return int(spark.conf.get("spark.ledgerlight.bucket.seconds", None) or default)
