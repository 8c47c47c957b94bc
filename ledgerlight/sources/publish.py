"""Landing records into keyed logs under their business key.

Transactions are keyed by account, customers, accounts and replies by
customer. ``land_records`` adds the envelope (record key, arrival
position and time) with one ``select`` and appends to the log folder, so a
bulk load lands in the same layout the jobs read. ``publish_records`` turns the
typed logs back into keyed wire records, one outgoing log per topic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight import schemas
from ledgerlight.functions.ids import request_customer
from ledgerlight.plans.tables import append_table
from ledgerlight.sources.logs import distinct_records, keyed, read_log
from ledgerlight.sources.wire import encode_topic


def with_envelope(records: DataFrame, key: Column | str, seq: Column | str, ts: Column | str | None = None) -> DataFrame:
    """Records with ``seq``, ``rec_key`` and ``rec_ts`` in front of their own fields."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c

    names = {c for c in (key, seq, ts) if isinstance(c, str)}
    payload = [c for c in records.columns if c not in ("seq", "rec_key", "rec_ts") and c not in names]
    arrival = F.current_timestamp() if ts is None else col(ts)
    return records.select(
        col(seq).cast("long").alias("seq"), col(key).cast("string").alias("rec_key"), arrival.alias("rec_ts"), *payload
    )


def land_records(records: DataFrame, log_name: str, path: str, key, seq, ts=None) -> str:
    """Append records to a landed log folder, checked against the log's schema."""
    enveloped = with_envelope(records, key, seq, ts)
    expected = schemas.LOG_SCHEMAS[log_name]
    out = enveloped.select(*[F.col(f.name).cast(f.dataType) for f in expected.fields])
    return append_table(out, path)


# The outgoing topic of each typed log.
TOPICS = {
    "transactions": "transactions",
    "customers": "customers",
    "accounts": "accounts",
    "card_replies": "card-orders-reply",
}


def outgoing_records(logs: dict[str, DataFrame]) -> DataFrame:
    """Keyed wire records of the typed logs: topic, seq, rec_key and JSON value.

    A reply without a key takes the customer part of its request id. Records
    still without one are left out, as a topic's consumers group by key.
    """
    outgoing = []
    for log, topic in TOPICS.items():
        rows = logs[log]
        if log == "card_replies":
            rows = rows.withColumn("rec_key", F.coalesce("rec_key", request_customer("request_id")))
        tombstone = F.col("is_tombstone") if log == "customers" else None
        encoded = encode_topic(distinct_records(keyed(rows)), topic, tombstone)
        outgoing.append(encoded.select(F.lit(topic).alias("topic"), "*"))
    return reduce(DataFrame.unionByName, outgoing)


def publish_records(spark: SparkSession, log_dir: str) -> DataFrame:
    return outgoing_records({log: read_log(spark, log_dir, log) for log in TOPICS})


def run_publish_job(spark: SparkSession, log_dir: str, out_dir: str) -> str:
    """Append the records to ``<out_dir>/topic=<name>``, one folder per topic."""
    publish_records(spark, log_dir).write.mode("append").partitionBy("topic").parquet(out_dir)
    return out_dir
