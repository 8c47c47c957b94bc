"""Wire records: decoding raw JSON values, encoding typed rows, keying replies.

Encoding is the inverse of decoding: ``encode_topic`` writes any topic's
typed rows (inputs and the jobs' outputs) as camelCase JSON values, with
timestamps as epoch milliseconds and a tombstone as a null value.

Raw records hold one JSON object per value with camelCase fields. Decoding
never stops on a bad record: each record gets a status, ``decoded``,
``tombstone`` (a null value on the customers topic), ``null_value`` (a null
value elsewhere) or ``rejected`` (truncated text, junk, a missing field or a
field of the wrong JSON kind).

Values are parsed once into Spark's VARIANT type, and JSON kinds are checked
with ``schema_of_variant``, all JVM-side. The parser accepts trailing text
after a complete value, so the value is parsed inside a two-element array
whose second element is a marker: only a single complete JSON value leaves
the marker as the array's second and last element.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight import schemas
from ledgerlight.functions.ids import request_customer
from ledgerlight.functions.time import epoch_millis
from ledgerlight.operators.payments import instant_payment_metrics
from ledgerlight.plans.tables import table_path, write_table
from ledgerlight.sources.logs import distinct_records, read_log

STR, INT, BOOL, OBJ, ARR = "string", "integer", "boolean", "object", "array"

AMOUNT_FIELDS = {"value": STR, "currency": STR}
ACCOUNT_FIELDS = {"type": STR, "accountId": STR, "balance": (OBJ, AMOUNT_FIELDS), "status": STR}
CARD_ORDER_FIELDS = {
    "requestId": STR,
    "cartType": STR,
    "isVirtual": BOOL,
    "attachedAccountId": STR,
    "holderFirstName": STR,
    "holderLastName": STR,
}

# Fields of each topic's record and their JSON kinds. ``optional`` fields may
# be missing (and toRetry may be null).
TOPIC_FIELDS = {
    "transactions": {
        "customerId": STR,
        "type": STR,
        "label": STR,
        "amount": (OBJ, AMOUNT_FIELDS),
        "timestamp": INT,
    },
    "accounts": ACCOUNT_FIELDS,
    "customers": {"id": STR, "firstName": STR, "lastName": STR},
    "card-orders-reply": {"requestId": STR, "orderStatus": STR},
    "retry-commands": {"toRetry": ("optional_object", CARD_ORDER_FIELDS)},
    "customers-with-accounts": {
        "id": STR,
        "firstName": STR,
        "lastName": STR,
        "accounts": ("optional_array", ACCOUNT_FIELDS),
    },
    "card-orders": CARD_ORDER_FIELDS,
}

TOMBSTONE_TOPICS = ("customers",)

# The marker holds a control character, which a JSON value can only spell
# escaped; it is written escaped and compared decoded.
# The largest number of milliseconds whose microseconds fit 64 bits.
MAX_MILLIS = (2**63 - 1) // 1000

_MARKER = "\x01end-of-value"
_MARKER_JSON = "\\u0001end-of-value"
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_kind(v: Column, path: str, kind) -> Column:
    k = _kind(v, path)
    if kind == STR:
        return F.coalesce(k == "STRING", F.lit(False))
    if kind == INT:
        return F.coalesce(k.isin(*_INTEGER_KINDS), F.lit(False))
    if kind == BOOL:
        return F.coalesce(k == "BOOLEAN", F.lit(False))
    shape, fields = kind
    is_obj = F.coalesce(k.startswith("OBJECT"), F.lit(False))
    if shape == OBJ:
        return is_obj & _fields_ok(v, path, fields)
    if shape == "optional_object":
        absent = k.isNull() | (k == "VOID")
        return absent | (is_obj & _fields_ok(v, path, fields))
    if shape == "optional_array":
        items = F.try_variant_get(v, path, "array<variant>")
        each = F.forall(items, lambda e: F.coalesce(_kind(e, "$").startswith("OBJECT"), F.lit(False)) & _fields_ok(e, "$", fields))
        return k.isNull() | (F.coalesce(k.startswith("ARRAY"), F.lit(False)) & F.coalesce(each, F.lit(False)))
    raise ValueError(kind)


def _fields_ok(v: Column, path: str, fields: dict) -> Column:
    ok = F.lit(True)
    for name, kind in fields.items():
        ok = ok & _is_kind(v, f"{path}.{name}", kind)
    return ok


def parse_value(value: Column) -> Column:
    """The value as a VARIANT when it is exactly one JSON object, else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_MARKER_JSON}"]')))
    single = (
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_MARKER))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    is_object = F.coalesce(F.schema_of_variant(first).startswith("OBJECT"), F.lit(False))
    return F.when(F.coalesce(single, F.lit(False)) & is_object, first)


def decode_status(topic: Column, value: Column, parsed: Column) -> Column:
    status = F.when(value.isNull() & topic.isin(*TOMBSTONE_TOPICS), F.lit("tombstone")).when(
        value.isNull(), F.lit("null_value")
    )
    for name, fields in TOPIC_FIELDS.items():
        status = status.when((topic == name) & parsed.isNotNull() & _fields_ok(parsed, "$", fields), F.lit("decoded"))
    return status.otherwise(F.lit("rejected"))


def classify_records(raw: DataFrame) -> DataFrame:
    """One row per record with its parsed value and decode status."""
    rows = distinct_records(raw)
    parsed = parse_value(F.col("value"))
    return rows.withColumn("parsed", parsed).withColumn(
        "status", decode_status(F.col("topic"), F.col("value"), F.col("parsed"))
    )


def decode_records(raw: DataFrame) -> DataFrame:
    return classify_records(raw).select("seq", "topic", "rec_key", "status")


def _s(path: str) -> Column:
    return F.try_variant_get(F.col("parsed"), path, "string")


def _amount(path: str) -> Column:
    return F.struct(_s(f"{path}.value").alias("value"), _s(f"{path}.currency").alias("currency"))


def _account(e) -> Column:
    def g(path: str) -> Column:
        return F.try_variant_get(e, path, "string")

    return F.struct(
        g("$.type").alias("type"),
        g("$.accountId").alias("account_id"),
        F.struct(g("$.balance.value").alias("value"), g("$.balance.currency").alias("currency")).alias("balance"),
        g("$.status").alias("status"),
    )


def _card_order(prefix: str) -> list[Column]:
    return [
        _s(f"{prefix}.requestId").alias("request_id"),
        _s(f"{prefix}.cartType").alias("card_type"),
        F.try_variant_get(F.col("parsed"), f"{prefix}.isVirtual", "boolean").alias("is_virtual"),
        _s(f"{prefix}.attachedAccountId").alias("attached_account_id"),
        _s(f"{prefix}.holderFirstName").alias("holder_first_name"),
        _s(f"{prefix}.holderLastName").alias("holder_last_name"),
    ]


def _timestamp(path: str) -> Column:
    """Epoch milliseconds as a timestamp; null where microseconds would overflow."""
    millis = F.try_variant_get(F.col("parsed"), path, "bigint")
    return F.when(millis.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(millis))


def typed_columns(topic: str) -> list[Column]:
    """Snake-case typed columns of a decoded topic's record."""
    if topic == "transactions":
        return [
            _s("$.customerId").alias("customer_id"),
            _s("$.type").alias("type"),
            _s("$.label").alias("label"),
            _amount("$.amount").alias("amount"),
            _timestamp("$.timestamp").alias("payment_ts"),
        ]
    if topic == "accounts":
        return [
            _s("$.type").alias("type"),
            _s("$.accountId").alias("account_id"),
            _amount("$.balance").alias("balance"),
            _s("$.status").alias("status"),
        ]
    if topic == "customers":
        return [
            F.col("status").eqNullSafe("tombstone").alias("is_tombstone"),
            _s("$.id").alias("id"),
            _s("$.firstName").alias("first_name"),
            _s("$.lastName").alias("last_name"),
        ]
    if topic == "card-orders-reply":
        return [_s("$.requestId").alias("request_id"), _s("$.orderStatus").alias("order_status")]
    if topic == "retry-commands":
        present = F.coalesce(_kind(F.col("parsed"), "$.toRetry").startswith("OBJECT"), F.lit(False))
        return [F.when(present, F.struct(*_card_order("$.toRetry"))).alias("to_retry")]
    if topic == "customers-with-accounts":
        items = F.try_variant_get(F.col("parsed"), "$.accounts", "array<variant>")
        return [
            _s("$.id").alias("id"),
            _s("$.firstName").alias("first_name"),
            _s("$.lastName").alias("last_name"),
            F.coalesce(F.transform(items, _account), F.array().cast(T.ArrayType(schemas.ACCOUNT_ENTRY))).alias("accounts"),
        ]
    if topic == "card-orders":
        return _card_order("$")
    raise ValueError(topic)


def decoded_topic(classified: DataFrame, topic: str) -> DataFrame:
    """Typed rows of one topic: decoded records (and tombstones on customers)."""
    keep = ["decoded", "tombstone"] if topic in TOMBSTONE_TOPICS else ["decoded"]
    rows = classified.where((F.col("topic") == topic) & F.col("status").isin(*keep))
    return rows.select("seq", "rec_key", "rec_ts", *typed_columns(topic))


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "rejected").select("seq", "topic", "rec_key", "rec_ts", "value")


def run_decode_job(spark: SparkSession, log_dir: str, out_dir: str) -> dict[str, str]:
    """Write one typed table per topic and a quarantine table of rejects."""
    classified = classify_records(read_log(spark, log_dir, "raw_records")).checkpoint()
    written = {}
    for topic in TOPIC_FIELDS:
        name = topic.replace("-", "_")
        written[name] = write_table(decoded_topic(classified, topic), table_path(out_dir, name))
    written["quarantine"] = write_table(quarantine(classified), table_path(out_dir, "quarantine"))
    return written


def decode_records_query(spark: SparkSession, log_dir: str) -> DataFrame:
    return decode_records(read_log(spark, log_dir, "raw_records"))


def metrics_from_raw_records(spark: SparkSession, log_dir: str) -> DataFrame:
    """Instant-payment metrics straight from undecoded transactions records."""
    raw = read_log(spark, log_dir, "raw_records").where(F.col("topic") == "transactions")
    typed = decoded_topic(classify_records(raw), "transactions")
    return instant_payment_metrics(typed)


def run_raw_metrics_job(spark: SparkSession, log_dir: str, out_dir: str) -> dict[str, str]:
    """Write the metrics table of undecoded transactions, and those that cannot be decoded."""
    raw = read_log(spark, log_dir, "raw_records").where(F.col("topic") == "transactions")
    rejects = quarantine(classify_records(raw))
    return {
        "instant_payment_metrics": write_table(
            metrics_from_raw_records(spark, log_dir), table_path(out_dir, "instant_payment_metrics")
        ),
        "transactions_quarantine": write_table(rejects, table_path(out_dir, "transactions_quarantine")),
    }


def encode_transactions(tx: DataFrame) -> DataFrame:
    """Keyed wire records of transactions: one JSON value, null for null values."""
    rows = distinct_records(tx.where(F.col("rec_key").isNotNull()))
    return encode_topic(rows, "transactions")


def _camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(part.capitalize() for part in rest)


# Wire names that are not the camelCase form of the column name.
WIRE_NAMES = {"card_type": "cartType", "payment_ts": "timestamp"}

# Columns of each topic's record, in wire order, as written by the jobs.
ENCODED_FIELDS = {
    "transactions": ["customer_id", "type", "label", "amount", "payment_ts"],
    "accounts": ["type", "account_id", "balance", "status"],
    "customers": ["id", "first_name", "last_name"],
    "card-orders-reply": ["request_id", "order_status"],
    "retry-commands": ["to_retry"],
    "customers-with-accounts": ["id", "first_name", "last_name", "accounts"],
    "card-orders": ["request_id", "card_type", "is_virtual", "attached_account_id", "holder_first_name",
                    "holder_last_name"],
    "cards": ["id", "holder_id", "attached_account_id", "card_type", "is_virtual", "order_status"],
    "instant-payment-metrics": ["customer_id", "nb_of_instant_payment", "last_payment_timestamp"],
}


def _wire_value(c: Column, dtype: T.DataType) -> Column:
    """A column in wire form: camelCase struct fields, timestamps as epoch ms."""
    if isinstance(dtype, T.TimestampType):
        return epoch_millis(c)
    if isinstance(dtype, T.StructType):
        return F.when(
            c.isNotNull(),
            F.struct(*[_wire_value(c[f.name], f.dataType).alias(WIRE_NAMES.get(f.name, _camel(f.name))) for f in dtype.fields]),
        )
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        return F.transform(c, lambda e: _wire_value(e, dtype.elementType))
    return c


def encode_topic(df: DataFrame, topic: str, tombstone: Column | None = None) -> DataFrame:
    """Keyed wire records: ``seq``, ``rec_key`` and one JSON ``value`` per record.

    ``value`` is null for a tombstone, or, on topics without tombstones, for a
    record whose fields are all null; otherwise every field is written, null
    where null, so a record without content never turns into a tombstone.
    """
    fields = ENCODED_FIELDS[topic]
    schema = {f.name: f.dataType for f in df.schema.fields}
    record = F.struct(*[_wire_value(F.col(c), schema[c]).alias(WIRE_NAMES.get(c, _camel(c))) for c in fields])
    all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in fields])
    empty = all_null if tombstone is None else tombstone
    value = F.when(~empty, F.to_json(record, {"ignoreNullFields": "false"}))
    return df.select("seq", "rec_key", value.alias("value"))


def encode_records(spark: SparkSession, log_dir: str) -> DataFrame:
    return encode_transactions(read_log(spark, log_dir, "transactions"))


def write_topic(df: DataFrame, topic: str, out_dir: str, tombstone: Column | None = None) -> str:
    """Write typed rows as keyed wire records to ``<out_dir>/<topic>`` (JSON lines)."""
    return write_table(encode_topic(df, topic, tombstone), table_path(out_dir, topic), fmt="json")


def run_encode_job(spark: SparkSession, log_dir: str, out_dir: str) -> str:
    """Write key and value pairs to the outgoing transactions topic folder."""
    return write_table(encode_records(spark, log_dir), table_path(out_dir, "transactions"), fmt="json")


def key_replies(replies: DataFrame) -> DataFrame:
    """Key replies posted without a key by the customer part of their request id."""
    rows = distinct_records(replies)
    return rows.select("seq", request_customer("request_id").alias("rec_key"), "request_id", "order_status")
