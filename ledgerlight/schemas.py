"""Declared schemas and enum symbols of the bank's logs.

Logs are always read with these schemas, never with an inferred one. Enum
fields are strings; a value that is not exactly one of its symbols (case and
spaces matter) takes the enum's default symbol when conformed.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Amount and balance: a decimal carried as text plus an ISO currency code.
AMOUNT = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("currency", T.StringType())]
)

ENVELOPE = [
    T.StructField("seq", T.LongType()),
    T.StructField("rec_key", T.StringType()),
    T.StructField("rec_ts", T.TimestampType()),
]

TRANSACTIONS = T.StructType(
    ENVELOPE
    + [
        T.StructField("customer_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("amount", AMOUNT),
        T.StructField("payment_ts", T.TimestampType()),
    ]
)

CUSTOMERS = T.StructType(
    ENVELOPE
    + [
        T.StructField("is_tombstone", T.BooleanType()),
        T.StructField("id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]
)

ACCOUNTS = T.StructType(
    ENVELOPE
    + [
        T.StructField("type", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("balance", AMOUNT),
        T.StructField("status", T.StringType()),
    ]
)

CARD_REPLIES = T.StructType(
    ENVELOPE
    + [
        T.StructField("request_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
    ]
)

CARD_ORDER = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("is_virtual", T.BooleanType()),
        T.StructField("attached_account_id", T.StringType()),
        T.StructField("holder_first_name", T.StringType()),
        T.StructField("holder_last_name", T.StringType()),
    ]
)

RETRY_COMMANDS = T.StructType(ENVELOPE + [T.StructField("to_retry", CARD_ORDER)])

RAW_RECORDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("rec_key", T.StringType()),
        T.StructField("rec_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

ACCOUNT_ENTRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("balance", AMOUNT),
        T.StructField("status", T.StringType()),
    ]
)
CUSTOMERS_WITH_ACCOUNTS = T.StructType(
    ENVELOPE
    + [
        T.StructField("is_tombstone", T.BooleanType()),
        T.StructField("id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("accounts", T.ArrayType(ACCOUNT_ENTRY)),
    ]
)

LOG_SCHEMAS = {
    "transactions": TRANSACTIONS,
    "customers": CUSTOMERS,
    "accounts": ACCOUNTS,
    "card_replies": CARD_REPLIES,
    "retry_commands": RETRY_COMMANDS,
    "raw_records": RAW_RECORDS,
    "customers_with_accounts": CUSTOMERS_WITH_ACCOUNTS,
}

# Enum symbols, in the order the schemas declare them, and each enum's default.
TRANSACTION_TYPES = (
    "UNKNOWN",
    "SEPA_TRANSFER",
    "INSTANT_PAYMENT_TRANSFER",
    "CARD_PAYMENT",
    "DEBIT",
    "CHECK",
)
TRANSACTION_TYPE_DEFAULT = "UNKNOWN"

ACCOUNT_TYPES = ("CSL", "LDDS", "LIVRET_A", "CTO", "PEA", "PEA_PME", "CURRENT_ACCOUNT", "UNKNOWN")
ACCOUNT_TYPE_DEFAULT = "UNKNOWN"

ACCOUNT_STATUSES = ("AWAITING_FIRST_PAYMENT", "ACTIVE", "CLOSED", "UNKNOWN")
ACCOUNT_STATUS_DEFAULT = "UNKNOWN"

# The card offer's default symbol is spelled UNKNOW in the wire schema.
CARD_OFFERS = ("BASIC", "INTERMEDIATE", "PREMIUM", "UNKNOW")
CARD_OFFER_DEFAULT = "UNKNOW"

ORDER_STATUSES = (
    "IN_PROGRESS",
    "ORDERED",
    "DELIVERY_IN_PROGRESS",
    "DELIVERED",
    "TECHNICAL_ERROR",
    "UNKNOWN",
)
ORDER_STATUS_DEFAULT = "UNKNOWN"

INSTANT_PAYMENT = "INSTANT_PAYMENT_TRANSFER"
CURRENT_ACCOUNT = "CURRENT_ACCOUNT"
CLOSED = "CLOSED"
TECHNICAL_ERROR = "TECHNICAL_ERROR"
DELIVERED = "DELIVERED"

# Values a newly issued card and its first order take.
NEW_CARD_TYPE = "BASIC"
NEW_CARD_IS_VIRTUAL = True
NEW_CARD_STATUS = "IN_PROGRESS"
