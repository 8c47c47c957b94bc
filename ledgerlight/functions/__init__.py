"""Column expressions shared by the jobs: ids, enum defaults, decimals, time."""

from ledgerlight.functions.decimals import amount_decimal, is_plain_decimal
from ledgerlight.functions.enums import conform
from ledgerlight.functions.ids import card_id, composite_id, request_customer, split_id
from ledgerlight.functions.time import epoch_millis, next_tick, seconds_between, tick_start, utc_date

__all__ = [
    "amount_decimal",
    "card_id",
    "composite_id",
    "conform",
    "epoch_millis",
    "is_plain_decimal",
    "next_tick",
    "request_customer",
    "seconds_between",
    "split_id",
    "tick_start",
    "utc_date",
]
