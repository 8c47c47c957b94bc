"""Amounts carried as text, read as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal: optional minus, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

AMOUNT_TYPE = T.DecimalType(38, 9)


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number (no spaces, no comma)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(PLAIN_DECIMAL), F.lit(False))


def amount_decimal(c: Column | str) -> Column:
    """The amount as DECIMAL(38,9), rounded half up; null when not plain."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_plain_decimal(col), col.try_cast(AMOUNT_TYPE))
