"""Schema defaults for enum fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def conform(c: Column | str, symbols: Sequence[str], default: str) -> Column:
    """The value when it is exactly one of ``symbols``, else ``default``.

    Case and spaces matter, and null takes the default.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*symbols), col).otherwise(F.lit(default))
