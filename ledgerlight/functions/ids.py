"""Composite ids joined with '@', and their parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "@"


def composite_id(*parts: Column | str) -> Column:
    """Join ids with '@', unescaped; null when any part is null."""
    cols = []
    for i, part in enumerate(parts):
        if i:
            cols.append(F.lit(SEPARATOR))
        cols.append(F.col(part) if isinstance(part, str) else part)
    return F.concat(*cols)


def split_id(c: Column | str) -> Column:
    """Split at every '@' and drop trailing empty parts.

    'c@a@k@' gives [c, a, k] and 'c@@k' gives [c, '', k]. Spark's own split
    keeps trailing empty parts, so trailing separators are removed first.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.split(F.regexp_replace(col, r"@+\z", ""), SEPARATOR, -1)


def card_id(holder_id: Column | str, account_id: Column | str) -> Column:
    """Deterministic card id: lower-case hex MD5 of 'holder@account'.

    A replayed task or micro-batch mints the same id, so orders and cards
    written by different stages always agree.
    """
    return F.md5(composite_id(holder_id, account_id))


def request_customer(request_id: Column | str) -> Column:
    """The customer part of a request id: the text before its first '@'."""
    col = F.col(request_id) if isinstance(request_id, str) else request_id
    return F.substring_index(col, SEPARATOR, 1)
