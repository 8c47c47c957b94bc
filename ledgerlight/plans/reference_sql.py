"""All reference SQL statements, by the name of the job whose table they compute."""

from __future__ import annotations

from ledgerlight.plans import cards_sql, customers_sql, payments_sql, reports_sql, retries_sql


def reference_sql() -> dict[str, str]:
    """Upper-case top-level SQL constants whose lower-case name is a job name."""
    out: dict[str, str] = {}
    fragments = {"KEYED_INSTANT_PAYMENTS", "ACCOUNT_ENTRY", "ACCOUNT_EVENTS", "LATEST_PROFILES",
                 "CUSTOMER_VIEW_CHANGELOG_ROWS", "LATEST_ACCOUNT_STATE_ROWS", "CARDS", "TICKED",
                 "ISSUE_TIMES"}
    for module in (payments_sql, customers_sql, cards_sql, retries_sql, reports_sql):
        for name, value in vars(module).items():
            if name.isupper() and isinstance(value, str) and name not in fragments:
                out[name.lower()] = value
    return out
