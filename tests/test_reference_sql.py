"""Every job with reference SQL returns exactly the SQL's rows (as multisets)."""

from __future__ import annotations

import pytest

from ledgerlight.plans import cards, customers, payments, reports, retries
from ledgerlight.plans.reference_sql import reference_sql
from ledgerlight.sources import ingest
from tests.helpers import diff, duck, duck_rows, spark_rows

MODULES = (payments, customers, cards, retries, reports, ingest)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, data_root, folder, name):
    import os

    log_dir = os.path.join(data_root, folder)
    df = job(name)(spark, log_dir)
    got = spark_rows(df)
    want = duck_rows(duck(log_dir), reference_sql()[name], df.columns)
    assert got == want, diff(got, want)
