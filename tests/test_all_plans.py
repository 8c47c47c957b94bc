"""Plan shape of every batch job: no cross products, no unpartitioned windows,
and no Python evaluation in the returned plans (the heavy-accounts summary
runs its pandas function while it checkpoints its merged summaries)."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from ledgerlight.plans import cards, customers, payments, reports, retries
from ledgerlight.sources import ingest, wire

SKIP = {"card_state", "batch_run_all", "shared_account_groups"}


def batch_jobs():
    jobs = {}
    for module in (payments, customers, cards, retries, reports, ingest, wire):
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or name.startswith(("_", "run_", "read_")):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "log_dir"] and rest_defaulted and name not in SKIP:
                jobs[name] = fn
    return jobs


UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\], \[\], \[")


@pytest.mark.parametrize("name", sorted(batch_jobs()))
def test_plan_shape(spark, data_root, name):
    df = batch_jobs()[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not UNPARTITIONED_WINDOW.search(plan)
    assert not any(x in plan for x in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"))
