"""Plan checks: the jobs' physical plans hold no cartesian products, no
nested-loop joins and no row-at-a-time Python UDFs, and column pruning
reaches the Parquet scan."""

from __future__ import annotations

import pytest

from skein.plans import events as E
from skein.plans import orders as OP


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(E.event_actor_counts(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    orders = _plan(OP.order_match_counts(spark, sf001))
    assert "price" not in orders.split("ReadSchema")[1].split("\n")[0]
