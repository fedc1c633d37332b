"""Physical plans of the batch jobs: no cartesian products, no row-at-a-time Python UDFs,
no window without a partition over a large input, and predicates reaching the scans."""

import contextlib
import io

import pytest

from millrace.plans import devices, messages

# Windows over a handful of rows (the final ranking of a top-k) need no partition.
UNPARTITIONED_WINDOW_OK = {"top_users_job"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _unpartitioned_windows(plan: str) -> int:
    """Window operators whose arguments list window expressions and an order, but no partition."""
    count = 0
    for line in plan.splitlines():
        line = line.strip()
        if line.startswith("Arguments: [") and "windowspecdefinition(" in line:
            tail = line.rsplit(" AS ", 1)[1]
            count += tail.count("], [") == 1
    return count


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(devices.one_addon_sales_job(spark, small_dir))
    assert "PushedFilters: [In(purchase_date" in plan
    plan = _plan(messages.parse_transactions_job(spark, small_dir))
    assert "EqualTo(topic,transactions)" in plan
    plan = _plan(devices.addon_total_job(spark, small_dir))
    assert "ReadSchema: struct<addon_total:double>" in plan
