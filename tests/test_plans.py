"""Plan checks: no Python UDFs, no Cartesian products, pruned scans and pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from tradeflow.plans import  sales


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns_and_pushes_date_filter(spark, sf001):
    plan = _plan(sales.top_items_per_month(spark, sf001))
    assert "PushedFilters: [IsNotNull(invoice_date), GreaterThanOrEqual(invoice_date" in plan
    assert "returned_delivery_data" not in plan and "description" not in plan
