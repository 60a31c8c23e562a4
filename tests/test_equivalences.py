"""Pairs of jobs that answer the same question two ways must agree."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tradeflow.plans.sales import invoice_running_totals, monthly_cumulative_sales
from tradeflow.sources.tables import read_table


def test_line_running_totals_equal_monthly_cumulative(spark, sf001):
    per_line = (
        invoice_running_totals(spark, sf001)
        .select(F.year("month_end").alias("y"), F.month("month_end").alias("m"), "running_total")
        .distinct()
        .collect()
    )
    monthly = {(r.sale_year, r.sale_month): r.running_total for r in monthly_cumulative_sales(spark, sf001).collect()}
    assert len(per_line) == len(monthly)
    assert all(monthly[(r.y, r.m)] == r.running_total for r in per_line)
