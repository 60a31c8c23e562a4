"""A refreshed sales table equals one built from all rows, and months without new lines stay as stored."""

from __future__ import annotations

import os

import duckdb
import pytest

from tradeflow.plans.refresh import SALES_TABLE_REFRESH_SQL, build_sales, current_months, read_sales, refresh_sales, sales_table_refresh


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_refresh_equals_a_table_built_at_once(spark, tmp_path, size):
    tables = f"{os.environ['TEST_DATA_DIR']}/{size}"
    path, whole = str(tmp_path / "refreshed"), str(tmp_path / "whole")
    report = sorted(map(tuple, sales_table_refresh(spark, tables, path).collect()))
    db = duckdb.connect()
    for table in ("invoices", "invoice_lines"):
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tables}/{table}.parquet'")
    assert report and report == sorted(db.execute(SALES_TABLE_REFRESH_SQL).fetchall())
    build_sales(spark, tables, whole, "2999-01-01")
    rows = lambda folder: sorted(map(tuple, read_sales(spark, folder).collect()))
    assert rows(path) == rows(whole)
    versions = sorted(map(tuple, current_months(spark, path).collect()))
    assert len({v[3] for v in versions}) == 2
    assert refresh_sales(spark, tables, path, "2016-05-01").count() == 0
    assert sorted(map(tuple, current_months(spark, path).collect())) == versions
