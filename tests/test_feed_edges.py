"""Unusual extracts and feeds, all made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradeflow.plans.sales import stock_item_sales_summary
from tradeflow.sources.delimited import parse_id_name_lines, read_csv, write_csv
from tradeflow.sources.xml_feeds import parse_documents, shred_items


def test_long_and_quoted_csv_lines(spark):
    long = "x" * 200_000
    lines = [f"1,{long}", "2," + '"a"' * 60_000, '3,"a\rb"', '4,"a b, c"', "5,a,b"]
    parsed = parse_id_name_lines(spark.createDataFrame([(x,) for x in lines], "text string")).collect()
    assert [r.reason for r in parsed] == [None, None, None, None, "field_count"]
    assert [parsed[i].customer_name for i in (0, 2, 3)] == [long, "a\rb", "a b, c"]


def test_csv_round_trip_keeps_line_breaks(spark, tmp_path):
    rows = [(1, "a\rb"), (2, "a\r\nb"), (3, "a\nb"), (4, "plain")]
    write_csv(spark.createDataFrame(rows, "id long, name string").coalesce(1), str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv"), "id long, name string").collect())) == rows


@pytest.mark.parametrize(
    ("body", "good", "items"),
    [
        ('<StockItems><Item Name="a"/></StockItems>', True, 1),
        ('<StockItems><Item Name="a"/></StockItems> more', False, 0),
        ('<StockItems><Item Name="a"/></StockItems><StockItems/>', False, 0),
        ('<?xml version="1.0"?><!DOCTYPE StockItems [<!ELEMENT Item ANY>]><?note x?>\n<!-- c --><StockItems><Item Name="a"/></StockItems>\n', True, 1),
        ('<StockItems><Item Name="a">', False, 0),
        (None, False, 0),
        ("", False, 0),
        ("hello", False, 0),
        ("<A/><B/>", False, 0),
        ('<StockItems><Item Name="a"/></StockItems><A/>', False, 0),
        ('<A/><StockItems><Item Name="a"/></StockItems>', False, 0),
        ("<A/>", True, 0),
        ('<A><StockItems><Item Name="a"/></StockItems></A>', True, 0),
        ("<StockItems/>", True, 0),
    ],
)
def test_documents_beside_the_usual_form(spark, body, good, items):
    parsed = parse_documents(spark.createDataFrame([(1, body)], "file_id long, body string"))
    assert parsed.first().well_formed is good
    assert shred_items(parsed).count() == items


def test_revenue_shares_add_up(spark, sf001):
    assert stock_item_sales_summary(spark, sf001).agg(F.sum("revenue_share")).first()[0] == pytest.approx(1.0)
