"""Reports on a few rows made up for these tests, against results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tradeflow.plans import invoicing, ledger, sales

TABLES = {
    "people": ("person_id long, full_name string", [(1, "Ann")]),
    "customers": ("customer_id long, customer_name string", [(1, "One")]),
    "stock_items": ("stock_item_id long, stock_item_name string", [(1, "Lamp"), (2, "Cup"), (3, "Never sold")]),
    "customer_orders": (
        "order_id long, customer_id long, order_date date, picking_completed_when timestamp_ntz",
        [(1, 1, date(2016, 1, 4), datetime(2016, 1, 5, 9)), (2, 2, date(2016, 2, 2), None), (3, 1, date(2016, 2, 9), None)],
    ),
    "order_lines": (
        "order_line_id long, order_id long, stock_item_id long, quantity int, unit_price decimal(18,2), picked_quantity int",
        [(1, 1, 1, 10, D(3000), 9)] * 2 + [(2, 1, 2, 2, None, 2), (3, 2, 2, 1, D(5), 0)],
    ),
    "invoices": (
        "invoice_id long, customer_id long, order_id long, salesperson_person_id long, invoice_date date",
        [(1, 1, 1, 1, date(2016, 1, 5)), (2, 1, None, 9, date(2016, 2, 1)), (3, 2, 2, 1, date(2016, 2, 3)), (4, 9, 1, 1, date(2016, 2, 4))],
    ),
    "invoice_lines": (  # the first is sent twice, the last has no invoice
        "invoice_line_id long, invoice_id long, stock_item_id long, quantity int, unit_price decimal(18,2)",
        [(1, 1, 1, 10, D(3000))] * 2 + [(2, 1, 2, -1, D(100)), (3, 2, 1, 1, D(3000)), (4, 2, 2, 300, D(90)), (5, 3, 2, 270, D(100)), (6, 99, 1, 5, D(7))],
    ),
    "customer_transactions": (
        "customer_transaction_id long, customer_id long, transaction_type_id int, transaction_date date, transaction_amount decimal(18,2)",
        [(1, 1, 1, date(2016, 1, 5), D(100))] * 2
        + [(2, 1, 3, date(2016, 1, 20), D(-30)), (3, 1, 2, date(2016, 3, 1), D(-20)), (4, 1, 5, date(2016, 3, 2), D(7)), (5, 2, 1, date(2016, 1, 1), D(1))],
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def rows_of(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_large_invoices(spark, tables):
    # The third invoice is worth exactly 27,000 and does not count.
    expected = {(1, 2, date(2016, 2, 1), None, D(30000), None), (2, 1, date(2016, 1, 5), "Ann", D(29900), D(27000))}
    assert rows_of(invoicing.large_invoices_report(spark, tables)) == expected


def test_order_fulfilment(spark, tables):
    assert rows_of(invoicing.order_fulfilment_status(spark, tables)) == {
        (1, 1, date(2016, 1, 4), D(30000), D(27000), True, 2, D(29900)),
        (2, 2, date(2016, 2, 2), D(5), D(0), False, 1, D(27000)),
        (3, 1, date(2016, 2, 9), None, None, False, 0, None),
    }


def test_top_two_prices(spark, tables):
    assert rows_of(invoicing.customer_top_two_prices(spark, tables)) == {
        (1, "One", 1, D(3000), 1, date(2016, 2, 1)),
        (1, "One", 2, D(100), 2, date(2016, 2, 1)),
        (2, None, 2, D(100), 1, date(2016, 2, 3)),
    }


def test_item_sales(spark, tables):
    assert rows_of(sales.stock_item_sales_summary(spark, tables)) == {
        (1, "Lamp", 11, D(33000), 2, date(2016, 1, 5), date(2016, 2, 1), 33000 / 86900),
        (2, "Cup", 569, D(53900), 3, date(2016, 1, 5), date(2016, 2, 3), 53900 / 86900),
        (3, "Never sold", None, None, 0, None, None, None),
    }


def test_monthly_statements(spark, tables):
    assert rows_of(ledger.customer_monthly_statement(spark, tables)) == {
        (1, "One", date(2016, 1, 1), D(100), D(0), D(-30), D(0), D(70)),
        (1, "One", date(2016, 3, 1), D(0), D(-20), D(0), D(7), D(57)),
        (2, None, date(2016, 1, 1), D(1), D(0), D(0), D(0), D(1)),
    }
