"""Data quality reports: declared column rules, key uniqueness, price checks and orphan references."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.context import new_folder
from tradeflow.operators.integrity import (
    check_violations,
    column_rule_violations,
    duplicate_values,
    orphans_of_parent,
    write_checked,
)
from tradeflow.sources.tables import read_table

log = logging.getLogger(__name__)

# Declared column rules: required columns per table and the longest allowed names.
REQUIRED_COLUMNS = {
    "customers": (
        "customer_id", "customer_name", "bill_to_customer_id", "delivery_city_id", "postal_city_id",
        "account_opened_date", "payment_days",
    ),
    "stock_items": (
        "stock_item_id", "stock_item_name", "supplier_id", "unit_price", "tax_rate", "lead_time_days",
        "quantity_per_outer", "typical_weight_per_unit",
    ),
}
MAX_NAME_LENGTH = {"customers": {"customer_name": 100}, "stock_items": {"stock_item_name": 100}}

PRIMARY_KEYS = {
    "customers": "customer_id",
    "stock_items": "stock_item_id",
    "customer_orders": "order_id",
    "order_lines": "order_line_id",
    "invoices": "invoice_id",
    "invoice_lines": "invoice_line_id",
    "customer_transactions": "customer_transaction_id",
}
UNIQUE_COLUMNS = {"customers": "customer_name", "stock_items": "stock_item_name"}

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS = (
    ("customer_orders", "customer_id", "customers", "customer_id"),
    ("invoices", "customer_id", "customers", "customer_id"),
    ("customer_transactions", "customer_id", "customers", "customer_id"),
    ("order_lines", "order_id", "customer_orders", "order_id"),
    ("invoices", "order_id", "customer_orders", "order_id"),
    ("order_lines", "stock_item_id", "stock_items", "stock_item_id"),
    ("invoice_lines", "stock_item_id", "stock_items", "stock_item_id"),
    ("invoice_lines", "invoice_id", "invoices", "invoice_id"),
    ("customer_transactions", "invoice_id", "invoices", "invoice_id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("stock_items", "supplier_id", "suppliers", "supplier_id"),
    ("customers", "delivery_city_id", "cities", "city_id"),
    ("customers", "postal_city_id", "cities", "city_id"),
)

PRICED_TABLES = {"stock_items": "stock_item_id", "order_lines": "order_line_id", "invoice_lines": "invoice_line_id"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


DECLARED_SCHEMA_VIOLATIONS_SQL = """
SELECT 'customers' AS table_name, customer_id AS row_id, col AS column_name, rule FROM (
  SELECT customer_id, unnest([
    CASE WHEN customer_id IS NULL THEN {'col': 'customer_id', 'rule': 'required'} END,
    CASE WHEN customer_name IS NULL THEN {'col': 'customer_name', 'rule': 'required'} END,
    CASE WHEN bill_to_customer_id IS NULL THEN {'col': 'bill_to_customer_id', 'rule': 'required'} END,
    CASE WHEN delivery_city_id IS NULL THEN {'col': 'delivery_city_id', 'rule': 'required'} END,
    CASE WHEN postal_city_id IS NULL THEN {'col': 'postal_city_id', 'rule': 'required'} END,
    CASE WHEN account_opened_date IS NULL THEN {'col': 'account_opened_date', 'rule': 'required'} END,
    CASE WHEN payment_days IS NULL THEN {'col': 'payment_days', 'rule': 'required'} END,
    CASE WHEN length(customer_name) > 100 THEN {'col': 'customer_name', 'rule': 'max_length'} END
  ], recursive := true) FROM customers) WHERE col IS NOT NULL
UNION ALL
SELECT 'stock_items', stock_item_id, col, rule FROM (
  SELECT stock_item_id, unnest([
    CASE WHEN stock_item_id IS NULL THEN {'col': 'stock_item_id', 'rule': 'required'} END,
    CASE WHEN stock_item_name IS NULL THEN {'col': 'stock_item_name', 'rule': 'required'} END,
    CASE WHEN supplier_id IS NULL THEN {'col': 'supplier_id', 'rule': 'required'} END,
    CASE WHEN unit_price IS NULL THEN {'col': 'unit_price', 'rule': 'required'} END,
    CASE WHEN tax_rate IS NULL THEN {'col': 'tax_rate', 'rule': 'required'} END,
    CASE WHEN lead_time_days IS NULL THEN {'col': 'lead_time_days', 'rule': 'required'} END,
    CASE WHEN quantity_per_outer IS NULL THEN {'col': 'quantity_per_outer', 'rule': 'required'} END,
    CASE WHEN typical_weight_per_unit IS NULL THEN {'col': 'typical_weight_per_unit', 'rule': 'required'} END,
    CASE WHEN length(stock_item_name) > 100 THEN {'col': 'stock_item_name', 'rule': 'max_length'} END
  ], recursive := true) FROM stock_items) WHERE col IS NOT NULL
"""


def declared_schema_violations(spark: SparkSession, tables_dir: str, write_checked_tables: bool = True) -> DataFrame:
    """Rows of customers and stock items breaking a declared rule: missing required value or long name.

    With ``write_checked_tables``, both tables are written as new snapshots if neither has a violation.
    Otherwise none is written, and a message says so.
    """
    parts = []
    for table, required in REQUIRED_COLUMNS.items():
        lengths = MAX_NAME_LENGTH[table]
        df = read_table(spark, tables_dir, table, *dict.fromkeys((*required, *lengths)))
        parts.append(column_rule_violations(df, table, required[0], required, lengths))
    found = _union(parts)
    if write_checked_tables:
        try:
            for table in REQUIRED_COLUMNS:
                write_checked(read_table(spark, tables_dir, table), found, new_folder(spark, table))
        except ValueError:
            log.warning("customers and stock items not written: they break declared column rules")
    return found


DUPLICATE_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, '{k}' AS column_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS row_count "
        f"FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
        for t, k in PRIMARY_KEYS.items()
    ]
    + [
        f"SELECT '{t}', '{k}', CAST({k} AS VARCHAR), count(*) FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
        for t, k in UNIQUE_COLUMNS.items()
    ]
)


def duplicate_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key and unique-name values held by several rows, and NULL primary keys, with counts."""
    parts = [
        duplicate_values(read_table(spark, tables_dir, t, k), t, k, primary=True) for t, k in PRIMARY_KEYS.items()
    ] + [
        duplicate_values(read_table(spark, tables_dir, t, k), t, k, primary=False) for t, k in UNIQUE_COLUMNS.items()
    ]
    return _union(parts)


NEGATIVE_PRICE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS row_id, unit_price FROM {t} WHERE unit_price < 0" for t, k in PRICED_TABLES.items()
)


def negative_price_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking ``unit_price >= 0`` in stock items, order lines and invoice lines (NULL passes)."""
    parts = [
        check_violations(read_table(spark, tables_dir, t, k, "unit_price"), t, k, F.col("unit_price") >= 0, "unit_price")
        for t, k in PRICED_TABLES.items()
    ]
    return _union(parts)


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, CAST(x.{cc} AS BIGINT) AS missing_value, count(*) AS row_count "
    f"FROM {c} x WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{cc}) GROUP BY x.{cc}"
    for c, cc, p, pk in FOREIGN_KEYS
)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign-key values without a parent row, with the number of child rows holding each.

    Relationships are grouped by parent table, so each parent key set is joined once.
    """
    by_parent: dict[tuple[str, str], list] = {}
    for c, cc, p, pk in FOREIGN_KEYS:
        by_parent.setdefault((p, pk), []).append((read_table(spark, tables_dir, c, cc), c, cc))
    parts = [
        orphans_of_parent(children, read_table(spark, tables_dir, p, pk), pk) for (p, pk), children in by_parent.items()
    ]
    return _union(parts)
