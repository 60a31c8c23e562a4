"""Column-pruned reads of the trading tables.

Each table is one Parquet dataset inside a folder of tables. Readers select only the columns a job
needs, so the Parquet scan reads just those columns; filters written on raw columns reach the scan as
pushed-down predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.context import table_path

TABLES = (
    "cities",
    "people",
    "suppliers",
    "stock_items",
    "customers",
    "customer_orders",
    "order_lines",
    "invoices",
    "invoice_lines",
    "customer_transactions",
    "purchase_orders",
    "inbound_files",
)


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def table_schema(spark: SparkSession, tables_dir: str, name: str):
    """The stored schema of a table (reads only the file footer)."""
    return spark.read.parquet(table_path(tables_dir, name)).schema
