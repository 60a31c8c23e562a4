"""The wide sales table: invoice lines with everything they refer to, and the lines that refer to nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.context import new_folder
from tradeflow.plans.common import invoice_lines
from tradeflow.sources.tables import read_table

SALES_FACT_BUILD_SQL = """
WITH l AS (SELECT DISTINCT ON (invoice_line_id) * FROM invoice_lines)
SELECT l.invoice_line_id, l.invoice_id, i.invoice_date, i.customer_id, c.customer_name, ci.city_name, ci.country_name,
       l.stock_item_id, s.stock_item_name, su.supplier_name, p.full_name AS salesperson_name, l.quantity,
       CAST(l.quantity * l.unit_price AS DECIMAL(38,2)) AS net_amount, l.tax_amount, l.line_profit
FROM l JOIN invoices i ON i.invoice_id = l.invoice_id JOIN customers c ON c.customer_id = i.customer_id
JOIN stock_items s ON s.stock_item_id = l.stock_item_id LEFT JOIN cities ci ON ci.city_id = c.delivery_city_id
LEFT JOIN suppliers su ON su.supplier_id = s.supplier_id LEFT JOIN people p ON p.person_id = i.salesperson_person_id
"""

SALES_COLUMNS = (
    "invoice_line_id", "invoice_id", "invoice_date", "customer_id", "customer_name", "city_name", "country_name", "stock_item_id",
    "stock_item_name", "supplier_name", "salesperson_name", "quantity", "net_amount", "tax_amount", "line_profit",
)


def build_sales_table(spark: SparkSession, tables_dir: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Write every invoice line to ``path``, a new folder, and return the sales table and the quarantined lines.

    Lines are joined once with all tables. ``missing`` names those of invoices, customers and stock items
    in which a line's reference has no match; a line whose invoice is missing has no customer to look
    for. Lines with such a gap are stored apart (``quarantined``). Names that are merely
    descriptive (city, supplier, salesperson) may be NULL.
    """
    lines = invoice_lines(spark, tables_dir, "stock_item_id", "tax_amount", "line_profit").withColumnRenamed("amount", "net_amount")
    found = lambda name: F.lit(True).alias(f"_{name}")
    cities = read_table(spark, tables_dir, "cities", F.col("city_id").alias("delivery_city_id"), "city_name", "country_name")
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name", "delivery_city_id", found("customers")).join(cities, "delivery_city_id", "left")
    suppliers = read_table(spark, tables_dir, "suppliers", "supplier_id", "supplier_name")
    items = read_table(spark, tables_dir, "stock_items", "stock_item_id", "stock_item_name", "supplier_id", found("stock_items")).join(suppliers, "supplier_id", "left")
    people = read_table(spark, tables_dir, "people", F.col("person_id").alias("salesperson_person_id"), F.col("full_name").alias("salesperson_name"))
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "invoice_date", "customer_id", "salesperson_person_id", found("invoices"))
    invoices = invoices.join(customers, "customer_id", "left").join(people, "salesperson_person_id", "left")
    wide = lines.join(invoices, "invoice_id", "left").join(items, "stock_item_id", "left")
    gaps = {"invoices": F.col("_invoices").isNull(), "customers": F.col("_invoices").isNotNull() & F.col("_customers").isNull(), "stock_items": F.col("_stock_items").isNull()}
    missing = F.array_compact(F.array(*[F.when(gap, F.lit(table)) for table, gap in gaps.items()]))
    wide = wide.withColumn("net_amount", F.col("net_amount").cast("decimal(38,2)")).select(*SALES_COLUMNS, missing.alias("missing")).withColumn("quarantined", F.size("missing") > 0)
    wide.write.partitionBy("quarantined").parquet(path)
    stored = spark.read.schema(wide.schema).parquet(path)
    return stored.where(~F.col("quarantined")).select(*SALES_COLUMNS), stored.where("quarantined").select("invoice_line_id", "missing")


def sales_fact_build(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The wide sales table, one row per invoice line whose invoice, customer and stock item all exist."""
    return build_sales_table(spark, tables_dir, path or new_folder(spark, "sales"))[0]
