"""A stored sales table that is brought up to date from edited rows alone, a month at a time.

The folder of the table has two parts: ``lines`` holds the sales lines, divided by version and month, and
``months`` lists each version's months. A month counts in the version listed last. So a refresh writes the
months that it changes anew and then lists them: readers never see half a refresh, one that failed
leaves the table as it was, and no stored file is replaced or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.context import new_folder
from tradeflow.functions.money import money_sum
from tradeflow.plans.common import invoice_lines
from tradeflow.sources.snapshots import write_snapshot
from tradeflow.sources.tables import read_table

SALES_TABLE_REFRESH_SQL = """
WITH s AS (SELECT date_trunc('month', i.invoice_date)::DATE AS sale_month, CAST(l.quantity * l.unit_price AS DECIMAL(38,2)) AS amount,
                  greatest(l.last_edited_when, i.last_edited_when) >= TIMESTAMP '2016-05-01' AS is_new
           FROM (SELECT DISTINCT ON (invoice_line_id) * FROM invoice_lines) l JOIN invoices i ON i.invoice_id = l.invoice_id)
SELECT sale_month, count(*) FILTER (NOT is_new) AS lines_before, count(*) FILTER (is_new) AS lines_added,
       CAST(coalesce(sum(amount) FILTER (NOT is_new), 0) AS DECIMAL(38,2)) AS amount_before, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_after
FROM s GROUP BY 1 HAVING count(*) FILTER (is_new) > 0
"""

COLUMNS = ("invoice_line_id", "invoice_id", "quantity", "unit_price", "amount", "sale_month")
STORED_LINES = "invoice_line_id long, invoice_id long, quantity int, unit_price decimal(18,2), amount decimal(29,2), version string, sale_month date"
STORED_MONTHS = "sale_month date, lines long, amount decimal(38,2), version string, number int"


def _with_months(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    return lines.join(invoices.select("invoice_id", F.trunc("invoice_date", "month").alias("sale_month")), "invoice_id").select(*COLUMNS)


def _store_months(lines: DataFrame, path: str, number: int) -> DataFrame:
    """Write whole months of ``lines`` as version ``number`` of the table at ``path``; returns their list."""
    spark, version = lines.sparkSession, f"v{uuid.uuid4().hex}"
    folder = f"{path}/lines/version={version}"
    lines.hint("rebalance", F.col("sale_month")).write.partitionBy("sale_month").parquet(folder)
    stored = spark.read.schema(lines.schema).parquet(folder)
    months = stored.groupBy("sale_month").agg(F.count(F.lit(1)).alias("lines"), money_sum("amount").cast("decimal(38,2)").alias("amount"))
    months = months.withColumns({"version": F.lit(version), "number": F.lit(number)})
    months.write.mode("append").parquet(f"{path}/months")
    return spark.read.schema(months.schema).parquet(f"{path}/months").where(F.col("number") == number)


def current_months(spark: SparkSession, path: str) -> DataFrame:
    """For each month of the table at ``path`` its lines, amount and version as last stored."""
    months = spark.read.schema(STORED_MONTHS).parquet(f"{path}/months")
    newest = months.groupBy("sale_month").agg(F.max_by(F.struct("lines", "amount", "version"), "number").alias("_m"))
    return newest.select("sale_month", "_m.*")


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The sales lines of the table at ``path``, every month in its last version."""
    current = current_months(spark, path).select("version", "sale_month")
    return spark.read.schema(STORED_LINES).parquet(f"{path}/lines").join(current, ["version", "sale_month"], "left_semi").select(*COLUMNS)


def build_sales(spark: SparkSession, tables_dir: str, path: str, before: str) -> None:
    """Store the sales lines of all invoices and lines last edited before ``before`` in the new folder ``path``."""
    old = F.col("last_edited_when") < F.lit(before).cast("timestamp")
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "invoice_date", "last_edited_when").where(old)
    _store_months(_with_months(invoice_lines(spark, tables_dir, "last_edited_when", where=old), invoices), path, 0)


def refresh_sales(spark: SparkSession, tables_dir: str, path: str, since: str) -> DataFrame:
    """Add the sales lines that rows edited at or after ``since`` bring; returns one row per changed month.

    An edited invoice also brings its older lines. Lines already stored stay as they are, so a repeated
    refresh changes nothing. Only months that gain a line are read whole and written. Months are few, so
    their list may reach the driver, where it prunes the stored folders to be read.
    """
    new = F.col("last_edited_when") >= F.lit(since).cast("timestamp")
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "invoice_date", "last_edited_when")
    late_lines = _with_months(invoice_lines(spark, tables_dir, "last_edited_when", where=new), invoices)
    late_invoices = invoices.where(new)
    of_late_invoices = _with_months(invoice_lines(spark, tables_dir, "last_edited_when", where=~new, of_invoices=late_invoices), late_invoices)
    brought = write_snapshot(late_lines.unionByName(of_late_invoices), "brought_sales")
    months_of = lambda df: [r.sale_month for r in df.select("sale_month").distinct().collect()]
    before, stored = current_months(spark, path), read_sales(spark, path)
    known = stored.where(F.col("sale_month").isin(months_of(brought))).select("sale_month", "invoice_line_id")
    added = write_snapshot(brought.join(known, ["sale_month", "invoice_line_id"], "left_anti"), "added_sales")
    gaining = months_of(added)
    number = spark.read.schema(STORED_MONTHS).parquet(f"{path}/months").agg(F.max("number")).first()[0] or 0
    before = write_snapshot(before.where(F.col("sale_month").isin(gaining)), "months_before")
    if gaining:
        whole = stored.where(F.col("sale_month").isin(gaining)).unionByName(added)
        after = _store_months(whole, path, number + 1)
    else:
        after = before.limit(0)
    old = before.select("sale_month", F.col("lines").alias("_lines"), F.col("amount").alias("_amount"))
    lines_before = F.coalesce("_lines", F.lit(0))
    return after.join(old, "sale_month", "left").select(
        "sale_month",
        lines_before.alias("lines_before"),
        (F.col("lines") - lines_before).alias("lines_added"),
        F.coalesce("_amount", F.lit(0)).cast("decimal(38,2)").alias("amount_before"),
        F.col("amount").alias("amount_after"),
    )


def sales_table_refresh(spark: SparkSession, tables_dir: str, path: str | None = None, since: str = "2016-05-01") -> DataFrame:
    """Store the sales known before ``since``, then add what came later; one row per month that gained lines."""
    path = path or new_folder(spark, "monthly_sales_lines")
    build_sales(spark, tables_dir, path, since)
    return refresh_sales(spark, tables_dir, path, since)
