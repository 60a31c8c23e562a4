"""Building blocks shared by the reports: de-duplicated lines, invoice totals, monthly totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.money import line_amount, money_sum
from tradeflow.operators.dedup import drop_resent
from tradeflow.sources.tables import read_table


def invoice_lines(
    spark: SparkSession,
    tables_dir: str,
    *extra: str,
    where: Column | None = None,
    of_invoices: DataFrame | None = None,
) -> DataFrame:
    """Invoice lines, each ``invoice_line_id`` once, with their exact ``amount``.

    ``where`` and ``of_invoices`` (a frame of ``invoice_id`` values to keep) filter the stored rows
    before de-duplication: copies are identical, so they pass or fail together, and only the kept
    rows are shuffled.
    """
    cols = ["invoice_line_id", "invoice_id", "quantity", "unit_price", *extra]
    raw = read_table(spark, tables_dir, "invoice_lines", *dict.fromkeys(cols))
    if where is not None:
        raw = raw.where(where)
    if of_invoices is not None:
        raw = raw.join(of_invoices.select("invoice_id"), "invoice_id", "left_semi")
    lines = drop_resent(raw, "invoice_line_id")
    return lines.withColumn("amount", line_amount())


def invoice_lines_by_invoice(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Invoice lines, each once, hash partitioned by ``invoice_id``, with their exact ``amount``.

    A resent copy equals its first delivery in every column, so it has the same invoice id and
    lands in the same partition; de-duplicating on ``(invoice_id, invoice_line_id)`` there needs no
    second shuffle, and per-invoice aggregates and joins on ``invoice_id`` reuse the partitioning.
    Lines per invoice are bounded by what one invoice holds, so this key has no hot values.
    """
    cols = ["invoice_line_id", "invoice_id", "quantity", "unit_price", *extra]
    raw = read_table(spark, tables_dir, "invoice_lines", *dict.fromkeys(cols))
    lines = raw.repartition("invoice_id").dropDuplicates(["invoice_id", "invoice_line_id"])
    return lines.withColumn("amount", line_amount())


def order_lines(spark: SparkSession, tables_dir: str, *extra: str, where: Column | None = None) -> DataFrame:
    """Order lines, each ``order_line_id`` once; ``where`` filters before de-duplication."""
    cols = ["order_line_id", "order_id", *extra]
    raw = read_table(spark, tables_dir, "order_lines", *dict.fromkeys(cols))
    return drop_resent(raw if where is None else raw.where(where), "order_line_id")


def order_lines_by_order(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Order lines, each once, hash partitioned by ``order_id`` (one shuffle; see above)."""
    cols = ["order_line_id", "order_id", *extra]
    raw = read_table(spark, tables_dir, "order_lines", *dict.fromkeys(cols))
    return raw.repartition("order_id").dropDuplicates(["order_id", "order_line_id"])


def invoice_line_totals(lines: DataFrame) -> DataFrame:
    """Per ``invoice_id``: line count, exact amount total, and the sum and count of unit prices.

    Aggregating lines to invoices before joining invoice attributes shrinks the join input to one row
    per invoice. Fed by :func:`invoice_lines_by_invoice`, it runs in the partitions of that shuffle.
    """
    return lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        money_sum("amount").alias("invoice_total"),
        money_sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_count"),
        F.sum("quantity").alias("quantity_sum"),
    )


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and month of invoice date: totals over the month's distinct invoice lines."""
    per_invoice = invoice_line_totals(invoice_lines_by_invoice(spark, tables_dir))
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "invoice_date")
    dated = per_invoice.join(invoices, "invoice_id")
    return dated.groupBy(
        F.year("invoice_date").alias("sale_year"), F.month("invoice_date").alias("sale_month")
    ).agg(
        money_sum("invoice_total").alias("total_amount"),
        money_sum("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_count"),
        F.sum("line_count").alias("line_count"),
    )


def invoice_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: earliest and latest invoice date (NULLs on an empty table)."""
    invoices = read_table(spark, tables_dir, "invoices", "invoice_date")
    return invoices.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi"))
