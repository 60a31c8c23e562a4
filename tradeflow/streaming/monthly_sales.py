"""Monthly sales kept current while invoice lines arrive as a stream.

Resent lines are dropped by streaming de-duplication on ``invoice_line_id``; its state holds every
id seen, so a copy arriving much later is still recognised (no watermark is used, because lateness
is unbounded here). The stream keeps totals per invoice, whether or not the invoice is known yet. Months
follow from these totals and the invoices present when the month table is written or read, so a line
that comes before its invoice counts as soon as the invoice is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.context import new_folder, table_path
from tradeflow.functions.money import line_amount, mean_half_up, money_sum
from tradeflow.plans.sales import MONTHLY_SALES_SQL
from tradeflow.sources.tables import read_table
from tradeflow.streaming.common import file_stream, latest_per_key, run_until_caught_up, write_batch, write_batch_and_fold

TOTALS_SCHEMA = "invoice_id bigint, total_amount decimal(38,2), price_sum decimal(38,2), price_count bigint"


# Once the stream has consumed the table, the month table equals the batch monthly sales report.
MONTHLY_SALES_STREAM_SQL = MONTHLY_SALES_SQL


def start_monthly_sales(
    spark: SparkSession,
    lines_path: str,
    tables_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    fold_every: int = 20,
) -> None:
    """Consume all available invoice lines at ``lines_path`` into the totals under ``state_dir``.

    Each batch also writes the month table anew, to ``months/batch_id=N``. Every ``fold_every`` batches
    the invoice totals are folded into one stored version.
    """
    schema = spark.read.parquet(lines_path).schema
    lines = file_stream(spark, lines_path, schema, max_files_per_trigger).select(
        "invoice_line_id", "invoice_id", "quantity", "unit_price"
    )
    totals = (
        lines.dropDuplicates(["invoice_line_id"])
        .groupBy("invoice_id")
        .agg(
            money_sum(line_amount()).alias("total_amount"),
            money_sum("unit_price").alias("price_sum"),
            F.count("unit_price").alias("price_count"),
        )
    )
    totals_schema = spark.createDataFrame([], TOTALS_SCHEMA).schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_and_fold(batch, f"{state_dir}/invoice_totals", batch_id, ["invoice_id"], totals_schema, fold_every)
        write_batch(read_monthly_sales(spark, tables_dir, state_dir), f"{state_dir}/months", batch_id)

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(sink), f"{state_dir}/checkpoint")


def read_monthly_sales(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """Monthly sales over all lines received so far whose invoice is in the invoice table by now."""
    schema = spark.createDataFrame([], TOTALS_SCHEMA).schema
    totals = latest_per_key(spark, f"{state_dir}/invoice_totals", ["invoice_id"], schema)
    dated = totals.join(read_table(spark, tables_dir, "invoices", "invoice_id", "invoice_date"), "invoice_id")
    months = dated.groupBy(F.year("invoice_date").alias("sale_year"), F.month("invoice_date").alias("sale_month")).agg(
        money_sum("total_amount").alias("total_amount"), money_sum("price_sum").alias("price_sum"), F.sum("price_count").alias("price_count")
    )
    return months.select("sale_year", "sale_month", mean_half_up("price_sum", "price_count").alias("avg_unit_price"), "total_amount")


def monthly_sales_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, lines_path: str | None = None
) -> DataFrame:
    """Run the monthly sales stream over the invoice lines table until caught up; return the months.

    Passing an existing ``state_dir`` resumes from its checkpoint and processes only new files.
    """
    state = state_dir or new_folder(spark, "monthly_sales_stream")
    start_monthly_sales(spark, lines_path or table_path(tables_dir, "invoice_lines"), tables_dir, state)
    return read_monthly_sales(spark, tables_dir, state)
