"""Monthly demand forecasts per stock item, by the method that did best on months held back."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.context import new_folder
from tradeflow.plans.common import invoice_lines
from tradeflow.sources.snapshots import write_snapshot
from tradeflow.sources.tables import read_table

log = logging.getLogger("tradeflow")

HORIZON = 3
SIMPLE = "mean_12"


def monthly_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock item: ``history``, the quantity sold in each month from the first invoice's to the last one's.

    Months without sales are 0. ``last_month`` is the last month's first day. A list has one number a month,
    so its length is bounded by the years of trading.
    """
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "invoice_date")
    bounds = invoices.agg(F.trunc(F.min("invoice_date"), "month").alias("first"), F.trunc(F.max("invoice_date"), "month").alias("last"))
    first, last = bounds.select("first").scalar(), bounds.select("last").scalar()
    month = lambda date: (F.year(date) * 12 + F.month(date)).cast("int")
    sold = invoice_lines(spark, tables_dir, "stock_item_id").join(invoices, "invoice_id")
    sold = sold.groupBy("stock_item_id", (month("invoice_date") - month(first)).alias("month")).agg(F.sum("quantity").cast("double").alias("quantity"))
    series = sold.groupBy("stock_item_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "quantity"))).alias("_sold"))
    series = series.withColumns({"_months": F.sequence(F.lit(0), month(last) - month(first)), "last_month": last})
    return series.select("stock_item_id", F.transform("_months", lambda m: F.coalesce(F.col("_sold")[m], F.lit(0.0))).alias("history"), "last_month")


def forecasts(history: Column) -> dict[str, Column]:
    """The quantity that each method expects in any of the next months."""

    def latest(months: int) -> Column:
        return F.slice(history, F.greatest(F.size(history) - months + 1, F.lit(1)), F.lit(months))

    def mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.greatest(F.size(values), F.lit(1))

    def median(values: Column) -> Column:
        ordered, n = F.sort_array(values), F.size(values)
        return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2

    smoothed = F.aggregate(history, F.lit(0.0), lambda level, v: level + 0.15 * (v - level))
    found = {SIMPLE: mean(latest(12)), "mean_6": mean(latest(6)), "median_12": median(latest(12)), "smoothed": smoothed}
    found["mean_and_median"] = (found[SIMPLE] + found["median_12"]) / 2
    return {name: F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0)) for name, value in found.items()}


def forecast_errors(quantities: DataFrame) -> DataFrame:
    """Per ``method``: the sum of absolute errors when the last ``HORIZON`` months are held back."""
    known = F.slice("history", F.lit(1), F.greatest(F.size("history") - HORIZON, F.lit(0)))
    parts = quantities.select(known.alias("known"), F.slice("history", F.size("known") + 1, F.lit(HORIZON)).alias("held_back"))

    def missed(forecast: Column) -> Column:
        return F.sum(F.aggregate("held_back", F.lit(0.0), lambda total, v: total + F.abs(v - forecast)))

    methods = forecasts(F.col("known"))
    errors = parts.agg(*[missed(forecast).alias(name) for name, forecast in methods.items()])
    return errors.unpivot([], list(methods), "method", "absolute_error")


def stock_item_demand_forecast(spark: SparkSession, tables_dir: str, errors_path: str | None = None) -> DataFrame:
    """The quantity of each stock item expected in each of the three months after the last invoice.

    All methods first forecast the last three months from the months before. Their errors are
    written to ``errors_path``, and the best one makes the forecast. ``mean_12``, the mean of the
    last twelve months, is the simple forecast that the others have to beat.
    """
    quantities = write_snapshot(monthly_quantities(spark, tables_dir), "monthly_quantities")
    errors = write_snapshot(forecast_errors(quantities), "forecast_errors", errors_path)
    found = {row.method: row.absolute_error for row in errors.collect()}
    best = min(found, key=lambda name: (found[name] or 0.0, name != SIMPLE, name))
    log.info("forecast by %s: absolute error %s, by %s: %s", best, found[best], SIMPLE, found[SIMPLE])
    ahead = F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("_ahead")
    return quantities.select("stock_item_id", "last_month", forecasts(F.col("history"))[best].alias("forecast_quantity"), ahead).select(
        "stock_item_id", F.add_months("last_month", F.col("_ahead")).alias("forecast_month"), "forecast_quantity"
    )
