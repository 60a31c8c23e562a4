"""Monthly sales reports: totals, thresholds, calendars with gaps filled, running totals, top items.

All of them read invoice lines once, drop resent copies, and aggregate before they join invoice
attributes, so the large join input is one row per invoice or per group rather than per line.
Calendar-sized results (one row per month) are the only inputs that are broadcast or windowed
without partitioning: their size is bounded by the number of months traded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradeflow.functions.dates import month_spine
from tradeflow.functions.money import MONEY_SUM, mean_half_up, money_sum
from tradeflow.plans.common import (
    invoice_bounds,
    invoice_line_totals,
    invoice_lines_by_invoice,
    monthly_totals,
)
from tradeflow.sources.tables import read_table

# DuckDB spelling of "mean of unit prices, decimal(22,6), rounded half up once" used by the SQL below:
# s is the exact sum in cents, c the count.
MONTHLY_SALES_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
j AS (SELECT i.invoice_date, l.quantity, l.unit_price FROM l JOIN invoices i USING (invoice_id)),
m AS (
  SELECT CAST(year(invoice_date) AS INTEGER) AS sale_year, CAST(month(invoice_date) AS INTEGER) AS sale_month,
         CAST(sum(unit_price) * 100 AS HUGEINT) AS s, count(unit_price) AS c,
         CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS total_amount
  FROM j GROUP BY 1, 2)
SELECT sale_year, sale_month,
       CAST(CASE WHEN c > 0 THEN CAST(sign(s) * ((abs(s) * 20000 + c) // (2 * c)) AS DECIMAL(38,0)) * 0.000001 END
            AS DECIMAL(22,6)) AS avg_unit_price,
       total_amount
FROM m
"""


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month of invoice date: plain mean unit price and exact total sales amount."""
    m = monthly_totals(spark, tables_dir)
    return m.select(
        "sale_year",
        "sale_month",
        mean_half_up("price_sum", "price_count").alias("avg_unit_price"),
        "total_amount",
    )


MONTHLY_SALES_OVER_THRESHOLD_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines)
SELECT CAST(year(i.invoice_date) AS INTEGER) AS sale_year, CAST(month(i.invoice_date) AS INTEGER) AS sale_month,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS total_amount
FROM l JOIN invoices i USING (invoice_id)
GROUP BY 1, 2
HAVING sum(l.quantity * l.unit_price) > 4600000
"""


def monthly_sales_over_threshold(spark: SparkSession, tables_dir: str, threshold: float = 4_600_000) -> DataFrame:
    """Months whose total invoiced amount is strictly above ``threshold``."""
    m = monthly_totals(spark, tables_dir)
    return m.where(F.col("total_amount") > F.lit(threshold)).select("sale_year", "sale_month", "total_amount")


def _low_volume_groups(spark: SparkSession, tables_dir: str, max_quantity: int) -> DataFrame:
    lines = invoice_lines_by_invoice(spark, tables_dir, "stock_item_id")
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "invoice_date")
    grouped = lines.join(invoices, "invoice_id").groupBy(
        F.year("invoice_date").alias("sale_year"),
        F.month("invoice_date").alias("sale_month"),
        "stock_item_id",
    ).agg(
        money_sum("amount").alias("total_amount"),
        F.min("invoice_date").alias("first_sale_date"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )
    return grouped.where(F.col("total_quantity") < max_quantity)


MONTHLY_LOW_VOLUME_ITEMS_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, quantity, unit_price FROM invoice_lines),
g AS (
  SELECT CAST(year(i.invoice_date) AS INTEGER) AS sale_year, CAST(month(i.invoice_date) AS INTEGER) AS sale_month,
         l.stock_item_id, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS total_amount,
         min(i.invoice_date) AS first_sale_date, CAST(sum(l.quantity) AS BIGINT) AS total_quantity
  FROM l JOIN invoices i USING (invoice_id) GROUP BY 1, 2, 3 HAVING sum(l.quantity) < 50)
SELECT g.sale_year, g.sale_month, g.stock_item_id, s.stock_item_name, g.total_amount, g.first_sale_date, g.total_quantity
FROM g LEFT JOIN stock_items s USING (stock_item_id)
"""


def monthly_low_volume_items(spark: SparkSession, tables_dir: str, max_quantity: int = 50) -> DataFrame:
    """Per month and stock item selling fewer than ``max_quantity`` units: revenue, first sale, units."""
    groups = _low_volume_groups(spark, tables_dir, max_quantity)
    items = read_table(spark, tables_dir, "stock_items", "stock_item_id", "stock_item_name")
    return groups.join(items, "stock_item_id", "left").select(
        "sale_year", "sale_month", "stock_item_id", "stock_item_name",
        "total_amount", "first_sale_date", "total_quantity",
    )


INVOICE_MONTH_SPINE_SQL = """
WITH b AS (SELECT date_trunc('month', min(invoice_date))::DATE AS lo, max(invoice_date) AS hi FROM invoices),
s AS (SELECT CAST(r AS DATE) AS month_start FROM b,
      range(b.lo::TIMESTAMP, greatest(b.lo, b.hi - 1)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(r)
      WHERE b.lo IS NOT NULL)
SELECT month_start, CAST(year(month_start) AS INTEGER) AS sale_year, CAST(month(month_start) AS INTEGER) AS sale_month
FROM s
"""


def invoice_month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month starts from the first invoice's month while strictly before the last invoice date.

    The first month is always listed; months without invoices inside the range are listed too.
    """
    spine = month_spine(invoice_bounds(spark, tables_dir))
    return spine.select(
        "month_start",
        F.year("month_start").alias("sale_year"),
        F.month("month_start").alias("sale_month"),
    )


MONTHLY_TOTALS_GAP_FILLED_SQL = """
WITH b AS (SELECT date_trunc('month', min(invoice_date))::DATE AS lo, max(invoice_date) AS hi FROM invoices),
sp AS (SELECT CAST(year(r) AS INTEGER) AS sale_year, CAST(month(r) AS INTEGER) AS sale_month FROM b,
       range(b.lo::TIMESTAMP, greatest(b.lo, b.hi - 1)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(r)
       WHERE b.lo IS NOT NULL),
l AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
m AS (SELECT CAST(year(i.invoice_date) AS INTEGER) AS sale_year, CAST(month(i.invoice_date) AS INTEGER) AS sale_month,
             sum(l.quantity * l.unit_price) AS total, count(*) AS n
      FROM l JOIN invoices i USING (invoice_id) GROUP BY 1, 2)
SELECT sp.sale_year, sp.sale_month, CAST(CASE WHEN m.n IS NULL THEN 0 ELSE m.total END AS DECIMAL(38,2)) AS total_amount
FROM sp LEFT JOIN m USING (sale_year, sale_month)
WHERE m.n IS NULL OR m.total > 4600000
"""


def monthly_totals_gap_filled(spark: SparkSession, tables_dir: str, threshold: float = 4_600_000) -> DataFrame:
    """Calendar months over ``threshold``, plus months with no invoice line at all shown as 0."""
    spine = invoice_month_spine(spark, tables_dir)
    totals = monthly_totals(spark, tables_dir)
    joined = spine.join(F.broadcast(totals), ["sale_year", "sale_month"], "left")
    kept = joined.where(F.col("line_count").isNull() | (F.col("total_amount") > F.lit(threshold)))
    return kept.select(
        "sale_year",
        "sale_month",
        F.when(F.col("line_count").isNull(), F.lit(0).cast(MONEY_SUM)).otherwise(F.col("total_amount")).alias("total_amount"),
    )


MONTHLY_LOW_VOLUME_ITEMS_GAP_FILLED_SQL = """
WITH b AS (SELECT date_trunc('month', min(invoice_date))::DATE AS lo, max(invoice_date) AS hi FROM invoices),
sp AS (SELECT CAST(year(r) AS INTEGER) AS sale_year, CAST(month(r) AS INTEGER) AS sale_month FROM b,
       range(b.lo::TIMESTAMP, greatest(b.lo, b.hi - 1)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(r)
       WHERE b.lo IS NOT NULL),
l AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, quantity, unit_price FROM invoice_lines),
g AS (
  SELECT CAST(year(i.invoice_date) AS INTEGER) AS sale_year, CAST(month(i.invoice_date) AS INTEGER) AS sale_month,
         l.stock_item_id, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS total_amount,
         min(i.invoice_date) AS first_sale_date, CAST(sum(l.quantity) AS BIGINT) AS total_quantity, 1 AS hit
  FROM l JOIN invoices i USING (invoice_id) GROUP BY 1, 2, 3 HAVING sum(l.quantity) < 50)
SELECT sp.sale_year, sp.sale_month, g.stock_item_id,
       CASE WHEN g.hit IS NULL THEN CAST(0 AS DECIMAL(38,2)) ELSE g.total_amount END AS total_amount,
       g.first_sale_date,
       CASE WHEN g.hit IS NULL THEN CAST(0 AS BIGINT) ELSE g.total_quantity END AS total_quantity
FROM sp LEFT JOIN g USING (sale_year, sale_month)
"""


def monthly_low_volume_items_gap_filled(spark: SparkSession, tables_dir: str, max_quantity: int = 50) -> DataFrame:
    """Low-volume item-months on the invoice calendar, with one zero filler row per month without any.

    The item-months are stored once, then kept to the calendar and searched for months without any.
    Only lists of months are broadcast, so the item-months are never shuffled by month.
    """
    month = ["sale_year", "sale_month"]
    spine = invoice_month_spine(spark, tables_dir).select(*month)
    groups = _low_volume_groups(spark, tables_dir, max_quantity).checkpoint()
    fillers = spine.join(F.broadcast(groups.select(*month).distinct()), month, "left_anti").select(
        *month,
        F.lit(None).cast("bigint").alias("stock_item_id"),
        F.lit(0).cast(MONEY_SUM).alias("total_amount"),
        F.lit(None).cast("date").alias("first_sale_date"),
        F.lit(0).cast("bigint").alias("total_quantity"),
    )
    return groups.join(F.broadcast(spine), month, "left_semi").select(*fillers.columns).unionByName(fillers)


def _month_end_running(per_invoice: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per month end: the month's total and the cumulative total through that month end.

    One row per traded month, so the ordered window over it is small whatever the data size.
    """
    by_month = (
        per_invoice.join(invoices, "invoice_id")
        .groupBy(F.last_day("invoice_date").alias("month_end"))
        .agg(money_sum("invoice_total").alias("month_total"))
    )
    return by_month.withColumn(
        "running_total",
        F.sum("month_total").over(W.orderBy("month_end").rowsBetween(W.unboundedPreceding, W.currentRow)).cast(MONEY_SUM),
    )


INVOICE_RUNNING_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
li AS (SELECT l.invoice_line_id, l.invoice_id, i.customer_id, i.invoice_date,
              last_day(i.invoice_date) AS month_end, l.quantity * l.unit_price AS amount
       FROM l JOIN invoices i USING (invoice_id)),
t AS (SELECT invoice_id, sum(amount) AS invoice_total FROM li GROUP BY 1),
m AS (SELECT month_end, sum(amount) AS total FROM li GROUP BY 1),
r AS (SELECT month_end, sum(total) OVER (ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM m)
SELECT li.invoice_line_id, li.invoice_id, li.customer_id, li.invoice_date, li.month_end,
       CAST(t.invoice_total AS DECIMAL(38,2)) AS invoice_total, CAST(r.running AS DECIMAL(38,2)) AS running_total
FROM li JOIN t USING (invoice_id) JOIN r USING (month_end)
"""


def invoice_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct invoice line with its invoice's total and cumulative sales through month end.

    The inequality "all invoices dated on or before this month's end" is answered on monthly totals
    (one row per month) and joined back on the month end, instead of correlating every line with
    every earlier line.
    """
    lines = invoice_lines_by_invoice(spark, tables_dir)
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "customer_id", "invoice_date")
    per_invoice = invoice_line_totals(lines).select("invoice_id", "invoice_total")
    running = _month_end_running(per_invoice, invoices.select("invoice_id", "invoice_date"))
    dated = (
        lines.select("invoice_line_id", "invoice_id")
        .join(invoices, "invoice_id")
        .join(per_invoice, "invoice_id")
        .withColumn("month_end", F.last_day("invoice_date"))
    )
    return dated.join(F.broadcast(running.select("month_end", "running_total")), "month_end").select(
        "invoice_line_id", "invoice_id", "customer_id", "invoice_date", "month_end", "invoice_total", "running_total"
    )


MONTHLY_CUMULATIVE_SALES_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
m AS (SELECT CAST(year(i.invoice_date) AS INTEGER) AS sale_year, CAST(month(i.invoice_date) AS INTEGER) AS sale_month,
             sum(l.quantity * l.unit_price) AS total
      FROM l JOIN invoices i USING (invoice_id) GROUP BY 1, 2)
SELECT sale_year, sale_month, CAST(total AS DECIMAL(38,2)) AS total_amount,
       CAST(sum(total) OVER (ORDER BY sale_year, sale_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_total
FROM m
"""


def monthly_cumulative_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: the month's sales and the cumulative sales from the first invoice to month end."""
    m = monthly_totals(spark, tables_dir)
    return m.select(
        "sale_year",
        "sale_month",
        "total_amount",
        F.sum("total_amount")
        .over(W.orderBy("sale_year", "sale_month").rowsBetween(W.unboundedPreceding, W.currentRow))
        .cast(MONEY_SUM)
        .alias("running_total"),
    )


TOP_ITEMS_PER_MONTH_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, quantity FROM invoice_lines),
g AS (SELECT CAST(month(i.invoice_date) AS INTEGER) AS sale_month, l.stock_item_id, CAST(sum(l.quantity) AS BIGINT) AS q
      FROM l JOIN invoices i USING (invoice_id)
      WHERE i.invoice_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sale_month ORDER BY q DESC, stock_item_id) AS INTEGER) AS rk FROM g)
SELECT r.sale_month, r.rk AS popularity_rank, r.stock_item_id, s.stock_item_name, r.q AS total_quantity
FROM r LEFT JOIN stock_items s USING (stock_item_id) WHERE r.rk <= 2
"""


def top_items_per_month(
    spark: SparkSession,
    tables_dir: str,
    date_from: str = "2016-01-01",
    date_to: str = "2016-12-31",
    n: int = 2,
    descending: bool = True,
) -> DataFrame:
    """Per month in a date range, the ``n`` items with the largest (or smallest) quantity sold.

    Ties in quantity go to the smaller item id. The date filter is on the raw invoice date, so it
    reaches the Parquet scan, and lines are joined to the invoices in range before resent copies are
    dropped, so only the range's lines are de-duplicated. Ranking runs on one row per month and
    item, and the rank filter becomes a per-task group limit.
    """
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "invoice_date").where(
        F.col("invoice_date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))
    )
    raw = read_table(spark, tables_dir, "invoice_lines", "invoice_line_id", "invoice_id", "stock_item_id", "quantity")
    in_range = raw.join(invoices, "invoice_id").dropDuplicates(["invoice_id", "invoice_line_id"])
    grouped = in_range.groupBy(
        F.month("invoice_date").alias("sale_month"), "stock_item_id"
    ).agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    qty = F.col("total_quantity").desc() if descending else F.col("total_quantity").asc()
    ranked = grouped.withColumn(
        "popularity_rank", F.row_number().over(W.partitionBy("sale_month").orderBy(qty, F.col("stock_item_id"))).cast("int")
    ).where(F.col("popularity_rank") <= n)
    items = read_table(spark, tables_dir, "stock_items", "stock_item_id", "stock_item_name")
    return ranked.join(items, "stock_item_id", "left").select(
        "sale_month", "popularity_rank", "stock_item_id", "stock_item_name", "total_quantity"
    )


SALESPERSON_MONTHLY_LEADERBOARD_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
t AS (SELECT invoice_id, sum(quantity * unit_price) AS total FROM l GROUP BY 1),
g AS (SELECT date_trunc('month', i.invoice_date)::DATE AS sale_month, i.salesperson_person_id,
             count(*) AS invoice_count, CAST(sum(coalesce(t.total, 0)) AS DECIMAL(38,2)) AS total_amount
      FROM invoices i LEFT JOIN t USING (invoice_id) GROUP BY 1, 2)
SELECT g.sale_month, g.salesperson_person_id, p.full_name AS salesperson_name, g.invoice_count, g.total_amount,
       CAST(rank() OVER (PARTITION BY g.sale_month ORDER BY g.total_amount DESC) AS INTEGER) AS sales_rank
FROM g LEFT JOIN people p ON p.person_id = g.salesperson_person_id
"""


def salesperson_monthly_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, each salesperson's invoice count and sales, ranked within the month (ties share)."""
    per_invoice = invoice_line_totals(invoice_lines_by_invoice(spark, tables_dir)).select("invoice_id", "invoice_total")
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "salesperson_person_id", "invoice_date")
    grouped = invoices.join(per_invoice, "invoice_id", "left").groupBy(
        F.trunc("invoice_date", "month").alias("sale_month"), "salesperson_person_id"
    ).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum(F.coalesce(F.col("invoice_total"), F.lit(0).cast(MONEY_SUM))).cast(MONEY_SUM).alias("total_amount"),
    )
    ranked = grouped.withColumn(
        "sales_rank", F.rank().over(W.partitionBy("sale_month").orderBy(F.col("total_amount").desc())).cast("int")
    )
    people = read_table(spark, tables_dir, "people", "person_id", "full_name")
    return ranked.join(people, ranked.salesperson_person_id == people.person_id, "left").select(
        "sale_month", "salesperson_person_id", F.col("full_name").alias("salesperson_name"),
        "invoice_count", "total_amount", "sales_rank",
    )


STOCK_ITEM_SALES_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, quantity, unit_price FROM invoice_lines),
g AS (SELECT l.stock_item_id, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
             CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS total_amount, count(*) AS line_count,
             min(i.invoice_date) AS first_sale_date, max(i.invoice_date) AS last_sale_date
      FROM l JOIN invoices i USING (invoice_id) GROUP BY 1),
s AS (SELECT sum(total_amount) AS grand FROM g SEMI JOIN stock_items USING (stock_item_id))
SELECT si.stock_item_id, si.stock_item_name, g.total_quantity, g.total_amount,
       CAST(coalesce(g.line_count, 0) AS BIGINT) AS line_count, g.first_sale_date, g.last_sale_date,
       CAST(g.total_amount AS DOUBLE) / CAST(s.grand AS DOUBLE) AS revenue_share
FROM stock_items si LEFT JOIN g USING (stock_item_id) CROSS JOIN s
"""


def stock_item_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock item, lifetime quantity, revenue, lines, first and last sale, and revenue share.

    Shares are of the sales of all items in ``stock_items``, so they add up to 1.
    """
    lines = invoice_lines_by_invoice(spark, tables_dir, "stock_item_id")
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "invoice_date")
    per_item = lines.join(invoices, "invoice_id").groupBy("stock_item_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum("amount").alias("total_amount"),
        F.count(F.lit(1)).alias("line_count"),
        F.min("invoice_date").alias("first_sale_date"),
        F.max("invoice_date").alias("last_sale_date"),
    )
    items = read_table(spark, tables_dir, "stock_items", "stock_item_id", "stock_item_name")
    grand = per_item.join(items, "stock_item_id", "left_semi").agg(F.sum("total_amount").cast("double")).scalar()
    return items.join(per_item, "stock_item_id", "left").select(
        "stock_item_id",
        "stock_item_name",
        "total_quantity",
        "total_amount",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        "first_sale_date",
        "last_sale_date",
        (F.col("total_amount").cast("double") / grand).alias("revenue_share"),
    )


__all__ = [
    "monthly_sales",
    "monthly_sales_over_threshold",
    "monthly_low_volume_items",
    "invoice_month_spine",
    "monthly_totals_gap_filled",
    "monthly_low_volume_items_gap_filled",
    "invoice_running_totals",
    "monthly_cumulative_sales",
    "top_items_per_month",
    "salesperson_monthly_leaderboard",
    "stock_item_sales_summary",
]


REGIONAL_SALES_ROLLUP_SQL = """
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
s AS (SELECT year(i.invoice_date) AS y, i.customer_id, ci.city_id, ci.city_name, ci.state_province_code, ci.state_province_name,
             ci.country_id, ci.country_name, il.quantity * il.unit_price AS amount
      FROM il JOIN invoices i USING (invoice_id) LEFT JOIN customers c ON c.customer_id = i.customer_id
      LEFT JOIN cities ci ON ci.city_id = c.delivery_city_id),
p AS (SELECT * FROM s WHERE y IS NOT NULL UNION ALL SELECT * REPLACE (NULL AS y) FROM s)
SELECT CAST(y AS INTEGER) AS sale_year,
       CASE grouping(country_id, state_province_code, city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country_id, state_province_code, city_id,
       CASE grouping(country_id, state_province_code, city_id) WHEN 0 THEN min(city_name) WHEN 1 THEN min(state_province_name)
            WHEN 3 THEN min(country_name) END AS place_name,
       count(DISTINCT customer_id) AS buyer_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM p GROUP BY GROUPING SETS ((y, country_id, state_province_code, city_id), (y, country_id, state_province_code), (y, country_id), (y))
"""


def regional_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and buyers by city, state, country and in total, for each year and (year NULL) for all years.

    Lines are summed to one row per customer and year, and these to one per customer, before the place is
    looked up. Each customer then stands once in every period, so buyers are counted without a distinct
    count. Customers whose city isn't known form a place of their own, with NULL keys, on each level.
    """
    totals = invoice_line_totals(invoice_lines_by_invoice(spark, tables_dir)).select("invoice_id", "invoice_total")
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "customer_id", "invoice_date")
    yearly = totals.join(invoices, "invoice_id").groupBy(F.year("invoice_date").alias("sale_year"), "customer_id").agg(money_sum("invoice_total").alias("amount"))
    overall = yearly.groupBy("customer_id").agg(money_sum("amount").alias("amount")).withColumn("sale_year", F.lit(None).cast("int"))
    customers = read_table(spark, tables_dir, "customers", "customer_id", "delivery_city_id")
    cities = read_table(spark, tables_dir, "cities", "city_id", "city_name", "state_province_code", "state_province_name", "country_id", "country_name")
    placed = (
        yearly.where("sale_year IS NOT NULL").unionByName(overall)
        .join(customers, "customer_id", "left")
        .join(cities, F.col("delivery_city_id") == F.col("city_id"), "left")
    )
    year, country, state, city = (F.col(c) for c in ("sale_year", "country_id", "state_province_code", "city_id"))
    level = F.when(F.grouping("city_id") == 0, "city").when(F.grouping("state_province_code") == 0, "state").when(F.grouping("country_id") == 0, "country").otherwise("total")
    sums = placed.groupingSets([[year, country, state, city], [year, country, state], [year, country], [year]], year, country, state, city).agg(
        level.alias("level"), F.min("city_name").alias("_city"), F.min("state_province_name").alias("_state"), F.min("country_name").alias("_country"),
        F.count(F.lit(1)).alias("buyer_count"), money_sum("amount").alias("total_amount"),
    )
    name = F.when(F.col("level") == "city", F.col("_city")).when(F.col("level") == "state", F.col("_state")).when(F.col("level") == "country", F.col("_country"))
    return sums.select("sale_year", "level", "country_id", "state_province_code", "city_id", name.alias("place_name"), "buyer_count", "total_amount")
