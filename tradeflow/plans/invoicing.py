"""Invoice and customer reports: invoice totals, large invoices, last sales, fulfilment, price ranks.

Hot keys are expected (one customer can hold a large share of all lines), so per-customer and
per-salesperson answers are computed with aggregations, which combine partially before the shuffle,
rather than with windows that would sort a hot customer's lines in one task. Where a window is
used, it runs on already-aggregated rows or under a rank filter that Spark turns into a per-task
group limit.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradeflow.functions.money import MONEY_SUM, line_amount, mean_half_up, money_sum
from tradeflow.operators.ordering import global_row_number, top_n_with_ties
from tradeflow.plans.common import invoice_line_totals, invoice_lines, invoice_lines_by_invoice, order_lines_by_order
from tradeflow.sources.tables import read_table

log = logging.getLogger(__name__)

INVOICE_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
t AS (SELECT invoice_id, count(*) AS n, sum(quantity * unit_price) AS total FROM l GROUP BY 1)
SELECT i.invoice_id, i.customer_id, i.invoice_date, CAST(coalesce(t.n, 0) AS BIGINT) AS line_count,
       CAST(t.total AS DECIMAL(38,2)) AS invoice_total
FROM invoices i LEFT JOIN t USING (invoice_id)
"""


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice with its distinct line count and the exact total of its lines."""
    per_invoice = invoice_line_totals(invoice_lines_by_invoice(spark, tables_dir))
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "customer_id", "invoice_date")
    return invoices.join(per_invoice, "invoice_id", "left").select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        "invoice_total",
    )


LARGE_INVOICES_REPORT_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
t AS (SELECT invoice_id, sum(quantity * unit_price) AS total FROM l GROUP BY 1),
k AS (SELECT i.invoice_id, i.invoice_date, i.salesperson_person_id, i.order_id, t.total
      FROM invoices i JOIN t USING (invoice_id) WHERE t.total > 27000),
ol AS (SELECT DISTINCT order_line_id, order_id, picked_quantity, unit_price FROM order_lines),
p AS (SELECT o.order_id, sum(ol.picked_quantity * ol.unit_price) AS picked
      FROM customer_orders o JOIN ol USING (order_id) WHERE o.picking_completed_when IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k.total DESC, k.invoice_id) AS BIGINT) AS position, k.invoice_id, k.invoice_date,
       pe.full_name AS salesperson_name, CAST(k.total AS DECIMAL(38,2)) AS invoice_total,
       CAST(p.picked AS DECIMAL(38,2)) AS picked_total
FROM k LEFT JOIN people pe ON pe.person_id = k.salesperson_person_id LEFT JOIN p USING (order_id)
"""


def large_invoices_report(spark: SparkSession, tables_dir: str, threshold: float = 27_000) -> DataFrame:
    """Invoices over ``threshold`` with salesperson, total and the picked value of their order.

    The picked value counts only when the order exists and its picking is complete. Positions rank
    by total, largest first, ties by invoice id, numbered without a single-task window.
    """
    per_invoice = invoice_line_totals(invoice_lines_by_invoice(spark, tables_dir)).select("invoice_id", "invoice_total")
    invoices = read_table(
        spark, tables_dir, "invoices", "invoice_id", "invoice_date", "salesperson_person_id", "order_id"
    )
    kept = invoices.join(per_invoice.where(F.col("invoice_total") > F.lit(threshold)), "invoice_id")

    orders = read_table(spark, tables_dir, "customer_orders", "order_id", "picking_completed_when").where(
        F.col("picking_completed_when").isNotNull()
    )
    wanted = kept.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    # Only the lines of the kept invoices' picked orders are de-duplicated and summed.
    picked = (
        read_table(spark, tables_dir, "order_lines", "order_line_id", "order_id", "picked_quantity", "unit_price")
        .join(wanted, "order_id", "left_semi")
        .join(orders, "order_id", "left_semi")
        .dropDuplicates(["order_id", "order_line_id"])
        .groupBy("order_id")
        .agg(money_sum(line_amount("picked_quantity", "unit_price")).alias("picked_total"))
    )
    people = read_table(spark, tables_dir, "people", "person_id", "full_name")
    report = (
        kept.join(people, kept.salesperson_person_id == people.person_id, "left")
        .join(picked, "order_id", "left")
        .select("invoice_id", "invoice_date", F.col("full_name").alias("salesperson_name"), "invoice_total", "picked_total")
    )
    numbered = global_row_number(report, [F.col("invoice_total").desc(), F.col("invoice_id").asc()], "position")
    return numbered.select(
        F.col("position").cast("bigint"), "invoice_id", "invoice_date", "salesperson_name", "invoice_total", "picked_total"
    )


LARGEST_INVOICE_CUSTOMER_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
t AS (SELECT i.invoice_id, i.customer_id, sum(l.quantity * l.unit_price) AS total
      FROM l JOIN invoices i USING (invoice_id) GROUP BY 1, 2),
b AS (SELECT * FROM t WHERE total IS NOT NULL ORDER BY total DESC, invoice_id LIMIT 1)
SELECT b.customer_id, b.invoice_id, CAST(b.total AS DECIMAL(38,2)) AS invoice_total FROM (SELECT 1) d LEFT JOIN b ON true
"""


def largest_invoice_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one row: the customer, invoice and total of the single largest invoice.

    Ties go to the smaller invoice id; all three are NULL when there is no invoice line. A global
    ``max_by`` combines partially in every task, so no task sees more than its own invoices.
    """
    per_invoice = invoice_line_totals(invoice_lines_by_invoice(spark, tables_dir)).select("invoice_id", "invoice_total")
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "customer_id")
    totals = per_invoice.join(invoices, "invoice_id").where(F.col("invoice_total").isNotNull())
    best = totals.agg(
        F.max_by(
            F.struct("customer_id", "invoice_id", "invoice_total"),
            F.struct(F.col("invoice_total"), (-F.col("invoice_id")).alias("tie")),
        ).alias("best")
    )
    return best.select("best.customer_id", "best.invoice_id", "best.invoice_total")


CUSTOMER_INVOICE_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines)
SELECT i.customer_id, i.invoice_id, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS invoice_total
FROM invoices i JOIN l USING (invoice_id)
WHERE i.customer_id = 2 AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = 2)
GROUP BY 1, 2
"""


def customer_invoice_totals(spark: SparkSession, tables_dir: str, customer_id: int = 2) -> DataFrame:
    """One total per invoice of one customer; no rows, and a logged message, for an unknown id."""
    customers = read_table(spark, tables_dir, "customers", "customer_id").where(F.col("customer_id") == customer_id)
    if customers.limit(1).count() == 0:
        log.warning("customer %s is unknown; no invoice totals", customer_id)
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "customer_id").where(
        F.col("customer_id") == customer_id
    )
    mine = invoices.join(customers, "customer_id", "left_semi")
    lines = invoice_lines(spark, tables_dir, of_invoices=mine)
    per_invoice = invoice_line_totals(lines).select("invoice_id", "invoice_total")
    return mine.join(per_invoice, "invoice_id").select("customer_id", "invoice_id", "invoice_total")


SALESPERSON_LAST_SALE_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
t AS (SELECT invoice_id, sum(quantity * unit_price) AS total FROM l GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY salesperson_person_id ORDER BY invoice_date DESC, invoice_id DESC) AS rn
      FROM invoices)
SELECT r.salesperson_person_id, p.full_name AS salesperson_name, r.invoice_id, r.customer_id, c.customer_name,
       r.invoice_date, CAST(t.total AS DECIMAL(38,2)) AS invoice_amount
FROM r LEFT JOIN t USING (invoice_id) LEFT JOIN people p ON p.person_id = r.salesperson_person_id
LEFT JOIN customers c ON c.customer_id = r.customer_id
WHERE r.rn = 1
"""


def salesperson_last_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each salesperson's last invoice (latest date, then largest id) with customer and amount.

    All fields come from that one invoice. The last invoice is a ``max_by`` aggregation, and only
    the lines of the chosen invoices are summed.
    """
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "customer_id", "salesperson_person_id", "invoice_date")
    last = invoices.groupBy("salesperson_person_id").agg(
        F.max_by(
            F.struct("invoice_id", "customer_id", "invoice_date"), F.struct("invoice_date", "invoice_id")
        ).alias("last")
    ).select("salesperson_person_id", "last.invoice_id", "last.customer_id", "last.invoice_date")
    lines = invoice_lines(spark, tables_dir, of_invoices=last)
    amounts = invoice_line_totals(lines).select("invoice_id", F.col("invoice_total").alias("invoice_amount"))
    people = read_table(spark, tables_dir, "people", "person_id", "full_name")
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name")
    return (
        last.join(amounts, "invoice_id", "left")
        .join(people, last.salesperson_person_id == people.person_id, "left")
        .join(customers, "customer_id", "left")
        .select(
            "salesperson_person_id", F.col("full_name").alias("salesperson_name"), "invoice_id", "customer_id",
            "customer_name", "invoice_date", "invoice_amount",
        )
    )


ORDER_FULFILMENT_STATUS_SQL = """
WITH ol AS (SELECT DISTINCT order_line_id, order_id, quantity, picked_quantity, unit_price FROM order_lines),
oa AS (SELECT order_id, sum(quantity * unit_price) AS ordered, sum(picked_quantity * unit_price) AS picked FROM ol GROUP BY 1),
l AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
t AS (SELECT invoice_id, sum(quantity * unit_price) AS total FROM l GROUP BY 1),
ia AS (SELECT i.order_id, count(*) AS n, sum(t.total) AS invoiced
       FROM invoices i LEFT JOIN t USING (invoice_id) WHERE i.order_id IS NOT NULL GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_date, CAST(oa.ordered AS DECIMAL(38,2)) AS ordered_amount,
       CAST(oa.picked AS DECIMAL(38,2)) AS picked_amount, o.picking_completed_when IS NOT NULL AS is_picked,
       CAST(coalesce(ia.n, 0) AS BIGINT) AS invoice_count, CAST(ia.invoiced AS DECIMAL(38,2)) AS invoiced_amount
FROM customer_orders o LEFT JOIN oa USING (order_id) LEFT JOIN ia USING (order_id)
"""


def order_fulfilment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: ordered and picked value, picking state, invoice count and invoiced value."""
    ordered = order_lines_by_order(spark, tables_dir, "quantity", "picked_quantity", "unit_price").groupBy("order_id").agg(
        money_sum(line_amount("quantity", "unit_price")).alias("ordered_amount"),
        money_sum(line_amount("picked_quantity", "unit_price")).alias("picked_amount"),
    )
    per_invoice = invoice_line_totals(invoice_lines_by_invoice(spark, tables_dir)).select("invoice_id", "invoice_total")
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "order_id").where(F.col("order_id").isNotNull())
    invoiced = invoices.join(per_invoice, "invoice_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("invoice_count"), money_sum("invoice_total").alias("invoiced_amount")
    )
    orders = read_table(spark, tables_dir, "customer_orders", "order_id", "customer_id", "order_date", "picking_completed_when")
    return orders.join(ordered, "order_id", "left").join(invoiced, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "ordered_amount",
        "picked_amount",
        F.col("picking_completed_when").isNotNull().alias("is_picked"),
        F.coalesce(F.col("invoice_count"), F.lit(0)).cast("bigint").alias("invoice_count"),
        "invoiced_amount",
    )


CUSTOMER_ITEM_LAST_PURCHASE_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id FROM invoice_lines)
SELECT i.customer_id, l.stock_item_id, min(i.invoice_date) AS first_purchase_date,
       max(i.invoice_date) AS last_purchase_date, CAST(count(*) AS BIGINT) AS line_count
FROM l JOIN invoices i USING (invoice_id) GROUP BY 1, 2
"""


def customer_item_last_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and item bought: first and latest invoice date and the number of distinct lines."""
    lines = invoice_lines_by_invoice(spark, tables_dir, "stock_item_id")
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "customer_id", "invoice_date")
    return lines.join(invoices, "invoice_id").groupBy("customer_id", "stock_item_id").agg(
        F.min("invoice_date").alias("first_purchase_date"),
        F.max("invoice_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("line_count"),
    )


CUSTOMER_TOP_TWO_PRICES_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, unit_price FROM invoice_lines),
j AS (SELECT i.customer_id, l.stock_item_id, l.unit_price, i.invoice_date
      FROM l JOIN invoices i USING (invoice_id) WHERE l.unit_price IS NOT NULL),
pairs AS (SELECT DISTINCT customer_id, stock_item_id, unit_price FROM j),
rk AS (SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY unit_price DESC) AS r FROM pairs),
lp AS (SELECT customer_id, stock_item_id, max(invoice_date) AS d FROM j GROUP BY 1, 2)
SELECT rk.customer_id, c.customer_name, rk.stock_item_id, rk.unit_price, CAST(rk.r AS INTEGER) AS price_rank,
       lp.d AS last_purchase_date
FROM rk JOIN lp USING (customer_id, stock_item_id) LEFT JOIN customers c USING (customer_id)
WHERE rk.r <= 2
"""


def customer_top_two_prices(spark: SparkSession, tables_dir: str, ranks: int = 2) -> DataFrame:
    """Per customer, the distinct (item, price) pairs in the ``ranks`` highest price ranks (ties kept).

    Prices are ranked densely per customer. The rank filter is planned as a group limit that runs
    in every task before the shuffle, keeping only rows within the top ranks of each customer there,
    so a customer with a large share of all lines sends only those rows to one task.
    """
    lines = invoice_lines_by_invoice(spark, tables_dir, "stock_item_id").where(F.col("unit_price").isNotNull())
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "customer_id", "invoice_date")
    bought = lines.join(invoices, "invoice_id")
    latest = bought.groupBy("customer_id", "stock_item_id").agg(F.max("invoice_date").alias("last_purchase_date"))
    pairs = bought.select("customer_id", "stock_item_id", "unit_price").distinct()
    rank = F.dense_rank().over(W.partitionBy("customer_id").orderBy(F.col("unit_price").desc()))
    top = pairs.withColumn("price_rank", rank.cast("int")).where(F.col("price_rank") <= ranks)
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name")
    return (
        top.join(latest, ["customer_id", "stock_item_id"])
        .join(customers, "customer_id", "left")
        .select("customer_id", "customer_name", "stock_item_id", "unit_price", "price_rank", "last_purchase_date")
    )


CUSTOMER_TWO_DEAREST_PURCHASES_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id FROM invoice_lines),
j AS (SELECT i.customer_id, l.invoice_line_id, l.stock_item_id, s.stock_item_name, s.unit_price, i.invoice_date
      FROM l JOIN invoices i USING (invoice_id) JOIN stock_items s USING (stock_item_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY unit_price DESC, invoice_line_id) AS rn FROM j)
SELECT c.customer_id, c.customer_name, r.invoice_line_id, r.stock_item_id, r.stock_item_name, r.unit_price, r.invoice_date
FROM customers c LEFT JOIN r ON r.customer_id = c.customer_id AND r.rn <= 2
"""


def customer_two_dearest_purchases(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Every customer with up to ``n`` purchase lines of the highest list price; one empty row if none.

    Lines are ranked by the item's list price, then line id. The rank filter is planned as a group
    limit that keeps at most ``n`` rows per customer in each task before the shuffle.
    """
    lines = invoice_lines_by_invoice(spark, tables_dir, "stock_item_id").select(
        "invoice_line_id", "invoice_id", "stock_item_id"
    )
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "customer_id", "invoice_date")
    items = read_table(spark, tables_dir, "stock_items", "stock_item_id", "stock_item_name", "unit_price")
    bought = lines.join(invoices, "invoice_id").join(items, "stock_item_id")
    order = W.partitionBy("customer_id").orderBy(F.col("unit_price").desc(), F.col("invoice_line_id").asc())
    top = bought.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n).drop("_rn")
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name")
    return customers.join(top, "customer_id", "left").select(
        "customer_id", "customer_name", "invoice_line_id", "stock_item_id", "stock_item_name", "unit_price", "invoice_date"
    )


DEAREST_ITEMS_DELIVERY_CITIES_SQL = """
WITH d AS (SELECT stock_item_id FROM (SELECT stock_item_id, rank() OVER (ORDER BY unit_price DESC) AS r FROM stock_items)
           WHERE r <= 3),
l AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id FROM invoice_lines)
SELECT l.invoice_line_id, ci.city_id, ci.city_name, p.full_name AS packed_by_person, l.stock_item_id
FROM l JOIN d USING (stock_item_id) JOIN invoices i USING (invoice_id)
JOIN customers c ON c.customer_id = i.customer_id JOIN cities ci ON ci.city_id = c.delivery_city_id
JOIN people p ON p.person_id = i.packed_by_person_id
"""


def dearest_items_delivery_cities(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Delivery cities and packers of invoice lines for the ``n`` dearest items, ties with the n-th kept."""
    items = read_table(spark, tables_dir, "stock_items", "stock_item_id", "unit_price")
    dear = top_n_with_ties(items, "unit_price", n).select("stock_item_id")
    lines = (
        read_table(spark, tables_dir, "invoice_lines", "invoice_line_id", "invoice_id", "stock_item_id")
        .join(dear, "stock_item_id", "left_semi")
        .dropDuplicates(["invoice_line_id"])
    )
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "customer_id", "packed_by_person_id")
    customers = read_table(spark, tables_dir, "customers", "customer_id", "delivery_city_id")
    cities = read_table(spark, tables_dir, "cities", "city_id", "city_name")
    people = read_table(spark, tables_dir, "people", "person_id", "full_name")
    return (
        lines.join(invoices, "invoice_id")
        .join(customers, "customer_id")
        .join(cities, F.col("delivery_city_id") == F.col("city_id"))
        .join(people, F.col("packed_by_person_id") == F.col("person_id"))
        .select("invoice_line_id", "city_id", "city_name", F.col("full_name").alias("packed_by_person"), "stock_item_id")
    )


CUSTOMER_AVG_ORDER_LINE_AMOUNT_SQL = """
WITH ol AS (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM order_lines),
a AS (SELECT o.customer_id, CAST(sum(ol.quantity * ol.unit_price) * 100 AS HUGEINT) AS s, count(ol.unit_price) AS c
      FROM ol JOIN customer_orders o USING (order_id) GROUP BY 1)
SELECT c.customer_id,
       CAST(CASE WHEN a.c > 0 THEN CAST(sign(a.s) * ((abs(a.s) * 20000 + a.c) // (2 * a.c)) AS DECIMAL(38,0)) * 0.000001 END
            AS DECIMAL(18,6)) AS avg_line_amount
FROM customers c LEFT JOIN a USING (customer_id)
"""


def customer_avg_order_line_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every customer, the mean of quantity x unit price over their priced order lines.

    Lines are summed per order first, so the join to orders carries one row per order.
    """
    per_order = (
        order_lines_by_order(spark, tables_dir, "quantity", "unit_price")
        .withColumn("amount", line_amount())
        .groupBy("order_id")
        .agg(money_sum("amount").alias("s"), F.count("amount").alias("c"))
    )
    orders = read_table(spark, tables_dir, "customer_orders", "order_id", "customer_id")
    per_customer = per_order.join(orders, "order_id").groupBy("customer_id").agg(
        F.sum("s").cast(MONEY_SUM).alias("s"), F.sum("c").alias("c")
    )
    customers = read_table(spark, tables_dir, "customers", "customer_id")
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id", mean_half_up("s", "c", precision=18).alias("avg_line_amount")
    )
