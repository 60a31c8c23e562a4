"""Filters, joins and paging over orders, purchase orders, suppliers and people.

Filters are written on raw columns so they reach the Parquet scan; "no matching row" questions are
anti joins and "has a matching row" questions semi joins, which Spark plans as hash or sort-merge
joins (or broadcasts, when the runtime size of a side is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.dates import format_dmy, long_date_ru, month_name_ru, third_of_year
from tradeflow.functions.money import mean_half_up
from tradeflow.operators.dedup import drop_resent
from tradeflow.operators.ordering import paginate
from tradeflow.operators.subqueries import equal_to_minimum, exists_in, not_exists
from tradeflow.plans.common import order_lines, order_lines_by_order
from tradeflow.sources.tables import read_table

AIR_FREIGHT_PURCHASE_ORDERS_SQL = """
SELECT po.purchase_order_id, po.delivery_method, po.expected_delivery_date, s.supplier_name, p.full_name AS contact_person
FROM purchase_orders po JOIN suppliers s USING (supplier_id)
LEFT JOIN people p ON p.person_id = s.primary_contact_person_id
WHERE po.expected_delivery_date BETWEEN DATE '2013-01-01' AND DATE '2013-01-31'
  AND lower(trim(po.delivery_method)) IN ('air freight', 'refrigerated air freight')
  AND po.is_order_finalized
"""


def air_freight_purchase_orders(
    spark: SparkSession,
    tables_dir: str,
    date_from: str = "2013-01-01",
    date_to: str = "2013-01-31",
    methods: tuple[str, ...] = ("Air Freight", "Refrigerated Air Freight"),
) -> DataFrame:
    """Finalised purchase orders due in a date range by one of ``methods``, with supplier and contact.

    A method matches when equal after trimming blanks and ignoring case. The contact is the
    supplier's primary contact person (NULL if unknown).
    """
    wanted = [m.strip().lower() for m in methods]
    po = read_table(
        spark, tables_dir, "purchase_orders",
        "purchase_order_id", "supplier_id", "delivery_method", "expected_delivery_date", "is_order_finalized",
    ).where(
        F.col("expected_delivery_date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))
        & F.col("is_order_finalized")
        & F.lower(F.trim(F.col("delivery_method"))).isin(wanted)
    )
    suppliers = read_table(spark, tables_dir, "suppliers", "supplier_id", "supplier_name", "primary_contact_person_id")
    people = read_table(spark, tables_dir, "people", "person_id", "full_name")
    return (
        po.join(suppliers, "supplier_id")
        .join(people, F.col("primary_contact_person_id") == F.col("person_id"), "left")
        .select(
            "purchase_order_id", "delivery_method", "expected_delivery_date", "supplier_name",
            F.col("full_name").alias("contact_person"),
        )
    )


LATEST_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o.order_date DESC, o.order_id DESC) AS INTEGER) AS position,
       o.order_id, o.order_date, c.customer_name, p.full_name AS salesperson_name
FROM customer_orders o JOIN customers c USING (customer_id) JOIN people p ON p.person_id = o.salesperson_person_id
ORDER BY o.order_date DESC, o.order_id DESC LIMIT 10
"""


def latest_orders(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent orders (date, then id, descending) with customer and salesperson names."""
    orders = read_table(spark, tables_dir, "customer_orders", "order_id", "customer_id", "salesperson_person_id", "order_date")
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name")
    people = read_table(spark, tables_dir, "people", "person_id", "full_name")
    joined = orders.join(customers, "customer_id").join(people, F.col("salesperson_person_id") == F.col("person_id"))
    page = paginate(joined, [F.col("order_date").desc(), F.col("order_id").desc()], 0, n)
    return page.select(
        F.col("position").cast("int"), "order_id", "order_date", "customer_name",
        F.col("full_name").alias("salesperson_name"),
    )


STOCK_ITEM_BUYERS_SQL = """
WITH ol AS (SELECT DISTINCT order_line_id, order_id, stock_item_id FROM order_lines)
SELECT ol.order_line_id, c.customer_id, c.customer_name, c.phone_number
FROM ol JOIN stock_items s USING (stock_item_id) JOIN customer_orders o USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
WHERE s.stock_item_name = 'Urgent-dispatch shipping tape (Brown) 48mm #1'
"""


def stock_item_buyers(
    spark: SparkSession, tables_dir: str, item_name: str = "Urgent-dispatch shipping tape (Brown) 48mm #1"
) -> DataFrame:
    """Customers who ordered the item named exactly ``item_name``, one row per order line."""
    items = read_table(spark, tables_dir, "stock_items", "stock_item_id", "stock_item_name").where(
        F.col("stock_item_name") == item_name
    )
    lines = drop_resent(
        exists_in(read_table(spark, tables_dir, "order_lines", "order_line_id", "order_id", "stock_item_id"), items, "stock_item_id"),
        "order_line_id",
    )
    orders = read_table(spark, tables_dir, "customer_orders", "order_id", "customer_id")
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name", "phone_number")
    return lines.join(orders, "order_id").join(customers, "customer_id").select(
        "order_line_id", "customer_id", "customer_name", "phone_number"
    )


IDLE_SALESPEOPLE_ON_DAY_SQL = """
SELECT p.person_id, p.full_name FROM people p
WHERE p.is_salesperson AND NOT EXISTS (
  SELECT 1 FROM invoices i WHERE i.salesperson_person_id = p.person_id AND i.invoice_date = DATE '2015-07-04')
"""


def idle_salespeople_on_day(spark: SparkSession, tables_dir: str, day: str = "2015-07-04") -> DataFrame:
    """Salespeople who issued no invoice dated ``day``."""
    people = read_table(spark, tables_dir, "people", "person_id", "full_name", "is_salesperson").where(
        F.col("is_salesperson")
    )
    that_day = read_table(spark, tables_dir, "invoices", "salesperson_person_id", "invoice_date").where(
        F.col("invoice_date") == F.lit(day).cast("date")
    )
    return not_exists(people, that_day, F.col("person_id") == F.col("salesperson_person_id")).select(
        "person_id", "full_name"
    )


SUPPLIERS_WITHOUT_PURCHASE_ORDERS_SQL = """
SELECT s.supplier_id, s.supplier_name FROM suppliers s
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders po WHERE po.supplier_id = s.supplier_id)
"""


def suppliers_without_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers with no purchase order at all."""
    suppliers = read_table(spark, tables_dir, "suppliers", "supplier_id", "supplier_name")
    po = read_table(spark, tables_dir, "purchase_orders", "supplier_id")
    return not_exists(suppliers, po, "supplier_id")


SUPPLIER_PURCHASE_LEAD_TIMES_SQL = """
WITH p AS (SELECT supplier_id, lower(trim(delivery_method)) AS delivery_method, expected_delivery_date - order_date AS days
           FROM purchase_orders),
g AS (SELECT supplier_id, delivery_method, count(*) AS order_count, count(*) - count(days) AS undated_count,
             min(days) AS min_lead_days, max(days) AS max_lead_days, CAST(sum(days) AS HUGEINT) AS s, count(days) AS c
      FROM p GROUP BY 1, 2)
SELECT g.supplier_id, g.delivery_method, s.supplier_name, g.order_count, g.undated_count, g.min_lead_days, g.max_lead_days,
       CAST(CASE WHEN g.c > 0 THEN CAST(sign(g.s) * ((abs(g.s) * 2000000 + g.c) // (2 * g.c)) AS DECIMAL(38,0)) * 0.000001 END
            AS DECIMAL(18,6)) AS avg_lead_days
FROM g LEFT JOIN suppliers s USING (supplier_id)
"""


def supplier_purchase_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier and delivery method: days from ordering to expected delivery of purchase orders.

    Methods are the same when equal after trimming blanks and ignoring case. Orders without an
    expected date are counted in ``undated_count`` and left out of the other measures.
    """
    days = F.date_diff("expected_delivery_date", "order_date")
    po = read_table(spark, tables_dir, "purchase_orders", "supplier_id", "delivery_method", "order_date", "expected_delivery_date")
    grouped = po.groupBy("supplier_id", F.lower(F.trim("delivery_method")).alias("delivery_method")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(days.isNull()).alias("undated_count"),
        F.min(days).alias("min_lead_days"),
        F.max(days).alias("max_lead_days"),
        mean_half_up(F.sum(days), F.count(days), 18).alias("avg_lead_days"),
    )
    suppliers = read_table(spark, tables_dir, "suppliers", "supplier_id", "supplier_name")
    return grouped.join(suppliers, "supplier_id", "left").select(
        "supplier_id", "delivery_method", "supplier_name", "order_count", "undated_count",
        "min_lead_days", "max_lead_days", "avg_lead_days",
    )


CUSTOMERS_NEVER_DISCOUNTED_SQL = """
WITH l AS (SELECT DISTINCT order_line_id, order_id, stock_item_id, unit_price FROM order_lines),
d AS (SELECT o.customer_id, l.unit_price, s.unit_price AS list_price
      FROM l JOIN customer_orders o USING (order_id) JOIN stock_items s ON s.stock_item_id = l.stock_item_id)
SELECT c.customer_id, c.customer_name, (SELECT count(*) FROM d WHERE d.customer_id = c.customer_id) AS line_count
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.customer_id = c.customer_id AND (d.unit_price IS NULL OR d.unit_price < d.list_price))
"""


def customers_never_discounted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers all of whose order lines are priced at or above the item's present list price.

    A line without a price leaves that unknown and drops its customer; customers without lines stay.
    Lines are reduced to the lowest price per customer and item before they meet the list prices, so
    a best seller has one row a customer there.
    """
    lines = order_lines_by_order(spark, tables_dir, "stock_item_id", "unit_price")
    orders = read_table(spark, tables_dir, "customer_orders", "order_id", "customer_id")
    paid = lines.join(orders, "order_id").groupBy("customer_id", "stock_item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("unit_price").alias("_priced"), F.min("unit_price").alias("_lowest")
    )
    items = read_table(spark, tables_dir, "stock_items", "stock_item_id", "unit_price")
    full_price = (F.col("_priced") == F.col("_n")) & (F.col("unit_price") <= F.col("_lowest"))
    per_customer = paid.join(items, "stock_item_id").groupBy("customer_id").agg(
        F.sum("_n").alias("_lines"), F.bool_and(F.coalesce(full_price, F.lit(False))).alias("_full_price")
    )
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name")
    return customers.join(per_customer, "customer_id", "left").where(F.coalesce("_full_price", F.lit(True))).select(
        "customer_id", "customer_name", F.coalesce("_lines", F.lit(0)).cast("bigint").alias("line_count")
    )


CHEAPEST_STOCK_ITEMS_SQL = """
SELECT stock_item_id, stock_item_name, unit_price FROM stock_items
WHERE unit_price = (SELECT min(unit_price) FROM stock_items)
"""


def cheapest_stock_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock items priced at the lowest unit price of all items, ties included."""
    items = read_table(spark, tables_dir, "stock_items", "stock_item_id", "stock_item_name", "unit_price")
    return equal_to_minimum(items, "unit_price")


TOP_TRANSACTION_CUSTOMERS_SQL = """
WITH t AS (SELECT DISTINCT customer_transaction_id, customer_id, transaction_amount FROM customer_transactions),
top5 AS (SELECT customer_id FROM t ORDER BY transaction_amount DESC, customer_transaction_id LIMIT 5)
SELECT c.customer_id, c.customer_name FROM customers c WHERE c.customer_id IN (SELECT customer_id FROM top5)
"""


def top_transaction_customers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Customers behind the ``n`` largest transactions (amount descending, then id); at most ``n`` rows."""
    tx = drop_resent(
        read_table(spark, tables_dir, "customer_transactions", "customer_transaction_id", "customer_id", "transaction_amount"),
        "customer_transaction_id",
    )
    top = tx.orderBy(F.col("transaction_amount").desc_nulls_last(), F.col("customer_transaction_id").asc()).limit(n)
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name")
    return exists_in(customers, F.broadcast(top.select("customer_id")), "customer_id")


CUSTOMER_ORDERED_ITEM_NAMES_SQL = """
WITH ol AS (SELECT DISTINCT order_line_id, order_id, stock_item_id FROM order_lines)
SELECT DISTINCT c.customer_id, c.customer_name, s.stock_item_name
FROM ol JOIN customer_orders o USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
JOIN stock_items s ON s.stock_item_id = ol.stock_item_id
"""


def customer_ordered_item_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the distinct names of the stock items they ordered."""
    lines = read_table(spark, tables_dir, "order_lines", "order_id", "stock_item_id")
    orders = read_table(spark, tables_dir, "customer_orders", "order_id", "customer_id")
    pairs = lines.join(orders, "order_id").select("customer_id", "stock_item_id").distinct()
    items = read_table(spark, tables_dir, "stock_items", "stock_item_id", "stock_item_name")
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name")
    return (
        pairs.join(items, "stock_item_id")
        .join(customers, "customer_id")
        .select("customer_id", "customer_name", "stock_item_name")
        .distinct()
    )


STOCK_ITEMS_NAME_MATCH_SQL = """
SELECT stock_item_id, stock_item_name FROM stock_items
WHERE contains(lower(stock_item_name), 'urgent') OR starts_with(lower(stock_item_name), 'animal')
"""


def stock_items_name_match(
    spark: SparkSession, tables_dir: str, contains: str = "urgent", prefix: str = "Animal"
) -> DataFrame:
    """Stock items whose name contains ``contains`` or starts with ``prefix``, ignoring case."""
    items = read_table(spark, tables_dir, "stock_items", "stock_item_id", "stock_item_name")
    name = F.lower(F.col("stock_item_name"))
    return items.where(name.contains(contains.lower()) | name.startswith(prefix.lower()))


PICKED_LARGE_ORDER_LINES_SQL = """
WITH ol AS (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM order_lines)
SELECT ol.order_line_id, o.order_id, o.order_date, strftime(o.order_date, '%d.%m.%Y') AS order_date_text,
       CAST(day(o.order_date) AS VARCHAR) || ' ' ||
         ['января','февраля','марта','апреля','мая','июня','июля','августа','сентября','октября','ноября','декабря'][month(o.order_date)]
         || ' ' || CAST(year(o.order_date) AS VARCHAR) || ' г.' AS order_date_long_ru,
       ['январь','февраль','март','апрель','май','июнь','июль','август','сентябрь','октябрь','ноябрь','декабрь'][month(o.order_date)]
         AS month_name_ru,
       CAST(quarter(o.order_date) AS INTEGER) AS quarter, CAST((month(o.order_date) - 1) // 4 + 1 AS INTEGER) AS third_of_year,
       c.customer_name
FROM ol JOIN customer_orders o USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
WHERE (ol.unit_price > 100 OR ol.quantity > 20) AND o.picking_completed_when IS NOT NULL
"""


def picked_large_order_lines(
    spark: SparkSession, tables_dir: str, min_price: float = 100, min_quantity: int = 20
) -> DataFrame:
    """Order lines over ``min_price`` or ``min_quantity`` units on picked orders, with date parts.

    Dates are given as ``dd.MM.yyyy``, as the Russian long date and month name, as the quarter and
    as the four-month third of the year.
    """
    lines = order_lines(
        spark, tables_dir, "quantity", "unit_price",
        where=(F.col("unit_price") > F.lit(min_price)) | (F.col("quantity") > min_quantity),
    )
    orders = read_table(
        spark, tables_dir, "customer_orders", "order_id", "customer_id", "order_date", "picking_completed_when"
    ).where(F.col("picking_completed_when").isNotNull())
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name")
    d = F.col("order_date")
    return lines.join(orders, "order_id").join(customers, "customer_id").select(
        "order_line_id",
        "order_id",
        "order_date",
        format_dmy(d).alias("order_date_text"),
        long_date_ru(d).alias("order_date_long_ru"),
        month_name_ru(d).alias("month_name_ru"),
        F.quarter(d).alias("quarter"),
        third_of_year(d).alias("third_of_year"),
        "customer_name",
    )


PICKED_LARGE_ORDER_LINES_PAGE_SQL = """
WITH ol AS (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM order_lines),
r AS (SELECT ol.order_line_id, o.order_id, o.order_date, CAST(quarter(o.order_date) AS INTEGER) AS quarter,
             CAST((month(o.order_date) - 1) // 4 + 1 AS INTEGER) AS third_of_year, c.customer_name
      FROM ol JOIN customer_orders o USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
      WHERE (ol.unit_price > 100 OR ol.quantity > 20) AND o.picking_completed_when IS NOT NULL),
p AS (SELECT CAST(row_number() OVER (ORDER BY quarter, third_of_year, order_date, order_id, order_line_id) AS BIGINT) AS position, *
      FROM r)
SELECT position, order_line_id, order_id, order_date, quarter, third_of_year, customer_name FROM p
WHERE position BETWEEN 1001 AND 1100
"""


def picked_large_order_lines_page(
    spark: SparkSession, tables_dir: str, offset: int = 1000, size: int = 100
) -> DataFrame:
    """One page of ``picked_large_order_lines`` sorted by quarter, third, date, order and line."""
    rows = picked_large_order_lines(spark, tables_dir)
    order = [F.col(c).asc() for c in ("quarter", "third_of_year", "order_date", "order_id", "order_line_id")]
    page = paginate(rows, order, offset, size)
    return page.select("position", "order_line_id", "order_id", "order_date", "quarter", "third_of_year", "customer_name")
