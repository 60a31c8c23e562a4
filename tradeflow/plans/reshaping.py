"""Cross-tab and list reports: invoice counts pivoted by customer and by category, unpivoted addresses and codes,
and per-city customer lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.dates import format_dmy
from tradeflow.operators.reshape import pivot_counts, unpivot_non_null
from tradeflow.sources.tables import read_table

MONTHLY_INVOICE_COUNTS_PIVOT_SQL = """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       count(*) FILTER (WHERE customer_id = 2) AS customer_2, count(*) FILTER (WHERE customer_id = 3) AS customer_3,
       count(*) FILTER (WHERE customer_id = 4) AS customer_4, count(*) FILTER (WHERE customer_id = 5) AS customer_5,
       count(*) FILTER (WHERE customer_id = 6) AS customer_6
FROM invoices GROUP BY 1
"""


def monthly_invoice_counts_pivot(
    spark: SparkSession, tables_dir: str, customer_ids: tuple[int, ...] = (2, 3, 4, 5, 6)
) -> DataFrame:
    """Invoice counts per invoiced month for the listed customers, one zero-filled column each."""
    invoices = read_table(spark, tables_dir, "invoices", "customer_id", "invoice_date")
    months = invoices.select(F.trunc("invoice_date", "month").alias("invoice_month"), "customer_id")
    return pivot_counts(months, ["invoice_month"], "customer_id", list(customer_ids), [f"customer_{c}" for c in customer_ids])


def monthly_category_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice counts per invoiced month with one column per customer category found in the data.

    A first pass lists the categories, which are few by nature; a new one adds a column. Invoices of
    unknown customers are counted under ``category_unknown``, so each row adds up to all invoices of its month.
    """
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_category_id")
    found = customers.where("customer_category_id is not null").select("customer_category_id").distinct()
    categories = sorted(row.customer_category_id for row in found.collect())
    invoices = read_table(spark, tables_dir, "invoices", "customer_id", "invoice_date").join(customers, "customer_id", "left")
    month = F.trunc("invoice_date", "month").alias("invoice_month")
    labels = [f"category_{c}" for c in categories]
    known = pivot_counts(invoices, [month], "customer_category_id", categories, labels) if categories else invoices.select(month).distinct()
    unknown = invoices.groupBy(month).agg(F.count(F.when(F.col("customer_category_id").isNull(), F.lit(1))).alias("category_unknown"))
    return known.join(unknown, "invoice_month")


def _invoiced_months(invoices: DataFrame) -> DataFrame:
    """The distinct first days of months with at least one invoice (at most one row per month)."""
    return invoices.select(F.trunc("invoice_date", "month").alias("invoice_month")).distinct()


CUSTOMER_MONTH_INVOICE_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month FROM invoices),
n AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month, customer_id, count(*) AS k FROM invoices GROUP BY 1, 2)
SELECT m.invoice_month, strftime(m.invoice_month, '%d.%m.%Y') AS month_label, c.customer_id, c.customer_name,
       CAST(coalesce(n.k, 0) AS BIGINT) AS invoice_count
FROM m CROSS JOIN customers c LEFT JOIN n ON n.invoice_month = m.invoice_month AND n.customer_id = c.customer_id
"""


def customer_month_invoice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice counts for every customer in every invoiced month, zeros included (long-form pivot).

    Each customer row is expanded over the month range by a generator and kept to invoiced months
    with a semi join against the distinct months (one row per month), so no cross join is planned.
    """
    invoices = read_table(spark, tables_dir, "invoices", "customer_id", "invoice_date")
    months = _invoiced_months(invoices)
    bounds = months.agg(F.min("invoice_month").alias("lo"), F.max("invoice_month").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name")
    grid = customers.select(
        "customer_id", "customer_name", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("invoice_month")
    ).join(F.broadcast(months), "invoice_month", "left_semi")
    counts = invoices.groupBy(F.trunc("invoice_date", "month").alias("invoice_month"), "customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return grid.join(counts, ["invoice_month", "customer_id"], "left").select(
        "invoice_month",
        format_dmy("invoice_month").alias("month_label"),
        "customer_id",
        "customer_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("invoice_count"),
    )


CUSTOMER_ADDRESSES_UNPIVOT_SQL = """
SELECT customer_id, customer_name, address_column, address FROM (
  UNPIVOT (SELECT customer_id, customer_name, delivery_address_line1, delivery_address_line2, postal_address_line1,
                  postal_address_line2 FROM customers WHERE starts_with(lower(customer_name), 'harbor'))
  ON delivery_address_line1, delivery_address_line2, postal_address_line1, postal_address_line2
  INTO NAME address_column VALUE address)
"""

ADDRESS_COLUMNS = ("delivery_address_line1", "delivery_address_line2", "postal_address_line1", "postal_address_line2")


def customer_addresses_unpivot(spark: SparkSession, tables_dir: str, prefix: str = "Harbor") -> DataFrame:
    """Addresses of customers whose name starts with ``prefix`` (any case), one row per non-NULL column."""
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name", *ADDRESS_COLUMNS).where(
        F.lower(F.col("customer_name")).startswith(prefix.lower())
    )
    return unpivot_non_null(
        customers, ["customer_id", "customer_name"], {c: c for c in ADDRESS_COLUMNS}, "address_column", "address"
    )


COUNTRY_CODES_UNPIVOT_SQL = """
WITH c AS (SELECT DISTINCT country_id, country_name, iso_alpha3_code, iso_numeric_code FROM cities)
SELECT country_id, country_name, 'alpha3' AS code_type, iso_alpha3_code AS code FROM c WHERE iso_alpha3_code IS NOT NULL
UNION ALL
SELECT country_id, country_name, 'numeric', CAST(iso_numeric_code AS VARCHAR) FROM c WHERE iso_numeric_code IS NOT NULL
"""


def country_codes_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's alphabetic and numeric codes in one text column, one row per non-NULL code."""
    countries = read_table(
        spark, tables_dir, "cities", "country_id", "country_name", "iso_alpha3_code", "iso_numeric_code"
    ).distinct()
    return unpivot_non_null(
        countries,
        ["country_id", "country_name"],
        {"alpha3": "iso_alpha3_code", "numeric": "iso_numeric_code"},
        "code_type",
        "code",
    )


CITY_CUSTOMER_LISTS_SQL = """
SELECT c.delivery_city_id, ci.city_name, count(*) AS customer_count,
       string_agg(CAST(c.customer_id AS VARCHAR), ',' ORDER BY c.customer_id) AS customer_ids,
       string_agg(c.customer_name, ',' ORDER BY c.customer_id) AS customer_names
FROM customers c LEFT JOIN cities ci ON ci.city_id = c.delivery_city_id
WHERE c.delivery_city_id IS NOT NULL
GROUP BY c.delivery_city_id, ci.city_name
"""


def city_customer_lists(spark: SparkSession, tables_dir: str, ids_per_piece: int = 10_000) -> DataFrame:
    """Per delivery city: customer count and comma-joined customer ids and names, in id order.

    Lists are joined per city and range of ``ids_per_piece`` ids first. What meets in one task for a
    large city is then a few long pieces, already in order, instead of all its customers.
    """
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name", "delivery_city_id").where(
        F.col("delivery_city_id").isNotNull()
    )
    pieces = customers.groupBy("delivery_city_id", F.floor(F.col("customer_id") / ids_per_piece).alias("_range")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr("listagg(CAST(customer_id AS STRING), ',') WITHIN GROUP (ORDER BY customer_id)").alias("_ids"),
        F.expr("listagg(customer_name, ',') WITHIN GROUP (ORDER BY customer_id)").alias("_names"),
    )
    lists = pieces.groupBy("delivery_city_id").agg(
        F.sum("_n").alias("customer_count"),
        F.expr("listagg(_ids, ',') WITHIN GROUP (ORDER BY _range)").alias("customer_ids"),
        F.expr("listagg(_names, ',') WITHIN GROUP (ORDER BY _range)").alias("customer_names"),
    )
    cities = read_table(spark, tables_dir, "cities", "city_id", "city_name")
    return lists.join(cities, F.col("delivery_city_id") == F.col("city_id"), "left").select(
        "delivery_city_id", "city_name", "customer_count", "customer_ids", "customer_names"
    )
