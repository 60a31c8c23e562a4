"""Table maintenance jobs: batch insert, delete, update, cascading city deletes and resent-row cleanup.

Every job writes the tables it changes as new snapshots (new folders under the shared checkpoint
root) and leaves its inputs untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.context import new_folder
from tradeflow.operators.integrity import set_null_on_delete
from tradeflow.operators.mutations import delete_where, insert_rows, update_where
from tradeflow.sources.snapshots import write_snapshot
from tradeflow.sources.tables import read_table

# Field values of the five demonstration customers New0 ... New4.
NEW_CUSTOMER_VALUES = {
    "bill_to_customer_id": 1,
    "customer_category_id": 3,
    "buying_group_id": 1,
    "primary_contact_person_id": 1001,
    "alternate_contact_person_id": 1002,
    "delivery_method_id": 3,
    "delivery_city_id": 19586,
    "postal_city_id": 19586,
    "account_opened_date": dt.date(2014, 3, 1),
    "standard_discount_percentage": 0,
    "is_statement_sent": False,
    "is_on_credit_hold": False,
    "payment_days": 7,
    "phone_number": "(308) 555-0100",
    "last_edited_by": 1,
}
INSERTED_COLUMNS = (
    "customer_id", "customer_name", "bill_to_customer_id", "customer_category_id", "delivery_city_id",
    "account_opened_date", "payment_days",
)


def new_customers(customers: DataFrame, count: int = 5, name_prefix: str = "New") -> DataFrame:
    """``count`` new customer rows ``New0``... with ids above the current highest customer id."""
    spark = customers.sparkSession
    top = customers.agg(F.max("customer_id")).scalar()
    rows = spark.range(count).select(
        (F.coalesce(top, F.lit(0)) + 1 + F.col("id")).alias("customer_id"),
        F.concat(F.lit(name_prefix), F.col("id").cast("string")).alias("customer_name"),
        *[F.lit(v).alias(c) for c, v in NEW_CUSTOMER_VALUES.items()],
    )
    return rows


def _after_insert(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    customers = read_table(spark, tables_dir, "customers")
    added = new_customers(customers)
    snapshot = write_snapshot(insert_rows(customers, added), "customers")
    return snapshot, added


_NEW_CUSTOMERS_SQL = """
new AS (SELECT m.top + 1 + k AS customer_id, 'New' || CAST(k AS VARCHAR) AS customer_name FROM
        (SELECT max(customer_id) AS top FROM customers) m, range(5) t(k))"""

CUSTOMER_INSERT_BATCH_SQL = f"""
WITH {_NEW_CUSTOMERS_SQL}
SELECT customer_id, customer_name, CAST(1 AS BIGINT) AS bill_to_customer_id, 3 AS customer_category_id,
       CAST(19586 AS BIGINT) AS delivery_city_id, DATE '2014-03-01' AS account_opened_date, 7 AS payment_days
FROM new
"""


def customer_insert_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append customers New0 to New4 with fixed field values and new ids; return the five rows.

    The new customers snapshot, old and new rows together, is written as a new version.
    """
    snapshot, _ = _after_insert(spark, tables_dir)
    return snapshot.where(F.col("customer_name").isin([f"New{k}" for k in range(5)])).join(
        read_table(spark, tables_dir, "customers", "customer_id"), "customer_id", "left_anti"
    ).select(*INSERTED_COLUMNS)


CUSTOMER_DELETE_WHERE_SQL = f"""
WITH {_NEW_CUSTOMERS_SQL},
s AS (SELECT customer_id, customer_name FROM customers UNION ALL SELECT customer_id, customer_name FROM new)
SELECT customer_id, customer_name FROM s WHERE customer_name IS DISTINCT FROM 'New1'
"""


def customer_delete_where(spark: SparkSession, tables_dir: str, name: str = "New1") -> DataFrame:
    """Delete customers named ``name`` from the snapshot after the batch insert; write the result."""
    snapshot, _ = _after_insert(spark, tables_dir)
    remaining = delete_where(snapshot, F.col("customer_name") == name)
    return write_snapshot(remaining, "customers").select("customer_id", "customer_name")


CUSTOMER_UPDATE_WHERE_SQL = f"""
WITH {_NEW_CUSTOMERS_SQL},
s AS (SELECT customer_id, customer_name FROM customers UNION ALL SELECT customer_id, customer_name FROM new)
SELECT customer_id, CASE WHEN customer_name = 'New2' THEN 'New82' ELSE customer_name END AS customer_name FROM s
"""


def customer_update_where(spark: SparkSession, tables_dir: str, old: str = "New2", new: str = "New82") -> DataFrame:
    """Rename customers named ``old`` to ``new`` in the snapshot after the batch insert; write it."""
    snapshot, _ = _after_insert(spark, tables_dir)
    changed = update_where(snapshot, F.col("customer_name") == old, {"customer_name": F.lit(new)})
    return write_snapshot(changed, "customers").select("customer_id", "customer_name")


CITY_DELETE_SET_NULL_SQL = """
WITH d AS (SELECT city_id FROM cities WHERE latest_recorded_population IS NULL)
SELECT customer_id,
       CASE WHEN delivery_city_id IN (SELECT city_id FROM d) THEN NULL ELSE delivery_city_id END AS delivery_city_id,
       CASE WHEN postal_city_id IN (SELECT city_id FROM d) THEN NULL ELSE postal_city_id END AS postal_city_id
FROM customers
"""


def city_delete_set_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete cities with no recorded population; clear customers' and suppliers' references to them.

    Children keep their rows. New cities, customers and suppliers snapshots are written; the
    customers snapshot is returned as (customer_id, delivery_city_id, postal_city_id).
    """
    cities = read_table(spark, tables_dir, "cities")
    doomed = F.col("latest_recorded_population").isNull()
    deleted = cities.where(doomed).select("city_id")
    write_snapshot(delete_where(cities, doomed), "cities")
    customers = read_table(spark, tables_dir, "customers")
    customers = set_null_on_delete(customers, "delivery_city_id", deleted, "city_id")
    customers = set_null_on_delete(customers, "postal_city_id", deleted, "city_id")
    stored = write_snapshot(customers, "customers")
    suppliers = read_table(spark, tables_dir, "suppliers")
    write_snapshot(set_null_on_delete(suppliers, "delivery_city_id", deleted, "city_id"), "suppliers")
    return stored.select("customer_id", "delivery_city_id", "postal_city_id")


RESENT_TABLES = {
    "order_lines": "order_line_id",
    "invoice_lines": "invoice_line_id",
    "customer_transactions": "customer_transaction_id",
}


RESENT_ROW_CLEANUP_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_out, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS resent_rows, "
    f"(SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING count(*) > 1)) AS conflicting_keys"
    for t, k in {"order_lines": "order_line_id", "invoice_lines": "invoice_line_id",
                 "customer_transactions": "customer_transaction_id"}.items()
)


def resent_row_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write de-duplicated copies of the resent-prone tables and report counts per table.

    A resent row equals an earlier row in every column (NULLs equal). Ids shared by rows that
    differ are kept, counted in ``conflicting_keys`` and listed in a conflicts table.
    """
    reports = []
    conflicts_root = new_folder(spark, "resent_conflicts")
    for table, key in RESENT_TABLES.items():
        raw = read_table(spark, tables_dir, table)
        clean = write_snapshot(raw.distinct(), table)
        shared = clean.groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows")).where("distinct_rows > 1")
        shared.withColumn("table_name", F.lit(table)).write.parquet(f"{conflicts_root}/{table}")
        rows_in = raw.agg(F.count(F.lit(1))).scalar()
        rows_out = clean.agg(F.count(F.lit(1))).scalar()
        conflicting = spark.read.parquet(f"{conflicts_root}/{table}").agg(F.count(F.lit(1))).scalar()
        reports.append(
            spark.range(1).select(
                F.lit(table).alias("table_name"),
                rows_in.alias("rows_in"),
                rows_out.alias("rows_out"),
                (rows_in - rows_out).alias("resent_rows"),
                conflicting.alias("conflicting_keys"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
