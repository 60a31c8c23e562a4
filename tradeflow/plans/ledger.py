"""Customer ledger reports: statements, credit exposure, overdue balances and agreement with invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradeflow.functions.dates import generate_dates
from tradeflow.functions.money import MONEY_SUM, money_sum
from tradeflow.operators.dedup import drop_resent
from tradeflow.plans.common import invoice_lines_by_invoice
from tradeflow.sources.tables import read_table

# Transaction types of the customer ledger.
INVOICE, CREDIT_NOTE, PAYMENT, ADJUSTMENT = 1, 2, 3, 5

CUSTOMER_MONTHLY_STATEMENT_SQL = """
WITH t AS (SELECT DISTINCT customer_transaction_id, customer_id, transaction_type_id, transaction_date, transaction_amount
           FROM customer_transactions),
m AS (SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS statement_month,
             coalesce(sum(transaction_amount) FILTER (WHERE transaction_type_id = 1), 0) AS invoiced,
             coalesce(sum(transaction_amount) FILTER (WHERE transaction_type_id = 2), 0) AS credited,
             coalesce(sum(transaction_amount) FILTER (WHERE transaction_type_id = 3), 0) AS paid,
             coalesce(sum(transaction_amount) FILTER (WHERE transaction_type_id = 5), 0) AS adjusted,
             coalesce(sum(transaction_amount), 0) AS total
      FROM t GROUP BY 1, 2)
SELECT m.customer_id, c.customer_name, m.statement_month, CAST(invoiced AS DECIMAL(38,2)) AS invoiced,
       CAST(credited AS DECIMAL(38,2)) AS credited, CAST(paid AS DECIMAL(38,2)) AS paid, CAST(adjusted AS DECIMAL(38,2)) AS adjusted,
       CAST(sum(total) OVER (PARTITION BY m.customer_id ORDER BY m.statement_month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS closing_balance
FROM m LEFT JOIN customers c USING (customer_id)
"""


def customer_monthly_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and month: invoiced, credited, paid and adjusted amounts and the closing balance.

    Transactions are summed to one row per customer and month first; the running balance is a
    window over those monthly rows, so a customer with many transactions still has only one row
    per month in its window partition.
    """
    tx = drop_resent(
        read_table(
            spark, tables_dir, "customer_transactions",
            "customer_transaction_id", "customer_id", "transaction_type_id", "transaction_date", "transaction_amount",
        ),
        "customer_transaction_id",
    )
    zero = F.lit(0).cast(MONEY_SUM)

    def of_type(t: int) -> F.Column:
        return F.coalesce(money_sum(F.when(F.col("transaction_type_id") == t, F.col("transaction_amount"))), zero)

    monthly = tx.groupBy("customer_id", F.trunc("transaction_date", "month").alias("statement_month")).agg(
        of_type(INVOICE).alias("invoiced"),
        of_type(CREDIT_NOTE).alias("credited"),
        of_type(PAYMENT).alias("paid"),
        of_type(ADJUSTMENT).alias("adjusted"),
        F.coalesce(money_sum("transaction_amount"), zero).alias("_total"),
    )
    running = F.sum("_total").over(
        W.partitionBy("customer_id").orderBy("statement_month").rowsBetween(W.unboundedPreceding, W.currentRow)
    )
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name")
    return monthly.join(customers, "customer_id", "left").select(
        "customer_id", "customer_name", "statement_month", "invoiced", "credited", "paid", "adjusted",
        running.cast(MONEY_SUM).alias("closing_balance"),
    )


CUSTOMER_STATEMENT_DATES_SQL = """
WITH s AS (SELECT customer_id, unnest(range(CAST(account_opened_date AS TIMESTAMP), TIMESTAMP '2016-06-01 00:00:00',
                                             INTERVAL 1 MONTH)) AS statement_date
           FROM customers WHERE account_opened_date IS NOT NULL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY statement_date) - 1 AS INTEGER) AS step,
       statement_date
FROM s
"""


def customer_statement_dates(
    spark: SparkSession, tables_dir: str, end: str = "2016-06-01 00:00:00", part: str = "month", increment: int = 1
) -> DataFrame:
    """Per customer, statement dates from the account opening date until ``end`` (exclusive).

    Each date is the previous one plus one ``part`` step, so a month end clamped in a short month
    stays clamped. Customers without an opening date get no rows.
    """
    customers = read_table(spark, tables_dir, "customers", "customer_id", "account_opened_date").where(
        F.col("account_opened_date").isNotNull()
    )
    ranges = customers.select(
        "customer_id",
        F.col("account_opened_date").cast("timestamp_ntz").alias("start"),
        F.lit(end).cast("timestamp_ntz").alias("end"),
    )
    series = generate_dates(ranges, "start", "end", part, increment, step_col="step", value_col="statement_date")
    return series.select("customer_id", F.col("step").cast("int"), "statement_date")


CUSTOMER_CREDIT_EXPOSURE_SQL = """
WITH t AS (SELECT DISTINCT customer_transaction_id, customer_id, transaction_type_id, transaction_date, transaction_amount
           FROM customer_transactions),
b AS (SELECT customer_id, sum(transaction_amount) AS balance, max(transaction_date) FILTER (WHERE transaction_type_id = 3) AS last_payment
      FROM t GROUP BY 1)
SELECT c.customer_id, c.customer_name, c.credit_limit, CAST(coalesce(b.balance, 0) AS DECIMAL(38,2)) AS balance,
       CAST(c.credit_limit - coalesce(b.balance, 0) AS DECIMAL(38,2)) AS available_credit,
       c.credit_limit IS NOT NULL AND coalesce(b.balance, 0) > c.credit_limit AS over_limit,
       c.is_on_credit_hold, b.last_payment AS last_payment_date
FROM customers c LEFT JOIN b USING (customer_id)
"""


def customer_credit_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: ledger balance against the credit limit, whether it is exceeded, last payment.

    The balance is the sum of the customer's distinct ledger transactions (0 without any);
    ``available_credit`` is NULL for customers without a credit limit, who are never over it.
    """
    tx = drop_resent(
        read_table(
            spark, tables_dir, "customer_transactions",
            "customer_transaction_id", "customer_id", "transaction_type_id", "transaction_date", "transaction_amount",
        ),
        "customer_transaction_id",
    )
    per_customer = tx.groupBy("customer_id").agg(
        money_sum("transaction_amount").alias("_balance"),
        F.max(F.when(F.col("transaction_type_id") == PAYMENT, F.col("transaction_date"))).alias("last_payment_date"),
    )
    customers = read_table(
        spark, tables_dir, "customers", "customer_id", "customer_name", "credit_limit", "is_on_credit_hold"
    )
    balance = F.coalesce(F.col("_balance"), F.lit(0).cast(MONEY_SUM))
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "credit_limit",
        balance.cast(MONEY_SUM).alias("balance"),
        (F.col("credit_limit") - balance).cast(MONEY_SUM).alias("available_credit"),
        (F.col("credit_limit").isNotNull() & (balance > F.col("credit_limit"))).alias("over_limit"),
        "is_on_credit_hold",
        "last_payment_date",
    )


INVOICE_LEDGER_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, extended_price FROM invoice_lines),
s AS (SELECT invoice_id, sum(extended_price) AS amount FROM l GROUP BY 1),
t AS (SELECT DISTINCT customer_transaction_id, customer_id, invoice_id, transaction_amount FROM customer_transactions
      WHERE transaction_type_id IN (1, 2) AND invoice_id IS NOT NULL),
p AS (SELECT t.invoice_id, sum(t.transaction_amount) AS amount, count(*) AS n, bool_or(t.customer_id <> i.customer_id) AS other
      FROM t LEFT JOIN invoices i USING (invoice_id) GROUP BY 1),
j AS (SELECT coalesce(i.invoice_id, p.invoice_id) AS invoice_id, i.invoice_id IS NULL AS missing, p.n, p.other,
             CASE WHEN i.invoice_id IS NOT NULL THEN coalesce(s.amount, 0) END AS invoiced, p.amount AS posted
      FROM invoices i LEFT JOIN s ON s.invoice_id = i.invoice_id FULL JOIN p ON p.invoice_id = i.invoice_id)
SELECT invoice_id, CAST(invoiced AS DECIMAL(38,2)) AS invoiced_amount, CAST(posted AS DECIMAL(38,2)) AS posted_amount,
       CAST(coalesce(posted, 0) - coalesce(invoiced, 0) AS DECIMAL(38,2)) AS difference,
       CASE WHEN missing THEN 'no_invoice' WHEN n IS NULL THEN 'not_posted' WHEN other THEN 'wrong_customer'
            WHEN coalesce(posted, 0) <> coalesce(invoiced, 0) THEN 'amount_differs' ELSE 'matched' END AS status
FROM j
"""


def invoice_ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice: the amount invoiced with tax, the amount posted to the ledger, and how they agree.

    Postings of unknown invoices are listed as well. ``status`` names the first fault found:
    ``no_invoice``, ``not_posted``, ``wrong_customer``, ``amount_differs``, or else ``matched``.
    """
    zero = F.lit(0).cast(MONEY_SUM)
    invoiced = invoice_lines_by_invoice(spark, tables_dir, "extended_price").groupBy("invoice_id").agg(
        money_sum("extended_price").alias("_invoiced")
    )
    invoices = read_table(spark, tables_dir, "invoices", "invoice_id", "customer_id").join(invoiced, "invoice_id", "left")
    postings = read_table(
        spark, tables_dir, "customer_transactions",
        "customer_transaction_id", "customer_id", "transaction_type_id", "invoice_id", "transaction_amount",
    ).where(F.col("transaction_type_id").isin(INVOICE, CREDIT_NOTE) & F.col("invoice_id").isNotNull())
    posted = drop_resent(postings, "customer_transaction_id").groupBy("invoice_id").agg(
        money_sum("transaction_amount").alias("posted_amount"),
        F.min("customer_id").alias("_low"),
        F.max("customer_id").alias("_high"),
        F.lit(True).alias("_posted"),
    )
    both = invoices.withColumn("_known", F.lit(True)).join(posted, "invoice_id", "full")
    amount = F.when(F.col("_known"), F.coalesce("_invoiced", zero))
    difference = F.coalesce("posted_amount", zero) - F.coalesce(amount, zero)
    status = (
        F.when(F.col("_known").isNull(), "no_invoice")
        .when(F.col("_posted").isNull(), "not_posted")
        .when((F.col("_low") != F.col("customer_id")) | (F.col("_high") != F.col("customer_id")), "wrong_customer")
        .when(difference != 0, "amount_differs")
        .otherwise("matched")
    )
    return both.select(
        "invoice_id", amount.alias("invoiced_amount"), "posted_amount", difference.cast(MONEY_SUM).alias("difference"), status.alias("status")
    )


CUSTOMER_RECEIVABLES_AGEING_SQL = """
WITH t AS (SELECT DISTINCT customer_transaction_id, customer_id, transaction_date, outstanding_balance AS open
           FROM customer_transactions WHERE transaction_date <= DATE '2016-05-31' AND outstanding_balance <> 0),
d AS (SELECT t.customer_id, c.customer_name, t.open, t.transaction_date + coalesce(c.payment_days, 0) AS due
      FROM t LEFT JOIN customers c USING (customer_id)),
a AS (SELECT *, DATE '2016-05-31' - due AS late FROM d)
SELECT customer_id, customer_name,
       CAST(coalesce(sum(open) FILTER (WHERE late <= 0), 0) AS DECIMAL(38,2)) AS not_due,
       CAST(coalesce(sum(open) FILTER (WHERE late BETWEEN 1 AND 30), 0) AS DECIMAL(38,2)) AS overdue_1_30,
       CAST(coalesce(sum(open) FILTER (WHERE late BETWEEN 31 AND 60), 0) AS DECIMAL(38,2)) AS overdue_31_60,
       CAST(coalesce(sum(open) FILTER (WHERE late BETWEEN 61 AND 90), 0) AS DECIMAL(38,2)) AS overdue_61_90,
       CAST(coalesce(sum(open) FILTER (WHERE late > 90), 0) AS DECIMAL(38,2)) AS overdue_over_90,
       CAST(sum(open) AS DECIMAL(38,2)) AS total_open, min(due) AS oldest_due_date
FROM a GROUP BY 1, 2
"""


def customer_receivables_ageing(spark: SparkSession, tables_dir: str, as_of: str = "2016-05-31") -> DataFrame:
    """What customers owe on ``as_of``: open balances not yet due, and overdue by 30, 60, 90 and more days.

    Open items are summed per customer and day before they meet the customers' payment terms.
    """
    day = F.lit(as_of).cast("date")
    items = drop_resent(
        read_table(
            spark, tables_dir, "customer_transactions",
            "customer_transaction_id", "customer_id", "transaction_date", "outstanding_balance",
        ).where((F.col("transaction_date") <= day) & (F.col("outstanding_balance") != 0)),
        "customer_transaction_id",
    )
    daily = items.groupBy("customer_id", "transaction_date").agg(money_sum("outstanding_balance").alias("_open"))
    customers = read_table(spark, tables_dir, "customers", "customer_id", "customer_name", "payment_days")
    due = F.date_add("transaction_date", F.coalesce("payment_days", F.lit(0)))
    dated = daily.join(customers, "customer_id", "left").withColumn("_due", due).withColumn("_late", F.date_diff(day, "_due"))

    def owed(when: F.Column) -> F.Column:
        return F.coalesce(money_sum(F.when(when, F.col("_open"))), F.lit(0).cast(MONEY_SUM))

    late = F.col("_late")
    return dated.groupBy("customer_id", "customer_name").agg(
        owed(late <= 0).alias("not_due"),
        owed(late.between(1, 30)).alias("overdue_1_30"),
        owed(late.between(31, 60)).alias("overdue_31_60"),
        owed(late.between(61, 90)).alias("overdue_61_90"),
        owed(late > 90).alias("overdue_over_90"),
        money_sum("_open").alias("total_open"),
        F.min("_due").alias("oldest_due_date"),
    )


CUSTOMER_PAYMENT_ALLOCATION_SQL = """
WITH t AS (SELECT DISTINCT customer_transaction_id AS id, customer_id, invoice_id, transaction_date, transaction_amount AS signed,
                  abs(transaction_amount) AS amount
           FROM customer_transactions WHERE transaction_amount <> 0),
s AS (SELECT *, sum(amount) OVER (PARTITION BY customer_id, signed > 0 ORDER BY transaction_date, id ROWS UNBOUNDED PRECEDING) AS upto FROM t)
SELECT d.customer_id, d.id AS debt_id, c.id AS credit_id, d.invoice_id,
       CAST(least(d.upto, c.upto) - greatest(d.upto - d.amount, c.upto - c.amount) AS DECIMAL(38,2)) AS paid_amount,
       greatest(d.transaction_date, c.transaction_date) AS paid_on
FROM s d JOIN s c ON d.customer_id = c.customer_id AND d.signed > 0 AND c.signed < 0
WHERE least(d.upto, c.upto) > greatest(d.upto - d.amount, c.upto - c.amount)
"""


def customer_payment_allocation(spark: SparkSession, tables_dir: str, per_cell: int = 16) -> DataFrame:
    """Which payment or credit settled which debt of a customer, by how much and when; oldest debts first.

    A customer's debts, laid end to end, cover a line from 0 to their total, and so do the credits. A
    credit pays the debts that it lies over. The line is cut into cells that hold about ``per_cell``
    transactions, and only debts and credits in the same cell are compared, so a customer with very many
    transactions is spread over many tasks. Running totals are taken over days first, then within a day.
    """
    columns = ("customer_transaction_id", "customer_id", "invoice_id", "transaction_date", "transaction_amount")
    entries = drop_resent(read_table(spark, tables_dir, "customer_transactions", *columns).where("transaction_amount <> 0"), "customer_transaction_id")
    entries = entries.withColumns({"is_debt": F.col("transaction_amount") > 0, "amount": F.abs("transaction_amount")})
    day = ["customer_id", "is_debt", "transaction_date"]
    days = entries.groupBy(*day).agg(money_sum("amount").alias("total"), F.count(F.lit(1)).alias("n"))
    earlier = W.partitionBy("customer_id", "is_debt").orderBy("transaction_date").rowsBetween(W.unboundedPreceding, -1)
    widths = days.groupBy("customer_id").agg((per_cell * F.sum("total").cast("double") / F.sum("n")).alias("width"))
    days = days.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast(MONEY_SUM)).join(widths, "customer_id")
    in_day = W.partitionBy(*day).orderBy("customer_transaction_id").rowsBetween(W.unboundedPreceding, 0)
    upto = (F.col("before") + F.sum("amount").over(in_day)).cast(MONEY_SUM)
    cell = lambda at: F.floor(at.cast("double") / F.col("width"))
    spans = (
        entries.join(days.select(*day, "before", "width"), day)
        .withColumn("upto", upto)
        .withColumn("since", (F.col("upto") - F.col("amount")).cast(MONEY_SUM))
        .withColumn("cell", F.explode(F.sequence(cell(F.col("since")), cell(F.col("upto")))))
    )
    debts = spans.where("is_debt").select(
        "customer_id", "cell", "width", F.col("customer_transaction_id").alias("debt_id"), "invoice_id", "since", "upto", "transaction_date"
    )
    credits = spans.where("not is_debt").select(
        "customer_id", "cell", F.col("customer_transaction_id").alias("credit_id"), F.col("since").alias("_since"), F.col("upto").alias("_upto"), F.col("transaction_date").alias("_date")
    )
    begin = F.greatest("since", "_since")
    met = debts.join(credits, ["customer_id", "cell"]).where((F.least("upto", "_upto") > begin) & (F.col("cell") == cell(begin)))
    return met.select(
        "customer_id", "debt_id", "credit_id", "invoice_id", (F.least("upto", "_upto") - begin).cast(MONEY_SUM).alias("paid_amount"), F.greatest("transaction_date", "_date").alias("paid_on")
    )
