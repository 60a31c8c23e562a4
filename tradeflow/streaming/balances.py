"""Customer ledger balances kept current from the transaction stream.

Transactions posted late (an old transaction date) are ordinary rows here: balances are sums, so
nothing is dropped for lateness. Resent transactions are removed by streaming de-duplication on the
transaction id. Each micro-batch writes only the customers whose balance changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.context import new_folder, table_path
from tradeflow.functions.money import money_sum
from tradeflow.streaming.common import file_stream, latest_per_key, run_until_caught_up, write_batch_and_fold

RESULT_SCHEMA = "customer_id bigint, balance decimal(38,2), transaction_count bigint, last_transaction_date date"

CUSTOMER_BALANCE_STREAM_SQL = """
WITH t AS (SELECT DISTINCT customer_transaction_id, customer_id, transaction_amount, transaction_date FROM customer_transactions)
SELECT customer_id, CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS balance, count(*) AS transaction_count,
       max(transaction_date) AS last_transaction_date
FROM t GROUP BY 1
"""


def start_balances(
    spark: SparkSession,
    transactions_path: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    fold_every: int = 20,
) -> None:
    """Consume all available transactions at ``transactions_path`` into the balance table.

    Every ``fold_every`` batches the balance table is folded into one stored version.
    """
    schema = spark.read.parquet(transactions_path).schema
    tx = file_stream(spark, transactions_path, schema, max_files_per_trigger).select(
        "customer_transaction_id", "customer_id", "transaction_amount", "transaction_date"
    )
    balances = tx.dropDuplicates(["customer_transaction_id"]).groupBy("customer_id").agg(
        money_sum("transaction_amount").alias("balance"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    out = f"{state_dir}/balances"
    result_schema = spark.createDataFrame([], RESULT_SCHEMA).schema
    run_until_caught_up(
        balances.writeStream.outputMode("update").foreachBatch(
            lambda b, i: write_batch_and_fold(b, out, i, ["customer_id"], result_schema, fold_every)
        ),
        f"{state_dir}/checkpoint",
    )


def read_balances(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current balance of every customer seen so far."""
    schema = spark.createDataFrame([], RESULT_SCHEMA).schema
    return latest_per_key(spark, f"{state_dir}/balances", ["customer_id"], schema)


def customer_balance_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, transactions_path: str | None = None
) -> DataFrame:
    """Run the balance stream over the customer transactions table until caught up; return balances."""
    state = state_dir or new_folder(spark, "customer_balance_stream")
    start_balances(spark, transactions_path or table_path(tables_dir, "customer_transactions"), state)
    return read_balances(spark, state)
