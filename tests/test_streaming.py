"""Streaming jobs: a run split by a stop and restart equals one uninterrupted run and the batch answer."""

from __future__ import annotations

import datetime
import os
import uuid
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from tradeflow.plans.sales import monthly_sales
from tradeflow.streaming.balances import read_balances, start_balances
from tradeflow.streaming.monthly_sales import read_monthly_sales, start_monthly_sales
from tradeflow.testing import canonical


def _split_table(src: str, folder: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files (row order kept), returning their paths in arrival order."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture()
def scratch(spark):
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    path = os.path.join(root.removeprefix("file:"), "stream-tests", uuid.uuid4().hex)
    os.makedirs(path)
    return path


def test_monthly_sales_stream_restart(spark, sf001, scratch):
    src = os.path.join(sf001, "invoice_lines.parquet")
    staged = os.path.join(scratch, "incoming")
    table = pq.read_table(src)
    # First delivery: the first half of the rows; then the stream stops.
    os.makedirs(staged)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(staged, "a.parquet"))
    state = os.path.join(scratch, "state")
    start_monthly_sales(spark, staged, sf001, state, max_files_per_trigger=1)
    # Second delivery after the restart: the rest plus every line of the first half sent again.
    pq.write_table(table.slice(half), os.path.join(staged, "b.parquet"))
    pq.write_table(table.slice(0, half), os.path.join(staged, "c.parquet"))
    start_monthly_sales(spark, staged, sf001, state, max_files_per_trigger=1)
    assert canonical(read_monthly_sales(spark, sf001, state).collect()) == canonical(monthly_sales(spark, sf001).collect())


def test_line_before_its_invoice_counts_after_a_restart(spark, scratch):
    """Made-up lines of two invoices, one of which is entered only after the stream was stopped."""
    tables, staged, state = (os.path.join(scratch, name) for name in ("tables", "incoming", "state"))
    day, later = datetime.date(2015, 3, 2), datetime.date(2015, 4, 7)

    def write_invoices(*rows):
        spark.createDataFrame(rows, "invoice_id long, invoice_date date").write.mode("overwrite").parquet(f"{tables}/invoices.parquet")

    def deliver(*rows):
        lines = spark.createDataFrame(rows, "invoice_line_id long, invoice_id long, quantity int, unit_price decimal(18,2)")
        lines.coalesce(1).write.mode("append").parquet(staged)

    def months():
        return [(r.sale_month, r.avg_unit_price, r.total_amount) for r in read_monthly_sales(spark, tables, state).orderBy("sale_month").collect()]

    write_invoices((1, day))
    deliver((1, 1, 2, Decimal("5.00")), (2, 2, 1, Decimal("8.00")))
    start_monthly_sales(spark, staged, tables, state)
    assert months() == [(3, 5, 10)]
    write_invoices((1, day), (2, later))
    deliver((2, 2, 1, Decimal("8.00")), (3, 2, 1, Decimal("4.00")))
    start_monthly_sales(spark, staged, tables, state)
    assert months() == [(3, 5, 10), (4, 6, 12)]


def test_balance_stream_restart_counts_each_transaction_once(spark, sf001, scratch):
    src = os.path.join(sf001, "customer_transactions.parquet")
    staged = os.path.join(scratch, "tx")
    files = _split_table(src, os.path.join(scratch, "all"), 4)
    os.makedirs(staged)
    state = os.path.join(scratch, "state")
    for i, f in enumerate(files):
        os.link(f, os.path.join(staged, os.path.basename(f)))
        if i in (1, 3):
            start_balances(spark, staged, state)
    got = {r.customer_id: (r.balance, r.transaction_count, r.last_transaction_date) for r in read_balances(spark, state).collect()}
    rows = pq.read_table(src).to_pylist()
    seen, expect = set(), {}
    for r in rows:
        if r["customer_transaction_id"] in seen:
            continue
        seen.add(r["customer_transaction_id"])
        b, n, d = expect.get(r["customer_id"], (0, 0, None))
        expect[r["customer_id"]] = (b + r["transaction_amount"], n + 1, max(d, r["transaction_date"]) if d else r["transaction_date"])
    assert got == expect


@pytest.mark.parametrize("fold_every", [1, 2])
def test_folded_results_equal_unfolded(spark, sf001, scratch, fold_every):
    src = os.path.join(sf001, "customer_transactions.parquet")
    files = _split_table(src, os.path.join(scratch, "all"), 5)
    staged = os.path.join(scratch, "tx")
    os.makedirs(staged)
    folded, plain = os.path.join(scratch, "folded"), os.path.join(scratch, "plain")
    for i, f in enumerate(files):
        os.link(f, os.path.join(staged, os.path.basename(f)))
        if i in (1, 4):
            start_balances(spark, staged, folded, max_files_per_trigger=1, fold_every=fold_every)
    start_balances(spark, staged, plain, fold_every=0)
    assert os.path.exists(os.path.join(folded, "balances_folded_latest"))
    assert canonical(read_balances(spark, folded).collect()) == canonical(read_balances(spark, plain).collect())
