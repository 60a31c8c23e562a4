"""Chains, pairs, histories, forecasts and feed files against plain loops, on rows made up for these tests."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tradeflow.operators import chains
from tradeflow.operators.chains import follow_links
from tradeflow.operators.history import dated_versions
from tradeflow.plans import facts, forecasting, ledger, orders, reshaping
from tradeflow.sources.tables import read_table
from tradeflow.sources.xml_feeds import read_files, write_files


def walk(links: dict[int, int], start: int) -> tuple:
    seen, at = {start}, links[start]
    while at in links and at not in seen:
        seen.add(at)
        at = links[at]
    return (None, None, True) if at in seen else (at, len(seen), False)


def test_chains_equal_a_plain_walk(spark):
    rng = random.Random(1)
    links = {i: rng.randrange(i + 1, 420) for i in range(400)}
    links |= {500: 500, 501: 502, 502: 503, 503: 501, 504: 501, 505: 504}
    rows = [*links.items(), (600, None)]
    found = {r.node: (r.last, r.steps, r.is_loop) for r in follow_links(spark.createDataFrame(rows, "node long, next long"), "node", "next").collect()}
    assert found == {node: walk(links, node) for node in links}


def test_long_chain_ends_in_few_rounds(spark, monkeypatch):
    rounds = []
    write = chains.write_snapshot
    monkeypatch.setattr(chains, "write_snapshot", lambda df, name: rounds.append(name) or write(df, name))
    links = spark.range(10_000).select(F.col("id"), (F.col("id") + 1).alias("next")).union(spark.createDataFrame([(-1, -1)], "id long, next long"))
    found = follow_links(links, "id", "next")
    assert found.where("last = 10000 and steps = 10000 - id").count() == 10_000
    assert found.where("is_loop").count() == 1
    assert len(rounds) <= 17


@pytest.mark.parametrize("block_size", [500, 7])
def test_pairs_within_orders_equal_a_plain_count(spark, tmp_path, block_size):
    rng = random.Random(2)
    baskets = {i: rng.sample(range(40), rng.randint(1, 9)) for i in range(60)} | {99: list(range(2000 if block_size == 500 else 60))}
    rows = [(order, item) for order, items in baskets.items() for item in items]
    rows += rng.sample(rows, 50)  # lines sent twice
    spark.createDataFrame(rows, "order_id long, stock_item_id long").write.parquet(str(tmp_path / "order_lines.parquet"))
    found = orders.stock_items_ordered_together(spark, str(tmp_path), block_size)
    pairs = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    alone = Counter(item for items in baskets.values() for item in items)
    if block_size == 500:
        assert found.count() == len(pairs)
        found = found.where("order_count > 1")
        pairs = {pair: n for pair, n in pairs.items() if n > 1}
    result = {(r.item_a, r.item_b): (r.order_count, r.lift) for r in found.collect()}
    assert result == {(a, b): (n, pytest.approx(n * len(baskets) / (alone[a] * alone[b]))) for (a, b), n in pairs.items()}


def test_returning_value_starts_a_new_version(spark):
    rng = random.Random(3)
    start = datetime.datetime(2016, 1, 1)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.choice("ab "), start + datetime.timedelta(days=i // 2), i) for i in range(300)]
    expected, latest = [], {}
    for key, value, time, _ in rows:
        version = latest.get(key)
        if version is None or version[2] != value:
            if version:
                version[4] = time
            latest[key] = [key, version[1] + 1 if version else 1, value, time, None]
            expected.append(latest[key])
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key int, value string, time timestamp_ntz, tie int").repartition(5)
    found = dated_versions(df, "key", "value", "time", ["tie"]).collect()
    assert sorted(map(list, found), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_forecast_is_as_good_as_the_simple_one_on_months_it_has_not_seen(spark, sf001, tmp_path):
    invoices = spark.read.parquet(f"{sf001}/invoices.parquet")
    cut = datetime.date(2016, 3, 1)
    invoices.where(F.col("invoice_date") < F.lit(cut)).write.parquet(str(tmp_path / "invoices.parquet"))
    spark.read.parquet(f"{sf001}/invoice_lines.parquet").write.parquet(str(tmp_path / "invoice_lines.parquet"))
    ahead = forecasting.stock_item_demand_forecast(spark, str(tmp_path), str(tmp_path / "errors"))
    assert ahead.where("forecast_quantity is null or forecast_quantity < 0 or isnan(forecast_quantity)").count() == 0
    errors = spark.read.parquet(str(tmp_path / "errors"))
    assert {"mean_12"} < {r.method for r in errors.collect()}
    months = forecasting.monthly_quantities(spark, sf001).select("stock_item_id", F.posexplode(F.slice("history", -3, 3)).alias("ahead", "sold"))
    past = forecasting.monthly_quantities(spark, str(tmp_path)).select("stock_item_id", forecasting.forecasts(F.col("history"))["mean_12"].alias("simple"))
    compared = ahead.withColumn("ahead", F.month("forecast_month") - 3).join(months, ["stock_item_id", "ahead"]).join(past, "stock_item_id")
    own, simple, rows = compared.agg(F.sum(F.abs(F.col("sold") - F.col("forecast_quantity"))), F.sum(F.abs(F.col("sold") - F.col("simple"))), F.count("*")).first()
    assert rows == past.count() * 3
    assert own <= 1.1 * simple


def test_a_file_for_each_row(spark, tmp_path):
    bodies = {1: "<a/>", 2: "two\nlines\n", 30: "", 4: "é 🤖\r\n"}
    write_files(spark.createDataFrame(list(bodies.items()), "id long, body string"), str(tmp_path / "feeds"), "id", "body")
    assert len(list((tmp_path / "feeds").glob("id=*/*.txt"))) == len(bodies)
    assert {r.id: r.body for r in read_files(spark, str(tmp_path / "feeds"), "id", "long").collect()} == bodies


def test_sales_lines_with_broken_references_are_set_apart(spark, odd, sf001, tmp_path):
    for tables in (odd, sf001):
        good, bad = facts.build_sales_table(spark, tables, str(tmp_path / tables.rsplit("/", 1)[1]))
        ids = spark.read.parquet(f"{tables}/invoice_lines.parquet").select("invoice_line_id").distinct()
        assert good.select("invoice_line_id").union(bad.select("invoice_line_id")).exceptAll(ids).count() == 0
        assert good.count() + bad.count() == ids.count()
        assert bad.where("size(missing) = 0").count() == 0
        stock = spark.read.parquet(f"{tables}/stock_items.parquet").select("stock_item_id")
        purged = spark.read.parquet(f"{tables}/invoice_lines.parquet").join(stock, "stock_item_id", "left_anti").select("invoice_line_id").distinct()
        assert bad.where("array_contains(missing, 'stock_items')").count() == purged.count()


def test_each_category_has_a_column(spark, sf001, tmp_path):
    found = reshaping.monthly_category_pivot(spark, sf001)
    invoices = spark.read.parquet(f"{sf001}/invoices.parquet")
    customers = spark.read.parquet(f"{sf001}/customers.parquet")
    categories = {r[0] for r in customers.select("customer_category_id").distinct().collect()}
    assert set(found.columns) == {"invoice_month", "category_unknown", *(f"category_{c}" for c in categories)}
    assert sum(sum(r[1:]) for r in found.collect()) == invoices.count()
    new = customers.withColumn("customer_category_id", F.when(F.col("customer_id") == 1, 77).otherwise(F.col("customer_category_id")))
    new.write.parquet(str(tmp_path / "customers.parquet"))
    invoices.write.parquet(str(tmp_path / "invoices.parquet"))
    assert "category_77" in reshaping.monthly_category_pivot(spark, str(tmp_path)).columns


@pytest.mark.parametrize("per_cell", [16, 1, 10_000])
def test_payments_settle_the_oldest_debts_first(spark, tmp_path, per_cell):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        customer = rng.choice([1, 1, 1, 2, 3, 4])  # customer 4 pays nothing
        amount = Decimal(rng.choice([1, 250, 999, 100_000, 0]) + rng.randrange(3)) / 100
        rows.append((i, customer, rng.choice([None, i]), datetime.date(2015, 1, rng.randint(1, 28)), amount * (1 if customer == 4 else rng.choice([1, -1]))))
    expected = set()
    for customer in (1, 2, 3):
        debts, credits = ([[*r] for r in sorted(rows, key=lambda r: (r[3], r[0])) if r[1] == customer and r[4] * sign > 0] for sign in (1, -1))
        while debts and credits:
            paid = min(debts[0][4], -credits[0][4])
            expected.add((customer, debts[0][0], credits[0][0], debts[0][2], paid, max(debts[0][3], credits[0][3])))
            debts[0][4] -= paid
            credits[0][4] += paid
            debts, credits = debts[not debts[0][4] :], credits[not credits[0][4] :]
    schema = "customer_transaction_id long, customer_id long, invoice_id long, transaction_date date, transaction_amount decimal(18,2)"
    spark.createDataFrame(rows + rows[:50], schema).write.parquet(str(tmp_path / "customer_transactions.parquet"))
    found = [tuple(r) for r in ledger.customer_payment_allocation(spark, str(tmp_path), per_cell).collect()]
    assert len(found) == len(expected) and set(found) == expected
