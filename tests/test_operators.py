"""Operators on small hand-made frames: ordering, subqueries, pivots, merges and integrity rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradeflow.operators.integrity import (
    check_violations,
    column_rule_violations,
    duplicate_values,
    orphan_values,
    set_null_on_delete,
    type_violations,
    write_checked,
)
from tradeflow.operators.mutations import assign_keys, delete_where, merge_upsert, update_where
from tradeflow.operators.ordering import global_row_number, ntile_of, paginate, top_n_with_ties
from tradeflow.operators.reshape import pivot_counts, unpivot_non_null
from tradeflow.operators.subqueries import at_most_all, equal_to_minimum


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id"))
    out = global_row_number(df, [F.col("k").desc(), F.col("id")], "rn", partitions=7).collect()
    by_rn = sorted(out, key=lambda r: r.rn)
    assert [r.rn for r in by_rn] == list(range(1, 5001))
    assert [r.k for r in by_rn] == sorted((r.k for r in out), reverse=True)


def test_ntile_matches_sql(spark):
    for n in (1, 5, 29, 30, 31, 61, 100):
        df = spark.range(n).withColumn("pos", F.col("id") + 1)
        mine = df.select(ntile_of(F.col("pos"), F.lit(n), 30).alias("t")).orderBy("pos").collect()
        ref = spark.sql(f"SELECT ntile(30) OVER (ORDER BY id) AS t FROM range({n}) ORDER BY id").collect()
        assert [r.t for r in mine] == [r.t for r in ref]
    five = spark.range(5).withColumn("pos", F.col("id") + 1).select(ntile_of(F.col("pos"), F.lit(5), 3).alias("t"))
    assert [r.t for r in five.orderBy("t").collect()] == [1, 1, 2, 2, 3]


def test_top_n_with_ties(spark):
    df = spark.createDataFrame([(1, 9), (2, 9), (3, 8), (4, 8), (5, 7), (6, None)], "id int, p int")
    assert sorted(r.id for r in top_n_with_ties(df, "p", 3).collect()) == [1, 2, 3, 4]


def test_paginate(spark):
    df = spark.range(50)
    page = paginate(df, [F.col("id").desc()], 10, 5).collect()
    assert [(r.position, r.id) for r in page] == [(11, 39), (12, 38), (13, 37), (14, 36), (15, 35)]
    assert paginate(df, [F.col("id")], 60, 5).count() == 0


def test_at_most_all_null_and_empty_sets(spark):
    x = spark.createDataFrame([(1,)], "x int")
    assert at_most_all(x, "x", spark.createDataFrame([(1,), (2,)], "y int"), "y").count() == 1
    assert at_most_all(x, "x", spark.createDataFrame([(1,), (None,)], "y int"), "y").count() == 0
    assert at_most_all(x, "x", spark.createDataFrame([], "y int"), "y").count() == 1


def test_equal_to_minimum_equals_at_most_all_without_nulls(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 3), (4, 9)], "id int, p int")
    a = sorted(r.id for r in equal_to_minimum(df, "p").collect())
    b = sorted(r.id for r in at_most_all(df, "p", df, "p").collect())
    assert a == b == [2, 3]


def test_pivot_counts_zero_cells_and_unlisted_groups(spark):
    df = spark.createDataFrame([("m1", 2), ("m1", 2), ("m1", 3), ("m2", 9)], "m string, c int")
    out = {r.m: (r.c2, r.c3) for r in pivot_counts(df, ["m"], "c", [2, 3], ["c2", "c3"]).collect()}
    assert out == {"m1": (2, 1), "m2": (0, 0)}
    with pytest.raises(ValueError):
        pivot_counts(df, ["m"], "c", [2, 3], ["x", "x"])


def test_unpivot_drops_nulls_keeps_empty(spark):
    df = spark.createDataFrame([(1, "a", None, "", "d")], "id int, c1 string, c2 string, c3 string, c4 string")
    rows = unpivot_non_null(df, ["id"], {c: c for c in ("c1", "c2", "c3", "c4")}, "col", "val").collect()
    assert sorted((r.col, r.val) for r in rows) == [("c1", "a"), ("c3", ""), ("c4", "d")]


def test_delete_and_update_keep_null_condition_rows(spark):
    df = spark.createDataFrame([(1, "New1"), (2, None), (3, "x")], "id int, name string")
    assert sorted(r.id for r in delete_where(df, F.col("name") == "New1").collect()) == [2, 3]
    upd = update_where(df, F.col("name") == "x", {"name": F.concat(F.col("name"), F.lit("!"))}).collect()
    assert sorted((r.id, r.name) for r in upd if r.name) == [(1, "New1"), (3, "x!")]


def test_merge_update_insert_and_change_log(spark):
    target = spark.createDataFrame([(1, "a", "keep"), (2, "b", "keep")], "id long, name string, other string")
    source = spark.createDataFrame([(2, "B"), (3, "C")], "id long, name string")
    res = merge_upsert(target, source, ["id"], update=["name"])
    assert sorted(tuple(r) for r in res.snapshot.collect()) == [(1, "a", "keep"), (2, "B", "keep"), (3, "C", None)]
    assert sorted(tuple(r) for r in res.changes.collect()) == [("INSERT", 3, "C", None), ("UPDATE", 2, "B", "b")]
    again = merge_upsert(res.snapshot, source, ["id"], update=["name"])
    assert sorted(tuple(r) for r in again.snapshot.collect()) == sorted(tuple(r) for r in res.snapshot.collect())


def test_merge_rejects_two_source_rows_for_one_key(spark):
    target = spark.createDataFrame([(1, "a")], "id long, name string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "id long, name string")
    with pytest.raises(ValueError):
        merge_upsert(target, source, ["id"], update=["name"])


def test_assign_keys_continue_from_high_water_mark(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("c",)], "name string")
    out = assign_keys(rows, "id", [F.col("name")], 100).collect()
    assert sorted((r.name, r.id) for r in out) == [("a", 101), ("b", 102), ("c", 103)]


def test_integrity_rules(spark):
    # Made-up hotel staff rows: a 101-character name, a repeated name and an unknown position.
    positions = spark.createDataFrame([(1, "Maid"), (2, "Cook")], "position_id long, name string")
    staff = spark.createDataFrame(
        [(1, "x" * 101, 1), (2, "Ann", 9), (3, "Ann", None), (4, None, 2)], "employee_id long, last_name string, position_id long"
    )
    rules = column_rule_violations(staff, "staff", "employee_id", ["last_name"], {"last_name": 100}).collect()
    assert sorted((r.row_id, r.rule) for r in rules) == [(1, "max_length"), (4, "required")]
    dups = duplicate_values(staff, "staff", "last_name", primary=False).collect()
    assert [(r.key_value, r.row_count) for r in dups] == [("Ann", 2)]
    orphans = orphan_values(staff, "staff", "position_id", positions, "position_id").collect()
    assert [(r.missing_value, r.row_count) for r in orphans] == [(9, 1)]
    prices = spark.createDataFrame([(1, -1.0), (2, None), (3, 5.0)], "id long, price double")
    assert [r.row_id for r in check_violations(prices, "rooms", "id", F.col("price") >= 0).collect()] == [1]
    cleared = set_null_on_delete(staff, "position_id", positions.where("position_id = 1"), "position_id").collect()
    assert sorted((r.employee_id, r.position_id) for r in cleared) == [(1, None), (2, 9), (3, None), (4, 2)]


def test_write_checked_blocks_on_violations(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(ValueError):
        write_checked(df, df, str(tmp_path / "blocked"))
    assert write_checked(df, df.limit(0), str(tmp_path / "ok")).count() == 1


def test_type_violations_on_text_rows(spark):
    # Made-up extract rows held as text: a non-numeric price and an impossible date.
    rows = spark.createDataFrame(
        [("1", "12.50", "2014-03-01"), ("2", "n/a", "2014-02-30"), ("3", None, "2014-01-01")],
        "id string, price string, opened string",
    )
    got = type_violations(rows, "rooms", "id", {"price": "decimal(15,2)", "opened": "date"}).collect()
    assert sorted((r.row_id, r.column_name) for r in got) == [("2", "opened"), ("2", "price")]


def test_row_numbers_and_keys_stay_dense_beyond_the_range_sample(spark):
    rows = spark.range(400_000).select(
        F.xxhash64("id").alias("k"), "id", F.concat(F.lit("row "), F.col("id").cast("string")).alias("label")
    )
    for numbered in (global_row_number(rows, [F.col("k"), F.col("id")], "n"), assign_keys(rows, "n", [F.col("k"), F.col("id")], 0)):
        found = numbered.select("n", "label").agg(F.min("n"), F.max("n"), F.countDistinct("n"), F.count("label")).first()
        assert tuple(found) == (1, 400_000, 400_000, 400_000)
