"""Snapshots and scratch tables: new versions leave inputs intact; scratch copies never replace stored tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tradeflow.sources.snapshots import select_into, write_snapshot


def test_select_into_keeps_stored_tables_and_clones_schema(spark, tmp_path):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "customer_id bigint, customer_name string")
    second = spark.createDataFrame([(3, "c")], "customer_id bigint, customer_name string")
    path = str(tmp_path / "copy")
    assert select_into(first, path).count() == 2
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        select_into(second, path)
    assert spark.read.parquet(path).count() == 2
    clone = select_into(first, str(tmp_path / "clone"), schema_only=True)
    assert clone.count() == 0 and clone.schema == first.schema


def test_write_snapshot_makes_a_new_version(spark):
    base = spark.createDataFrame([(1, "a")], "id bigint, name string")
    v1 = write_snapshot(base, "demo")
    v2 = write_snapshot(v1.withColumn("name", v1.name.substr(1, 0)), "demo")
    assert [tuple(r) for r in v1.collect()] == [(1, "a")]
    assert [tuple(r) for r in v2.collect()] == [(1, "")]
    assert v1.inputFiles()[0].rsplit("/", 1)[0] != v2.inputFiles()[0].rsplit("/", 1)[0]
