"""Distributed ordering operators equal Spark's single-window answers on random inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradeflow.operators.ordering import global_row_number, neighbours, ntile_of, top_n_with_ties

values = st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=5)), min_size=0, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, parts=st.integers(min_value=1, max_value=6), tiles=st.integers(min_value=1, max_value=9))
def test_positions_neighbours_and_tiles(spark, vals, parts, tiles):
    df = spark.createDataFrame(list(enumerate(vals)), "id long, v int")
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    numbered = global_row_number(df, order, "pos", partitions=parts)
    mine = neighbours(numbered, "pos", {"prev": ("id", -1), "next": ("id", 1), "back": ("id", -2)}, bucket_rows=parts)
    total = F.lit(len(vals))
    got = {r.id: (r.pos, r.prev, r.next, r.back, r.t) for r in mine.withColumn("t", ntile_of(F.col("pos"), total, tiles)).collect()}
    w = W.orderBy(*order)
    ref = df.select(
        "id",
        F.row_number().over(w).alias("pos"),
        F.lag("id").over(w).alias("prev"),
        F.lead("id").over(w).alias("next"),
        F.lag("id", 2).over(w).alias("back"),
        F.ntile(tiles).over(w).alias("t"),
    )
    assert got == {r.id: (r.pos, r.prev, r.next, r.back, r.t) for r in ref.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, n=st.integers(min_value=1, max_value=5))
def test_top_n_with_ties_equals_rank_filter(spark, vals, n):
    df = spark.createDataFrame(list(enumerate(vals)), "id long, v int")
    mine = sorted(r.id for r in top_n_with_ties(df, "v", n).collect())
    ranked = df.where("v IS NOT NULL").withColumn("r", F.rank().over(W.orderBy(F.col("v").desc())))
    assert mine == sorted(r.id for r in ranked.where(F.col("r") <= n).collect())
