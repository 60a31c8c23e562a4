"""Turning observations of a value over time into dated versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.ordering import global_row_number, neighbours


def dated_versions(df: DataFrame, key: str, value: str, time: str, ties: Sequence[str] = ()) -> DataFrame:
    """Each run of equal values of a key as one version: ``key``, ``version``, ``value``, ``valid_from``, ``valid_to``.

    A key's rows are ordered by ``time`` and then ``ties``, which must leave no two rows equal. A version
    holds from its first row's time to that of the next one's first row; the latest has no end. A value
    that returns later starts a new version.

    Rows are compared with their neighbours in one global order, which is cut by position, so a key with
    very many rows is spread over tasks like the others.
    """
    order = [F.col(c).asc() for c in (key, time, *ties)]
    placed = global_row_number(df.select(key, value, time, *ties), order, "_place")
    seen = neighbours(placed, "_place", {"_key": (key, -1), "_value": (value, -1)})
    starts = seen.where(~F.col("_key").eqNullSafe(F.col(key)) | ~F.col("_value").eqNullSafe(F.col(value)) | (F.col("_place") == 1))
    starts = global_row_number(starts.select(key, value, time, *ties), order, "_place")
    first = starts.groupBy(F.col(key).alias("_key")).agg(F.min("_place").alias("_first"))
    followed = neighbours(starts, "_place", {"_next_key": (key, 1), "_next": (time, 1)})
    return followed.join(first, F.col(key).eqNullSafe(F.col("_key"))).select(
        key,
        (F.col("_place") - F.col("_first") + 1).cast("int").alias("version"),
        value,
        F.col(time).alias("valid_from"),
        F.when(F.col("_next_key").eqNullSafe(F.col(key)), F.col("_next")).alias("valid_to"),
    )
