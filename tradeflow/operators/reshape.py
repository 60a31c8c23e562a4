"""Pivot and unpivot operators.

Pivots take their column values as an argument: with the values known, Spark plans one aggregation
with a partial step before the shuffle and needs no extra job to discover them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_counts(
    df: DataFrame, rows: Sequence[str | Column], key: str, values: Sequence, labels: Sequence[str]
) -> DataFrame:
    """Count rows per ``rows`` group and per listed ``key`` value, one column per value.

    Cells with no rows are 0, never NULL. Rows whose key is not listed still create their group,
    so a group with only unlisted keys is a row of zeros.
    """
    if len(values) != len(labels):
        raise ValueError("values and labels must have the same length")
    if len(set(labels)) != len(labels):
        raise ValueError("pivot labels must be distinct")
    cells = [F.count(F.when(F.col(key) == F.lit(v), F.lit(1))).alias(lab) for v, lab in zip(values, labels)]
    return df.groupBy(*rows).agg(*cells)


def unpivot_non_null(
    df: DataFrame, ids: Sequence[str], columns: dict[str, str | Column], name_col: str, value_col: str
) -> DataFrame:
    """Turn ``columns`` (label -> column) into rows of (label, value), dropping NULL values.

    Values are cast to text first, so columns of different types share one value column.
    """
    staged = df.select(*ids, *[(F.col(c) if isinstance(c, str) else c).cast("string").alias(lab) for lab, c in columns.items()])
    long = staged.unpivot(list(ids), list(columns), name_col, value_col)
    return long.where(F.col(value_col).isNotNull())
