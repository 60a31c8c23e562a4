"""Subquery predicates expressed as joins and scalar subqueries.

Spark has no ``x <= ALL (subquery)`` syntax, and ``NOT IN`` / ``NOT EXISTS`` are easiest to plan as
anti joins. These operators keep the SQL meaning, including how NULLs behave.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def at_most_all(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows where ``col <= ALL (SELECT other_col FROM other)``.

    True for an empty ``other``; never true when ``other`` holds a NULL (the comparison with NULL is
    unknown); otherwise true when ``col`` is at most the minimum. The three facts about ``other``
    are one global aggregate, evaluated once as scalar subqueries.
    """
    stats = other.agg(
        F.count(F.lit(1)).alias("n"), F.count(other_col).alias("n_set"), F.min(other_col).alias("lo")
    )
    n = stats.select("n").scalar()
    n_set = stats.select("n_set").scalar()
    lo = stats.select("lo").scalar()
    keep = (n == 0) | ((n == n_set) & (F.col(col) <= lo))
    return df.where(F.coalesce(keep, F.lit(False)))


def equal_to_minimum(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the minimum of ``col`` over ``df`` (all ties kept)."""
    lo = df.agg(F.min(col)).scalar()
    return df.where(F.col(col) == lo)


def not_exists(df: DataFrame, other: DataFrame, on: Column | str | list) -> DataFrame:
    """Rows of ``df`` with no matching row in ``other`` (correlated NOT EXISTS as an anti join)."""
    return df.join(other, on, "left_anti")


def exists_in(df: DataFrame, other: DataFrame, on: Column | str | list) -> DataFrame:
    """Rows of ``df`` with at least one matching row in ``other`` (IN / EXISTS as a semi join)."""
    return df.join(other, on, "left_semi")
