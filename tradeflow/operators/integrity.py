"""Declared table rules checked as Spark jobs that return the violating rows.

Parquet does not enforce NOT NULL, CHECK, UNIQUE or FOREIGN KEY rules, so each rule is a query
returning its violations; :func:`write_checked` writes a table only when there are none.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_SCHEMA = "table_name string, row_id bigint, column_name string, rule string"


def column_rule_violations(
    df: DataFrame, table: str, row_id: str, required: Sequence[str], max_lengths: dict[str, int]
) -> DataFrame:
    """One row per broken rule per row: ``required`` for a NULL, ``max_length`` for a long value.

    Lengths count characters (Unicode code points), blanks included. All rules of a row are checked
    in one pass and exploded, so identical rows each report.
    """
    checks = [
        F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("required").alias("rule")))
        for c in required
    ] + [
        F.when(F.char_length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"), F.lit("max_length").alias("rule")))
        for c, n in max_lengths.items()
    ]
    found = df.select(F.col(row_id).cast("bigint").alias("row_id"), F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("_v"))
    return found.select(F.lit(table).alias("table_name"), "row_id", F.explode("_v").alias("_x")).select(
        "table_name", "row_id", "_x.column_name", "_x.rule"
    )


def type_violations(df: DataFrame, table: str, row_id: str, types: dict[str, str]) -> DataFrame:
    """Rows whose text in a column does not read as its declared type (rule ``type``).

    For data that arrives as text (file extracts): a non-NULL value that ``try_cast`` cannot turn
    into the declared Spark type is a violation; NULLs are left to the ``required`` rule.
    """
    checks = [
        F.when(
            F.col(c).isNotNull() & F.col(c).cast("string").try_cast(t).isNull(),
            F.struct(F.lit(c).alias("column_name"), F.lit("type").alias("rule")),
        )
        for c, t in types.items()
    ]
    found = df.select(F.col(row_id).alias("row_id"), F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("_v"))
    return found.select(F.lit(table).alias("table_name"), "row_id", F.explode("_v").alias("_x")).select(
        "table_name", "row_id", "_x.column_name", "_x.rule"
    )


def duplicate_values(df: DataFrame, table: str, column: str, primary: bool) -> DataFrame:
    """Values of ``column`` held by more than one row, with ``row_count``.

    For a primary key, NULL is also reported (with its row count, however many); for a unique
    column NULLs are ignored. Values are compared binary and returned as text.
    """
    counts = df.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("row_count"))
    keep = (F.col("row_count") > 1) & F.col("_k").isNotNull()
    if primary:
        keep = keep | F.col("_k").isNull()
    return counts.where(keep).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("_k").cast("string").alias("key_value"),
        "row_count",
    )


def check_violations(df: DataFrame, table: str, row_id: str, condition: Column, *extra: str) -> DataFrame:
    """Rows where a CHECK ``condition`` is false; rows where it is NULL pass."""
    return df.where(~F.coalesce(condition, F.lit(True))).select(
        F.lit(table).alias("table_name"), F.col(row_id).cast("bigint").alias("row_id"), *extra
    )


def orphan_values(child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL ``child.column`` values with no ``parent.parent_key``, with the child row count."""
    return orphans_of_parent([(child, table, column)], parent, parent_key)


def orphans_of_parent(
    children: Sequence[tuple[DataFrame, str, str]], parent: DataFrame, parent_key: str
) -> DataFrame:
    """Orphan references of several (child frame, table name, column) that point at one parent key.

    Each child's references are counted per value first (a partial aggregation, so a value held by
    a large share of the rows leaves every task as one row), the per-value counts of all children are
    unioned, and one anti join against the parent keys keeps those without a parent.
    """
    counted = [
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("bigint").alias("_v"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("child_table"), F.lit(column).alias("child_column"), "_v", "row_count")
        for child, table, column in children
    ]
    refs = reduce(DataFrame.unionByName, counted)
    keys = parent.select(F.col(parent_key).cast("bigint").alias("_v"))
    return refs.join(keys, "_v", "left_anti").select(
        "child_table", "child_column", F.col("_v").alias("missing_value"), "row_count"
    )


def set_null_on_delete(child: DataFrame, column: str, deleted_keys: DataFrame, key: str) -> DataFrame:
    """ON DELETE SET NULL: children keep their rows; references to deleted keys become NULL."""
    gone = deleted_keys.select(F.col(key).alias("_gone")).distinct().withColumn("_hit", F.lit(True))
    joined = child.join(gone, F.col(column) == F.col("_gone"), "left")
    return joined.withColumn(
        column, F.when(F.col("_hit").isNotNull(), F.lit(None)).otherwise(F.col(column)).cast(child.schema[column].dataType)
    ).select(*child.columns)


def write_checked(df: DataFrame, violations: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` only when ``violations`` is empty; otherwise raise."""
    if violations.limit(1).count():
        raise ValueError(f"write to {path} blocked: declared table rules are violated")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
