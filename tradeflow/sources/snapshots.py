"""Versioned table snapshots in Parquet.

Parquet tables cannot be updated in place, so every change (insert, update, delete, merge) produces
a new snapshot written to a folder of its own; the input snapshot stays intact and readable. Reading
the written snapshot back also cuts the lineage, so later steps and retries start from stored files
instead of recomputing the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeflow.context import new_folder


def write_snapshot(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return the stored version.

    ``path`` defaults to a fresh folder under the shared checkpoint root; a given path must be new.
    """
    target = path or new_folder(df.sparkSession, table)
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)


def select_into(df: DataFrame, path: str, schema_only: bool = False) -> DataFrame:
    """Store a query's result as a scratch table at ``path``, which must be new: no stored table is replaced.

    With ``schema_only`` the table gets the query's columns and types and no rows.
    """
    out = df.limit(0) if schema_only else df
    out.write.parquet(path)
    return df.sparkSession.read.parquet(path)
