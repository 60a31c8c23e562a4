"""Insert, delete, update and merge as snapshot-to-snapshot DataFrame operators.

Each operator takes the current snapshot of a table and returns the next one; writing it is left to
``sources.snapshots.write_snapshot``. Statements of the original single-row form work on batches of
any size. New surrogate keys continue from a high-water mark and are numbered in a stated order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.ordering import global_row_number


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``target``; columns ``rows`` lacks are NULL, types follow ``target``."""
    aligned = rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.schema.fields
        ]
    )
    return target.unionByName(aligned)


def assign_keys(
    rows: DataFrame, key: str, order: Sequence[Column], high_water: Column | int, step: int = 1
) -> DataFrame:
    """Give ``rows`` keys ``high_water + step * n`` where n = 1, 2, ... follows ``order``.

    ``order`` must be a total order so retried tasks assign the same keys. ``high_water`` is the
    largest key already used (a deleted key is not reused as long as the mark is kept).
    """
    mark = F.lit(high_water) if isinstance(high_water, int) else high_water
    numbered = global_row_number(rows, order, "_key_n")
    return numbered.withColumn(key, (F.coalesce(mark, F.lit(0)) + F.col("_key_n") * step).cast("bigint")).drop("_key_n")


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return target.where(~F.coalesce(condition, F.lit(False)))


def update_where(target: DataFrame, condition: Column, sets: dict[str, Column]) -> DataFrame:
    """Assign ``sets`` on rows where ``condition`` is true; new values may read the old ones."""
    hit = F.coalesce(condition, F.lit(False))
    return target.withColumns(
        {c: F.when(hit, v).otherwise(F.col(c)).cast(target.schema[c].dataType) for c, v in sets.items()}
    )


@dataclass
class MergeResult:
    """The next snapshot of a merge and its change log (one row per source row)."""

    snapshot: DataFrame
    changes: DataFrame


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    update: Sequence[str],
    insert_defaults: dict[str, Column] | None = None,
    check_source_unique: bool = True,
) -> MergeResult:
    """MERGE ``source`` into ``target`` on the ``on`` columns.

    Matched target rows take the ``update`` columns from the source and keep everything else.
    Unmatched source rows are inserted with their key, ``update`` columns and ``insert_defaults``
    (other columns NULL). Target rows without a source row are unchanged. NULL keys never match.
    A matched row is an ``UPDATE`` even when nothing changes. Two source rows for one key raise.

    ``changes`` has ``action`` (``INSERT`` or ``UPDATE``), the keys, and ``new_<col>`` and
    ``old_<col>`` for every ``update`` column (``old_`` is NULL for inserts).
    """
    if check_source_unique:
        keyed = F.lit(True)
        for k in on:
            keyed = keyed & F.col(k).isNotNull()
        dup = source.where(keyed).groupBy(*on).count().where("count > 1")
        if dup.limit(1).count():
            raise ValueError("merge source holds several rows for one target key")
    defaults = insert_defaults or {}
    src = source.select(*on, *[F.col(c).alias(f"_src_{c}") for c in update], F.lit(True).alias("_in_source"))
    # Target rows stream through a left join: when the source is small, the planner can broadcast it
    # and the target is never shuffled (a full outer join would always shuffle both sides).
    updated = target.join(src, list(on), "left")
    in_source = F.col("_in_source").isNotNull()
    matched_keys = updated.where(in_source).select(*on).distinct()
    inserted = src.join(matched_keys, list(on), "left_anti")

    def updated_value(field) -> Column:
        c = field.name
        if c in update:
            return F.when(in_source, F.col(f"_src_{c}")).otherwise(F.col(c)).cast(field.dataType)
        return F.col(c)

    def inserted_value(field) -> Column:
        c = field.name
        if c in on:
            return F.col(c).cast(field.dataType)
        if c in update:
            return F.col(f"_src_{c}").cast(field.dataType)
        return (defaults[c] if c in defaults else F.lit(None)).cast(field.dataType)

    fields = target.schema.fields
    snapshot = updated.select(*[updated_value(f).alias(f.name) for f in fields]).unionByName(
        inserted.select(*[inserted_value(f).alias(f.name) for f in fields])
    )
    changes = updated.where(in_source).select(
        F.lit("UPDATE").alias("action"),
        *on,
        *[F.col(f"_src_{c}").cast(target.schema[c].dataType).alias(f"new_{c}") for c in update],
        *[F.col(c).alias(f"old_{c}") for c in update],
    ).unionByName(
        inserted.select(
            F.lit("INSERT").alias("action"),
            *on,
            *[F.col(f"_src_{c}").cast(target.schema[c].dataType).alias(f"new_{c}") for c in update],
            *[F.lit(None).cast(target.schema[c].dataType).alias(f"old_{c}") for c in update],
        )
    )
    return MergeResult(snapshot, changes)
