"""Global ordering without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task. These operators give
the same answers (dense row positions, neighbours, equal-size tiles, top-k with ties) by range
partitioning the rows, numbering them inside each partition and adding the sizes of all earlier
partitions. The only data that meets in one place is one count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

_PART_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, dense and gap-free.

    ``order`` must be a total order (end it with a unique key) so positions are reproducible when a
    lost task is recomputed. Rows are range partitioned on the order, sorted inside each partition,
    and numbered locally; each partition's offset is the sum of the sizes of the partitions before
    it, computed from one small count per partition and joined back by broadcast (its size is the
    number of partitions).

    The sorted rows are stored in the session's checkpoint folder before they are counted. Range limits
    are drawn from a sample, so sorting anew for the count could cut the partitions elsewhere.
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = df.repartitionByRange(int(n), *order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_go_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_go_mid"), _PART_BITS)
    tagged = numbered.withColumns({"_go_part": part, "_go_local": F.col("_go_mid") - F.shiftleft(part, _PART_BITS)})
    sizes = tagged.groupBy("_go_part").agg(F.count(F.lit(1)).alias("_go_size"))
    offsets = sizes.select(
        "_go_part",
        (F.sum("_go_size").over(W.orderBy("_go_part").rowsBetween(W.unboundedPreceding, -1))).alias("_go_offset"),
    )
    placed = tagged.join(F.broadcast(offsets), "_go_part")
    position = F.coalesce(F.col("_go_offset"), F.lit(0)) + F.col("_go_local") + 1
    return placed.withColumn(name, position).drop("_go_mid", "_go_part", "_go_local", "_go_offset")


def neighbours(
    numbered: DataFrame, pos: str, values: dict[str, tuple[str, int]], bucket_rows: int = 100_000
) -> DataFrame:
    """Attach values of rows at other positions: ``values[out] = (column, offset)``.

    ``offset`` +1 is the next row, -1 the previous, -2 two rows back; missing neighbours are NULL.
    Positions must be dense. They are cut into buckets of ``bucket_rows``, and the rows near a border
    are copied into the next bucket too, so one shuffle by bucket serves all lookups.
    """
    reach = max(abs(offset) for _, offset in values.values())
    bucket = lambda shift: F.floor((F.col(pos) + shift) / max(bucket_rows, reach))
    copies = numbered.withColumn("_bucket", F.explode(F.array_distinct(F.array(bucket(-reach), bucket(0), bucket(reach)))))
    near = W.partitionBy("_bucket").orderBy(pos)
    found = copies.withColumns(
        {
            alias: (F.lead(column, offset) if offset > 0 else F.lag(column, -offset)).over(near)
            for alias, (column, offset) in values.items()
        }
    )
    return found.where(F.col("_bucket") == bucket(0)).drop("_bucket")


def ntile_of(position: Column, total: Column, tiles: int) -> Column:
    """NTILE(tiles) computed from a 1-based position and the row count.

    Groups are consecutive, their sizes differ by at most one and larger groups come first; with
    fewer rows than tiles, each row is its own group.
    """
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return (
        F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big - 1) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def top_n_with_ties(df: DataFrame, value: str, n: int, descending: bool = True) -> DataFrame:
    """Rows whose RANK() by ``value`` is at most ``n``: the top ``n`` plus any tied with the n-th.

    The n-th value comes from a distributed top-k (``TakeOrderedAndProject``, n rows per task), so
    the cut-off is found without sorting the whole table. NULL values never qualify.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    nth = df.where(F.col(value).isNotNull()).select(value).orderBy(order).limit(n)
    cut = nth.agg((F.min(value) if descending else F.max(value)).alias("_tt_cut"))
    keep = (F.col(value) >= cut.scalar()) if descending else (F.col(value) <= cut.scalar())
    return df.where(keep)


def paginate(df: DataFrame, order: Sequence[Column], offset: int, size: int, position: str = "position") -> DataFrame:
    """Rows ``offset + 1 .. offset + size`` of ``df`` in ``order``, with their 1-based position.

    Paging is a top-k of ``offset + size`` rows followed by dropping the first ``offset``; the sort
    keeps only that many rows per task.
    """
    top = df.orderBy(*order).limit(offset + size)
    numbered = top.withColumn(position, F.row_number().over(W.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col(position) > offset)
