"""Helpers shared by the corpus operators: stored intermediate tables, bounded slices, folds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.context import new_folder

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2000


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later uses read the stored rows instead of computing them again, also after executors are lost.
    """
    spark = df.sparkSession
    folder = new_folder(spark, kind)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def slices(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the text in ``column`` takes about ``SLICE_BYTES`` a slice.

    A slice holds whole rows, one at least, so a very long text is a slice of its own. Arrow keeps the
    memory of earlier batches for later use; it is given back, as workers stay alive between tasks.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if row > start and (held + size > SLICE_BYTES or row - start >= SLICE_ROWS):
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)
        del batch
        pa.default_memory_pool().release_unused()


def training_fold(key: Column) -> Column:
    """True for the four fifths of keys that models may learn labels from; the rest are held out."""
    return F.crc32(key.cast("string").cast("binary")) % 5 != 0


def bounded_sample(df: DataFrame, key: str, rows: int, seed: int = 5) -> DataFrame:
    """The rows of the ``rows`` keys with the smallest seeded hashes; the same ones on every run.

    Only keys are sorted, so ``df``'s other columns are read for the chosen rows alone.
    """
    chosen = df.select(F.col(key).alias("_chosen")).orderBy(F.xxhash64(F.col(key), F.lit(seed)), key).limit(rows)
    return df.join(F.broadcast(chosen.distinct()), F.col(key) == F.col("_chosen"), "left_semi")


COUNT_SLOTS = 1 << 20


def hash_counts(df: DataFrame, column: str) -> np.ndarray:
    """How many of the hashes in the lists of ``column`` fall into each of ``COUNT_SLOTS`` slots.

    A hash belongs to the slot of its remainder. The table's size is fixed, so it may reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            hashes = batch.column(0).flatten().to_numpy().view(np.uint64)
            sums += np.bincount((hashes % np.uint64(COUNT_SLOTS)).astype(np.int64), minlength=COUNT_SLOTS)
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums[slots])], names=["slot", "n"])

    found = df.select(column).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


FILTER_BUCKETS = 1 << 18


def split_by_keys(df: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows that may have a key of ``wanted``, and rows that surely have none.

    Keys are compared by hash bucket. At most ``FILTER_BUCKETS`` bucket numbers are broadcast, however
    many keys are wanted, so rows with large columns need no shuffle unless a join may want them. The
    first part still needs that exact join.
    """
    bucket = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_BUCKETS)).cast("int")
    buckets = F.broadcast(wanted.select(bucket(F.col(key)).alias("_bucket")).distinct())
    same = bucket(df[key]) == buckets["_bucket"]
    return df.join(buckets, same, "left_semi"), df.join(buckets, same, "left_anti")
