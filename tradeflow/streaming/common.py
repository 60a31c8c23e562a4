"""Shared pieces of the streaming jobs: sources, idempotent batch sinks and reading results back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path``: a folder of files, or a single file (watched by name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_folder(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of Parquet files rather than one file (from the files it holds)."""
    files = spark.read.parquet(path).inputFiles()
    bare = path.rstrip("/").split(":", 1)[-1].lstrip("/")
    return not (len(files) == 1 and files[0].rstrip("/").endswith(bare))


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")


def _folded_marker(folder: str) -> str:
    return f"{folder}_folded_latest"


def _folded_version(folder: str, batch_id: int) -> str:
    return f"{folder}_folded/{BATCH_COLUMN}={batch_id}"


def _read_if_written(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table in ``folder``, or None if the folder does not exist; other errors are raised."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_per_key(spark: SparkSession, folder: str, keys: list[str], schema: StructType) -> DataFrame:
    """Newest row per key (``max_by`` on the batch id); empty if nothing was written yet.

    Reads the last folded version (see :func:`fold_batches`) and only the batch folders after it.
    """
    versions = _read_if_written(spark, folder)
    if versions is None:
        return spark.createDataFrame([], schema)
    marker = _read_if_written(spark, _folded_marker(folder))
    folded_at = marker.first()[BATCH_COLUMN] if marker is not None else None
    if folded_at is not None:
        base = spark.read.parquet(_folded_version(folder, folded_at)).withColumn(BATCH_COLUMN, F.lit(folded_at))
        versions = versions.where(F.col(BATCH_COLUMN) > folded_at).unionByName(base)
    values = [c for c in versions.columns if c not in keys and c != BATCH_COLUMN]
    newest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return newest.select(*keys, "_v.*")


def fold_batches(spark: SparkSession, folder: str, keys: list[str], schema: StructType, batch_id: int) -> None:
    """Store the newest row per key as of ``batch_id`` and point readers at it.

    Readers then scan this one version plus later batch folders instead of every batch so far. Both
    writes replace earlier attempts at the same batch, so a replayed batch folds to the same result.
    """
    state = latest_per_key(spark, folder, keys, schema)
    state.write.mode("overwrite").parquet(_folded_version(folder, batch_id))
    spark.createDataFrame([(batch_id,)], f"{BATCH_COLUMN} long").write.mode("overwrite").parquet(_folded_marker(folder))


def write_batch_and_fold(
    df: DataFrame, folder: str, batch_id: int, keys: list[str], schema: StructType, fold_every: int
) -> None:
    """:func:`write_batch`, then :func:`fold_batches` on every ``fold_every``-th batch."""
    write_batch(df, folder, batch_id)
    if fold_every and (batch_id + 1) % fold_every == 0:
        fold_batches(df.sparkSession, folder, keys, schema, batch_id)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a streaming write that processes everything available, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
