"""Ingesting inbound files as a stream: XML stock feeds and CSV customer extracts.

Each micro-batch routes XML bodies to the stock item feed table and CSV bodies to the customer
extract table, writes bad documents, items and lines to quarantine with a reason, and records one
summary row per file. Every output of a batch goes to that batch's folder, so a replay after a
failure rewrites the same rows; streaming de-duplication on ``file_id`` keeps a file id from being
processed twice, while a resent body under a new id is processed again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.context import new_folder, table_path
from tradeflow.sources.delimited import body_lines, parse_id_name_lines
from tradeflow.sources.xml_feeds import FEED_FIELDS, parse_documents, shred_items
from tradeflow.streaming.common import file_stream, latest_per_key, run_until_caught_up, write_batch, write_batch_and_fold

SUMMARY_SCHEMA = "file_id bigint, file_kind string, status string, rows_loaded bigint, rows_rejected bigint"
QUARANTINE_COLUMNS = "file_id bigint, item_position int, line_number int, text string, reason string"


def ingest_batch(batch: DataFrame, batch_id: int, state_dir: str, fold_every: int = 20) -> None:
    """Route one micro-batch of inbound files to the typed tables, quarantine and file summary."""
    files = batch.persist()
    try:
        xml = parse_documents(files.where(F.col("file_kind") == "xml")).persist()
        items = shred_items(xml)
        write_batch(items.where("complete").select("file_id", "item_position", "stock_item_name", *FEED_FIELDS),
                    f"{state_dir}/stock_item_feed", batch_id)
        lines = parse_id_name_lines(body_lines(files.where(F.col("file_kind") == "csv").select("file_id", "body")))
        write_batch(lines.where(F.col("reason").isNull()).select("file_id", "line_number", "customer_id", "customer_name"),
                    f"{state_dir}/customer_extract", batch_id)

        quarantine = [
            xml.where(~F.col("well_formed")).select(
                "file_id", F.lit(None).cast("int").alias("item_position"), F.lit(None).cast("int").alias("line_number"),
                F.lit(None).cast("string").alias("text"), F.lit("malformed_xml").alias("reason"),
            ),
            items.where(~F.col("complete")).select(
                "file_id", "item_position", F.lit(None).cast("int").alias("line_number"),
                F.col("stock_item_name").alias("text"), F.lit("missing_or_unreadable_field").alias("reason"),
            ),
            lines.where(F.col("reason").isNotNull()).select(
                "file_id", F.lit(None).cast("int").alias("item_position"), "line_number", "text", "reason"
            ),
        ]
        write_batch(reduce(DataFrame.unionByName, quarantine), f"{state_dir}/quarantine", batch_id)

        item_counts = items.groupBy("file_id").agg(
            F.count(F.when(F.col("complete"), 1)).alias("loaded"), F.count(F.when(~F.col("complete"), 1)).alias("rejected")
        )
        line_counts = lines.groupBy("file_id").agg(
            F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        )
        counts = item_counts.unionByName(line_counts)
        status = files.select("file_id", "file_kind").join(
            xml.select("file_id", "well_formed"), "file_id", "left"
        ).join(counts, "file_id", "left")
        summary = status.select(
            "file_id",
            "file_kind",
            F.when(F.col("well_formed") == F.lit(False), "quarantined").otherwise("loaded").alias("status"),
            F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rows_rejected"),
        )
        summary_schema = batch.sparkSession.createDataFrame([], SUMMARY_SCHEMA).schema
        write_batch_and_fold(summary, f"{state_dir}/files", batch_id, ["file_id"], summary_schema, fold_every)
        xml.unpersist()
    finally:
        files.unpersist()


def start_ingest(
    spark: SparkSession, files_path: str, state_dir: str, max_files_per_trigger: int | None = None, fold_every: int = 20
) -> None:
    """Consume all available inbound files at ``files_path``; fold the file summary every ``fold_every`` batches."""
    schema = spark.read.parquet(files_path).schema
    files = file_stream(spark, files_path, schema, max_files_per_trigger).select("file_id", "file_kind", "body")
    once = files.dropDuplicates(["file_id"])
    run_until_caught_up(
        once.writeStream.foreachBatch(lambda b, i: ingest_batch(b, i, state_dir, fold_every)), f"{state_dir}/checkpoint"
    )


def read_file_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per processed file: kind, status and loaded and rejected counts."""
    schema = spark.createDataFrame([], SUMMARY_SCHEMA).schema
    return latest_per_key(spark, f"{state_dir}/files", ["file_id"], schema)


def inbound_files_stream_ingest(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_path: str | None = None
) -> DataFrame:
    """Ingest the inbound files table as a stream until caught up; return the per-file summary."""
    state = state_dir or new_folder(spark, "inbound_files_stream")
    start_ingest(spark, files_path or table_path(tables_dir, "inbound_files"), state)
    return read_file_summary(spark, state)
