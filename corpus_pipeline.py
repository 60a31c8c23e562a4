"""From raw documents to token ids for training: the corpus operators in a row.

Each stage takes the documents its predecessor kept and returns those it keeps, with the columns of
``documents``; the last returns their token ids. ``run`` stores every stage's result before the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import stored
from tradeflow.llm.line_dedup import remove_repeated_lines
from tradeflow.llm.near_duplicates import group_documents
from tradeflow.llm.sentencepiece_codec import encode_texts, read_model
from tradeflow.llm.source_mixing import mix_documents, with_word_counts
from tradeflow.llm.toxicity import learn_toxicity, toxicity_of
from tradeflow.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``: the id, or for a row without one a hash of the row, above all usual ids."""
    own = F.xxhash64(*COLUMNS).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return docs.select(*COLUMNS, F.coalesce(F.col("doc_id").cast("long"), own).alias("row_key"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not; null and empty texts stay."""
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels", "doc_id", "toxic"))
    return docs.select(*COLUMNS, toxicity_of(F.col("text"), model).alias("_t")).where(F.col("_t.score") < 0.5).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier one; those left without any word go."""
    shorter = remove_repeated_lines(docs.select(*COLUMNS), "doc_id", "text")
    kept = shorter.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, if any has one."""
    keyed = with_keys(docs)
    first = group_documents(keyed, "row_key", "text").where(F.col("group_id") == F.col("row_key")).select("row_key").distinct()
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key", "text"]).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them: not at all, once, or up to three times.

    A document that the mix takes in part counts as taken if that is at least half of it.
    """
    keyed = with_keys(docs)
    mix = mix_documents(with_word_counts(keyed, "row_key", "text", "source"), "row_key", "source", "size").where("size > 0")
    times = mix.select("row_key", F.round(F.col("taken") / F.col("size")).cast("int").alias("_times")).where("_times > 0").dropDuplicates(["row_key"])
    return keyed.join(times, "row_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents with the byte span each id stands for."""
    return encode_texts(docs, "doc_id", "text", read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
