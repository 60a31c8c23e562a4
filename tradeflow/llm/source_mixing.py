"""Mixing a corpus from its sources in given proportions.

The mix is shared out in blocks of equally many words. Each source gets whole blocks by the
Sainte-Laguë method: the next block always goes to the source with the highest quotient of its target
and twice its blocks so far plus one. A source's blocks are shared out among its shards in the same
way. Within a shard documents stand in a seeded random order and the blocks are taken from its start,
round after round, so documents repeat only when their whole shard has been used.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradeflow.llm.common import stored
from tradeflow.sources.tables import read_table

BLOCK_WORDS = 32
SHARD_WORDS = 2_000_000
MOST_REPEATS = 3


def apportion(claims: np.ndarray, seats: int) -> np.ndarray:
    """Whole seats for each claim by highest quotients ``claim / (2 * seats so far + 1)``.

    The quotients are not listed one by one: all seats above a common quotient are found by halving
    an interval, and the few that remain go to the highest quotients left, first claims first on ties.
    """
    claims = np.asarray(claims, float)
    if seats <= 0 or claims.sum() <= 0:
        return np.zeros(len(claims), np.int64)
    given = lambda divisor: np.floor(claims / divisor + 0.5).astype(np.int64)
    low, high = claims.sum() / (seats + len(claims) + 1), 2.0 * claims.sum() / seats + claims.max() * 2
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if given(middle).sum() > seats else (low, middle)
    taken = given(high * (1 + 1e-12))
    for _ in range(seats - int(taken.sum())):
        taken[np.argmax(claims / (2 * taken + 1))] += 1
    return taken


def targets(sizes: np.ndarray, weights: np.ndarray, most: float = MOST_REPEATS) -> np.ndarray:
    """Shares of the total size by weight; none is over ``most`` times its size, others take the rest."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    full = sizes <= 0
    out = np.where(full, 0.0, np.nan)
    while not full.all():
        share = (sizes.sum() - out[full].sum()) * weights / weights[~full].sum()
        over = ~full & (share > most * sizes)
        if not over.any():
            return np.where(full, out, share)
        out[over] = most * sizes[over]
        full = full | over
    return out


def mix_documents(
    sized: DataFrame, key: str, source: str, size: str, weights: Sequence[float] = (5, 2, 1), seed: int = 17
) -> DataFrame:
    """How many words the mix takes of each document: ``key``, source, size, target and ``taken``.

    ``weights`` are given to the sources in the order of their names' code points, again and again; a
    null source comes last. The mix is as large as the corpus. The same rows and seed give the same
    result, in any partitioning. ``key`` should be unique: rows that repeat it are taken alike. An
    empty table gives no rows. One task plans the shares from one row a source, and one task a source
    those of its shards, each of about ``SHARD_WORDS`` words.
    """
    named = sized.select(F.col(key).alias("_key"), F.col(source).alias("_source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"))
    cycle = [float(w) for w in weights]

    def plan_sources(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(_last=rows["_source"].isna()).sort_values(["_last", "_source"], ignore_index=True)
        sizes = rows["source_size"].to_numpy()
        target = targets(sizes, np.resize(cycle, len(rows)))
        blocks = apportion(target, round(sizes.sum() / BLOCK_WORDS))
        return rows.assign(target=target, blocks=blocks, shards=np.maximum(1, -(-sizes // SHARD_WORDS)))[["_source", "source_size", "target", "blocks", "shards"]]

    def plan_shards(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_shard", ignore_index=True)
        words = apportion(rows["shard_size"].to_numpy(), int(rows["blocks"].iloc[0])) * BLOCK_WORDS
        return rows.assign(quota=np.minimum(words, MOST_REPEATS * rows["shard_size"].to_numpy()))[["_source", "_shard", "shard_size", "quota"]]

    sources = named.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    planned = stored(
        sources.groupBy().applyInPandas(plan_sources, "_source string, source_size long, target double, blocks long, shards long"), "source_mix"
    )
    same = lambda a, b: a["_source"].eqNullSafe(b["_source"])
    placed = named.join(planned, same(named, planned)).select(
        "_key", named["_source"], "_size", "source_size", "target", "blocks", F.pmod(F.xxhash64("_key", F.lit(seed)), "shards").alias("_shard")
    )
    quotas = (
        placed.groupBy("_source", "_shard").agg(F.sum("_size").alias("shard_size"), F.first("blocks").alias("blocks"))
        .groupBy("_source").applyInPandas(plan_shards, "_source string, _shard long, shard_size long, quota long")
    )
    shard = W.partitionBy("_source", "_shard")
    ordered = placed.withColumn("_until", F.sum("_size").over(shard.orderBy(F.xxhash64("_key", F.lit(seed + 1)), "_key").rowsBetween(W.unboundedPreceding, 0)))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    rest = F.col("quota") - rounds * F.col("shard_size")
    last = F.greatest(F.lit(0), F.least(F.col("_size"), rest - (F.col("_until") - F.col("_size"))))
    return ordered.join(quotas, same(ordered, quotas) & (ordered["_shard"] == quotas["_shard"])).select(
        F.col("_key").alias(key),
        ordered["_source"].alias(source),
        F.col("_size").alias("size"),
        "source_size",
        "target",
        (rounds * F.col("_size") + last).cast("long").alias("taken"),
    )


def with_word_counts(df: DataFrame, key: str, text: str, source: str) -> DataFrame:
    """Stored rows of key, source and ``size``: the number of words in the text (null: 0)."""
    words = F.split(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    count = F.size(words) - F.when(F.get(words, F.lit(0)) == "", 1).otherwise(0)
    return stored(df.select(F.col(key), F.col(source).cast("string").alias(source), count.cast("long").alias("size")), "word_counts")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents, their sources weighing 5, 2 and 1 in turn."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text", "source")
    return mix_documents(with_word_counts(documents, "doc_id", "text", "source"), "doc_id", "source", "size")
