"""Nearest neighbours of vectors through navigable small-world graphs.

The distinct vectors are dealt into shards. Each shard is one graph in layers: every vector is linked
to near ones in the lowest layer, and ever fewer vectors are linked over longer ways in the layers
above. A search walks down from the top, keeping the best found so far. A shard's graph is stored as
flat arrays of neighbours. Queries go to every shard in blocks and the shards' results are merged.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradeflow.llm.common import stored
from tradeflow.sources.tables import read_table

SHARD_VECTORS = 3000
BLOCK_QUERIES = 2000
LINKS = 16
BUILD_WIDTH, SEARCH_WIDTH = 60, 160


class Graph:
    """A layered graph over the rows of ``vectors``; layer 0 allows twice the links of the others."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], entry: int):
        self.vectors, self.layers, self.entry = vectors, layers, entry
        self.norms = np.einsum("ij,ij->i", vectors, vectors)

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 3) -> Graph:
        """Insert all rows, one after another."""
        n = len(vectors)
        tops = np.minimum(-np.log(np.random.default_rng(seed).random(n)) / math.log(LINKS), 12).astype(int)
        graph = cls(vectors, [np.full((n, LINKS * (1 + (layer == 0))), -1, np.int32) for layer in range(int(tops[0]) + 1)], 0)
        for new in range(1, n):
            at = [(graph._distances(vectors[new], np.array([graph.entry]))[0], graph.entry)]
            high = len(graph.layers) - 1
            for layer in range(high, -1, -1):
                at = graph._walk(vectors[new], at, layer, BUILD_WIDTH if layer <= tops[new] else 1)
                if layer <= tops[new]:
                    near = graph._spread([i for _, i in sorted(at)], graph._distances(vectors[new], np.array([i for _, i in sorted(at)])), LINKS)
                    graph.layers[layer][new, : len(near)] = near
                    for other in near:
                        graph._link(other, new, layer)
            if tops[new] > high:
                graph.layers += [np.full((n, LINKS), -1, np.int32) for _ in range(tops[new] - high)]
                graph.entry = new
        return graph

    def _distances(self, vector: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.norms[rows] - 2 * (self.vectors[rows] @ vector) + vector @ vector

    def _walk(self, vector: np.ndarray, start: list[tuple[float, int]], layer: int, width: int) -> list[tuple[float, int]]:
        """The ``width`` nearest rows that a best-first walk from ``start`` finds in a layer."""
        links, seen = self.layers[layer], np.zeros(len(self.vectors), bool)
        seen[[i for _, i in start]] = True
        open_, best = sorted(start), [(-d, i) for d, i in start]
        heapq.heapify(best)
        while open_:
            distance, row = heapq.heappop(open_)
            if distance > -best[0][0] and len(best) >= width:
                break
            near = links[row]
            near = near[near >= 0]
            near = near[~seen[near]]
            if not len(near):
                continue
            seen[near] = True
            for d, i in zip(self._distances(vector, near).tolist(), near.tolist(), strict=True):
                if len(best) < width:
                    heapq.heappush(best, (-d, i))
                    heapq.heappush(open_, (d, i))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, i))
                    heapq.heappush(open_, (d, i))
        return [(-d, i) for d, i in best]

    def _spread(self, rows: list[int], distances: np.ndarray, most: int) -> list[int]:
        """Up to ``most`` of ``rows``, nearest first; those close to a chosen one only fill up at the end."""
        if len(rows) <= most:
            return rows
        own = self.vectors[rows]
        norms = self.norms[rows]
        apart = norms[:, None] - 2 * own @ own.T + norms
        chosen, left, closest = [], [], np.full(len(rows), np.inf)
        for i in range(len(rows)):
            if distances[i] < closest[i]:
                chosen.append(i)
                closest = np.minimum(closest, apart[i])
                if len(chosen) == most:
                    break
            else:
                left.append(i)
        return [rows[i] for i in (chosen + left)[:most]]

    def _link(self, row: int, new: int, layer: int) -> None:
        """Link ``row`` to ``new``, giving up one of its links if it has no room."""
        links = self.layers[layer][row]
        if links[-1] < 0:
            links[np.argmax(links < 0)] = new
            return
        rows = np.append(links, new)
        distances = self._distances(self.vectors[row], rows)
        order = np.argsort(distances, kind="stable")
        links[:] = self._spread(rows[order].tolist(), distances[order], len(links))

    def search(self, vector: np.ndarray, width: int) -> list[int]:
        """Rows near ``vector``, in no order."""
        at = [(float(self._distances(vector, np.array([self.entry]))[0]), self.entry)]
        for layer in range(len(self.layers) - 1, 0, -1):
            at = self._walk(vector, at, layer, 1)
        return [i for _, i in self._walk(vector, at, 0, width)]


def usable(vector: Column) -> Column:
    """True for vectors with some number other than zero, and no null or non-finite one."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, key: str, vector: str, copies: int) -> DataFrame:
    """One stored row a shard: its graph, vectors and the ids of each vector.

    Vectors that are equal stand once in a graph, with their ``copies`` smallest ids; no search for
    fewer neighbours needs the others.
    """
    equal = W.partitionBy("vector").orderBy("id")
    first = vectors.where(usable(F.col(vector))).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    first = first.withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= copies)
    points = stored(first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("dimensions", F.size("vector")), "vectors")
    shards = points.groupBy("dimensions").agg(F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).cast("int").alias("shards"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(_first=rows["ids"].str[0]).sort_values("_first")
        data = np.stack(rows["vector"].to_list()).astype(np.float32)
        graph = Graph.build(data)
        return pd.DataFrame(
            {
                "dimensions": [data.shape[1]],
                "shard": [rows["shard"].iloc[0]],
                "shards": [rows["shards"].iloc[0]],
                "vectors": [data.reshape(-1)],
                "ids": [[i.tolist() for i in rows["ids"]]],
                "layers": [[layer.reshape(-1) for layer in graph.layers]],
                "entry": [graph.entry],
            }
        )

    tasks = max(1, shards.agg(F.sum("shards")).first()[0] or 0)  # small as they are, graphs take long to build: one a task
    dealt = points.join(shards, "dimensions").withColumn("shard", F.pmod(F.xxhash64("vector"), "shards").cast("int"))
    dealt = dealt.repartition(tasks, "dimensions", "shard")
    schema = "dimensions int, shard int, shards int, vectors array<float>, ids array<array<long>>, layers array<array<int>>, entry int"
    return stored(dealt.groupBy("dimensions", "shard").applyInPandas(build, schema), "vector_index")


def search_index(index: DataFrame, queries: DataFrame, key: str, vector: str, neighbours: int = 10) -> DataFrame:
    """Per query its nearest vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and the distance ``score``.

    Distances are Euclidean, in double precision; ties go to the smaller id, and a query never finds
    its own id. Queries only meet vectors of their own length. Queries with unusable vectors find
    nothing.
    """
    asked = queries.where(usable(F.col(vector))).select(
        F.col(key).cast("long").alias("query_id"), F.col(vector).cast("array<float>").alias("vector"), F.size(vector).alias("dimensions")
    )
    asked = stored(asked, "queries")
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    shards = index.groupBy("dimensions").agg(F.max("shards").alias("shards"))
    asked = asked.join(shards, "dimensions").select(
        "query_id", "vector", "dimensions", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    )
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        for held in graph.itertuples():
            data = np.asarray(held.vectors, np.float32).reshape(-1, held.dimensions)
            found = Graph(data, [np.asarray(layer, np.int32).reshape(len(data), -1) for layer in held.layers], held.entry)
            for query, wanted in zip(block["query_id"], block["vector"], strict=True):
                wanted = np.asarray(wanted, np.float32)
                rows = found.search(wanted, SEARCH_WIDTH)
                exact = np.sqrt(((data[rows].astype(float) - wanted.astype(float)) ** 2).sum(axis=1))
                near = sorted((d, i) for d, row in zip(exact.tolist(), rows, strict=True) for i in held.ids[row] if i != query)[:neighbours]
                out["query_id"] += [query] * len(near)
                out["vec_id"] += [i for _, i in near]
                out["score"] += [d for d, _ in near]
        return pd.DataFrame(out)

    keys = ["dimensions", "shard", "block"]
    found = graphs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str, every: int = 100, neighbours: int = 10) -> DataFrame:
    """The nearest embeddings of those whose id is divisible by ``every``, among all embeddings."""
    embeddings = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    index = build_index(embeddings, "vec_id", "embedding", neighbours + 1)
    return search_index(index, embeddings.where(F.col("vec_id") % every == 0), "vec_id", "embedding", neighbours)
