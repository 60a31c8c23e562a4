"""Near-duplicate documents by weighted similarity of their word sequences.

A document is the multiset of its runs of five words. Darts are thrown at each run: how many, where
and with which rank follows from the run's hash alone. A document's signature keeps, for each of its
coordinates, the dart of lowest rank that hit it. Two documents agree on a coordinate with a chance
equal to their weighted Jaccard similarity. This takes one draw a run and a few a coordinate, instead
of one for every run and coordinate.

Documents that agree on a band of coordinates are compared exactly. Each is first compared with two
members of its bucket that all the others meet too, which joins most groups at little cost. Where a
bucket still holds several groups, its members also meet through their rarest runs: of two similar
documents, the first run they share stands early in both if each lists its rarest runs first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.common import hash_counts, slices, split_by_keys, stored
from tradeflow.llm.components import connected_components
from tradeflow.llm.words import byte_hashes, distinct, expand, find_words, mixed, range_hashes, text_bytes
from tradeflow.sources.tables import read_table

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_WIDTH = 25, 5
COORDINATES = BANDS * BAND_WIDTH
_STEP = np.uint64(0xD1342543DE82EF95)


def word_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word runs, the first run of each text (and the end), and a hash of each text.

    The n-th appearance of a run in a text has a hash of its own, so sets of hashes stand for
    multisets of runs. A text of fewer than five words is one run; one without words has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = find_words(data, offsets)
    hashes = byte_hashes(data, starts, ends)
    counts = np.diff(first)
    runs = np.where(counts > 0, np.maximum(counts - RUN_WORDS + 1, 1), 0)
    begin = expand(runs, first[:-1])
    stop = np.minimum(begin + RUN_WORDS, np.repeat(first[1:], runs))
    found = range_hashes(hashes, begin, stop)
    text = np.repeat(np.arange(len(runs)), runs)
    codes, _, _ = distinct(found ^ mixed(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(codes, kind="stable")
    times = np.bincount(codes)
    appearance = np.empty(len(codes), np.uint64)
    appearance[order] = expand(times, np.zeros(len(times), np.int64)).astype(np.uint64)
    return mixed(found + appearance * _STEP), np.concatenate([[0], np.cumsum(runs)]), range_hashes(hashes, first[:-1], first[1:])


def dart_signatures(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``COORDINATES`` dart hashes for each text; texts without runs have zeros.

    Each run receives darts of rising rank, the steps between them exponentially distributed. Ranks
    are looked at up to a limit that gives a text about eight darts a coordinate; texts that still lack
    a coordinate are looked at further.
    """
    counts = np.diff(first)
    out = np.zeros((len(counts), COORDINATES), np.uint64)
    texts, reach = np.flatnonzero(counts), 8.0 * COORDINATES
    while len(texts):
        run = runs[expand(counts[texts], first[texts])]
        text = np.repeat(np.arange(len(texts)), counts[texts])
        limit = (reach / counts[texts])[text]
        rank, dart, ranks, darts, places = np.zeros(len(run)), run, [], [], []
        while len(run):
            dart = mixed(dart + _STEP)
            rank = rank - np.log(((dart >> np.uint64(11)).astype(float) + 0.5) / (1 << 53))
            near = rank <= limit
            rank, dart, text, limit, run = rank[near], dart[near], text[near], limit[near], run[near]
            value = mixed(dart ^ _STEP)
            ranks.append(rank), darts.append(value), places.append(text * COORDINATES + (value % np.uint64(COORDINATES)).astype(np.int64))
        ranks, darts, places = map(np.concatenate, (ranks, darts, places))
        late_first = np.argsort(-ranks, kind="stable")
        held = np.zeros(len(texts) * COORDINATES, np.uint64)
        held[places[late_first]] = darts[late_first]
        held = held.reshape(-1, COORDINATES)
        out[texts] = held
        texts, reach = texts[(held == 0).any(axis=1)], reach * 2
    return out


def sketch_documents(df: DataFrame, key: str, text: str) -> DataFrame:
    """Per row of ``df``: ``id``, ``content`` (a hash of its words; null without words) and ``bands``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            runs, first, content = word_runs(part.column(1))
            signed = dart_signatures(runs, first).reshape(-1)
            at = np.arange(0, len(signed), BAND_WIDTH)
            bands = mixed(range_hashes(signed, at, at + BAND_WIDTH) + (np.arange(len(at)) % BANDS).astype(np.uint64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32)), pa.array(bands.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(content.view(np.int64), mask=np.diff(first) == 0), lists], names=["id", "content", "bands"])

    return df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string")).mapInArrow(sketch, "id long, content long, bands array<long>")


def run_sets(df: DataFrame, key: str, text: str) -> DataFrame:
    """Per row of ``df``: ``id`` and the hashes of its word ``runs``."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            runs, first, _ = word_runs(part.column(1))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(runs.view(np.int64)))], names=["id", "runs"])

    return df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string")).mapInArrow(listed, "id long, runs array<long>")


def _pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a`` > ``b`` of ids that share a bucket: each id with the bucket's first by id and by hash."""
    heads = members.groupBy("bucket").agg(F.min("id").alias("low"), F.min_by("id", F.xxhash64("id")).alias("other"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = members.join(heads, "bucket").select("id", F.explode(F.array_distinct(F.array("low", "other"))).alias("head")).where("id <> head")
    return met.select(F.greatest("id", "head").alias("a"), F.least("id", "head").alias("b")).distinct()


def _stored_runs(ids: DataFrame, documents: DataFrame, key: str, text: str) -> DataFrame:
    """``id`` and word ``runs`` of the documents with these ``ids``."""
    likely, _ = split_by_keys(documents, key, ids.withColumnRenamed("id", key))
    return stored(run_sets(likely, key, text).join(ids, "id", "left_semi").dropDuplicates(["id"]), "word_runs")


def _similar(pairs: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose documents have at least this similarity."""
    both = pairs.join(runs.select(F.col("id").alias("a"), F.col("runs").alias("_x")), "a").join(runs.select(F.col("id").alias("b"), F.col("runs").alias("_y")), "b")
    shared = F.size(F.array_intersect("_x", "_y"))
    return both.where(shared / (F.size("_x") + F.size("_y") - shared) >= similarity).select("a", "b")


def rarest_runs(runs: DataFrame, similarity: float) -> DataFrame:
    """The runs under which a document can first meet a similar one: ``id``, ``run``, ``place``, ``size``.

    ``place`` counts a document's runs from the rarest on, and ``size`` is their number. Runs that no
    other document has are left out.
    """
    counts = hash_counts(runs, "runs")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sizes = part.column(1).value_lengths().to_numpy()
                run = part.column(1).flatten().to_numpy().view(np.uint64)
                often = counts[run % np.uint64(len(counts))]
                text = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((run, often, text))
                place = expand(sizes, np.zeros(len(sizes), np.int64))
                kept = (place <= (sizes * (1 - similarity) + 1e-6)[text]) & (often[order] > 1)
                columns = [part.column(0).take(pa.array(text[kept])), pa.array(run[order][kept].view(np.int64)), pa.array(place[kept]), pa.array(sizes[text[kept]].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "run", "place", "size"])

    return runs.select("id", "runs").mapInArrow(listed, "id long, run long, place long, size long")


def _pairs_between_groups(runs: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a`` > ``b`` from different groups that may have this similarity.

    Similar documents share at least ``similarity / (1 + similarity)`` of their runs taken together. As
    many must be left in both from the first shared run on.
    """
    rows = stored(rarest_runs(runs, similarity).join(groups, "id"), "rare_runs")
    mixed = rows.groupBy("run").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low <> high").select("run")
    rows = rows.join(mixed, "run", "left_semi").withColumn("left", F.col("size") - F.col("place"))
    x, y = rows.alias("x"), rows.alias("y")
    enough = F.least("x.left", "y.left") >= (F.col("x.size") + F.col("y.size")) * (similarity / (1 + similarity)) - 1e-6
    met = x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.group_id") < F.col("y.group_id")) & enough)
    return met.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()


def group_documents(df: DataFrame, key: str, text: str, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``df``: ``key`` and ``group_id``, the smallest key of its group of near duplicates.

    Documents with the same words are one group; groups with similar members are joined. Null and empty
    texts, and those of white space alone, are groups of their own. ``key`` must hold integers; rows
    that repeat a key and text fall into one group. Other columns are left out.
    """
    documents = df.select(key, text)
    sketches = stored(sketch_documents(documents, key, text), "sketches")
    contents = sketches.where("content is not null").groupBy("content").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    contents = stored(contents, "contents")
    pairs = stored(_pairs(contents.select("id", F.explode("bands").alias("bucket"))), "pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    joined = connected_components(_similar(pairs, _stored_runs(met, documents, key, text), similarity))
    grouped = contents.join(joined, F.col("id") == F.col("node"), "left").select("content", "id", "bands", F.coalesce("component", "id").alias("group_id"))
    grouped = stored(grouped, "groups")
    members = grouped.select("id", "group_id", F.explode("bands").alias("bucket"))
    mixed = members.groupBy("bucket").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high"), F.count(F.lit(1)).alias("n")).where("n > 2 and low <> high")
    crowded = stored(members.join(mixed.select("bucket"), "bucket", "left_semi").select("id", "group_id").distinct(), "crowded")
    runs = _stored_runs(crowded.select("id"), documents, key, text)
    more = stored(_pairs_between_groups(runs, crowded, similarity).join(pairs, ["a", "b"], "left_anti"), "pairs")
    links = _similar(more, runs, similarity)
    for end in ("a", "b"):
        links = links.join(crowded.select(F.col("id").alias(end), F.col("group_id").alias(f"_{end}")), end)
    joined = connected_components(links.select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    grouped = grouped.join(joined, F.col("group_id") == F.col("node"), "left").select("content", F.coalesce("component", "group_id").alias("group_id"))
    return sketches.join(grouped, "content", "left").select(F.col("id").alias(key), F.coalesce("group_id", "id").alias("group_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), "doc_id", "text")
