"""Near duplicates by 64-bit fingerprints of their word sequences, all compared with one another.

A document's fingerprint takes each bit from the majority of its shingles' hashes, so similar documents
have fingerprints that differ in few bits. Documents are linked if theirs differ in ``RADIUS`` bits at
most, and each belongs to the component of all documents it can reach over links.

The different fingerprints are dealt into tiles by the number of their set bits. Two fingerprints
differ in at least as many bits as these numbers do, so only tiles within the radius are compared.
That is done in full, by exclusive-or and bit counts of whole arrays. Of the links found in a pair of
tiles only as many are passed on as hold its components together. The comparison is exact, and its
work grows with the square of the number of different fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import slices, stored
from tradeflow.llm.components import connected_components
from tradeflow.llm.words import LOWER, expand, find_words, text_bytes
from tradeflow.sources.tables import read_table

SHINGLE_WORDS = 4
HASH_SEED = 42
RADIUS = 4
TILE = 1 << 18
_ROWS, _COLUMNS = 64, 4096
# A fingerprint of more than this share of all rows is joined by broadcast: there are at most 1,000 such.
_HOT_SHARE = 0.001


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text; zero for texts without words, and null ones."""
    data, offsets = text_bytes(texts)
    starts, ends, first = find_words(data, offsets)
    sizes = ends - starts
    stops = np.cumsum(sizes + 1) - 1
    joined = np.full(int(stops[-1]) if len(stops) else 0, 32, np.uint8)
    joined[expand(sizes, stops - sizes)] = LOWER[data[expand(sizes, starts)]]
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    begin = expand(shingles, first[:-1])
    last = np.minimum(begin + SHINGLE_WORDS, np.repeat(first[1:], shingles)) - 1
    whole = joined.tobytes()
    hashes = np.fromiter((xxhash.xxh64_intdigest(whole[a:b], HASH_SEED) for a, b in zip((stops - sizes)[begin].tolist(), stops[last].tolist(), strict=True)), np.uint64, len(begin))
    out = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(shingles)
    if len(filled):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        at = np.concatenate([[0], np.cumsum(shingles[filled])[:-1]])
        most = np.add.reduceat(bits, at, axis=0, dtype=np.int64) * 2 > shingles[filled][:, None]
        out[filled] = np.packbits(most, axis=1).view(">u8").reshape(-1)
    return out


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The roots of ``nodes``, which then point straight to them."""
    root = parent[nodes]
    while (parent[root] != root).any():
        root = parent[root]
    parent[nodes] = root
    return root


def tile_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of both tiles that are linked: a node and its component's first.

    Nodes are numbered through ``left`` and then ``right``. Without ``right`` a tile is compared with itself.
    """
    other, shift = (left, 0) if right is None else (right, len(left))
    parent = np.arange(len(left) + (0 if right is None else len(right)))
    for row in range(0, len(left), _ROWS):
        part = left[row : row + _ROWS, None]
        for column in range(row if right is None else 0, len(other), _COLUMNS):
            near = np.bitwise_count(part ^ other[None, column : column + _COLUMNS]) <= radius
            if not near.any():
                continue
            a, b = np.nonzero(near)
            a, b = a + row, b + column + shift
            while len(a):
                x, y = _roots(parent, a), _roots(parent, b)
                apart = x != y
                a, b, x, y = a[apart], b[apart], x[apart], y[apart]
                parent[np.maximum(x, y)] = np.minimum(x, y)
    nodes = np.arange(len(parent))
    roots = _roots(parent, nodes)
    linked = roots != nodes
    return nodes[linked], roots[linked]


def near_fingerprints(firsts: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between the ids of fingerprints that differ in ``radius`` bits at most.

    ``firsts`` has one ``id`` a ``fingerprint``. Some links may be left out if others lead to the same place.
    """
    ones = F.bit_count("fingerprint")
    sizes = dict.fromkeys(range(65), 0) | {row.ones: row.n for row in firsts.groupBy(ones.alias("ones")).agg(F.count(F.lit(1)).alias("n")).collect()}
    tiles = [-(-sizes[n] // TILE) for n in range(65)]
    offset = [sum(tiles[:n]) for n in range(66)]
    table = lambda values: F.element_at(F.array(*map(F.lit, values)), ones + 1)
    tile = (table(offset[:65]) + F.pmod(F.xxhash64("fingerprint"), F.greatest(table(tiles), F.lit(1)))).cast("int")
    low, high = table([offset[max(n - radius, 0)] for n in range(65)]), table([offset[min(n + radius, 64) + 1] - 1 for n in range(65)])
    dealt = firsts.select("id", "fingerprint", tile.alias("tile"), F.explode(F.sequence(low, high)).alias("other"))
    dealt = dealt.select(F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"), "tile", "id", "fingerprint")

    def compare(table: pa.Table) -> pa.Table:
        tile, ids, values = (table.column(name).to_numpy() for name in ("tile", "id", "fingerprint"))
        values = values.view(np.uint64)
        second = tile != table.column("x")[0].as_py()
        ids = np.concatenate([ids[~second], ids[second]])
        same = table.column("x")[0] == table.column("y")[0]
        nodes, roots = tile_links(values[~second], None if same else values[second], radius)
        return pa.table({"a": ids[nodes], "b": ids[roots]})

    return dealt.groupBy("x", "y").applyInArrow(compare, "a long, b long")


def link_documents(df: DataFrame, key: str, text: str, radius: int = RADIUS) -> DataFrame:
    """Per row of ``df``: ``key``, its ``fingerprint`` and ``component_id``, the smallest key it can reach.

    Texts of fewer words than a shingle are one shingle. Null, empty and blank texts have the fingerprint
    zero and are linked like any other. ``key`` must hold integers; rows without one take the component
    of the rows with their fingerprint, null if there are none. Repeated rows give repeated rows, an empty
    table an empty one. Columns other than ``key`` and ``text`` are left out, so they can't clash.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(fingerprints(part.column(1)).view(np.int64))], names=["id", "fingerprint"])

    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    rows = stored(rows.mapInArrow(sketch, "id long, fingerprint long"), "fingerprints")
    firsts = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")), "fingerprints")
    links = near_fingerprints(firsts.where("first is not null").select(F.col("first").alias("id"), "fingerprint"), radius)
    joined = connected_components(links)
    classes = firsts.join(joined, F.col("first") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"), "n")
    classes = stored(classes, "fingerprint_classes")
    hot = F.broadcast(classes.where(F.col("n") > _HOT_SHARE * rows.count()).drop("n"))
    found = rows.join(hot, "fingerprint").unionByName(rows.join(hot, "fingerprint", "left_anti").join(classes.drop("n"), "fingerprint"))
    return found.select(F.col("id").alias(key), "fingerprint", "component_id")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document in hexadecimal, and the component it belongs to."""
    found = link_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), "doc_id", "text")
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
