"""Connected components of large graphs given by their edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is joined to, for every node of ``edges``.

    ``edges`` has the columns ``a`` and ``b``. Each round points the neighbours of every node to the
    smallest among them, first those larger than the node, then the others. Paths shorten by half in a
    round or two, and no node's neighbours are ever gathered in one place. Only a count and a checksum
    of the edges reach the driver. Loops and repeated edges do no harm.
    """

    def pointed(links: DataFrame, larger: bool) -> DataFrame:
        least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = links.join(least, "a")
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))

    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components")
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = pointed(both, larger=True).where("a <> b").distinct()
        current = stored(pointed(large, larger=False).where("a <> b").distinct(), "components")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    ).distinct()
