"""Following links from row to row to the end, however long the chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.sources.snapshots import write_snapshot


def follow_links(links: DataFrame, node: str, target: str) -> DataFrame:
    """Where the chain of links from each ``node`` ends: ``node``, ``last``, ``steps`` and ``is_loop``.

    ``links`` has one row per ``node``; rows without a ``target`` are ends. A chain ends at the first
    target that has no link of its own. A chain that comes back to a node already passed has no end:
    ``is_loop`` is true, ``last`` and ``steps`` are NULL.

    Every round joins the table with itself, so each chain then reaches twice as far and a chain of n
    links takes about log2(n) rounds. A chain longer than the present reach leads through nodes whose own
    chains end within the next round. So a round in which no chain ends leaves only loops. Each round
    is stored, and only open chains are joined, so ends on which many chains meet are joined once.
    """
    steps = links.where(F.col(target).isNotNull()).select(F.col(node).alias("node"), F.col(target).alias("last"), F.lit(1).cast("long").alias("steps"))
    steps = write_snapshot(steps, "links")
    linked = steps.select(F.col("node").alias("last"), F.lit(False).alias("ended"))
    state = steps.join(linked, "last", "left").select("node", "last", "steps", F.coalesce("ended", F.lit(True)).alias("ended"))
    state, before = write_snapshot(state, "links"), None
    while (running := state.where("not ended").count()) not in (0, before):
        before = running
        onward = state.select(F.col("node").alias("last"), F.col("last").alias("_last"), F.col("steps").alias("_steps"), F.col("ended").alias("_ended"))
        further = state.where("not ended").join(onward, "last").select(
            "node", F.col("_last").alias("last"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_ended").alias("ended")
        )
        state = write_snapshot(state.where("ended").unionByName(further), "links")
    return state.select(
        F.col("node").alias(node), F.when(F.col("ended"), F.col("last")).alias("last"), F.when(F.col("ended"), F.col("steps")).alias("steps"), (~F.col("ended")).alias("is_loop")
    )
