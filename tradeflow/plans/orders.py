"""Jobs over whole orders: where backorders end, and which stock items are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradeflow.operators.chains import follow_links
from tradeflow.sources.snapshots import write_snapshot
from tradeflow.sources.tables import read_table

ORDER_BACKORDER_CHAINS_SQL = """
WITH RECURSIVE l AS (SELECT o.order_id, o.backorder_order_id AS nxt FROM customer_orders o
                     WHERE o.backorder_order_id IN (SELECT order_id FROM customer_orders)),
w AS (SELECT order_id, nxt AS at, [order_id] AS seen FROM l
      UNION ALL
      SELECT w.order_id, l.nxt, list_append(w.seen, w.at) FROM w JOIN l ON l.order_id = w.at WHERE NOT list_contains(w.seen, w.at)),
e AS (SELECT w.order_id, w.at, len(w.seen) AS steps, list_contains(w.seen, w.at) AS is_loop
      FROM w LEFT JOIN l ON l.order_id = w.at WHERE l.order_id IS NULL OR list_contains(w.seen, w.at))
SELECT e.order_id, CASE WHEN NOT is_loop THEN e.at END AS final_order_id,
       CASE WHEN NOT is_loop THEN CAST(steps AS INTEGER) END AS backorder_count,
       CASE WHEN NOT is_loop THEN CAST(date_diff('day', s.order_date, CAST(f.picking_completed_when AS DATE)) AS INTEGER) END AS days_to_picked,
       is_loop
FROM e JOIN customer_orders s ON s.order_id = e.order_id JOIN customer_orders f ON f.order_id = e.at
"""


def order_backorder_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each order with a backorder: the last order of its chain, and the days until that was picked.

    A chain ends at an order without a backorder, or with one that is not in the table. Chains that
    come back to an order already passed are marked as loops and have no end.
    """
    orders = read_table(spark, tables_dir, "customer_orders", "order_id", "backorder_order_id", "order_date", "picking_completed_when")
    known = orders.select(F.col("order_id").alias("backorder_order_id"))
    links = orders.select("order_id", "backorder_order_id").join(known, "backorder_order_id", "left_semi")
    chains = follow_links(links, "order_id", "backorder_order_id").withColumnRenamed("last", "final_order_id")
    picked = orders.select(F.col("order_id").alias("final_order_id"), F.to_date("picking_completed_when").alias("_picked"))
    return chains.join(orders.select("order_id", "order_date"), "order_id").join(picked, "final_order_id", "left").select(
        "order_id", "final_order_id", F.col("steps").cast("int").alias("backorder_count"), F.date_diff("_picked", "order_date").alias("days_to_picked"), "is_loop"
    )


STOCK_ITEMS_ORDERED_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT order_id, stock_item_id FROM order_lines),
i AS (SELECT stock_item_id, count(*) AS n FROM s GROUP BY 1),
p AS (SELECT a.stock_item_id AS item_a, b.stock_item_id AS item_b, count(*) AS order_count
      FROM s a JOIN s b ON a.order_id = b.order_id AND a.stock_item_id < b.stock_item_id GROUP BY 1, 2)
SELECT item_a, item_b, order_count,
       CAST(order_count AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_lines) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN i x ON x.stock_item_id = item_a JOIN i y ON y.stock_item_id = item_b
"""


def pairs_within(sets: DataFrame, group: str, member: str, block_size: int = 500) -> DataFrame:
    """All pairs ``a`` < ``b`` of members of the same group, one row per group that holds both.

    ``sets`` has each member of a group once. The members of a large group are dealt into blocks of about
    ``block_size``, and each block meets the whole group in a task of its own.
    """
    blocks = F.ceil(F.count(F.lit(1)).over(W.partitionBy(group)) / block_size).cast("int")
    sized = write_snapshot(sets.select(group, F.col(member).alias("a"), blocks.alias("_blocks")), "grouped_members")
    right = sized.select(group, F.col("a").alias("b"), F.pmod(F.xxhash64("a"), F.col("_blocks")).cast("int").alias("_block"))
    left = sized.select(group, "a", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    return left.join(right, [group, "_block"]).where(F.col("a") < F.col("b")).select(group, "a", "b")


def stock_items_ordered_together(spark: SparkSession, tables_dir: str, block_size: int = 500) -> DataFrame:
    """Every pair of stock items found in one order: the number of such orders, and their lift.

    The lift is how many times more often both are ordered together than they would be by chance.
    """
    sets = write_snapshot(read_table(spark, tables_dir, "order_lines", "order_id", "stock_item_id").distinct(), "order_items")
    orders = sets.agg(F.count_distinct("order_id").alias("n")).scalar()
    items = sets.groupBy("stock_item_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = pairs_within(sets, "order_id", "stock_item_id", block_size).groupBy(F.col("a").alias("item_a"), F.col("b").alias("item_b"))
    counted = pairs.agg(F.count(F.lit(1)).alias("order_count"))
    for side in ("item_a", "item_b"):
        counted = counted.join(items.select(F.col("stock_item_id").alias(side), F.col("n").alias(f"_{side}")), side)
    lift = F.col("order_count").cast("double") * orders / (F.col("_item_a") * F.col("_item_b"))
    return counted.select("item_a", "item_b", "order_count", lift.alias("lift"))
