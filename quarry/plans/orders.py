"""Per-order quantity lists from ``shop_orders``: each order's non-NULL line quantities,
sorted ascending, as an array that the array transforms work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import arrays as A
from quarry.sources.tables import read_table

ROTATION = 2


def quantity_lists(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "shop_orders").select("order_id", "quantity_ordered")
    return A.collect_sorted(rows, "order_id", "quantity_ordered", "quantities")


def order_quantity_profile(spark: SparkSession, root: str) -> DataFrame:
    """First, last, length, position and count of 1, reversed and descending lists."""
    lists = quantity_lists(spark, root)
    return lists.select("order_id", "quantities", *[c.alias(n) for n, c in A.profile("quantities").items()])


def order_quantity_fold(spark: SparkSession, root: str) -> DataFrame:
    """Squares, even values and the product of each order's quantities."""
    lists = quantity_lists(spark, root)
    return lists.select("order_id", "quantities", *[c.alias(n) for n, c in A.map_filter_fold("quantities").items()])


def order_line_positions(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each order's sorted list with its 0-based index."""
    lists = quantity_lists(spark, root)
    return lists.select("order_id", F.posexplode("quantities").alias("idx", "quantity")).withColumn("idx", F.col("idx").cast("int"))


def order_quantity_rotation(spark: SparkSession, root: str, k: int = ROTATION) -> DataFrame:
    """Each sorted list rotated left by ``k`` places."""
    lists = quantity_lists(spark, root)
    return lists.select("order_id", "quantities", A.rotate_left("quantities", k).alias("rotated"))


def order_quantity_edits(spark: SparkSession, root: str) -> DataFrame:
    """List edits of each order's quantities: append 1, insert 0 at the front, set the
    first element to 0, remove the first 1, pop the last element, clear."""
    lists = quantity_lists(spark, root)
    return lists.select(
        "order_id",
        "quantities",
        A.edit("quantities", "append", 1).alias("appended"),
        A.edit("quantities", "insert", 0, 0).alias("inserted"),
        A.edit("quantities", "replace", 0, 0).alias("replaced"),
        A.edit("quantities", "remove_first", 1).alias("removed_first_one"),
        A.edit("quantities", "pop").alias("popped"),
        A.edit("quantities", "clear").alias("cleared"),
    )


ORDER_LINE_POSITIONS_SQL = """
SELECT order_id, CAST(ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY quantity_ordered) - 1 AS INTEGER) AS idx,
       quantity_ordered AS quantity
FROM shop_orders WHERE order_id IS NOT NULL AND quantity_ordered IS NOT NULL"""
ORDER_QUANTITY_PROFILE_SQL = """
WITH q AS (SELECT order_id, COALESCE(list_sort(list(quantity_ordered) FILTER (WHERE quantity_ordered IS NOT NULL)),
                                     CAST([] AS INTEGER[])) AS quantities
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, quantities, quantities[1] AS first, quantities[-1] AS last, CAST(len(quantities) AS INTEGER) AS length,
  CASE WHEN list_contains(quantities, 1) THEN CAST(list_position(quantities, 1) - 1 AS INTEGER) END AS one_index,
  CAST(len(list_filter(quantities, lambda x: x = 1)) AS INTEGER) AS one_count,
  list_reverse(quantities) AS reversed_q, list_sort(quantities, 'DESC') AS sorted_desc
FROM q"""
