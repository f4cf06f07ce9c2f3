"""Connected components of a link table, found by Spark joins.

Each round applies two steps. In the first, every node points its larger neighbours to the
smallest node it knows; in the second, every node points its smaller neighbours and itself
to the smallest. The links of a component shrink to a star around its smallest node in a
number of rounds that grows with the logarithm of the component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_root


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One step: replace each node's links to larger (or smaller) neighbours by links to its smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    smallest = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = both.where("b > a" if larger else "b < a").join(smallest, "a").select(F.col("least").alias("a"), "b")
    if not larger:
        moved = moved.union(smallest.select(F.col("least").alias("a"), F.col("a").alias("b")))
    return moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node of ``links``.

    ``links`` has two columns of whole numbers, each row linking two nodes. The component of
    a node is the smallest node that it reaches. Repeated links, links in both directions and
    links of a node to itself change nothing; no links give no rows. Rounds are cut off from
    each other by checkpoints in the shared folder, so a lost executor costs one round.
    """
    shared_root(links.sparkSession)
    a, b = links.columns
    links = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                links.select("a", F.col("a").alias("component")).distinct()
            )
        seen = state
        links = _to_smallest(_to_smallest(links, larger=True), larger=False).checkpoint()
