"""Connected components of a graph whose links are a distributed table.

Large-star and small-star steps alternate until every node links straight to
the smallest node of its component. Each step moves at most a row per link, and
the number of steps grows with the logarithm of the longest chain. Every step
ends in a stored table: lineage stays short, a lost executor costs one step,
and both sides of each join are plain scans, so a node with very many links is
split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import store


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links do not matter. Returns ``node`` and ``root`` for the
    nodes other than the roots. No links give no rows.
    """
    links = store(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        links = small_star(large_star(links))


def large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("node").alias("root"), F.col("root").alias("node")))
    least = store(both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least")),
                  "least-neighbours")
    return store(both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct(), "links")


def small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    least = store(links.groupBy("node").agg(F.min("root").alias("least")), "least-neighbours")
    moved = links.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return store(moved.unionByName(least.select("node", F.col("least").alias("root"))).distinct(), "links")
