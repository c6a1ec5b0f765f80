"""Connected components of an undirected graph given as a table of links.

Alternates two steps that each replace a node's links by links to the smallest
neighbour, which needs a number of rounds that grows with the logarithm of the
number of nodes, not with the length of the longest path. Every round is one
join per step and ends in ``checkpoint()``, so the plan stays small and a lost
executor repeats one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.sources.workspace import ensure_checkpoint_dir


def _to_larger_neighbours(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among the node and its neighbours."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    larger = both.where("b > a").join(least, "a")
    return larger.select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()


def _to_smaller_neighbours(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; ``a > b`` in every row."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).unionAll(others).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that can reach a smaller one.

    ``links`` has two columns of one ordered type, whatever their names; their
    order, repeats, self-links and nulls do not matter. ``component`` is the
    smallest node reachable.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    # Greatest and least skip nulls; a link with one has equal ends and is gone.
    links, before = links.checkpoint(), None
    while True:
        # Equal tables have equal sums; decimals do not overflow.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links, before = _to_smaller_neighbours(_to_larger_neighbours(links)).checkpoint(), state
