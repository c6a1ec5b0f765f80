"""Station network: connected components, PageRank and hops from a hub.

The graph is built from trips by aggregation: vertices are station labels,
edges are distinct (origin, destination) pairs with trip counts, so its size
grows with the network, not with the number of trips. Each algorithm is an
iterative DataFrame job: one join and one grouped aggregation per round,
then ``checkpoint()`` to the session's checkpoint folder so lineage and plan
size stay constant and a lost executor only repeats the current round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators.components import components
from transitflow.sources.workspace import ensure_checkpoint_dir

ORIGIN, DESTINATION = "DepartureStation", "ArrivalStation"


def station_vertices(trips: DataFrame) -> DataFrame:
    """Distinct non-NULL labels seen as origin or destination, as ``station``."""
    dep = trips.select(F.col(ORIGIN).alias("station"))
    arr = trips.select(F.col(DESTINATION).alias("station"))
    return dep.unionAll(arr).where(F.col("station").isNotNull()).distinct()


def weighted_edges(trips: DataFrame) -> DataFrame:
    """Directed edges ``src -> dst`` with ``w`` = trips, self-loops and repeats counted."""
    return (
        trips.where(F.col(ORIGIN).isNotNull() & F.col(DESTINATION).isNotNull())
        .groupBy(F.col(ORIGIN).alias("src"), F.col(DESTINATION).alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and drop its lineage."""
    return df.checkpoint(eager=True)


def connected_components(trips: DataFrame) -> DataFrame:
    """Each station with the smallest label of its undirected component and the component size."""
    joined = components(weighted_edges(trips).select("src", "dst"))
    labels = station_vertices(trips).join(joined, F.col("station") == F.col("node"), "left")
    labels = labels.select("station", F.coalesce("component", "station").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("station", "component", "size")


def pagerank(
    spark: SparkSession,
    trips: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Weighted PageRank of stations; ranks sum to 1.

    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + dangling/N)`` where
    ``dangling`` is the rank held by stations with no outgoing trip. Rounds
    stop when no rank moves by more than ``tolerance`` relative to itself.
    """
    ensure_checkpoint_dir(spark)
    vertices = _cut(station_vertices(trips))
    n = vertices.count()
    if n == 0:
        return vertices.select("station", F.lit(0.0).alias("rank"))
    edges = weighted_edges(trips)
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = _cut(edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    has_out = _cut(out.select(F.col("src").alias("station"), F.lit(True).alias("has_out")))
    ranks = _cut(vertices.select("station", F.lit(1.0 / n).alias("rank")))
    base = (1.0 - damping) / n
    while True:
        flows = links.join(ranks, links["src"] == ranks["station"]).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        dangling = ranks.join(has_out, "station", "left_anti").select(F.coalesce(F.sum("rank"), F.lit(0.0)))
        nxt = ranks.join(flows, ranks["station"] == flows["dst"], "left").select(
            "station",
            (base + damping * (F.coalesce(F.col("inflow"), F.lit(0.0)) + dangling.scalar() / n)).alias("rank"),
            F.col("rank").alias("_prev"),
        )
        nxt = _cut(nxt)
        moved = nxt.agg(F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank"))).first()[0]
        ranks = nxt.select("station", "rank")
        if moved is not None and moved < tolerance:
            break
    return ranks


def hops_from(spark: SparkSession, trips: DataFrame, hub: str) -> DataFrame:
    """Fewest directed trips from ``hub`` to each reachable station (breadth-first search)."""
    ensure_checkpoint_dir(spark)
    edges = _cut(weighted_edges(trips).select("src", "dst"))
    present = station_vertices(trips).where(F.col("station") == hub)
    visited = _cut(present.select("station", F.lit(0).alias("hops")))
    frontier = visited
    for depth in count(1):
        reached = frontier.join(edges, frontier["station"] == edges["src"]).select(F.col("dst").alias("station")).distinct()
        new = _cut(reached.join(visited, "station", "left_anti").select("station", F.lit(depth).alias("hops")))
        if new.limit(1).count() == 0:
            break
        # What is known stays where it was written; only new stations are added.
        visited = visited.unionAll(new)
        frontier = new
    return visited
