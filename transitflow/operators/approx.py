"""Approximate summaries and reproducible sampling.

- Distinct stations per route: one pass, exact through map-side combined
  (route, station) pairs, or a HyperLogLog++ sketch per route on request.
- Delay quantiles: Greenwald-Khanna summaries (``percentile_approx``),
  merged map-side, with rank error bounded by ``1 / accuracy``.
- Heavy origin-destination pairs: pair counts with map-side combining; the
  shuffle carries one partial count per pair and task, so the hub station
  does not concentrate rows.
- Stratified sample: a keyed hash decides each row; repeated identical
  lines are grouped first and each copy gets its own draw, so the kept set
  depends only on the seed, never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions.draws import unit_draw

def route_stations(trips: DataFrame) -> DataFrame:
    """(Route, station) for each non-NULL station label of a row with a Route; one scan."""
    stations = F.explode(F.array(F.col("DepartureStation"), F.col("ArrivalStation")))
    pairs = trips.where(F.col("Route").isNotNull()).select("Route", stations.alias("station"))
    return pairs.where(F.col("station").isNotNull())


def approx_distinct_stations(trips: DataFrame, sketch: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct stations per route, in one pass over the trips.

    By default the count is exact: (route, station) pairs are combined
    map-side, so the shuffle carries at most one row per pair and task, and a
    second aggregation counts each route's pairs. With ``sketch`` the count
    is a HyperLogLog++ estimate (relative error ``rsd``) whose state per
    route is a fixed few kilobytes, for label sets too large to shuffle.
    Routes with rows but no station label get 0.
    """
    routes = trips.where(F.col("Route").isNotNull()).select(
        "Route", F.explode(F.array(F.col("DepartureStation"), F.col("ArrivalStation"))).alias("station")
    )
    if sketch:
        counted = routes.groupBy("Route").agg(F.approx_count_distinct("station", rsd).alias("n"))
    else:
        per_pair = routes.select("Route", "station").distinct()
        counted = per_pair.groupBy("Route").agg(F.count("station").alias("n"))
    return counted.select("Route", F.col("n").cast("bigint").alias("distinct_stations"))


def approx_delay_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delay per route, with the exact row count."""
    t = trips.where(F.col("Route").isNotNull() & F.col("Delay").isNotNull())
    q = F.percentile_approx("Delay", [0.5, 0.9], accuracy)
    return t.groupBy("Route").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "Route", "n", F.col("_q")[0].cast("int").alias("p50_delay"), F.col("_q")[1].cast("int").alias("p90_delay")
    )


def heavy_od_pairs(trips: DataFrame, min_share: float = 0.01, slack: float = 0.0005) -> DataFrame:
    """Origin-destination pairs carrying at least ``min_share`` of all trips with both stations.

    Counts are exact; the cut is at ``min_share - slack`` of the total,
    which keeps every pair at or above ``min_share``.
    """
    t = trips.where(F.col("DepartureStation").isNotNull() & F.col("ArrivalStation").isNotNull())
    total = t.select(F.count(F.lit(1))).scalar()
    pairs = t.groupBy("DepartureStation", "ArrivalStation").agg(F.count(F.lit(1)).alias("trips"))
    return pairs.where(F.col("trips") >= total * (min_share - slack))


def stratified_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    Identical lines are grouped with their multiplicity; copy ``i`` of a line
    is kept when ``unit_draw(seed, line, i) < fraction``. The copies of a
    line are drawn in chunks, so a line repeated millions of times is spread
    over many rows. Every stratum (each Route value, NULL included) is thus
    sampled at the same rate.
    """
    cols = trips.columns
    lines = trips.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    key = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in cols])
    chunks = F.sequence(F.lit(1).cast("bigint"), F.col("_c"), F.lit(4096).cast("bigint"))
    lines = lines.select("*", key.alias("_key"), F.explode(chunks).alias("_first"))
    copies = F.sequence(F.col("_first"), F.least(F.col("_c"), F.col("_first") + 4095))
    kept = F.filter(copies, lambda i: unit_draw(seed, F.col("_key"), i.cast("int")) < fraction)
    return lines.select(*cols, F.explode(kept).alias("_copy")).select(*cols)


def stratum_counts(df: DataFrame, by: str = "Route") -> DataFrame:
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
