"""Station-network jobs over the raw trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.operators import graph as G
from transitflow.operators.journeys import earliest_arrivals
from transitflow.sources import tables

HUB_STATION = "Station_1"
#: Minute of the day at which passengers leave the hub.
HUB_START = 7 * 60

STATION_COMPONENTS_SQL = """
WITH RECURSIVE v AS (
  SELECT DepartureStation AS s FROM trip_records WHERE DepartureStation IS NOT NULL
  UNION SELECT ArrivalStation FROM trip_records WHERE ArrivalStation IS NOT NULL
), e AS (
  SELECT DepartureStation AS a, ArrivalStation AS b FROM trip_records
  WHERE DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL
  UNION SELECT ArrivalStation, DepartureStation FROM trip_records
  WHERE DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL
), reach(s, t) AS (
  SELECT s, s FROM v
  UNION SELECT reach.s, e.b FROM reach JOIN e ON reach.t = e.a
), comp AS (
  SELECT s AS station, min(t) AS component FROM reach GROUP BY s
)
SELECT station, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped into networks linked by trips in either direction."""
    return G.connected_components(tables.trip_records(spark, data_dir))


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station importance in the trip network, weighted by trip counts."""
    return G.pagerank(spark, tables.trip_records(spark, data_dir))


STATION_HOPS_FROM_HUB_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT DepartureStation AS a, ArrivalStation AS b FROM trip_records
  WHERE DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL
), hub AS (
  SELECT DISTINCT s FROM (
    SELECT DepartureStation AS s FROM trip_records UNION ALL SELECT ArrivalStation FROM trip_records
  ) WHERE s = '{HUB_STATION}'
), bfs(station, hops) AS (
  SELECT s, 0 FROM hub
  UNION SELECT e.b, bfs.hops + 1 FROM bfs JOIN e ON bfs.station = e.a
  WHERE bfs.hops < (SELECT count(DISTINCT a) + 1 FROM e)
)
SELECT station, CAST(min(hops) AS INT) AS hops FROM bfs GROUP BY station
"""


def station_hops_from_hub(spark: SparkSession, data_dir: str, hub: str = HUB_STATION) -> DataFrame:
    """Fewest trips from the hub station to each station reachable along trip directions."""
    return G.hops_from(spark, tables.trip_records(spark, data_dir), hub)


def earliest_arrivals_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the earliest minute at which a passenger leaving the hub at 07:00 can be at every other station."""
    return earliest_arrivals(tables.trip_records(spark, data_dir), HUB_STATION, HUB_START)
