"""Runnable reports on vehicles: turnarounds and duties from their own log, and the stabling plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.operators import vehicles
from transitflow.schema import RAW_COLUMNS
from transitflow.sources import tables

LOGGED_TRIPS_SQL = """
trips AS (
  SELECT vehicle_id, planned_departure_ms AS planned, max(planned_arrival_ms) AS planned_end, max(departed_ms) AS departed, max(arrived_ms) AS arrived,
         max(Route) AS Route, max(DepartureStation) AS origin, max(ArrivalStation) AS target
  FROM vehicle_trips GROUP BY 1, 2
)"""


def turnaround_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a vehicle's late arrival delays its next trip, and the layover that would prevent it."""
    return vehicles.turnaround_delays(tables.load(spark, data_dir, "vehicle_trips"))


TURNAROUND_DELAYS_SQL = f"""
WITH {LOGGED_TRIPS_SQL}, pairs AS (
  SELECT a.target AS station, b.Route, b.planned - a.planned_end AS layover, b.departed > b.planned AS late, a.arrived - b.planned AS behind,
         greatest(CAST(ceil((a.arrived - a.planned_end) / 60000.0) AS INT), 0) AS needed
  FROM trips a ASOF JOIN trips b ON a.vehicle_id = b.vehicle_id AND a.planned < b.planned
  WHERE a.target = b.origin AND b.planned - a.planned_end BETWEEN 0 AND 3600000
    AND a.arrived IS NOT NULL AND b.departed IS NOT NULL AND b.Route IS NOT NULL
)
SELECT station, Route, count(*) AS turnarounds, avg(layover) / 60000 AS mean_layover, count(*) FILTER (WHERE late) AS late_starts,
       count(*) FILTER (WHERE late AND behind > 0) AS inherited,
       coalesce(sum(behind) FILTER (WHERE late AND behind > 0), 0) / 60000 AS inherited_minutes,
       list_sort(list(needed))[CAST((9 * count(*) + 9) // 10 AS INT)] AS needed_layover
FROM pairs GROUP BY station, Route
"""


def vehicle_duties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's duties with the share spent in service, to find poorly used vehicles."""
    return vehicles.vehicle_duties(tables.load(spark, data_dir, "vehicle_trips"))


def vehicle_stabling_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles needed at each station in the morning of each day, and those left there at night."""
    return vehicles.stabling_plan(tables.trip_records(spark, data_dir))


VEHICLE_STABLING_PLAN_SQL = f"""
WITH clocks AS (
  SELECT DISTINCT {', '.join(RAW_COLUMNS)},
         CAST(split_part(DepartureTime, ':', 1) AS INT) * 60 + CAST(split_part(DepartureTime, ':', 2) AS INT) AS dep,
         CAST(split_part(ArrivalTime, ':', 1) AS INT) * 60 + CAST(split_part(ArrivalTime, ':', 2) AS INT) AS arr
  FROM trip_records
  WHERE regexp_full_match(DepartureTime, '([01]?[0-9]|2[0-3]):[0-5][0-9]') AND regexp_full_match(ArrivalTime, '[0-9]{{1,2}}:[0-5][0-9]')
    AND Date IS NOT NULL AND TransportType IS NOT NULL AND DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL
), trips AS (SELECT *, (arr - dep + 5760) % 1440 AS takes FROM clocks),
events AS (
  SELECT Date, TransportType, DepartureStation AS station, dep AS minute, 1 AS missing FROM trips WHERE takes > 0
  UNION ALL SELECT Date, TransportType, ArrivalStation, dep + takes, -1 FROM trips WHERE takes > 0
), sums AS (
  SELECT *, sum(missing) OVER (PARTITION BY Date, TransportType, station ORDER BY minute RANGE UNBOUNDED PRECEDING) AS upto FROM events
)
SELECT Date, TransportType, station, CAST(greatest(max(upto), 0) AS BIGINT) AS morning_vehicles,
       CAST(greatest(max(upto), 0) - sum(missing) AS BIGINT) AS night_vehicles
FROM sums GROUP BY Date, TransportType, station
"""
