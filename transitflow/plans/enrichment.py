"""Enrichment and route-summary jobs over the raw trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.operators.enrich import enrich_trips
from transitflow.operators.summary import route_summary
from transitflow.schema import ENRICHED_EXTRA, RAW_COLUMNS
from transitflow.sources import tables

# Clock parsing shared by the oracle queries below: minutes since midnight,
# NULL when the text is not one or two digits, a colon and two digits 00-59.
CLOCK_SQL_MACROS = """
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(DepartureTime, '^[0-9]{1,2}:[0-5][0-9]$')
         THEN CAST(split_part(DepartureTime, ':', 1) AS INT) * 60
              + CAST(split_part(DepartureTime, ':', 2) AS INT) END AS dep_raw,
    CASE WHEN regexp_matches(ArrivalTime, '^[0-9]{1,2}:[0-5][0-9]$')
         THEN CAST(split_part(ArrivalTime, ':', 1) AS INT) * 60
              + CAST(split_part(ArrivalTime, ':', 2) AS INT) END AS arr_raw
  FROM trip_records
), clocks AS (
  SELECT *,
    CASE WHEN dep_raw < 1440 THEN dep_raw END AS dep_min,
    ((arr_raw % 1440) + 1440) % 1440 AS arr_min
  FROM parsed
)
"""

ENRICH_ALL_TRIPS_SQL = (
    CLOCK_SQL_MACROS
    + """
, means AS (SELECT avg(Passengers) AS mean_load FROM trip_records)
SELECT source_file, Date, TransportType, Route,
  CASE WHEN dep_min IS NOT NULL THEN printf('%02d:%02d', dep_min // 60, dep_min % 60) END AS DepartureTime,
  CASE WHEN arr_min IS NOT NULL THEN printf('%02d:%02d', arr_min // 60, arr_min % 60) END AS ArrivalTime,
  Passengers, DepartureStation, ArrivalStation, Delay,
  year(Date) AS Year, month(Date) AS Month, day(Date) AS Day,
  CASE WHEN dep_min IS NOT NULL AND arr_min IS NOT NULL
       THEN printf('%02d:%02d', (((arr_min - dep_min) % 1440 + 1440) % 1440) // 60,
                               (((arr_min - dep_min) % 1440 + 1440) % 1440) % 60) END AS Duration,
  CASE WHEN Delay BETWEEN 1 AND 10 THEN 'Retard Court'
       WHEN Delay BETWEEN 11 AND 20 THEN 'Retard Moyen'
       WHEN Delay > 20 THEN 'Long Retard' ELSE 'Pas de Retard' END AS DelayCategory,
  CASE WHEN Passengers < (SELECT mean_load FROM means) THEN 'Hors Pointe' ELSE 'Pointe' END AS peakHours
FROM clocks
"""
)

ENRICH_TRIPS_PER_FILE_SQL = (
    CLOCK_SQL_MACROS
    + """
, means AS (SELECT source_file, avg(Passengers) AS mean_load FROM trip_records GROUP BY source_file)
SELECT c.source_file AS batch_id, Date, TransportType, Route,
  CASE WHEN dep_min IS NOT NULL THEN printf('%02d:%02d', dep_min // 60, dep_min % 60) END AS DepartureTime,
  CASE WHEN arr_min IS NOT NULL THEN printf('%02d:%02d', arr_min // 60, arr_min % 60) END AS ArrivalTime,
  Passengers, DepartureStation, ArrivalStation, Delay,
  year(Date) AS Year, month(Date) AS Month, day(Date) AS Day,
  CASE WHEN dep_min IS NOT NULL AND arr_min IS NOT NULL
       THEN printf('%02d:%02d', (((arr_min - dep_min) % 1440 + 1440) % 1440) // 60,
                               (((arr_min - dep_min) % 1440 + 1440) % 1440) % 60) END AS Duration,
  CASE WHEN Delay BETWEEN 1 AND 10 THEN 'Retard Court'
       WHEN Delay BETWEEN 11 AND 20 THEN 'Retard Moyen'
       WHEN Delay > 20 THEN 'Long Retard' ELSE 'Pas de Retard' END AS DelayCategory,
  CASE WHEN Passengers < m.mean_load THEN 'Hors Pointe' ELSE 'Pointe' END AS peakHours
FROM clocks c JOIN means m ON c.source_file = m.source_file
"""
)

ROUTE_SUMMARY_ALL_SQL = """
SELECT Route,
       format('{:,.2f}', avg(Delay)) AS RetardMoyen,
       format('{:,.2f}', avg(Passengers)) AS PassagersMoyen,
       count(*) AS VoyagesTotal
FROM trip_records
WHERE Route IS NOT NULL
GROUP BY Route
"""

ROUTE_SUMMARY_PER_FILE_SQL = """
SELECT source_file AS batch_id, Route,
       format('{:,.2f}', avg(Delay)) AS RetardMoyen,
       format('{:,.2f}', avg(Passengers)) AS PassagersMoyen,
       count(*) AS VoyagesTotal
FROM trip_records
WHERE Route IS NOT NULL
GROUP BY source_file, Route
"""

SCAN_RAW_ZONE_SQL = """
SELECT source_file AS batch_id, Date, TransportType, Route, DepartureTime, ArrivalTime,
       Passengers, DepartureStation, ArrivalStation, Delay
FROM trip_records
"""


def enrich_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip enriched, peak label against the mean load of the whole input."""
    return enrich_trips(tables.trip_records(spark, data_dir))


def enrich_trips_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip enriched, peak label against the mean load of its own source file.

    A row's label depends only on its own file, never on which other files
    are processed with it.
    """
    batches = tables.trips_as_batches(spark, data_dir)
    out = enrich_trips(batches, peak_by=["batch_id"])
    return out.select("batch_id", *RAW_COLUMNS, *ENRICHED_EXTRA)


def route_summary_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay, mean passengers (two-decimal text) and trip count per route."""
    return route_summary(tables.trip_records(spark, data_dir))


def route_summary_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route summary of each raw source file separately."""
    return route_summary(tables.trips_as_batches(spark, data_dir), by=["batch_id"])


def scan_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip with ``batch_id``, the file it came from relative to the raw zone."""
    return tables.trips_as_batches(spark, data_dir).select("batch_id", *RAW_COLUMNS)
