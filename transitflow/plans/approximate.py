"""Approximate summaries and reproducible sampling of raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.operators import approx as A
from transitflow.sources import tables

SAMPLE_SEED = 20240701


def approx_distinct_stations_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stations served by each route, estimated in one pass, exact when small."""
    return A.approx_distinct_stations(tables.trip_records(spark, data_dir))


def approx_delay_quantiles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delay per route, rank error well under 1%."""
    return A.approx_delay_quantiles(tables.trip_records(spark, data_dir))


def approx_heavy_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination pairs carrying at least one percent of all trips."""
    return A.heavy_od_pairs(tables.trip_records(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible one-percent sample of trips from each route."""
    return A.stratified_sample(tables.trip_records(spark, data_dir), 0.01, seed)


APPROX_HEAVY_OD_PAIRS_SQL = """
WITH p AS (
  SELECT DepartureStation, ArrivalStation, count(*) AS trips FROM trip_records
  WHERE DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM p WHERE trips >= (SELECT sum(trips) FROM p) * 0.0095
"""
