"""Learning jobs: delay estimates, long-delay chances, demand forecasts, route profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from transitflow.operators import learning as L
from transitflow.sources import tables

# Trips dated from this day on are scored; earlier trips train the models.
SCORING_START = dt.date(2024, 4, 1)
# The month whose daily passengers are forecast.
FORECAST_START, FORECAST_END = dt.date(2024, 6, 1), dt.date(2024, 6, 30)


def delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated delay of every trip from April 2024, learned from earlier trips."""
    return L.delay_regression(tables.trip_records(spark, data_dir), SCORING_START)


def long_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each trip from April 2024 is more than 20 minutes late."""
    return L.long_delay_classifier(tables.trip_records(spark, data_dir), SCORING_START)


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily passengers per route for June 2024, forecast from each route's history."""
    return L.seasonal_forecast(tables.trip_records(spark, data_dir), FORECAST_START, FORECAST_END)


def route_load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes clustered by hourly passenger profile into night, commuter and all-day lines."""
    return L.route_load_clusters(tables.trip_records(spark, data_dir))


def storm_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each date from April 2024 is a storm day, judged from its trips before 09:00."""
    return L.storm_day_forecast(tables.trip_records(spark, data_dir), SCORING_START)
