"""Each report job against an independent SQL statement of its result."""

from __future__ import annotations

import pytest

from helpers import check_against_sql
from transitflow.plans import enrichment as E
from transitflow.plans import reports as R

CASES = [
    (E.route_summary_all, E.ROUTE_SUMMARY_ALL_SQL),
    (E.route_summary_per_file, E.ROUTE_SUMMARY_PER_FILE_SQL),
    (E.enrich_all_trips, E.ENRICH_ALL_TRIPS_SQL),
    (E.enrich_trips_per_file, E.ENRICH_TRIPS_PER_FILE_SQL),
    (E.scan_raw_zone, E.SCAN_RAW_ZONE_SQL),
    (R.delay_percentiles_by_route, R.DELAY_PERCENTILES_BY_ROUTE_SQL),
    (R.peak_hour_by_route, R.PEAK_HOUR_BY_ROUTE_SQL),
    (R.weather_day_detection, R.WEATHER_DAY_DETECTION_SQL),
    (R.weather_impact_by_route, R.WEATHER_IMPACT_BY_ROUTE_SQL),
    (R.night_trips, R.NIGHT_TRIPS_SQL),
    (R.short_turnaround_trips, R.SHORT_TURNAROUND_TRIPS_SQL),
    (R.duration_histogram, R.DURATION_HISTOGRAM_SQL),
    (R.on_time_share_by_day, R.ON_TIME_SHARE_BY_DAY_SQL),
    (R.route_delay_rank_by_month, R.ROUTE_DELAY_RANK_BY_MONTH_SQL),
    (R.delay_month_over_month, R.DELAY_MONTH_OVER_MONTH_SQL),
    (R.route_performance, R.ROUTE_PERFORMANCE_SQL),
    (R.routes_to_improve, R.ROUTES_TO_IMPROVE_SQL),
    (R.hourly_load, R.HOURLY_LOAD_SQL),
    (R.ridership_trend, R.RIDERSHIP_TREND_SQL),
    (R.daily_route_stats, R.DAILY_ROUTE_STATS_SQL),
    (R.cumulative_passengers_by_route, R.CUMULATIVE_PASSENGERS_BY_ROUTE_SQL),
    (R.delay_category_mix, R.DELAY_CATEGORY_MIX_SQL),
    (R.delay_category_pivot, R.DELAY_CATEGORY_PIVOT_SQL),
    (R.mode_summary, R.MODE_SUMMARY_SQL),
    (R.monthly_route_summary, R.MONTHLY_ROUTE_SUMMARY_SQL),
    (R.station_flows, R.STATION_FLOWS_SQL),
    (R.busiest_stations, R.BUSIEST_STATIONS_SQL),
    (R.passenger_rollup, R.PASSENGER_ROLLUP_SQL),
    (R.top_od_pairs_per_route, R.TOP_OD_PAIRS_PER_ROUTE_SQL),
    (R.station_hourly_departures, R.STATION_HOURLY_DEPARTURES_SQL),
    (R.route_day_anomalies, R.ROUTE_DAY_ANOMALIES_SQL),
    (R.delay_streaks, R.DELAY_STREAKS_SQL),
    (R.same_station_trips, R.SAME_STATION_TRIPS_SQL),
    (R.clock_overflow_report, R.CLOCK_OVERFLOW_REPORT_SQL),
    (R.route_punctuality_by_hour, R.ROUTE_PUNCTUALITY_BY_HOUR_SQL),
    (R.station_pair_travel_time, R.STATION_PAIR_TRAVEL_TIME_SQL),
    (R.route_headway_regularity, R.ROUTE_HEADWAY_REGULARITY_SQL),
    (R.station_transfer_load, R.STATION_TRANSFER_LOAD_SQL),
    (R.delay_propagation, R.DELAY_PROPAGATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir, job.__name__)
