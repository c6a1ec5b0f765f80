"""Report jobs over the raw trip table, each with SQL that states its result.

The SQL constants are written for DuckDB over a view named ``trip_records``
and serve as independent statements of what each job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.operators import reports as R
from transitflow.plans.enrichment import CLOCK_SQL_MACROS
from transitflow.sources import tables

_DUR = "(((arr_raw - dep_min) % 1440) + 1440) % 1440"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trip_records(spark, data_dir)


DELAY_PERCENTILES_BY_ROUTE_SQL = """
WITH h AS (
  SELECT Route, Delay, count(*) AS w FROM trip_records
  WHERE Route IS NOT NULL AND Delay IS NOT NULL GROUP BY Route, Delay
), r AS (
  SELECT *, sum(w) OVER (PARTITION BY Route ORDER BY Delay) AS run,
            sum(w) OVER (PARTITION BY Route) AS n FROM h
)
SELECT Route, CAST(max(n) AS BIGINT) AS n,
       min(Delay) FILTER (WHERE run * 100 >= n * 50) AS p50_delay,
       min(Delay) FILTER (WHERE run * 100 >= n * 90) AS p90_delay,
       min(Delay) FILTER (WHERE run * 100 >= n * 99) AS p99_delay
FROM r GROUP BY Route
"""


def delay_percentiles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of delay per route."""
    return R.delay_percentiles_by_route(_trips(spark, data_dir))


PEAK_HOUR_BY_ROUTE_SQL = (
    CLOCK_SQL_MACROS
    + """
, hourly AS (
  SELECT Route, dep_min // 60 AS hour, CAST(sum(Passengers) AS BIGINT) AS passengers
  FROM clocks WHERE Route IS NOT NULL AND Passengers IS NOT NULL AND dep_min IS NOT NULL
  GROUP BY Route, dep_min // 60
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Route ORDER BY passengers DESC, hour) AS rn,
            sum(passengers) OVER (PARTITION BY Route) AS total FROM hourly
)
SELECT Route, CAST(hour AS INT) AS peak_hour, passengers,
       CASE WHEN total <> 0 THEN passengers / total END AS share
FROM ranked WHERE rn = 1
"""
)


def peak_hour_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each route, the departure hour carrying the most passengers."""
    return R.peak_hour_by_route(_trips(spark, data_dir))


WEATHER_DAY_DETECTION_SQL = """
SELECT Date, count(*) AS trips, avg(Delay) AS mean_delay
FROM trip_records WHERE Date IS NOT NULL AND Delay IS NOT NULL
GROUP BY Date HAVING avg(Delay) >= 25
"""


def weather_day_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm days: dates whose mean delay over all trips is 25 minutes or more."""
    return R.storm_days(_trips(spark, data_dir))


WEATHER_IMPACT_BY_ROUTE_SQL = """
WITH base AS (SELECT * FROM trip_records WHERE Date IS NOT NULL AND Delay IS NOT NULL),
storm AS (SELECT Date FROM base GROUP BY Date HAVING avg(Delay) >= 25)
SELECT Route,
  count(*) FILTER (WHERE s.Date IS NOT NULL) AS storm_trips,
  avg(Delay) FILTER (WHERE s.Date IS NOT NULL) AS storm_mean_delay,
  count(*) FILTER (WHERE s.Date IS NULL) AS calm_trips,
  avg(Delay) FILTER (WHERE s.Date IS NULL) AS calm_mean_delay
FROM base b LEFT JOIN storm s ON b.Date = s.Date
WHERE Route IS NOT NULL GROUP BY Route
"""


def weather_impact_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, mean delay on storm days against other days."""
    return R.weather_impact_by_route(_trips(spark, data_dir))


NIGHT_TRIPS_SQL = (
    CLOCK_SQL_MACROS
    + """
SELECT Route, TransportType, count(*) AS trips, CAST(coalesce(sum(Passengers), 0) AS BIGINT) AS passengers
FROM clocks WHERE dep_min < 300 GROUP BY Route, TransportType
"""
)


def night_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips departing before 05:00 per route and mode."""
    return R.night_trips(_trips(spark, data_dir))


SHORT_TURNAROUND_TRIPS_SQL = (
    CLOCK_SQL_MACROS
    + f"""
SELECT Route, count(*) AS trips,
  count(*) FILTER (WHERE {_DUR} - Delay BETWEEN 0 AND 5) AS short_trips,
  (count(*) FILTER (WHERE {_DUR} - Delay BETWEEN 0 AND 5)) / count(*) AS short_share
FROM clocks
WHERE Route IS NOT NULL AND Delay IS NOT NULL AND dep_min IS NOT NULL AND arr_raw IS NOT NULL
GROUP BY Route
"""
)


def short_turnaround_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, trips whose running time net of delay is five minutes or less."""
    return R.short_turnaround_trips(_trips(spark, data_dir))


DURATION_HISTOGRAM_SQL = (
    CLOCK_SQL_MACROS
    + f"""
SELECT TransportType, CAST(10 * ({_DUR} // 10) AS INT) AS bin_start, count(*) AS trips
FROM clocks WHERE TransportType IS NOT NULL AND dep_min IS NOT NULL AND arr_raw IS NOT NULL
GROUP BY 1, 2
"""
)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip durations in ten-minute bins per mode."""
    return R.duration_histogram(_trips(spark, data_dir))


ON_TIME_SHARE_BY_DAY_SQL = """
SELECT Date, count(*) AS trips, count(*) FILTER (WHERE Delay <= 0) AS on_time,
       (count(*) FILTER (WHERE Delay <= 0)) / count(*) AS on_time_share
FROM trip_records WHERE Date IS NOT NULL AND Delay IS NOT NULL GROUP BY Date
"""


def on_time_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips without delay on each day, network-wide."""
    return R.on_time_share_by_day(_trips(spark, data_dir))


_MONTHLY_DELAY = """
WITH m AS (
  SELECT strftime(Date, '%Y-%m') AS year_month, Route, avg(Delay) AS mean_delay
  FROM trip_records WHERE Route IS NOT NULL AND Date IS NOT NULL AND Delay IS NOT NULL
  GROUP BY 1, 2
)
"""

ROUTE_DELAY_RANK_BY_MONTH_SQL = (
    _MONTHLY_DELAY
    + """
SELECT year_month, Route, mean_delay,
       CAST(dense_rank() OVER (PARTITION BY year_month ORDER BY mean_delay DESC) AS INT) AS delay_rank
FROM m
"""
)


def route_delay_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes ranked by mean delay within each month of trip dates."""
    return R.route_delay_rank_by_month(_trips(spark, data_dir))


DELAY_MONTH_OVER_MONTH_SQL = (
    _MONTHLY_DELAY
    + """
SELECT Route, year_month, mean_delay,
       lag(year_month) OVER (PARTITION BY Route ORDER BY year_month) AS previous_month,
       mean_delay - lag(mean_delay) OVER (PARTITION BY Route ORDER BY year_month) AS change
FROM m
"""
)


def delay_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, monthly mean delay and its change from the previous month with data."""
    return R.delay_month_over_month(_trips(spark, data_dir))


ROUTE_PERFORMANCE_SQL = (
    CLOCK_SQL_MACROS
    + f"""
, g AS (SELECT * FROM clocks WHERE Route IS NOT NULL AND TransportType IS NOT NULL),
h AS (
  SELECT Route, TransportType, Delay, count(*) AS w FROM g WHERE Delay IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, sum(w) OVER (PARTITION BY Route, TransportType ORDER BY Delay) AS run,
            sum(w) OVER (PARTITION BY Route, TransportType) AS n FROM h
), p AS (
  SELECT Route, TransportType, min(Delay) FILTER (WHERE run * 100 >= n * 90) AS p90_delay
  FROM r GROUP BY 1, 2
), a AS (
  SELECT Route, TransportType, count(*) AS trips,
    avg(CASE WHEN dep_min IS NOT NULL AND arr_raw IS NOT NULL THEN {_DUR} END) AS mean_duration_min,
    avg(Delay) AS mean_delay,
    count(*) FILTER (WHERE NOT coalesce(Delay >= 1, false)) AS n_none,
    count(*) FILTER (WHERE Delay BETWEEN 1 AND 10) AS n_short,
    count(*) FILTER (WHERE Delay BETWEEN 11 AND 20) AS n_medium,
    count(*) FILTER (WHERE Delay > 20) AS n_long
  FROM g GROUP BY 1, 2
)
SELECT a.Route, a.TransportType, trips, mean_duration_min, mean_delay, p90_delay,
  n_none / trips AS share_none, n_short / trips AS share_short,
  n_medium / trips AS share_medium, n_long / trips AS share_long
FROM a LEFT JOIN p ON a.Route = p.Route AND a.TransportType = p.TransportType
"""
)


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and mode: trips, mean duration, mean and p90 delay, delay-class shares."""
    return R.route_performance(_trips(spark, data_dir))


ROUTES_TO_IMPROVE_SQL = """
WITH a AS (
  SELECT Route, CAST(sum(CAST(Delay AS BIGINT) * Passengers) AS BIGINT) AS passenger_delay_minutes,
         count(*) AS trips
  FROM trip_records WHERE Route IS NOT NULL AND Delay IS NOT NULL AND Passengers IS NOT NULL
  GROUP BY Route
)
SELECT CAST(rank AS INT) AS rank, Route, passenger_delay_minutes, trips FROM (
  SELECT *, row_number() OVER (ORDER BY passenger_delay_minutes DESC, Route) AS rank FROM a
) WHERE rank <= 10
"""


def routes_to_improve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten routes whose passengers lose the most minutes to delay."""
    return R.routes_to_improve(_trips(spark, data_dir))


HOURLY_LOAD_SQL = (
    CLOCK_SQL_MACROS
    + """
, h AS (
  SELECT CAST(dep_min // 60 AS INT) AS hour, count(*) AS trips,
         CAST(coalesce(sum(Passengers), 0) AS BIGINT) AS passengers, avg(Delay) AS mean_delay
  FROM clocks WHERE dep_min IS NOT NULL GROUP BY 1
)
SELECT *, passengers >= avg(passengers) OVER () AS is_peak FROM h
"""
)


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers and delay by departure hour, marking hours at or above the mean hourly load."""
    return R.hourly_load(_trips(spark, data_dir))


_DAILY = """
WITH d AS (
  SELECT Route, Date, count(*) AS trips, CAST(coalesce(sum(Passengers), 0) AS BIGINT) AS passengers,
         CAST(coalesce(sum(Delay), 0) AS BIGINT) AS delay_sum, avg(Delay) AS mean_delay, max(Delay) AS max_delay
  FROM trip_records WHERE Route IS NOT NULL AND Date IS NOT NULL GROUP BY Route, Date
)
"""

RIDERSHIP_TREND_SQL = (
    _DAILY
    + """
SELECT Route, Date, passengers,
       avg(passengers) OVER (PARTITION BY Route ORDER BY Date
                             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS trailing_7d_mean
FROM d
"""
)


def ridership_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily passengers per route with a trailing seven-day mean."""
    return R.ridership_trend(_trips(spark, data_dir))


DAILY_ROUTE_STATS_SQL = _DAILY + "SELECT * FROM d"


def daily_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and day: trips, passengers, total, mean and maximum delay."""
    return R.route_day_totals(_trips(spark, data_dir))


CUMULATIVE_PASSENGERS_BY_ROUTE_SQL = (
    _DAILY
    + """
SELECT Route, Date, passengers,
       CAST(sum(passengers) OVER (PARTITION BY Route ORDER BY Date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative
FROM d
"""
)


def cumulative_passengers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of passengers per route over its days."""
    return R.cumulative_passengers_by_route(_trips(spark, data_dir))


_CLASS = """CASE WHEN Delay BETWEEN 1 AND 10 THEN 'Retard Court'
       WHEN Delay BETWEEN 11 AND 20 THEN 'Retard Moyen'
       WHEN Delay > 20 THEN 'Long Retard' ELSE 'Pas de Retard' END"""

DELAY_CATEGORY_MIX_SQL = f"""
WITH c AS (
  SELECT Route, {_CLASS} AS DelayCategory, count(*) AS trips
  FROM trip_records WHERE Route IS NOT NULL GROUP BY 1, 2
)
SELECT Route, DelayCategory, trips, trips / sum(trips) OVER (PARTITION BY Route) AS share FROM c
"""


def delay_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of trips in each delay class per route."""
    return R.delay_category_mix(_trips(spark, data_dir))


DELAY_CATEGORY_PIVOT_SQL = f"""
SELECT Route,
  count(*) FILTER (WHERE {_CLASS} = 'Pas de Retard') AS none_trips,
  count(*) FILTER (WHERE {_CLASS} = 'Retard Court') AS short_trips,
  count(*) FILTER (WHERE {_CLASS} = 'Retard Moyen') AS medium_trips,
  count(*) FILTER (WHERE {_CLASS} = 'Long Retard') AS long_trips
FROM trip_records WHERE Route IS NOT NULL GROUP BY Route
"""


def delay_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per route with its trip count in each delay class."""
    return R.delay_category_pivot(_trips(spark, data_dir))


MODE_SUMMARY_SQL = """
SELECT TransportType, count(*) AS trips, avg(Delay) AS mean_delay, avg(Passengers) AS mean_passengers
FROM trip_records GROUP BY TransportType
"""


def mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean delay and mean passengers per mode label as received."""
    return R.mode_summary(_trips(spark, data_dir))


MONTHLY_ROUTE_SUMMARY_SQL = """
SELECT strftime(Date, '%Y-%m') AS year_month, Route, count(*) AS trips,
       avg(Delay) AS mean_delay, avg(Passengers) AS mean_passengers
FROM trip_records WHERE Route IS NOT NULL AND Date IS NOT NULL GROUP BY 1, 2
"""


def monthly_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route summary per calendar month of the trip date."""
    return R.monthly_route_summary(_trips(spark, data_dir))


STATION_FLOWS_SQL = """
SELECT DepartureStation, ArrivalStation, count(*) AS trips,
       CAST(coalesce(sum(Passengers), 0) AS BIGINT) AS passengers
FROM trip_records WHERE DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL GROUP BY 1, 2
"""


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination matrix of trips and passengers."""
    return R.station_flows(_trips(spark, data_dir))


BUSIEST_STATIONS_SQL = """
WITH a AS (
  SELECT DepartureStation AS station, CAST(coalesce(sum(Passengers), 0) AS BIGINT) AS boardings,
         count(*) AS departures
  FROM trip_records WHERE DepartureStation IS NOT NULL GROUP BY 1
)
SELECT CAST(rank AS INT) AS rank, station, boardings, departures FROM (
  SELECT *, row_number() OVER (ORDER BY boardings DESC, station) AS rank FROM a
) WHERE rank <= 20
"""


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty stations with the most boardings."""
    return R.busiest_stations(_trips(spark, data_dir))


PASSENGER_ROLLUP_SQL = """
SELECT CASE grouping(TransportType, Route) WHEN 0 THEN 'route' WHEN 1 THEN 'mode' ELSE 'total' END AS level,
       TransportType, Route, count(*) AS trips, CAST(coalesce(sum(Passengers), 0) AS BIGINT) AS passengers
FROM trip_records GROUP BY ROLLUP (TransportType, Route)
"""


def passenger_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers and trips by mode and route, with mode subtotals and a grand total."""
    return R.passenger_rollup(_trips(spark, data_dir))


TOP_OD_PAIRS_PER_ROUTE_SQL = """
WITH p AS (
  SELECT Route, DepartureStation, ArrivalStation, count(*) AS trips FROM trip_records
  WHERE Route IS NOT NULL AND DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY Route ORDER BY trips DESC, DepartureStation, ArrivalStation) AS rn
  FROM p
)
SELECT Route, CAST(rn AS INT) AS pair_rank, DepartureStation, ArrivalStation, trips FROM r WHERE rn <= 3
"""


def top_od_pairs_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's three most travelled origin-destination pairs."""
    return R.top_od_pairs_per_route(_trips(spark, data_dir))


STATION_HOURLY_DEPARTURES_SQL = (
    CLOCK_SQL_MACROS
    + """
SELECT DepartureStation, CAST(dep_min // 60 AS INT) AS hour, count(*) AS trips,
       CAST(coalesce(sum(Passengers), 0) AS BIGINT) AS boardings
FROM clocks WHERE DepartureStation IS NOT NULL AND dep_min IS NOT NULL GROUP BY 1, 2
"""
)


def station_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and boardings per station and departure hour."""
    return R.station_hourly_departures(_trips(spark, data_dir))


ROUTE_DAY_ANOMALIES_SQL = """
WITH d AS (
  SELECT Route, Date, avg(Delay) AS day_mean FROM trip_records
  WHERE Route IS NOT NULL AND Date IS NOT NULL AND Delay IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT *, avg(day_mean) OVER (PARTITION BY Route) AS route_mean,
            stddev_pop(day_mean) OVER (PARTITION BY Route) AS route_sd FROM d
)
SELECT Route, Date, day_mean, route_mean, (day_mean - route_mean) / route_sd AS z
FROM s WHERE route_sd > 0 AND abs(day_mean - route_mean) > 3 * route_sd
"""


def route_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-days whose mean delay is more than three deviations from the route's usual daily mean."""
    return R.route_day_anomalies(_trips(spark, data_dir))


DELAY_STREAKS_SQL = """
WITH bad AS (
  SELECT Route, Date FROM trip_records
  WHERE Route IS NOT NULL AND Date IS NOT NULL AND Delay IS NOT NULL
  GROUP BY 1, 2 HAVING avg(Delay) > 20
), isl AS (
  SELECT Route, Date, Date - CAST(row_number() OVER (PARTITION BY Route ORDER BY Date) AS INT) AS island FROM bad
), runs AS (
  SELECT Route, island, count(*) AS days, min(Date) AS start FROM isl GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Route ORDER BY days DESC, start) AS rn,
            sum(days) OVER (PARTITION BY Route) AS bad_days FROM runs
)
SELECT Route, CAST(days AS INT) AS streak_days, start AS streak_start, CAST(bad_days AS BIGINT) AS bad_days
FROM ranked WHERE rn = 1
"""


def delay_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the longest run of consecutive days with mean delay above 20 minutes."""
    return R.delay_streaks(_trips(spark, data_dir))


SAME_STATION_TRIPS_SQL = """
SELECT Route, count(*) AS trips, count(*) FILTER (WHERE DepartureStation = ArrivalStation) AS loops,
       (count(*) FILTER (WHERE DepartureStation = ArrivalStation)) / count(*) AS loop_share
FROM trip_records
WHERE Route IS NOT NULL AND DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL
GROUP BY Route
"""


def same_station_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, trips whose origin equals their destination."""
    return R.same_station_trips(_trips(spark, data_dir))


CLOCK_OVERFLOW_REPORT_SQL = (
    CLOCK_SQL_MACROS
    + """
SELECT Route, arrival_hour, count(*) AS trips, arrival_hour >= 25 AS rule_differs
FROM (SELECT Route, CAST(arr_raw // 60 AS INT) AS arrival_hour FROM clocks
      WHERE Route IS NOT NULL AND arr_raw >= 1440)
GROUP BY Route, arrival_hour
"""
)


def clock_overflow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals past midnight per route and hour, showing where the repair rules differ."""
    return R.clock_overflow_report(_trips(spark, data_dir))


ROUTE_PUNCTUALITY_BY_HOUR_SQL = (
    CLOCK_SQL_MACROS
    + """
SELECT Route, CAST(dep_min // 60 AS INT) AS hour, count(*) AS trips,
       count(*) FILTER (WHERE Delay <= 5) AS punctual,
       (count(*) FILTER (WHERE Delay <= 5)) / count(*) AS punctual_share, avg(Delay) AS mean_delay
FROM clocks WHERE Route IS NOT NULL AND dep_min IS NOT NULL AND Delay IS NOT NULL GROUP BY 1, 2
"""
)


def route_punctuality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips at most five minutes late per route and departure hour, to plan timetable slack."""
    return R.route_punctuality_by_hour(_trips(spark, data_dir))


STATION_PAIR_TRAVEL_TIME_SQL = (
    CLOCK_SQL_MACROS
    + f"""
, h AS (
  SELECT DepartureStation, ArrivalStation, {_DUR} - Delay AS running, count(*) AS w FROM clocks
  WHERE DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL AND dep_min IS NOT NULL
    AND arr_raw IS NOT NULL AND Delay IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, sum(w) OVER (PARTITION BY DepartureStation, ArrivalStation ORDER BY running) AS run,
            sum(w) OVER (PARTITION BY DepartureStation, ArrivalStation) AS n FROM h
)
SELECT DepartureStation, ArrivalStation, CAST(max(n) AS BIGINT) AS trips,
       min(running) FILTER (WHERE run * 100 >= n * 50) AS median_running,
       min(running) FILTER (WHERE run * 100 >= n * 90) AS p90_running
FROM r GROUP BY 1, 2
"""
)


def station_pair_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and p90 running time net of delay per origin-destination pair, to spot slow links."""
    return R.station_pair_travel_time(_trips(spark, data_dir))


ROUTE_HEADWAY_REGULARITY_SQL = (
    CLOCK_SQL_MACROS
    + """
, g AS (
  SELECT Route, dep_min,
         dep_min - lag(dep_min) OVER (PARTITION BY Route, DepartureStation, Date ORDER BY dep_min) AS gap
  FROM clocks
  WHERE Route IS NOT NULL AND DepartureStation IS NOT NULL AND Date IS NOT NULL AND dep_min IS NOT NULL
)
SELECT Route, CAST(dep_min // 60 AS INT) AS hour, count(*) AS gaps, avg(gap) AS mean_gap_min,
       stddev_pop(gap) AS sd_gap_min,
       CASE WHEN avg(gap) > 0 THEN stddev_pop(gap) / avg(gap) END AS cv
FROM g WHERE gap IS NOT NULL GROUP BY 1, 2
"""
)


def route_headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of gaps between consecutive departures per route and hour, to find bunching."""
    return R.route_headway_regularity(_trips(spark, data_dir))


STATION_TRANSFER_LOAD_SQL = (
    CLOCK_SQL_MACROS
    + """
, a AS (
  SELECT ArrivalStation AS station, CAST(arr_min // 60 AS INT) AS hour, count(*) AS arrivals,
         coalesce(sum(Passengers), 0) AS arriving_passengers
  FROM clocks WHERE ArrivalStation IS NOT NULL AND arr_min IS NOT NULL GROUP BY 1, 2
), d AS (
  SELECT DepartureStation AS station, CAST(dep_min // 60 AS INT) AS hour, count(*) AS departures,
         coalesce(sum(Passengers), 0) AS departing_passengers
  FROM clocks WHERE DepartureStation IS NOT NULL AND dep_min IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(a.station, d.station) AS station, coalesce(a.hour, d.hour) AS hour,
       CAST(coalesce(arrivals, 0) AS BIGINT) AS arrivals,
       CAST(coalesce(arriving_passengers, 0) AS BIGINT) AS arriving_passengers,
       CAST(coalesce(departures, 0) AS BIGINT) AS departures,
       CAST(coalesce(departing_passengers, 0) AS BIGINT) AS departing_passengers,
       CASE WHEN departing_passengers <> 0 THEN arriving_passengers / departing_passengers END AS transfer_ratio
FROM a FULL JOIN d ON a.station = d.station AND a.hour = d.hour
"""
)


def station_transfer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers arriving at each station per hour against passengers departing, to size transfers."""
    return R.station_transfer_load(_trips(spark, data_dir))


DELAY_PROPAGATION_SQL = (
    CLOCK_SQL_MACROS
    + """
, t AS (SELECT * FROM clocks WHERE Date IS NOT NULL AND Delay IS NOT NULL),
la AS (
  SELECT ArrivalStation AS station, (Date - DATE '1970-01-01') * 24 + arr_raw // 60 + 1 AS k, count(*) AS late_arrivals
  FROM t WHERE ArrivalStation IS NOT NULL AND arr_raw IS NOT NULL AND Delay > 10 GROUP BY 1, 2
), d AS (
  SELECT DepartureStation AS station, (Date - DATE '1970-01-01') * 24 + dep_min // 60 AS k,
         count(*) AS departures, count(*) FILTER (WHERE Delay > 10) AS late_departures
  FROM t WHERE DepartureStation IS NOT NULL AND dep_min IS NOT NULL GROUP BY 1, 2
), h AS (
  SELECT d.*, la.late_arrivals IS NOT NULL AS after_late FROM d LEFT JOIN la ON d.station = la.station AND d.k = la.k
)
SELECT station,
  count(*) FILTER (WHERE after_late) AS hours_after_late,
  sum(late_departures) FILTER (WHERE after_late) / sum(departures) FILTER (WHERE after_late) AS late_share_after_late,
  count(*) FILTER (WHERE NOT after_late) AS hours_after_calm,
  sum(late_departures) FILTER (WHERE NOT after_late) / sum(departures) FILTER (WHERE NOT after_late) AS late_share_after_calm
FROM h GROUP BY station
"""
)


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, late-departure share in hours after a late arrival against other hours."""
    return R.delay_propagation(_trips(spark, data_dir))
