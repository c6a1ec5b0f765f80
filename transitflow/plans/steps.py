"""Single-step jobs: one building block applied to the given tables.

Each job runs one operator of the enrichment, summary, file-handling or
generation chains over the whole input, so a step can be inspected, tested
and timed on its own. The full chains are the jobs in the sibling modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.functions.clock import render_clock, repair_clock, with_clock_minutes
from transitflow.functions.labels import delay_category, format_metric, month_label, year_month
from transitflow.operators import synth as S
from transitflow.operators.enrich import normalize_clocks, with_date_parts, with_peak_label
from transitflow.operators.summary import mean_of, trip_count as count_trips
from transitflow.operators.zones import age_minutes, next_batch, pending_files, trip_files
from transitflow.plans.enrichment import CLOCK_SQL_MACROS
from transitflow.plans.ingest import IngestOutputs, process_batches, read_enriched
from transitflow.plans.zones import LISTING_TIME_MS
from transitflow.schema import ENRICHED_EXTRA, RAW_COLUMNS
from transitflow.sources import tables
from transitflow.sources.workspace import run_folder

_HHMM = "CASE WHEN {m} IS NOT NULL THEN lpad(CAST({m} // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST({m} % 60 AS VARCHAR), 2, '0') END"

# ---------------------------------------------------------------------------
# Clock and label steps over every trip.


def repair_clock_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's arrival clock as received and as repaired by both rules (wrap, hour to zero)."""
    t = with_clock_minutes(tables.trip_records(spark, data_dir))
    return t.select(
        "source_file",
        "ArrivalTime",
        render_clock(repair_clock(F.col("arr_min"), "wrap")).alias("arrival_wrap"),
        render_clock(repair_clock(F.col("arr_min"), "zero")).alias("arrival_zero"),
    )


REPAIR_CLOCK_OVERFLOW_SQL = (
    CLOCK_SQL_MACROS
    + f"""
SELECT source_file, ArrivalTime,
  {_HHMM.format(m="arr_min")} AS arrival_wrap,
  {_HHMM.format(m="(CASE WHEN arr_raw >= 1440 THEN arr_raw % 60 ELSE arr_raw END)")} AS arrival_zero
FROM clocks
"""
)


def normalize_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's departure and arrival clocks rendered ``HH:mm`` (NULL when malformed)."""
    t = normalize_clocks(tables.trip_records(spark, data_dir), duration=None)
    return t.select("source_file", "DepartureTime", "ArrivalTime")


NORMALIZE_CLOCK_SQL = (
    CLOCK_SQL_MACROS
    + f"SELECT source_file, {_HHMM.format(m='dep_min')} AS DepartureTime, {_HHMM.format(m='arr_min')} AS ArrivalTime FROM clocks"
)


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's elapsed time from departure to arrival, modulo one day, as ``HH:mm``."""
    t = normalize_clocks(tables.trip_records(spark, data_dir))
    return t.select("source_file", "DepartureTime", "ArrivalTime", "Duration")


TRIP_DURATION_SQL = (
    CLOCK_SQL_MACROS
    + f"""
SELECT source_file, {_HHMM.format(m='dep_min')} AS DepartureTime, {_HHMM.format(m='arr_min')} AS ArrivalTime,
  {_HHMM.format(m='(((arr_min - dep_min) % 1440) + 1440) % 1440')} AS Duration
FROM clocks
"""
)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's date with its year, month and day of month."""
    return with_date_parts(tables.trip_records(spark, data_dir)).select("source_file", "Date", "Year", "Month", "Day")


DATE_PARTS_SQL = "SELECT source_file, Date, year(Date) AS Year, month(Date) AS Month, day(Date) AS Day FROM trip_records"


def delay_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's delay class: short 1-10, medium 11-20, long above 20, none otherwise."""
    return tables.trip_records(spark, data_dir).select("source_file", "Delay", delay_category("Delay").alias("DelayCategory"))


DELAY_CATEGORY_SQL = """
SELECT source_file, Delay,
  CASE WHEN Delay BETWEEN 1 AND 10 THEN 'Retard Court' WHEN Delay BETWEEN 11 AND 20 THEN 'Retard Moyen'
       WHEN Delay > 20 THEN 'Long Retard' ELSE 'Pas de Retard' END AS DelayCategory
FROM trip_records
"""


def peak_label_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's load label against the mean load of all trips."""
    return with_peak_label(tables.trip_records(spark, data_dir)).select("source_file", "Passengers", "peakHours")


PEAK_LABEL_GLOBAL_SQL = """
SELECT source_file, Passengers,
  CASE WHEN Passengers < (SELECT avg(Passengers) FROM trip_records) THEN 'Hors Pointe' ELSE 'Pointe' END AS peakHours
FROM trip_records
"""


def peak_label_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's load label against the mean load of its own source file."""
    t = tables.trips_as_batches(spark, data_dir)
    return with_peak_label(t, by=["batch_id"]).select("batch_id", "Passengers", "peakHours")


PEAK_LABEL_PER_BATCH_SQL = """
SELECT t.source_file AS batch_id, Passengers,
  CASE WHEN Passengers < m.mean_load THEN 'Hors Pointe' ELSE 'Pointe' END AS peakHours
FROM trip_records t JOIN (SELECT source_file, avg(Passengers) AS mean_load FROM trip_records GROUP BY 1) m
  ON t.source_file = m.source_file
"""


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month of trip dates: the ``yyyy-MM`` partition label, the ``MM_yyyy`` file label and trips."""
    t = tables.trip_records(spark, data_dir).where(F.col("Date").isNotNull())
    return t.groupBy(year_month("Date").alias("year_month"), month_label("Date").alias("month_label")).agg(
        F.count(F.lit(1)).alias("trips")
    )


MONTH_LABEL_SQL = """
SELECT strftime(Date, '%Y-%m') AS year_month, strftime(Date, '%m_%Y') AS month_label, count(*) AS trips
FROM trip_records WHERE Date IS NOT NULL GROUP BY 1, 2
"""


def formatted_route_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, mean delay and mean passengers as two-decimal text with thousands separators."""
    t = tables.trip_records(spark, data_dir).where(F.col("Route").isNotNull())
    means = t.groupBy("Route").agg(F.avg("Delay").alias("d"), F.avg("Passengers").alias("p"))
    return means.select("Route", format_metric("d").alias("mean_delay_text"), format_metric("p").alias("mean_passengers_text"))


FORMAT_METRIC_SQL = """
SELECT Route, format('{:,.2f}', avg(Delay)) AS mean_delay_text, format('{:,.2f}', avg(Passengers)) AS mean_passengers_text
FROM trip_records WHERE Route IS NOT NULL GROUP BY Route
"""

# ---------------------------------------------------------------------------
# Counts and means.


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw trip rows, repeats included."""
    return count_trips(tables.trip_records(spark, data_dir))


TRIP_COUNT_SQL = "SELECT count(*) AS trips FROM trip_records"


def mean_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passengers over all trips with a known load."""
    return mean_of(tables.trip_records(spark, data_dir), "Passengers", alias="mean_passengers")


MEAN_PASSENGERS_SQL = "SELECT avg(Passengers) AS mean_passengers FROM trip_records"


def route_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per route (exact text), on-time trips included."""
    t = tables.trip_records(spark, data_dir).where(F.col("Route").isNotNull())
    return mean_of(t, "Delay", by=["Route"], alias="mean_delay")


ROUTE_MEAN_DELAY_SQL = "SELECT Route, avg(Delay) AS mean_delay FROM trip_records WHERE Route IS NOT NULL GROUP BY Route"


def route_mean_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passengers per route."""
    t = tables.trip_records(spark, data_dir).where(F.col("Route").isNotNull())
    return mean_of(t, "Passengers", by=["Route"], alias="mean_passengers")


ROUTE_MEAN_PASSENGERS_SQL = (
    "SELECT Route, avg(Passengers) AS mean_passengers FROM trip_records WHERE Route IS NOT NULL GROUP BY Route"
)


def route_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per route, rows with missing measures included."""
    t = tables.trip_records(spark, data_dir).where(F.col("Route").isNotNull())
    return count_trips(t, by=["Route"])


ROUTE_TRIP_COUNT_SQL = "SELECT Route, count(*) AS trips FROM trip_records WHERE Route IS NOT NULL GROUP BY Route"

# ---------------------------------------------------------------------------
# File-listing steps.


def csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-zone files whose name ends in ``.csv``, case-sensitively."""
    return trip_files(tables.zone_files(spark, data_dir)).select("name", "modified_ms")


FILTER_CSV_FILES_SQL = "SELECT name, modified_ms FROM zone_files WHERE zone = 'raw' AND NOT is_dir AND suffix(name, '.csv')"


def file_age(spark: SparkSession, data_dir: str, as_of_ms: int = LISTING_TIME_MS) -> DataFrame:
    """Every listed entry with its age in minutes at the listing time."""
    listing = tables.zone_files(spark, data_dir)
    return listing.select("zone", "name", "is_dir", age_minutes(as_of_ms).alias("age_minutes"))


FILE_AGE_SQL = f"SELECT zone, name, is_dir, ({LISTING_TIME_MS} - modified_ms) / 60000.0 AS age_minutes FROM zone_files"


def next_file_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (at most two) pending raw CSV files the next incremental run takes."""
    pending = pending_files(tables.zone_files(spark, data_dir), tables.file_ledger(spark, data_dir))
    return next_batch(pending.select("name"), 2)


NEXT_FILE_BATCH_SQL = """
SELECT name FROM zone_files
WHERE zone = 'raw' AND NOT is_dir AND suffix(name, '.csv')
  AND name NOT IN (SELECT name FROM file_ledger WHERE name IS NOT NULL)
ORDER BY name LIMIT 2
"""


def write_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw file on its own, write the rows partitioned by file, and read them back."""
    outputs = IngestOutputs(run_folder(spark, "write_enriched"))
    process_batches(spark, tables.trips_as_batches(spark, data_dir), outputs, run_id=1)
    return read_enriched(spark, outputs).select("batch_id", *RAW_COLUMNS, *ENRICHED_EXTRA)


# ---------------------------------------------------------------------------
# Generator steps over synthetic twins of the feeds in the trip table: one
# request per feed folder mirroring its span and volume (see
# ``operators.synth.twin_requests``), so the work grows with the data.


def feed_twin_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One synthetic-trip request per feed folder, shaped like that feed."""
    return S.twin_requests(tables.trip_records(spark, data_dir))


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of each feed twin's range: the feed's first to last trip date."""
    return S.request_days(feed_twin_requests(spark, data_dir)).select("request_id", "Date")


CALENDAR_DAYS_SQL = """
WITH f AS (
  SELECT split_part(source_file, '/', 1) AS request_id, min(Date) AS s, max(Date) AS e
  FROM trip_records WHERE Date IS NOT NULL GROUP BY 1
)
SELECT request_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS Date FROM f
"""
