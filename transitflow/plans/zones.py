"""Jobs over the zone listing and the processing ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.operators import zones as Z
from transitflow.sources import tables

# Epoch milliseconds at which the given zone listing was taken (2024-07-01 00:00 UTC).
LISTING_TIME_MS = 1719792000000

LIST_ZONE_ENTRIES_SQL = """
SELECT zone, name, is_dir, size_bytes, modified_ms FROM zone_files
WHERE regexp_matches(name, '^[^/]*/?$')
"""


def list_zone_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level files and folders of each zone, as the retention and ingest jobs see them."""
    listing = tables.zone_files(spark, data_dir)
    return Z.top_level_entries(listing).select("zone", "name", "is_dir", "size_bytes", "modified_ms")


PENDING_FILES_SQL = """
SELECT name, modified_ms FROM zone_files
WHERE zone = 'raw' AND NOT is_dir AND suffix(name, '.csv')
  AND name NOT IN (SELECT name FROM file_ledger WHERE name IS NOT NULL)
"""


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV files that no run has recorded as processed yet."""
    listing = tables.zone_files(spark, data_dir)
    ledger = tables.file_ledger(spark, data_dir)
    return Z.pending_files(listing, ledger).select("name", "modified_ms")


ARCHIVE_PLAN_SQL = f"""
SELECT name, ({LISTING_TIME_MS} - modified_ms) / 60000.0 AS age_minutes,
       regexp_replace(substr(path, 1, length(path) - length(name)), 'raw/$', '') || 'archive/' || name AS target
FROM zone_files
WHERE zone = 'raw' AND NOT is_dir AND ({LISTING_TIME_MS} - modified_ms) / 60000.0 >= 3
"""


def archive_plan(spark: SparkSession, data_dir: str, as_of_ms: int = LISTING_TIME_MS) -> DataFrame:
    """Raw files due for the archive by age alone: three minutes or more."""
    return Z.archive_plan(tables.zone_files(spark, data_dir), as_of_ms)


PURGE_PLAN_SQL = f"""
SELECT name, ({LISTING_TIME_MS} - modified_ms) / 60000.0 AS age_minutes FROM zone_files
WHERE zone = 'archive' AND NOT is_dir AND ({LISTING_TIME_MS} - modified_ms) / 60000.0 >= 6
"""


def purge_plan(spark: SparkSession, data_dir: str, as_of_ms: int = LISTING_TIME_MS) -> DataFrame:
    """Archive files due for deletion: six minutes or more since modification."""
    return Z.purge_plan(tables.zone_files(spark, data_dir), as_of_ms)


PROCESSED_NAME_MAP_SQL = """
WITH raw AS (
  SELECT name,
         CASE WHEN regexp_matches(name, '\\.[^./]*$') THEN regexp_replace(name, '\\.[^./]*$', '') ELSE name END
           || '_processed.csv' AS processed_name
  FROM zone_files WHERE zone = 'raw' AND NOT is_dir
)
SELECT name, processed_name,
       count(*) OVER (PARTITION BY processed_name) > 1 AS collides,
       processed_name IN (SELECT name FROM zone_files WHERE zone = 'processed' AND NOT is_dir) AS has_output
FROM raw
"""


def processed_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw file's processed output name, with collisions and output presence."""
    return Z.processed_name_map(tables.zone_files(spark, data_dir))


ZONE_RECONCILIATION_SQL = """
WITH raw AS (SELECT name, max(modified_ms) AS raw_ms FROM zone_files
             WHERE zone = 'raw' AND NOT is_dir GROUP BY name),
arch AS (SELECT DISTINCT name FROM zone_files WHERE zone = 'archive' AND NOT is_dir),
led AS (SELECT name, max(processed_ms) AS last_ms FROM file_ledger GROUP BY name),
names AS (SELECT name FROM raw UNION SELECT name FROM arch UNION SELECT name FROM led)
SELECT n.name,
  raw.name IS NOT NULL AS in_raw,
  arch.name IS NOT NULL AS in_archive,
  led.name IS NOT NULL AS in_ledger,
  coalesce(raw.name IS NOT NULL AND led.name IS NOT NULL AND raw.raw_ms > led.last_ms, false) AS stale,
  arch.name IS NOT NULL AND led.name IS NULL AS archived_unprocessed
FROM names n LEFT JOIN raw ON n.name = raw.name LEFT JOIN arch ON n.name = arch.name
LEFT JOIN led ON n.name = led.name
"""


def zone_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every known file name: in raw, in archive, in ledger, stale, archived unprocessed."""
    return Z.zone_reconciliation(tables.zone_files(spark, data_dir), tables.file_ledger(spark, data_dir))


ZONE_STORAGE_USAGE_SQL = """
SELECT zone, CASE WHEN contains(name, '/') THEN split_part(name, '/', 1) ELSE '' END AS folder,
       count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       min(modified_ms) AS oldest_ms, max(modified_ms) AS newest_ms,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_files
FROM zone_files WHERE NOT is_dir GROUP BY 1, 2
"""


def zone_storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and age range per zone and top-level folder."""
    return Z.zone_storage_usage(tables.zone_files(spark, data_dir))


FILE_ARRIVAL_LAG_SQL = """
WITH f AS (
  SELECT name, modified_ms,
         CAST(regexp_extract(name, 'DataOf_([0-9]{2})_([0-9]{4})\\.csv$', 1) AS INT) AS mm,
         CAST(regexp_extract(name, 'DataOf_([0-9]{2})_([0-9]{4})\\.csv$', 2) AS INT) AS yyyy
  FROM zone_files
  WHERE zone = 'raw' AND NOT is_dir AND regexp_matches(name, 'DataOf_[0-9]{2}_[0-9]{4}\\.csv$')
), e AS (
  SELECT name, modified_ms,
         CAST(epoch_ms(CAST(make_date(yyyy, mm, 1) + INTERVAL 1 MONTH AS TIMESTAMP)) AS BIGINT) AS month_end_ms
  FROM f WHERE mm BETWEEN 1 AND 12
)
SELECT name, month_end_ms, (modified_ms - month_end_ms) / 86400000.0 AS lag_days FROM e
"""


def file_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the end of its month to the arrival of each monthly raw file."""
    return Z.file_arrival_lag(tables.zone_files(spark, data_dir))


FEED_DELIVERY_REPORT_SQL = """
WITH f AS (
  SELECT split_part(name, '/', 1) AS feed, modified_ms,
         make_date(CAST(regexp_extract(name, 'DataOf_([0-9]{2})_([0-9]{4})\\.csv$', 2) AS INT),
                   CAST(regexp_extract(name, 'DataOf_([0-9]{2})_([0-9]{4})\\.csv$', 1) AS INT), 1) AS month_start
  FROM zone_files
  WHERE zone = 'raw' AND NOT is_dir AND contains(name, '/')
    AND regexp_matches(name, 'DataOf_[0-9]{2}_[0-9]{4}\\.csv$')
    AND CAST(regexp_extract(name, 'DataOf_([0-9]{2})_([0-9]{4})\\.csv$', 1) AS INT) BETWEEN 1 AND 12
), l AS (
  SELECT *, (modified_ms - epoch_ms(CAST(month_start + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000.0 AS lag_days FROM f
)
SELECT feed, count(*) AS monthly_files, count(DISTINCT month_start) AS months,
       strftime(min(month_start), '%Y-%m') AS first_month, strftime(max(month_start), '%Y-%m') AS last_month,
       CAST(date_diff('month', min(month_start), max(month_start)) + 1 - count(DISTINCT month_start) AS BIGINT) AS missing_months,
       CAST(count(*) - count(DISTINCT month_start) AS BIGINT) AS copies,
       avg(lag_days) AS mean_lag_days
FROM l GROUP BY feed
"""


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed folder: monthly files, months covered, missing months, copies and mean arrival lag."""
    return Z.feed_delivery_report(tables.zone_files(spark, data_dir))


STUCK_RAW_ENTRIES_SQL = """
SELECT path, name, CASE WHEN is_dir THEN 'empty_folder' ELSE 'not_csv' END AS reason, size_bytes, modified_ms
FROM zone_files z
WHERE zone = 'raw' AND CASE
  WHEN is_dir THEN NOT EXISTS (SELECT 1 FROM zone_files f WHERE f.zone = 'raw' AND NOT f.is_dir AND starts_with(f.name, z.name))
  ELSE NOT suffix(name, '.csv') AND NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.name = z.name) END
"""


def stuck_raw_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files and empty folders that stay forever unless someone tidies them up."""
    return Z.stuck_raw_entries(tables.zone_files(spark, data_dir), tables.file_ledger(spark, data_dir))
