"""Data-quality jobs over the raw trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators import quality as Q
from transitflow.schema import TRIP_COLUMNS
from transitflow.sources import tables
from transitflow.sources.workspace import run_folder

_VALID = "'^[0-9]{1,2}:[0-5][0-9]$'"

VALIDATE_TRIP_ROWS_SQL = f"""
WITH r AS (
  SELECT *, list_filter([
    CASE WHEN Date IS NULL THEN 'date_null' END,
    CASE WHEN NOT coalesce(TransportType IN ('Bus', 'Train', 'Tram', 'Metro'), false) THEN 'mode_unknown' END,
    CASE WHEN Route IS NULL THEN 'route_null' END,
    CASE WHEN NOT coalesce(regexp_matches(DepartureTime, {_VALID}), false)
           OR TRY_CAST(split_part(DepartureTime, ':', 1) AS INT) > 23 THEN 'departure_bad' END,
    CASE WHEN NOT coalesce(regexp_matches(ArrivalTime, {_VALID}), false) THEN 'arrival_bad' END,
    CASE WHEN Passengers IS NULL OR Passengers < 0 THEN 'passengers_bad' END,
    CASE WHEN Delay IS NULL THEN 'delay_null' END,
    CASE WHEN DepartureStation IS NULL OR ArrivalStation IS NULL THEN 'station_null' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM trip_records
)
SELECT * FROM r WHERE len(reasons) > 0
"""


def validate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every raw trip against the row rules; clean and quarantined rows go to separate outputs.

    The outputs are the partitions ``quality=clean`` and ``quality=quarantine`` of
    one folder; the quarantined rows, with the names of the rules they break, are
    returned as read back. Each is written by a pass of its own: to part them in
    one, Spark would have every task sort all its rows first.
    """
    out = run_folder(spark, "validate_trip_rows") + "/checked"
    flagged = Q.with_reasons(tables.trip_records(spark, data_dir))
    flagged.where(Q.is_clean()).write.parquet(out + "/quality=clean")
    flagged.where(~Q.is_clean()).write.parquet(out + "/quality=quarantine")
    # With every row clean, or none at all, the schema still makes an empty result.
    written = spark.read.schema(flagged.schema.add("quality", "string")).parquet(out)
    return written.where(F.col("quality") == "quarantine").select(*TRIP_COLUMNS, "reasons")


FILE_QUALITY_REPORT_SQL = f"""
WITH k AS (
  SELECT source_file, Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers,
         DepartureStation, ArrivalStation, Delay, count(*) AS w
  FROM trip_records GROUP BY ALL
), f AS (
  SELECT *,
    CASE WHEN regexp_matches(source_file, 'DataOf_[0-9]{{2}}_[0-9]{{4}}')
          AND CAST(regexp_extract(source_file, 'DataOf_([0-9]{{2}})_([0-9]{{4}})', 1) AS INT) BETWEEN 1 AND 12
         THEN make_date(CAST(regexp_extract(source_file, 'DataOf_([0-9]{{2}})_([0-9]{{4}})', 2) AS INT),
                        CAST(regexp_extract(source_file, 'DataOf_([0-9]{{2}})_([0-9]{{4}})', 1) AS INT), 1)
    END AS file_start
  FROM k
)
SELECT source_file,
  CAST(sum(w) AS BIGINT) AS rows,
  CAST(sum(w) - count(*) AS BIGINT) AS repeated_rows,
  CAST(coalesce(sum(w) FILTER (WHERE NOT coalesce(regexp_matches(DepartureTime, {_VALID}), false)
                          OR NOT coalesce(regexp_matches(ArrivalTime, {_VALID}), false)), 0) AS BIGINT) AS bad_clocks,
  CAST(coalesce(sum(w) FILTER (WHERE Delay IS NULL), 0) AS BIGINT) AS null_delay,
  CAST(coalesce(sum(w) FILTER (WHERE Passengers IS NULL), 0) AS BIGINT) AS null_passengers,
  CAST(coalesce(sum(w) FILTER (WHERE Date IS NOT NULL AND file_start IS NOT NULL
                                 AND date_trunc('month', Date) <> file_start), 0) AS BIGINT) AS late_rows,
  min(Date) AS min_date, max(Date) AS max_date
FROM f GROUP BY source_file
"""


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: rows, repeated lines, bad clocks, missing measures, late rows and date range."""
    return Q.file_quality_report(tables.trip_records(spark, data_dir))


DEDUPE_TRIP_ROWS_SQL = "SELECT DISTINCT * FROM trip_records"


def dedupe_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw row once per source file."""
    return Q.dedupe_rows(tables.trip_records(spark, data_dir))


REDELIVERED_FILES_SQL = """
WITH k AS (
  SELECT source_file,
    concat_ws('|',
      CASE WHEN Date IS NULL THEN 'N' ELSE 'V' || CAST(Date AS VARCHAR) END,
      CASE WHEN TransportType IS NULL THEN 'N' ELSE 'V' || length(TransportType) || ':' || TransportType END,
      CASE WHEN Route IS NULL THEN 'N' ELSE 'V' || length(Route) || ':' || Route END,
      CASE WHEN DepartureTime IS NULL THEN 'N' ELSE 'V' || length(DepartureTime) || ':' || DepartureTime END,
      CASE WHEN ArrivalTime IS NULL THEN 'N' ELSE 'V' || length(ArrivalTime) || ':' || ArrivalTime END,
      CASE WHEN Passengers IS NULL THEN 'N' ELSE 'V' || CAST(Passengers AS VARCHAR) END,
      CASE WHEN DepartureStation IS NULL THEN 'N' ELSE 'V' || length(DepartureStation) || ':' || DepartureStation END,
      CASE WHEN ArrivalStation IS NULL THEN 'N' ELSE 'V' || length(ArrivalStation) || ':' || ArrivalStation END,
      CASE WHEN Delay IS NULL THEN 'N' ELSE 'V' || CAST(Delay AS VARCHAR) END) AS line
  FROM trip_records
), m AS (
  SELECT source_file, line, count(*) AS w FROM k GROUP BY 1, 2
), f AS (
  SELECT source_file, md5(string_agg(line || '#' || w, chr(10) ORDER BY line, w)) AS fp, sum(w) AS rows
  FROM m GROUP BY source_file
)
SELECT a.source_file AS file_a, b.source_file AS file_b, CAST(a.rows AS BIGINT) AS rows
FROM f a JOIN f b ON a.fp = b.fp AND a.rows = b.rows AND a.source_file < b.source_file
"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of raw files holding exactly the same lines."""
    return Q.redelivered_files(tables.trip_records(spark, data_dir))


LATE_ROWS_REPORT_SQL = """
WITH f AS (
  SELECT source_file, Date,
    make_date(CAST(regexp_extract(source_file, 'DataOf_([0-9]{2})_([0-9]{4})', 2) AS INT),
              CAST(regexp_extract(source_file, 'DataOf_([0-9]{2})_([0-9]{4})', 1) AS INT), 1) AS file_start
  FROM trip_records
  WHERE Date IS NOT NULL AND regexp_matches(source_file, 'DataOf_[0-9]{2}_[0-9]{4}')
    AND CAST(regexp_extract(source_file, 'DataOf_([0-9]{2})_([0-9]{4})', 1) AS INT) BETWEEN 1 AND 12
)
SELECT source_file, strftime(Date, '%Y-%m') AS trip_month, strftime(file_start, '%Y-%m') AS file_month,
       count(*) AS rows,
       CAST((year(file_start) * 12 + month(file_start)) - (year(Date) * 12 + month(Date)) AS INT) AS months_late
FROM f WHERE date_trunc('month', Date) <> file_start
GROUP BY 1, 2, 3, 5
"""


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips delivered in another month's file than their own date, per file and trip month."""
    return Q.late_rows_report(tables.trip_records(spark, data_dir))


LABEL_VARIANTS_REPORT_SQL = r"""
WITH s AS (
  SELECT 'TransportType' AS column_name, TransportType AS variant FROM trip_records WHERE TransportType IS NOT NULL
  UNION ALL
  SELECT 'Route', Route FROM trip_records WHERE Route IS NOT NULL
), c AS (
  SELECT column_name, variant, count(*) AS rows FROM s GROUP BY 1, 2
), k AS (
  SELECT *, lower(regexp_replace(variant, '^\s+|\s+$', '', 'g')) AS canonical FROM c
)
SELECT column_name, canonical, variant, rows FROM k
QUALIFY count(*) OVER (PARTITION BY column_name, canonical) >= 2
"""


def label_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of mode and route labels that differ only in case or surrounding spaces."""
    return Q.label_variants_report(tables.trip_records(spark, data_dir))


def infer_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file and column, the type a CSV reader would infer from the file's text."""
    return Q.infer_file_types(tables.trip_records(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files whose column types differ from what their feed usually delivers, to catch format changes."""
    return Q.feed_schema_drift(tables.trip_records(spark, data_dir))


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """One schema that fits the values of all raw files, to check what a reader must expect."""
    return Q.infer_raw_schema(tables.trip_records(spark, data_dir))
