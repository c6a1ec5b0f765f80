"""Curated trips: written by month with the rejected rows and the row counts beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators import curation
from transitflow.schema import TRIP_COLUMNS
from transitflow.sources import tables
from transitflow.sources.commits import Publication
from transitflow.sources.workspace import run_folder


def curate(trips: DataFrame, output: Publication) -> dict[str, int]:
    """Curate all raw rows, replacing the earlier output; the number of rows by what became of them.

    Writes ``trips`` (by month of departure), ``quarantine`` (rejected rows as
    they came, with reasons) and ``counts``: ``input`` rows are either
    ``rejected``, ``curated`` or ``repeated``. Each trip carries how many rows it
    stands for, so the counts come from what was written. Nothing is published if
    they do not add up.
    """
    spark, folder = trips.sparkSession, output.new_folder()
    checked = curation.with_rejections(trips)
    curated = curation.curated_trips(checked.where(F.size("reasons") == 0), curation.route_spellings(trips))
    # Balanced files within each month, also where one month holds most trips.
    curated.hint("rebalance", "month").write.partitionBy("month").parquet(folder + "/trips")
    checked.where(F.size("reasons") > 0).select(*TRIP_COLUMNS, "reasons").write.parquet(folder + "/quarantine")
    written = _written(spark, folder).agg(F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))).first()
    counts = {"input": trips.count(), "curated": written[0], "repeated": written[1] - written[0], "rejected": spark.read.parquet(folder + "/quarantine").count()}
    if counts["input"] != counts["curated"] + counts["repeated"] + counts["rejected"]:
        raise RuntimeError(f"row counts do not add up: {counts}")
    spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} long" for name in counts)).coalesce(1).write.parquet(folder + "/counts")
    output.publish(spark, folder)
    return counts


def _written(spark: SparkSession, folder: str) -> DataFrame:
    """Curated trips of a run; a table without trips has no file to take a schema from."""
    columns = "TransportType string, Route string, departure_at timestamp, arrival_at timestamp, DepartureStation string, ArrivalStation string, Passengers int, Delay int, copies long, month string"
    return spark.read.schema(columns).parquet(folder + "/trips")


def read_curated(spark: SparkSession, output: Publication) -> DataFrame:
    """The curated trips last published."""
    return _written(spark, output.current(spark)).select(*curation.CURATED_COLUMNS)


def curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn all raw files into one clean trip table in a new run folder, and return it."""
    output = Publication(run_folder(spark, "curate_trips"))
    curate(tables.trip_records(spark, data_dir), output)
    return read_curated(spark, output)


CURATE_TRIPS_SQL = """
WITH labels AS (
  SELECT *, trim(Route) AS label, lower(strip_accents(trim(TransportType))) AS mode_key,
         regexp_full_match(DepartureTime, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
           AND regexp_full_match(ArrivalTime, '[0-9]{1,2}:[0-5][0-9]') AS clocks
  FROM trip_records
), spellings AS (SELECT lower(label) AS key, min(label) AS spelling FROM labels GROUP BY 1),
modes AS (SELECT unnest(['Bus', 'Train', 'Tram', 'Metro']) AS mode),
kept AS (
  SELECT * FROM labels JOIN modes ON lower(mode) = mode_key JOIN spellings ON key = lower(label)
  WHERE label <> '' AND clocks AND Passengers >= 0 AND Date IS NOT NULL AND Delay IS NOT NULL
    AND DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL AND source_file IS NOT NULL
), minutes AS (
  SELECT *, CAST(split_part(DepartureTime, ':', 1) AS INT) * 60 + CAST(split_part(DepartureTime, ':', 2) AS INT) AS dep,
         CAST(split_part(ArrivalTime, ':', 1) AS INT) * 60 + CAST(split_part(ArrivalTime, ':', 2) AS INT) AS arr
  FROM kept
)
SELECT DISTINCT mode AS TransportType, spelling AS Route, CAST(Date AS TIMESTAMP) + to_minutes(dep) AS departure_at,
       CAST(Date AS TIMESTAMP) + to_minutes(dep + (arr - dep + 5760) % 1440) AS arrival_at,
       DepartureStation, ArrivalStation, Passengers, Delay
FROM minutes
"""
