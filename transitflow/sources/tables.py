"""Readers for the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.schema import SOURCE_COLUMN


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip lines with the file each came from."""
    return load(spark, data_dir, "trip_records")


def trips_as_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip lines tagged with ``batch_id``, the source file relative to the raw zone."""
    df = trip_records(spark, data_dir)
    return df.withColumnRenamed(SOURCE_COLUMN, "batch_id")


def zone_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of the raw, processed and archive zones."""
    return load(spark, data_dir, "zone_files")


def file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files recorded as processed, one row per record."""
    return load(spark, data_dir, "file_ledger")


def synth_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for synthetic trip data sets."""
    return load(spark, data_dir, "synth_requests")
