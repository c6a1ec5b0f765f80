"""Schemas and column names of the trip data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a raw trip file, in header order.
RAW_COLUMNS = [
    "Date",
    "TransportType",
    "Route",
    "DepartureTime",
    "ArrivalTime",
    "Passengers",
    "DepartureStation",
    "ArrivalStation",
    "Delay",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("TransportType", T.StringType()),
        T.StructField("Route", T.StringType()),
        T.StructField("DepartureTime", T.StringType()),
        T.StructField("ArrivalTime", T.StringType()),
        T.StructField("Passengers", T.IntegerType()),
        T.StructField("DepartureStation", T.StringType()),
        T.StructField("ArrivalStation", T.StringType()),
        T.StructField("Delay", T.IntegerType()),
    ]
)

# Raw trips as a table: the file each line came from, then the nine columns.
SOURCE_COLUMN = "source_file"
TRIP_COLUMNS = [SOURCE_COLUMN] + RAW_COLUMNS
TRIP_SCHEMA = T.StructType([T.StructField(SOURCE_COLUMN, T.StringType())] + RAW_SCHEMA.fields)

# Columns that enrichment appends, in output order.
ENRICHED_EXTRA = ["Year", "Month", "Day", "Duration", "DelayCategory", "peakHours"]

# Route summary columns.
SUMMARY_COLUMNS = ["Route", "RetardMoyen", "PassagersMoyen", "VoyagesTotal"]

# Modes a clean trip may carry, exact text.
KNOWN_MODES = ["Bus", "Train", "Tram", "Metro"]

# Zone names of the storage layout.
ZONES = ["raw", "processed", "archive"]

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_ms", T.LongType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("processed_ms", T.LongType()),
    ]
)
