"""Re-deliveries, old files, clean input and text that CSV could break. Expected values are written out."""

from __future__ import annotations

import datetime as dt
import os

from transitflow.operators.components import components
from transitflow.operators.zones import stuck_raw_entries
from transitflow.plans import ingest, quality
from transitflow.schema import TRIP_SCHEMA
from transitflow.sources import csv_files

DAY = dt.date(2024, 1, 5)


def trip(file="a/DataOf_01_2024.csv", route="Route_1", station="Station_1"):
    values = {"source_file": file, "Date": DAY, "TransportType": "Bus", "Route": route, "DepartureTime": "07:00", "ArrivalTime": "07:30", "Passengers": 10, "DepartureStation": station, "ArrivalStation": "Station_2", "Delay": 2}
    return tuple(values[c] for c in TRIP_SCHEMA.names)


def test_any_text_survives_csv(spark, scratch):
    # Made up: labels with characters that end lines, quote or mean NULL.
    labels = ["a\nb", "a\r\nb", '"q"', "\\", "\\N", "%0A", "", " x ", None]
    trips = spark.createDataFrame([trip(station=s) for s in labels], TRIP_SCHEMA)
    csv_files.export_csv(trips, scratch + "/export")
    assert sorted(r.DepartureStation or "" for r in csv_files.read_export(spark, scratch + "/export").collect()) == sorted(s or "" for s in labels)
    csv_files.write_monthly(trips, scratch + "/monthly")
    back = [r.DepartureStation for r in csv_files.read_monthly(spark, scratch + "/monthly").collect()]
    assert back.count(None) == 1 and set(back) == set(labels)


def test_clean_input_has_no_quarantined_rows(spark, scratch):
    spark.createDataFrame([trip()], TRIP_SCHEMA).write.parquet(scratch + "/trip_records.parquet")
    found = quality.validate_trip_rows(spark, scratch)
    assert found.columns == [*TRIP_SCHEMA.names, "reasons"] and found.count() == 0


def test_delivery_without_valid_rows_replaces_the_earlier_one(spark, scratch):
    first = spark.createDataFrame([trip(), trip("b.csv")], TRIP_SCHEMA)
    again = spark.createDataFrame([trip(route=None)], TRIP_SCHEMA)
    for delivery in (first, again):
        ingest.merge_route_daily_stats(delivery, scratch + "/daily")
    assert [(r.Route, r.trips, r.files) for r in ingest.read_route_daily_stats(spark, scratch + "/daily").collect()] == [("Route_1", 1, 1)]
    outputs = ingest.IngestOutputs(scratch + "/out")
    for run, delivery in enumerate((first, again.limit(0)), 1):
        delivered = ["a/DataOf_01_2024.csv", "b.csv"] if run == 1 else ["a/DataOf_01_2024.csv"]
        names = spark.createDataFrame([(n,) for n in delivered], "name string")
        ingest.process_batches(spark, delivery.withColumnRenamed("source_file", "batch_id"), outputs, run, names)
    assert {r.batch_id for r in ingest.read_enriched(spark, outputs).collect()} == {"b.csv"}
    assert {r.batch_id for r in ingest.read_summaries(spark, outputs).collect()} == {"b.csv"}


def test_a_long_line_is_one_component(spark):
    links = [(i, i + 1) for i in range(1500)] + [(9000, 9001), (5, 5), (7, None)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    sizes = {r.component: r["count"] for r in found.groupBy("component").count().collect()}
    # The smallest node of a component is its name and not listed.
    assert sizes == {0: 1500, 9000: 1}
