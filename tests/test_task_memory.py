"""Plans whose tasks need not hold or move all the rows they read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrameWriter

from transitflow.operators import journeys, reports
from transitflow.plans.quality import validate_trip_rows
from transitflow.schema import TRIP_SCHEMA

TRIP = ("a.csv", dt.date(2024, 1, 1), "Bus", "Route_1", "08:00", "08:30", 5, "A", "B", 40)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_connections_stay_in_place_when_few_stations_improved(spark, capsys):
    connections = spark.createDataFrame([("d", "A", 480, "B", 510), ("d", "A", 400, "C", 410)], "Date string, station string, leaves int, reaches string, arrives int")
    reached = spark.createDataFrame([("d", "A", 420)], "Date string, station string, at int")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = journeys.onward(connections, reached)
        assert "BroadcastHashJoin" in _plan(found, capsys)
        assert [tuple(r) for r in found.collect()] == [("d", "B", 510)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_station_hours_meet_before_they_are_counted(spark, capsys):
    found = reports.delay_propagation(spark.createDataFrame([TRIP, TRIP], TRIP_SCHEMA))
    plan = _plan(found, capsys)
    assert plan.rindex("Aggregate") < plan.rindex("Exchange")
    assert [tuple(r) for r in found.collect()] == [("A", 0, None, 1, 1.0)]


def test_checked_rows_are_written_without_sorting_them(spark, scratch, monkeypatch):
    bad = (*TRIP[:3], None, *TRIP[4:])
    spark.createDataFrame([TRIP, bad, bad], TRIP_SCHEMA).write.parquet(scratch + "/trip_records.parquet")
    parted = []
    # Spark sorts what is written by the columns of partitionBy.
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda writer, *columns: parted.append(columns) or writer)
    found = validate_trip_rows(spark, scratch).collect()
    assert [(tuple(r)[:-1], r.reasons) for r in found] == [(bad, ["route_null"])] * 2 and not parted
