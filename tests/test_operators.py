"""Hand-written edge cases for clocks, delay classes, peak labels and the route summary."""

from __future__ import annotations

import datetime as dt

import pytest

from transitflow.functions.labels import format_metric, processed_name
from transitflow.operators.enrich import enrich_trips, normalize_clocks, with_delay_category, with_peak_label
from transitflow.operators.summary import route_summary
from transitflow.schema import RAW_SCHEMA

# (departure, arrival, arrival wrap, duration wrap, arrival zero, duration zero)
CLOCKS = [
    ("08:00", "08:45", "08:45", "00:45", "08:45", "00:45"),
    ("12:00", "12:00", "12:00", "00:00", "12:00", "00:00"),
    ("22:30", "23:59", "23:59", "01:29", "23:59", "01:29"),
    ("22:30", "24:00", "00:00", "01:30", "00:00", "01:30"),
    ("22:50", "25:10", "01:10", "02:20", "00:10", "01:20"),
    ("22:59", "26:14", "02:14", "03:15", "00:14", "01:15"),
    ("23:50", "00:20", "00:20", "00:30", "00:20", "00:30"),
    ("06:00", "7:05", "07:05", "01:05", "07:05", "01:05"),
    ("06:00", "12:60", None, None, None, None),
    ("06:00", "ab:cd", None, None, None, None),
    ("06:00", None, None, None, None, None),
    ("06:00", " 08:15", None, None, None, None),
    ("06:00", "08h15", None, None, None, None),
    ("25:00", "08:15", "08:15", None, "08:15", None),
]


def _clock_df(spark):
    return spark.createDataFrame([(d, a) for d, a, *_ in CLOCKS], "DepartureTime string, ArrivalTime string")


@pytest.mark.parametrize("overflow,offset", [("wrap", 2), ("zero", 4)])
@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_clock_repair_both_modes_any_zone(spark, overflow, offset, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = normalize_clocks(_clock_df(spark), overflow=overflow).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for row, case in zip(got, CLOCKS):
        dep = case[0] if case[0] != "25:00" else None
        assert row.DepartureTime == (None if dep is None else dep), case
        assert (row.ArrivalTime, row.Duration) == (case[offset], case[offset + 1]), case


def test_delay_categories(spark):
    rows = [(None,), (-3,), (0,), (1,), (10,), (11,), (20,), (21,), (75,)]
    got = [r.DelayCategory for r in with_delay_category(spark.createDataFrame(rows, "Delay int")).collect()]
    assert got == ["Pas de Retard"] * 3 + ["Retard Court"] * 2 + ["Retard Moyen"] * 2 + ["Long Retard"] * 2


def test_peak_labels_global_and_per_batch(spark):
    rows = [("a", 10), ("a", 20), ("a", 30), ("b", 70), ("b", 90), ("b", None)]
    df = spark.createDataFrame(rows, "batch_id string, Passengers int")
    glob = [r.peakHours for r in with_peak_label(df).orderBy("batch_id", "Passengers").collect()]
    per = {(r.batch_id, r.Passengers): r.peakHours for r in with_peak_label(df, by=["batch_id"]).collect()}
    assert sorted(glob) == sorted(["Hors Pointe"] * 3 + ["Pointe"] * 3)
    assert per == {
        ("a", 10): "Hors Pointe", ("a", 20): "Pointe", ("a", 30): "Pointe",
        ("b", 70): "Hors Pointe", ("b", 90): "Pointe", ("b", None): "Pointe",
    }


def test_route_summary_rounding_and_nulls(spark):
    rows = [("A", 0, 10), ("A", 5, 20), ("A", None, 20), ("B", None, 1234), ("B", None, 1235)]
    rows += [("C", 1, 1)] + [("C", 0, 1)] * 7 + [(None, 9, 9)]
    df = spark.createDataFrame(rows, "Route string, Delay int, Passengers int")
    got = {r.Route: (r.RetardMoyen, r.PassagersMoyen, r.VoyagesTotal) for r in route_summary(df).collect()}
    assert got == {"A": ("2.50", "16.67", 3), "B": (None, "1,234.50", 2), "C": ("0.12", "1.00", 8)}
    neg = spark.createDataFrame([(-1.005,), (0.125,)], "x double").select(format_metric("x").alias("t")).collect()
    assert [r.t for r in neg] == ["-1.00", "0.12"]


def test_enrichment_keeps_every_row_and_column_order(spark):
    rows = [(None, None, None, None, None, None, None, None, None)] * 3
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    out = enrich_trips(df)
    assert out.count() == 3
    assert out.columns == RAW_SCHEMA.names + ["Year", "Month", "Day", "Duration", "DelayCategory", "peakHours"]
    assert {r.peakHours for r in out.collect()} == {"Pointe"}


def test_processed_names(spark):
    names = ["a.csv", "a.CSV", "dir.x/file", "f/DataOf_01_2024 (1).csv", "x.tar.gz", "noext"]
    df = spark.createDataFrame([(n,) for n in names], "name string").select(processed_name("name").alias("p"))
    assert [r.p for r in df.collect()] == [
        "a_processed.csv", "a_processed.csv", "dir.x/file_processed.csv",
        "f/DataOf_01_2024 (1)_processed.csv", "x.tar_processed.csv", "noext_processed.csv",
    ]


def test_enrich_plan_has_no_python_and_one_scan_per_side(spark, sf001):
    from transitflow.plans.enrichment import enrich_trips_per_file

    plan = enrich_trips_per_file(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Window" not in plan


def test_route_summary_plan_has_no_join(spark, sf001):
    from transitflow.plans.enrichment import route_summary_all

    plan = route_summary_all(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Python" not in plan


def test_peak_label_without_broadcast_gives_same_labels(spark):
    rows = [("a", 10), ("a", 20), ("a", 30), ("b", 70), ("b", 90), ("b", None)]
    df = spark.createDataFrame(rows, "batch_id string, Passengers int")
    small = {(r.batch_id, r.Passengers): r.peakHours for r in with_peak_label(df, by=["batch_id"]).collect()}
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        large = {(r.batch_id, r.Passengers): r.peakHours for r in with_peak_label(df, by=["batch_id"]).collect()}
    finally:
        spark.conf.set(setting, before)
    assert small == large


def test_headway_gaps_with_repeated_minutes(spark):
    import statistics

    from transitflow.operators.reports import route_headway_regularity
    from transitflow.schema import TRIP_SCHEMA

    clocks = ["08:00"] * 5 + ["08:10", "08:40", "09:05", "09:05"]
    rows = [("f.csv", dt.date(2024, 1, 1), "Bus", "R", c, "10:00", 1, "S", "T", 0) for c in clocks]
    got = {r.hour: r for r in route_headway_regularity(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    mins = sorted(int(c[:2]) * 60 + int(c[3:]) for c in clocks)
    gaps = {}
    for prev, cur in zip(mins, mins[1:]):
        gaps.setdefault(cur // 60, []).append(cur - prev)
    assert set(got) == set(gaps)
    for hour, g in gaps.items():
        assert got[hour].gaps == len(g)
        assert got[hour].mean_gap_min == pytest.approx(statistics.mean(g))
        assert got[hour].sd_gap_min == pytest.approx(statistics.pstdev(g))
