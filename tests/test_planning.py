"""Service-planning reports, raw schema inference and delay models by route. Expected values are written out."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import check_against_sql
from transitflow.operators import learning, planning, reports
from transitflow.plans import zones
from transitflow.schema import TRIP_SCHEMA


def trip(day=5, route="Route_1", dep="07:00", arr="07:30", passengers=10, delay=2, mode="Bus", to="B"):
    values = {"source_file": "a.csv", "Date": dt.date(2024, 1, 1) + dt.timedelta(day - 1), "TransportType": mode, "Route": route, "DepartureTime": dep, "ArrivalTime": arr, "Passengers": passengers, "DepartureStation": "A", "ArrivalStation": to, "Delay": delay}
    return tuple(values[c] for c in TRIP_SCHEMA.names)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (zones.stuck_raw_entries, zones.STUCK_RAW_ENTRIES_SQL),
    ],
)
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir, job.__name__)


def test_fleet_counts_trips_past_midnight_on_both_days(spark):
    rows = [trip(dep="23:50", arr="24:10"), trip(dep="23:50", arr="24:10"), trip(dep="23:55", arr="00:05"), trip(day=6, dep="00:04", arr="00:20"), trip(dep="9:00", arr="09:00")]
    found = planning.fleet_requirement(spark.createDataFrame(rows, TRIP_SCHEMA)).orderBy("day").collect()
    assert [(r.day.day, r.vehicles, r.first_minute) for r in found] == [(5, 2, "23:55"), (6, 3, "00:04")]


def test_delay_that_depends_on_the_route_is_learned(spark):
    rows = [trip(day=d, route=r, delay=x) for d in range(1, 21) for r, x in (("Route_1", 5), ("Route_2", 35), (None, 20))]
    found = learning.delay_regression(spark.createDataFrame(rows, TRIP_SCHEMA), dt.date(2024, 1, 16)).where("Route is not null")
    mean = {r.Route: r.delay for r in found.groupBy("Route").agg({"predicted_delay": "avg"}).toDF("Route", "delay").collect()}
    assert mean["Route_2"] - mean["Route_1"] > 15


def test_storm_impact_by_hand(spark):
    rows = [trip(day=1, delay=40), trip(day=1, delay=20), trip(day=2, delay=1), trip(day=2, delay=None), trip(day=2, route="Route_2", delay=3)]
    found = reports.weather_impact_by_route(spark.createDataFrame(rows, TRIP_SCHEMA)).orderBy("Route").collect()
    assert [tuple(r) for r in found] == [("Route_1", 2, 30.0, 1, 1.0), ("Route_2", 0, None, 1, 3.0)]
