"""Vehicle reports against SQL and hand-worked cases."""

from __future__ import annotations

import pytest

from tests.helpers import check_against_sql
from tests.test_planning import trip
from transitflow.operators import vehicles as V
from transitflow.plans import vehicles as jobs
from transitflow.schema import TRIP_SCHEMA

LOG = (
    "vehicle_id long, TransportType string, Route string, DepartureStation string, ArrivalStation string, "
    "planned_departure_ms long, planned_arrival_ms long, departed_ms long, arrived_ms long"
)
CASES = [(jobs.turnaround_delays, jobs.TURNAROUND_DELAYS_SQL), (jobs.vehicle_stabling_plan, jobs.VEHICLE_STABLING_PLAN_SQL)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", CASES)
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir, job.__name__)


def entry(planned, arrival, departed=None, arrived=None, a="A", b="B", vehicle=1, route="R"):
    """A log entry with times in minutes."""
    return (vehicle, "Bus", route, a, b, *(None if t is None else t * 60_000 for t in (planned, arrival, departed, arrived)))


def test_turnarounds_by_hand(spark):
    rows = [
        entry(0, 10, 0, 25), entry(20, 30, 26, 30, "B", "A"),  # arrived 5 minutes after the next planned start
        entry(35, 45, 36, 45), entry(50, 60, 50, 60, "B", "C"),  # late by itself, then on time
        entry(130, 140, 135, 140, "C", "A"),  # a layover of 70 minutes is none
        entry(35, 45, None, None),  # sent twice, without times
    ]
    found = {(r.station, r.Route): tuple(r[2:]) for r in V.turnaround_delays(spark.createDataFrame(rows, LOG)).collect()}
    assert found == {("B", "R"): (2, 7.5, 1, 1, 5.0, 15), ("A", "R"): (1, 5.0, 1, 0, 0.0, 0)}


def test_duties_by_hand(spark):
    rows = [
        entry(0, 10, 0, 10), entry(5, 20, 5, 20, "B", "C"),  # overlap: 20 minutes of service
        entry(30, 40, None, 29, "A", None), entry(50, 60, 50, None, "X", "Y"),  # measured times missing or impossible
        entry(239, 250, 239, 250, "Y", "Z"), entry(430, 430, 430, 430, "Z", "Z"),  # breaks of 179 and 180 minutes
        entry(900, 890, 900, 880, vehicle=2),  # ends before it starts, by any measure
    ]
    found = [tuple(r) for r in V.vehicle_duties(spark.createDataFrame(rows, LOG)).orderBy("duty_start_ms").collect()]
    minute = 60_000
    assert found == [(1, 0, 250 * minute, 5, 51.0, pytest.approx(51 / 250), 1), (1, 430 * minute, 430 * minute, 1, 0.0, None, 0)]


def test_stabling_by_hand(spark):
    # A to B and back with one vehicle, which leaves in the minute it arrives; a second one leaves A meanwhile and ends after midnight.
    there, back = trip(dep="08:00", arr="08:30"), list(trip(dep="08:30", arr="09:00", to="A"))
    back[TRIP_SCHEMA.names.index("DepartureStation")] = "B"
    rows = [there, there, tuple(back), trip(dep="08:10", arr="24:20"), trip(dep="09:00", arr="09:00")]
    found = {r.station: (r.morning_vehicles, r.night_vehicles) for r in V.stabling_plan(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    assert found == {"A": (2, 1), "B": (0, 1)}
