"""Curated trips, day-adjusted delays, earliest arrivals and ridership shifts against exact or brute-force versions."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import check_against_sql, duck
from tests.test_planning import trip
from transitflow.operators.day_effects import day_adjusted_delay
from transitflow.operators.journeys import earliest_arrivals
from transitflow.plans import curation, network
from transitflow.schema import TRIP_SCHEMA


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_curated_trips_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(curation.curate_trips(spark, data_dir), curation.CURATE_TRIPS_SQL, data_dir, "curate_trips")


def exact_adjusted(rows):
    """Least squares with all values at once, then the dates of each group moved to a weighted sum of 0."""
    routes, days = sorted({r for r, _, _ in rows}), sorted({d for _, d, _ in rows})
    matrix = np.zeros((len(rows), len(routes) + len(days)))
    for i, (r, d, _) in enumerate(rows):
        matrix[i, routes.index(r)] = matrix[i, len(routes) + days.index(d)] = 1
    found = np.linalg.lstsq(matrix, np.array([x for _, _, x in rows], dtype=float), rcond=None)[0]
    group = {x: x for x in [*routes, *days]}
    for _ in group:
        for r, d, _ in rows:
            group[r] = group[d] = min(group[r], group[d], key=str)
    out = {}
    for r in routes:
        effects = [found[len(routes) + days.index(d)] for q, d, _ in rows if group[q] == group[r]]
        out[r] = found[routes.index(r)] + np.mean(effects)
    return out


def test_adjusted_delays_are_the_least_squares_solution(spark):
    rng = random.Random(3)
    # A chain of routes that share one date each, a well-mixed group, and a route alone.
    rows = [(f"chain{i}", i + j, rng.randint(0, 60)) for i in range(1, 12) for j in (0, 1, 1)]
    rows += [(f"mixed{rng.randint(0, 5)}", 15 + rng.randint(0, 6), rng.randint(-5, 60)) for _ in range(80)]
    rows += [("alone", 28, 4), ("alone", 29, 10), ("alone", 29, 13)]
    df = spark.createDataFrame([trip(day=d, route=r, delay=x) for r, d, x in rows] + [trip(route=None), trip(delay=None)], TRIP_SCHEMA)
    found = {r.Route: r for r in day_adjusted_delay(df).collect()}
    expected = exact_adjusted([(r, d, x) for r, d, x in rows])
    assert found["alone"].adjusted_delay == pytest.approx(9) == found["alone"].mean_delay
    assert found.keys() - {"Route_1"} == expected.keys()
    assert all(found[r].adjusted_delay == pytest.approx(value, abs=1e-6) for r, value in expected.items())
    assert day_adjusted_delay(df.limit(0)).count() == 0


def brute_force_arrivals(trips, hub, start):
    """Relax every trip until nothing improves."""
    best = {(d, hub): start for d, *_ in trips}
    moved = True
    while moved:
        moved = False
        for day, a, leaves, b, takes in trips:
            if best.get((day, a), 10**9) <= leaves and leaves + takes < best.get((day, b), 10**9):
                best[day, b], moved = leaves + takes, True
    return {key: at for key, at in best.items() if key[1] != hub}


def test_earliest_arrivals_match_brute_force(spark):
    rng = random.Random(8)
    # Few minutes and short trips make changes within one minute common; some take no time at all.
    made = [(rng.randint(1, 4), f"S{rng.randint(0, 9)}", 415 + rng.randint(0, 40), f"S{rng.randint(0, 9)}", rng.choice([0, 0, 1, 5, 1100])) for _ in range(260)]
    clock = lambda m: f"{m // 60:02d}:{m % 60:02d}"
    rows = [(f"{d}.csv", dt.date(2024, 1, d), "Bus", "R", clock(leaves), clock((leaves + takes) % 1440), 1, a, b, 0) for d, a, leaves, b, takes in made]
    df = spark.createDataFrame(rows + rows[:20] + [(*rows[0][:4], "7:0", *rows[0][5:])], TRIP_SCHEMA)
    found = {(r.Date.day, r.station): r.arrival_minute for r in earliest_arrivals(df, "S0", 420).collect()}
    assert found == brute_force_arrivals(made, "S0", 420)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_earliest_arrivals_on_the_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = duck(data_dir).execute(
        """SELECT Date, DepartureStation, dep, ArrivalStation, (arr - dep + 5760) % 1440 FROM (
             SELECT *, CAST(split_part(DepartureTime, ':', 1) AS INT) * 60 + CAST(split_part(DepartureTime, ':', 2) AS INT) AS dep,
                    CAST(split_part(ArrivalTime, ':', 1) AS INT) * 60 + CAST(split_part(ArrivalTime, ':', 2) AS INT) AS arr
             FROM trip_records WHERE Date IS NOT NULL AND DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL
               AND regexp_full_match(DepartureTime, '([01]?[0-9]|2[0-3]):[0-5][0-9]') AND regexp_full_match(ArrivalTime, '[0-9]{1,2}:[0-5][0-9]'))"""
    ).fetchall()
    found = {(r.Date, r.station): r.arrival_minute for r in network.earliest_arrivals_from_hub(spark, data_dir).collect()}
    assert found == brute_force_arrivals(rows, network.HUB_STATION, network.HUB_START)


def brute_force_periods(x):
    n = len(x)
    spread = lambda a, b: float(np.square(x[a:b] - x[a:b].mean()).sum())
    cost = 2 * np.mean(np.diff(x) ** 2) * np.log(n) if n > 1 else 0
    splits = [(0, *s, n) for k in range(n // 8) for s in combinations(range(8, n - 7), k)] or [(0, n)]
    splits = [s for s in splits if n < 16 or all(b - a >= 8 for a, b in zip(s, s[1:]))]
    return list(min(splits, key=lambda s: (round(sum(map(spread, s, s[1:])) + (len(s) - 2) * cost, 6), len(s), s))[:-1])


def test_old_history_changes_the_forecast(spark):
    from transitflow.operators.learning import seasonal_forecast

    start, end = dt.date(2024, 7, 29), dt.date(2024, 8, 11)
    def forecast(early):
        rows = [trip(day=d, passengers=early if d < 70 else 10) for d in range(1, 211)]
        return {r.Date: r.forecast for r in seasonal_forecast(spark.createDataFrame(rows, TRIP_SCHEMA), start, end).collect()}

    level, higher = forecast(10), forecast(100)
    assert len(level) == 14 and all(value == pytest.approx(10) for value in level.values())
    assert all(10 < value < 25 for value in higher.values())
