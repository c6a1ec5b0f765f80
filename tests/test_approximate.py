"""Approximate jobs checked against exact answers computed with DuckDB."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from helpers import duck
from transitflow.operators import approx as A
from transitflow.plans import approximate as P
from transitflow.schema import TRIP_SCHEMA
from transitflow.sources import tables


def test_distinct_stations_within_bounds(spark, sf001):
    got = {r.Route: r.distinct_stations for r in P.approx_distinct_stations_per_route(spark, sf001).collect()}
    exact = dict(
        duck(sf001).execute(
            """SELECT Route, count(DISTINCT s) FROM (
                 SELECT Route, DepartureStation s FROM trip_records WHERE Route IS NOT NULL
                 UNION ALL SELECT Route, ArrivalStation FROM trip_records WHERE Route IS NOT NULL) GROUP BY Route"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    for route, n in exact.items():
        if n < 100:
            assert got[route] == n
        else:
            assert abs(got[route] - n) <= 0.05 * n


def test_delay_quantiles_rank_error(spark, odd):
    got = P.approx_delay_quantiles_by_route(spark, odd).collect()
    con = duck(odd)
    for r in got:
        delays = [d for (d,) in con.execute(
            "SELECT Delay FROM trip_records WHERE Route = ? AND Delay IS NOT NULL", [r.Route]).fetchall()]
        n = len(delays)
        assert r.n == n
        for p, q in ((0.5, r.p50_delay), (0.9, r.p90_delay)):
            assert q in delays
            below = sum(d < q for d in delays) / n
            at_or_below = sum(d <= q for d in delays) / n
            assert below <= p + 0.01 and at_or_below >= p - 0.01


def test_heavy_pairs_contain_all_heavy_and_no_light(spark, sf001):
    got = {(r.DepartureStation, r.ArrivalStation): r.trips for r in P.approx_heavy_od_pairs(spark, sf001).collect()}
    rows = duck(sf001).execute(
        """SELECT DepartureStation, ArrivalStation, count(*) FROM trip_records
           WHERE DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    total = sum(c for _, _, c in rows)
    for a, b, c in rows:
        share = c / total
        if share >= 0.01:
            assert (a, b) in got and abs(got[(a, b)] - c) <= 0.001 * total
        if share < 0.009:
            assert (a, b) not in got


def test_sample_rate_per_stratum_and_reproducible(spark, sf001):
    trips = tables.trip_records(spark, sf001)
    sample = P.stratified_trip_sample(spark, sf001)
    kept = {r.Route: r.n for r in A.stratum_counts(sample).collect()}
    sizes = {r.Route: r.n for r in A.stratum_counts(trips).collect()}
    for route, n in sizes.items():
        k = kept.get(route, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1, (route, k, n)
    again = A.stratified_sample(trips.repartition(7), 0.01, P.SAMPLE_SEED)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0
    assert set(sample.columns) == set(trips.columns)


def test_sample_of_a_hot_repeated_line(spark):
    # One line repeated 20,000 times: drawn without expanding every copy.
    row = ("f.csv", None, "Bus", "Route_1", "08:00", "09:00", 5, "A", "B", 1)
    df = spark.createDataFrame([row], TRIP_SCHEMA).select(*TRIP_SCHEMA.names, F.explode(F.sequence(F.lit(1), F.lit(20000))).alias("_i")).drop("_i")
    kept = A.stratified_sample(df, 0.01, 7).count()
    assert abs(kept - 200) <= 4 * math.sqrt(0.01 * 0.99 * 20000) + 1
