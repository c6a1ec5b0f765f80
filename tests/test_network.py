"""Station network jobs: SQL statements and a brute-force PageRank."""

from __future__ import annotations

import numpy as np
import pytest

from helpers import check_against_sql, duck
from transitflow.operators import graph as G
from transitflow.plans import network as N
from transitflow.schema import TRIP_SCHEMA


@pytest.mark.parametrize(
    "job,sql",
    [(N.station_components, N.STATION_COMPONENTS_SQL), (N.station_hops_from_hub, N.STATION_HOPS_FROM_HUB_SQL)],
    ids=["station_components", "station_hops_from_hub"],
)
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_network_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir, job.__name__)


def _trip(dep, arr):
    return ("f.csv", None, None, None, None, None, None, dep, arr, None)


def test_pagerank_small_graph_with_dangling_and_self_loop(spark):
    # A chain into a sink, a self-loop, a repeated edge and NULL ends;
    # F appears only beside a NULL, so it is a vertex without edges.
    pairs = [("A", "B"), ("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "E"), ("E", "A"), (None, "A"), ("F", None)]
    df = spark.createDataFrame([_trip(a, b) for a, b in pairs], TRIP_SCHEMA)
    got = {r.station: r.rank for r in G.pagerank(spark, df).collect()}
    edges = {}
    for a, b in pairs:
        if a is not None and b is not None:
            edges[(a, b)] = edges.get((a, b), 0) + 1
    expected = brute_force_with_isolated(edges, ["F"])
    assert set(got) == set(expected) == {"A", "B", "C", "D", "E", "F"}
    assert abs(sum(got.values()) - 1) < 1e-9
    for s, r in expected.items():
        assert got[s] == pytest.approx(r, rel=1e-6)


def brute_force_with_isolated(edges: dict[tuple[str, str], int], isolated: list[str]) -> dict[str, float]:
    """Dense power iteration over every vertex, isolated ones included."""
    names = sorted({u for u, _ in edges} | {v for _, v in edges} | set(isolated))
    idx = {s: i for i, s in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for (u, v), c in edges.items():
        w[idx[u], idx[v]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10000):
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        nxt = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
        done = np.max(np.abs(nxt - r)) < 1e-15
        r = nxt
        if done:
            break
    return dict(zip(names, r))


def test_pagerank_matches_brute_force_on_tables(spark, sf0001):
    con = duck(sf0001)
    rows = con.execute(
        """SELECT DepartureStation, ArrivalStation, count(*) FROM trip_records
           WHERE DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    lone = con.execute(
        """SELECT s FROM (SELECT DepartureStation s FROM trip_records UNION SELECT ArrivalStation FROM trip_records)
           WHERE s IS NOT NULL"""
    ).fetchall()
    edges = {(a, b): c for a, b, c in rows}
    expected = brute_force_with_isolated(edges, [s for (s,) in lone])
    got = {r.station: r.rank for r in N.station_pagerank(spark, sf0001).collect()}
    assert set(got) == set(expected)
    for s, r in expected.items():
        assert got[s] == pytest.approx(r, rel=1e-6)
