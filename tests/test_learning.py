"""Learning jobs checked against their quality bars on held-out data."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from helpers import duck
from transitflow.plans import learning as L


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delay_regression_beats_median(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = L.delay_regression(spark, data_dir).toPandas()
    median = duck(data_dir).execute(
        "SELECT quantile_disc(Delay, 0.5) FROM trip_records WHERE Date < DATE '2024-04-01' AND Delay IS NOT NULL"
    ).fetchone()[0]
    total = duck(data_dir).execute("SELECT count(*) FROM trip_records WHERE Date >= DATE '2024-04-01'").fetchone()[0]
    assert len(out) == total
    known = out[out.Delay.notna()]
    mae = (known.predicted_delay - known.Delay).abs().mean()
    base = (median - known.Delay).abs().mean()
    assert mae <= 0.8 * base, (mae, base)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_long_delay_classifier_auc(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = L.long_delay_classifier(spark, data_dir).toPandas()
    assert out.p_long.between(0, 1).all()
    known = out[out.Delay.notna()]
    auc = _auc((known.Delay > 20).astype(int).to_numpy(), known.p_long.to_numpy())
    assert auc >= 0.85, auc


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_beats_last_week(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = L.daily_demand_forecast(spark, data_dir).toPandas()
    con = duck(data_dir)
    routes = [r for (r,) in con.execute(
        """SELECT Route FROM trip_records WHERE Route IS NOT NULL AND Date < DATE '2024-06-01'
           GROUP BY Route HAVING count(DISTINCT Date) >= 200""").fetchall()]
    daily = con.execute(
        """SELECT Route, Date, coalesce(sum(Passengers), 0) FROM trip_records
           WHERE Route IS NOT NULL AND Date IS NOT NULL GROUP BY 1, 2""").fetchdf()
    actual = {(r, pd.Timestamp(d).date()): p for r, d, p in daily.itertuples(index=False)}
    june = [dt.date(2024, 6, 1) + dt.timedelta(days=i) for i in range(30)]
    assert set(got.Route) == set(routes) and len(got) == 30 * len(routes)
    assert (got.forecast >= 0).all()
    ours = naive = 0.0
    fc = {(r, pd.Timestamp(d).date()): f for r, d, f in got.itertuples(index=False)}
    for r in routes:
        for d in june:
            a = actual.get((r, d), 0)
            last_week = dt.date(2024, 5, 25) + dt.timedelta(days=(d.weekday() - dt.date(2024, 5, 25).weekday()) % 7)
            ours += abs(fc[(r, d)] - a)
            naive += abs(actual.get((r, last_week), 0) - a)
    assert ours <= naive, (ours, naive)


def test_route_profiles_cover_routes(spark, sf001):
    out = L.route_load_profile_clusters(spark, sf001).toPandas()
    assert out.Route.is_unique
    assert set(out.profile_label) <= {"night", "commuter", "all-day"}
    assert ((out.rush_share >= 0) & (out.rush_share <= 1)).all()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_storm_day_forecast_ranks_storm_days_first(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = L.storm_day_forecast(spark, data_dir).toPandas()
    assert out.Date.is_unique and out.p_storm.between(0, 1).all()
    assert out.storm.any() and (~out.storm).any()
    auc = _auc(out.storm.astype(int).to_numpy(), out.p_storm.to_numpy())
    assert auc >= 0.9, auc
