"""Mean delays of routes with the effect of their operating days taken out.

Every trip's delay is explained by a value of its route plus a value of its
date, so that the squared errors are smallest. Given the dates' values, a
route's value is a mean; what remains is a linear system over the dates alone.
It is solved by conjugate gradients: each step is one pass over the counts per
route and date, spread over the routes. Only vectors with one number for each
calendar day leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.operators.components import components
from transitflow.sources.workspace import ensure_checkpoint_dir

#: Share of the first error at which the solution counts as exact.
TOLERANCE = 1e-13


def _route_days(trips: DataFrame) -> DataFrame:
    """``(Route, trips, delay, days)``: each route's totals, and by day number its trips and their summed delay."""
    rows = trips.where("Route is not null and Date is not null and Delay is not null")
    days = rows.groupBy("Route", F.unix_date("Date").alias("day")).agg(F.count("*").alias("n"), F.sum("Delay").alias("delay"))
    return days.groupBy("Route").agg(
        F.sum("n").alias("trips"), F.sum("delay").alias("delay"), F.sort_array(F.collect_list(F.struct("day", "n", "delay"))).alias("days")
    )


def _spread(routes: DataFrame, days: np.ndarray, values: np.ndarray | None) -> np.ndarray:
    """For each day, the sum over its trips of their route's mean value; without ``values``, of the mean delay."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(days))
        for batch in batches:
            cells, sizes = batch.column("days").flatten(), np.diff(batch.column("days").offsets.to_numpy())
            at, n = np.searchsorted(days, cells.field("day").to_numpy()), cells.field("n").to_numpy()
            value = cells.field("delay").to_numpy() if values is None else n * values[at]
            route = np.repeat(np.arange(len(sizes)), sizes)
            means = np.bincount(route, value, len(sizes)) / np.bincount(route, n, len(sizes))
            total += np.bincount(at, n * means[route], len(days))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], names=["at", "value"])

    out = np.zeros(len(days))
    for at, value in routes.select("days").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        out[at] = value
    return out


def _solve(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Solution of a consistent system with a symmetric matrix without negative eigenvalues, by conjugate gradients."""
    found, error = np.zeros_like(right), right.copy()
    step = scaled = error / scale
    size = first = error @ scaled
    for _ in range(2 * len(right)):
        if size <= TOLERANCE**2 * first or size == 0:
            break
        image = apply(step)
        length = size / (step @ image)
        found, error = found + length * step, error - length * image
        scaled = error / scale
        size, before = error @ scaled, size
        step = scaled + size / before * step
    return found


def day_adjusted_delay(trips: DataFrame) -> DataFrame:
    """``(Route, trips, mean_delay, adjusted_delay)`` for every route.

    Routes and dates linked by trips, directly or through others, form a group;
    within it, the dates' values add up to 0 over all trips, so that adjusted
    delays compare routes of one group. Rows without route, date or delay do not
    count; repeated rows do.
    """
    spark = trips.sparkSession
    ensure_checkpoint_dir(spark)
    routes = _route_days(trips).checkpoint()
    cells = routes.select("Route", F.explode("days").alias("cell")).select("Route", "cell.*")
    # One row for each calendar day with trips.
    totals = np.array(cells.groupBy("day").agg(F.sum("n"), F.sum("delay")).orderBy("day").collect(), dtype=np.float64).reshape(-1, 3)
    days, n, delay = totals[:, 0].astype(np.int64), totals[:, 1], totals[:, 2]
    value = _solve(lambda v: n * v - _spread(routes, days, v), delay - _spread(routes, days, None), n)

    # Dates of one group are linked through the first date of each of their routes.
    links = routes.select(F.col("days")[0]["day"].alias("a"), F.explode("days.day").alias("b")).distinct()
    group = {r.node: r.component for r in components(links).collect()}
    groups = np.array([group.get(day, day) for day in days.tolist()], dtype=np.int64)
    _, at = np.unique(groups, return_inverse=True)
    if len(days):
        value -= (np.bincount(at, n * value) / np.bincount(at, n))[at]

    effects = spark.createDataFrame(list(zip(days.tolist(), value.tolist())), "day int, effect double")
    taken = cells.join(effects, "day").groupBy("Route").agg(F.sum(F.col("n") * F.col("effect")).alias("effect"))
    mean = F.col("delay") / F.col("trips")
    return routes.join(taken, "Route").select("Route", "trips", mean.alias("mean_delay"), (mean - F.col("effect") / F.col("trips")).alias("adjusted_delay"))
