"""Route summary: mean delay, mean passengers and trip count per route.

The three measures come from one grouped aggregation, so the plan has one
exchange on the grouping keys after map-side partial aggregation; a hot
route shrinks to one partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.functions.labels import format_metric


def trip_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per group (all rows when ``by`` is empty), NULL measures included."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("trips"))


def mean_of(df: DataFrame, column: str, by: Sequence[str] = (), alias: str | None = None) -> DataFrame:
    """Mean of the non-NULL values of ``column`` per group."""
    return df.groupBy(*by).agg(F.avg(column).alias(alias or f"mean_{column}"))


def summary_measures() -> list[Column]:
    return [
        F.avg("Delay").alias("RetardMoyen"),
        F.avg("Passengers").alias("PassagersMoyen"),
        F.count(F.lit(1)).alias("VoyagesTotal"),
    ]


def route_summary(df: DataFrame, by: Sequence[str] = (), formatted: bool = True) -> DataFrame:
    """Per route (and ``by`` keys): ``RetardMoyen``, ``PassagersMoyen``, ``VoyagesTotal``.

    Routes compare as exact text; rows with a NULL route form no group.
    Means are over non-NULL values and render as two-decimal text unless
    ``formatted`` is false.
    """
    keys = list(by) + ["Route"]
    out = df.where(F.col("Route").isNotNull()).groupBy(*keys).agg(*summary_measures())
    if formatted:
        out = out.withColumns(
            {"RetardMoyen": format_metric("RetardMoyen"), "PassagersMoyen": format_metric("PassagersMoyen")}
        )
    return out
