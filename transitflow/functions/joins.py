"""Joins of large tables with tables that are small as a rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rows of a name and a number that a join sends to every executor.
BROADCAST_ROWS = 1_000_000


def sent_if_small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows, else as it is.

    Spark can't foresee how few rows an aggregation leaves. It would shuffle the
    large table before it measures the small one.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
