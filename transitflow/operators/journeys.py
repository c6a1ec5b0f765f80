"""Earliest arrivals from a hub, changing between trips as needed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions.clock import elapsed_minutes, with_clock_minutes
from transitflow.functions.joins import sent_if_small
from transitflow.sources.workspace import ensure_checkpoint_dir


def timetable(trips: DataFrame, start_minute: int) -> DataFrame:
    """``(Date, station, leaves, reaches, arrives)``: the connections of each day from ``start_minute`` on.

    Of trips between two stations that leave in the same minute, the fastest counts.
    """
    rows = with_clock_minutes(trips.where("Date is not null and DepartureStation is not null and ArrivalStation is not null"))
    arrives = F.col("dep_min") + elapsed_minutes(F.col("dep_min"), F.col("arr_min"))
    return (
        rows.where((F.col("dep_min") >= start_minute) & F.col("arr_min").isNotNull())
        .groupBy("Date", F.col("DepartureStation").alias("station"), F.col("dep_min").alias("leaves"), F.col("ArrivalStation").alias("reaches"))
        .agg(F.min(arrives).alias("arrives"))
    )


def onward(connections: DataFrame, reached: DataFrame) -> DataFrame:
    """``(Date, station, at)``: the earliest arrivals by one more connection from stations ``reached``."""
    taken = connections.join(sent_if_small(reached), ["Date", "station"]).where("leaves >= at")
    return taken.groupBy("Date", F.col("reaches").alias("station")).agg(F.min("arrives").alias("at"))


def earliest_arrivals(trips: DataFrame, hub: str, start_minute: int) -> DataFrame:
    """``(Date, station, arrival_minute)`` for every station that a passenger at ``hub`` can reach on each day.

    A round takes the stations whose arrival improved in the one before, follows
    all connections that leave them later or in the same minute, and keeps what
    improves again. The few stations that improved are sent to the connections,
    which stay where they are, and the rounds end when no further change of trains
    helps. Minutes count from midnight of the date and can pass 1,440.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    connections = timetable(trips, start_minute).checkpoint()
    improved = connections.where(F.col("station") == hub).select("Date", "station", F.lit(start_minute).alias("at")).distinct().checkpoint()
    found = [improved]
    while not improved.isEmpty():
        reached = onward(connections, improved)
        known = _earliest(found).select("Date", "station", F.col("at").alias("known"))
        better = F.col("known").isNull() | (F.col("at") < F.col("known"))
        improved = reached.join(known, ["Date", "station"], "left").where(better).drop("known").checkpoint()
        found.append(improved)
    return _earliest(found).where(F.col("station") != hub).select("Date", "station", F.col("at").cast("int").alias("arrival_minute"))


def _earliest(found: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, found).groupBy("Date", "station").agg(F.min("at").alias("at"))
