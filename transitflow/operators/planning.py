"""Reports for service planning: crowded hours, fleet size, and what a closure would cost.

Every report aggregates raw trips first; windows run over at most the minutes of
a day or the routes that share a connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitflow.functions.clock import MINUTES_PER_DAY, elapsed_minutes, render_clock, with_clock_minutes
from transitflow.schema import RAW_COLUMNS


def route_capacity_alerts(trips: DataFrame, capacity: DataFrame) -> DataFrame:
    """Route-hours whose mean load exceeds the alert share of their mode's capacity.

    ``capacity`` has ``TransportType``, ``seats``, ``standing_places`` and
    ``alert_share``. Modes without a row there are left out.
    """
    timed = with_clock_minutes(trips).withColumn("hour", (F.col("dep_min") / 60).cast("int"))
    known = timed.where(F.col("Route").isNotNull() & F.col("Passengers").isNotNull() & F.col("hour").isNotNull())
    loads = known.groupBy("Route", "TransportType", "hour").agg(F.count(F.lit(1)).alias("trips"), F.avg("Passengers").alias("mean_load"))
    places = (F.col("seats") + F.col("standing_places")).cast("int")
    limits = capacity.select("TransportType", places.alias("capacity"), (F.col("alert_share") * places).cast("double").alias("alert_load"))
    return loads.join(limits, "TransportType").where("mean_load > alert_load").select(
        "Route", "TransportType", "hour", "trips", "mean_load", "capacity", "alert_load"
    )


def fleet_requirement(trips: DataFrame) -> DataFrame:
    """Most vehicles under way in one minute, per mode and day, and the first such minute.

    Equal lines are one trip. A trip past midnight also needs its vehicle on
    the next day. Departures and arrivals are added up by minute, so a busy
    day is a running sum over at most 1,440 rows.
    """
    timed = with_clock_minutes(trips.select(*RAW_COLUMNS).distinct())
    timed = timed.where(F.col("Date").isNotNull() & F.col("TransportType").isNotNull())
    timed = timed.withColumn("free_at", F.col("dep_min") + elapsed_minutes(F.col("dep_min"), F.col("arr_min"))).where("free_at > dep_min")

    def change(days_on: int, minute: str, vehicles: int):
        return F.struct(F.date_add("Date", days_on).alias("day"), F.expr(minute).cast("int").alias("minute"), F.lit(vehicles).alias("change"))

    same_day = F.array(change(0, "dep_min", 1), change(0, "free_at", -1))
    over_night = F.array(change(0, "dep_min", 1), change(1, "0", 1), change(1, f"free_at - {MINUTES_PER_DAY}", -1))
    changes = timed.select("TransportType", F.inline(F.when(F.col("free_at") > MINUTES_PER_DAY, over_night).otherwise(same_day)))
    changes = changes.where(F.col("minute") < MINUTES_PER_DAY).groupBy("TransportType", "day", "minute").agg(F.sum("change").alias("change"))
    upto = Window.partitionBy("TransportType", "day").orderBy("minute")
    under_way = changes.withColumn("vehicles", F.sum("change").over(upto))
    most = under_way.groupBy("TransportType", "day").agg(F.max(F.struct("vehicles", (-F.col("minute")).alias("before"))).alias("most"))
    return most.select("TransportType", "day", F.col("most.vehicles").alias("vehicles"), render_clock(-F.col("most.before")).alias("first_minute"))


def route_closure_impact(trips: DataFrame) -> DataFrame:
    """Per route, the hourly connections that no other route offers and the passengers on them.

    A connection is a pair of different stations and a departure hour. Routes
    that differ only in case or surrounding white space are one route.
    """
    timed = with_clock_minutes(trips).withColumn("hour", (F.col("dep_min") / 60).cast("int"))
    timed = timed.where(F.col("Route").isNotNull() & F.col("hour").isNotNull() & (F.col("DepartureStation") != F.col("ArrivalStation")))
    route = F.lower(F.regexp_replace("Route", r"^\s+|\s+\z", "")).alias("route_key")
    connection = ["DepartureStation", "ArrivalStation", "hour"]
    offered = timed.groupBy(route, *connection).agg(F.min("Route").alias("Route"), F.coalesce(F.sum("Passengers"), F.lit(0)).alias("passengers"))
    own = F.count(F.lit(1)).over(Window.partitionBy(*connection)) == 1
    return offered.withColumn("own", own).groupBy("route_key").agg(
        F.min("Route").alias("Route"),
        F.count(F.lit(1)).alias("connections"),
        F.count_if("own").alias("own_connections"),
        F.sum("passengers").cast("bigint").alias("passengers"),
        F.sum(F.when(F.col("own"), F.col("passengers")).otherwise(0)).cast("bigint").alias("stranded_passengers"),
    ).drop("route_key")
