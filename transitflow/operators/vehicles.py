"""Reports from the vehicles' own log: turnarounds, duties, and where vehicles must stand.

A vehicle runs one trip at a time, so the windows over one vehicle's trips stay
small however many vehicles there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitflow.functions.clock import elapsed_minutes, with_clock_minutes
from transitflow.schema import RAW_COLUMNS

MINUTE_MS = 60_000
TRIP_KEY = ["vehicle_id", "planned_departure_ms"]


def logged_trips(log: DataFrame) -> DataFrame:
    """One row for each vehicle and planned departure; repeated entries fill each other's gaps."""
    others = [c for c in log.columns if c not in TRIP_KEY]
    return log.groupBy(*TRIP_KEY).agg(*[F.max(c).alias(c) for c in others])


def turnaround_delays(log: DataFrame, longest_layover: int = 60, covered_percent: int = 90) -> DataFrame:
    """Per station and route of the next trip, how often a late arrival delays that trip.

    A turnaround is a trip and the same vehicle's next one from the station where
    it arrived, with a planned layover of up to ``longest_layover`` minutes.
    ``needed_layover`` is the fewest whole minutes that cover the lateness of
    ``covered_percent`` percent of the turnarounds.
    """
    following = F.lead(F.struct("Route", "DepartureStation", "planned_departure_ms", "departed_ms")).over(
        Window.partitionBy("vehicle_id").orderBy("planned_departure_ms")
    )
    pairs = logged_trips(log).withColumn("next", following)
    layover = F.col("next.planned_departure_ms") - F.col("planned_arrival_ms")
    pairs = pairs.where(
        (F.col("ArrivalStation") == F.col("next.DepartureStation"))
        & layover.between(0, longest_layover * MINUTE_MS)
        & F.col("arrived_ms").isNotNull() & F.col("next.departed_ms").isNotNull() & F.col("next.Route").isNotNull()
    )
    late = F.col("next.departed_ms") > F.col("next.planned_departure_ms")
    behind = F.col("arrived_ms") - F.col("next.planned_departure_ms")
    pairs = pairs.select(
        F.col("ArrivalStation").alias("station"),
        F.col("next.Route").alias("Route"),
        F.greatest(F.ceil((F.col("arrived_ms") - F.col("planned_arrival_ms")) / MINUTE_MS), F.lit(0)).cast("int").alias("needed"),
        layover.alias("layover"),
        late.cast("long").alias("late"),
        F.when(late & (behind > 0), behind).alias("behind"),
    )
    # Sums for each lateness in minutes; the windows run over these few rows, not over the turnarounds.
    steps = pairs.groupBy("station", "Route", "needed").agg(
        F.count("*").alias("n"), F.sum("layover").alias("layover"), F.sum("late").alias("late"), F.count("behind").alias("inherited"), F.sum("behind").alias("behind")
    )
    group = Window.partitionBy("station", "Route")
    enough = 100 * F.sum("n").over(group.orderBy("needed")) >= covered_percent * F.sum("n").over(group)
    return steps.withColumn("enough", enough).groupBy("station", "Route").agg(
        F.sum("n").alias("turnarounds"),
        (F.sum("layover") / F.sum("n") / MINUTE_MS).alias("mean_layover"),
        F.sum("late").alias("late_starts"),
        F.sum("inherited").alias("inherited"),
        (F.coalesce(F.sum("behind"), F.lit(0)) / MINUTE_MS).alias("inherited_minutes"),
        F.min(F.when(F.col("enough"), F.col("needed"))).alias("needed_layover"),
    )


def vehicle_duties(log: DataFrame, break_hours: int = 3) -> DataFrame:
    """Each vehicle's duties, with the share of each that is spent in service.

    A trip that starts ``break_hours`` or more after all earlier trips ended
    begins a new duty. Times are measured where the vehicle sent them, else
    planned. Overlapping trips count once as service. An empty run is a trip that
    leaves from another station than the one where the trip planned before it
    arrived.
    """
    trips = logged_trips(log).withColumn("start", F.coalesce("departed_ms", "planned_departure_ms"))
    planned_end = F.col("start") + F.col("planned_arrival_ms") - F.col("planned_departure_ms")
    trips = trips.withColumn("end", F.when(F.col("arrived_ms") >= F.col("start"), F.col("arrived_ms")).otherwise(planned_end)).where(F.col("end") >= F.col("start"))

    by_start = Window.partitionBy("vehicle_id").orderBy("start", "end", "planned_departure_ms")
    trips = trips.withColumn("busy_until", F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)))
    new = F.col("busy_until").isNull() | (F.col("start") - F.col("busy_until") >= break_hours * 60 * MINUTE_MS)
    trips = trips.withColumn("duty", F.sum(new.cast("int")).over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    served = F.greatest(F.col("end") - F.greatest("start", "busy_until"), F.lit(0))
    came_from = F.lag("ArrivalStation").over(Window.partitionBy("vehicle_id", "duty").orderBy("planned_departure_ms"))
    trips = trips.withColumns({"served": served, "empty": came_from != F.col("DepartureStation")})
    duties = trips.groupBy("vehicle_id", "duty").agg(
        F.min("start").alias("duty_start_ms"), F.max("end").alias("duty_end_ms"), F.count("*").alias("trips"), F.sum("served").alias("served"), F.count_if("empty").alias("empty_runs")
    )
    length = F.col("duty_end_ms") - F.col("duty_start_ms")
    return duties.select(
        "vehicle_id", "duty_start_ms", "duty_end_ms", "trips",
        (F.col("served") / MINUTE_MS).alias("service_minutes"),
        F.when(length > 0, F.col("served") / length).alias("utilisation"),
        "empty_runs",
    )


def stabling_plan(trips: DataFrame) -> DataFrame:
    """Vehicles that must stand at each station in the morning to run a day's trips without empty runs, and those left at night.

    Equal raw lines are one trip, and a vehicle can leave again in the minute in
    which it arrives. Departures and arrivals are added up by minute first, so a
    busy station is a running sum over at most two days of minutes.
    """
    timed = with_clock_minutes(trips.select(*RAW_COLUMNS).distinct())
    timed = timed.where("Date is not null and TransportType is not null and DepartureStation is not null and ArrivalStation is not null")
    timed = timed.withColumn("takes", elapsed_minutes(F.col("dep_min"), F.col("arr_min"))).where("takes > 0")
    leaves = F.struct(F.col("DepartureStation").alias("station"), F.col("dep_min").alias("minute"), F.lit(1).alias("missing"))
    arrives = F.struct(F.col("ArrivalStation").alias("station"), (F.col("dep_min") + F.col("takes")).alias("minute"), F.lit(-1).alias("missing"))
    key = ["Date", "TransportType", "station"]
    changes = timed.select("Date", "TransportType", F.inline(F.array(leaves, arrives))).groupBy(*key, "minute").agg(F.sum("missing").alias("missing"))
    upto = F.sum("missing").over(Window.partitionBy(*key).orderBy("minute"))
    found = changes.withColumn("upto", upto).groupBy(*key).agg(F.greatest(F.max("upto"), F.lit(0)).alias("morning_vehicles"), F.sum("missing").alias("gone"))
    return found.select(*key, "morning_vehicles", (F.col("morning_vehicles") - F.col("gone")).alias("night_vehicles"))
