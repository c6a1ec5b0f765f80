"""Analytical reports over raw trips.

Conventions shared by every report:

- Text keys (routes, modes, stations) compare as exact text.
- Repeated lines count as separate trips.
- Means ignore NULLs; sums of passengers or delay are 0 when all are NULL.

Scale notes. Every report starts with a grouped aggregation, so map-side
partial aggregation shrinks a hot route or hub station to one row per task
before the shuffle. Windows only ever run over already-aggregated rows (a
route's days, months, hours or delay values), never over raw trips.
Percentiles are exact but computed from a per-(group, delay) histogram and a
running count instead of sorting a route's trips in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.functions.clock import elapsed_minutes, with_clock_minutes
from transitflow.functions.labels import DELAY_BANDS, NO_DELAY, delay_category, year_month

STORM_MEAN_DELAY = 25.0


def _nonnull(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _sum0(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _count() -> Column:
    return F.count(F.lit(1))


def nearest_rank_from_histogram(
    hist: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percents: dict[str, int],
) -> DataFrame:
    """Exact nearest-rank percentiles from a histogram of (keys, value, weight).

    For each percentage p the result is the smallest value whose running
    weight reaches p percent of the group's total, tested in integers
    (``100 * running >= p * total``) so no rounding can move the rank.
    The window runs over one group's distinct values only.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*keys)
    running = hist.withColumns({"_run": F.sum(weight).over(w), "_n": F.sum(weight).over(total)})
    aggs = [F.max("_n").alias("n")]
    for name, pct in percents.items():
        aggs.append(F.min(F.when(F.col("_run") * 100 >= F.col("_n") * pct, F.col(value))).alias(name))
    return running.groupBy(*keys).agg(*aggs)


def delay_percentiles_by_route(trips: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th nearest-rank percentile of delay per route."""
    hist = trips.where(_nonnull("Route", "Delay")).groupBy("Route", "Delay").agg(_count().alias("w"))
    out = nearest_rank_from_histogram(
        hist, ["Route"], "Delay", "w", {"p50_delay": 50, "p90_delay": 90, "p99_delay": 99}
    )
    return out.select("Route", F.col("n").cast("bigint").alias("n"), "p50_delay", "p90_delay", "p99_delay")


def peak_hour_by_route(trips: DataFrame) -> DataFrame:
    """Per route, the departure hour with the most passengers (earliest on ties) and its share."""
    hourly = (
        with_clock_minutes(trips)
        .withColumn("hour", (F.col("dep_min") / 60).cast("int"))
        .where(_nonnull("Route", "Passengers", "hour"))
        .groupBy("Route", "hour")
        .agg(F.sum("Passengers").cast("bigint").alias("passengers"))
    )
    best = hourly.groupBy("Route").agg(
        F.max(F.struct(F.col("passengers"), (-F.col("hour")).alias("neg_hour"))).alias("best"),
        F.sum("passengers").alias("total"),
    )
    return best.select(
        "Route",
        (-F.col("best.neg_hour")).alias("peak_hour"),
        F.col("best.passengers").alias("passengers"),
        F.when(F.col("total") != 0, F.col("best.passengers") / F.col("total")).alias("share"),
    )


def daily_mean_delay(trips: DataFrame) -> DataFrame:
    """Per date: trips with a delay and their mean delay, over all routes."""
    return (
        trips.where(_nonnull("Date", "Delay"))
        .groupBy("Date")
        .agg(_count().alias("trips"), F.avg("Delay").alias("mean_delay"))
    )


def storm_days(trips: DataFrame, threshold: float = STORM_MEAN_DELAY) -> DataFrame:
    """Dates whose mean delay over all trips reaches ``threshold`` minutes."""
    return daily_mean_delay(trips).where(F.col("mean_delay") >= threshold)


def weather_impact_by_route(trips: DataFrame, threshold: float = STORM_MEAN_DELAY) -> DataFrame:
    """Per route, count and mean delay on storm days against other days.

    Trips are summed by date and route first; storm days and the result both
    come from these sums, so raw trips are never shuffled by date.
    """
    sums = trips.where(_nonnull("Date", "Delay")).groupBy("Date", "Route").agg(_count().alias("n"), F.sum("Delay").alias("total"))
    storms = sums.groupBy("Date").agg((F.sum("total") / F.sum("n") >= threshold).alias("storm"))
    flagged = sums.where(F.col("Route").isNotNull()).join(storms, "Date")

    def on(days: Column) -> tuple[Column, Column]:
        n, total = (F.sum(F.when(days, F.col(c))) for c in ("n", "total"))
        return F.coalesce(n, F.lit(0)).cast("bigint"), total / n

    (storm_trips, storm_mean), (calm_trips, calm_mean) = on(F.col("storm")), on(~F.col("storm"))
    return flagged.groupBy("Route").agg(
        storm_trips.alias("storm_trips"),
        storm_mean.alias("storm_mean_delay"),
        calm_trips.alias("calm_trips"),
        calm_mean.alias("calm_mean_delay"),
    )


def night_trips(trips: DataFrame, before_hour: int = 5) -> DataFrame:
    """Trips departing before ``before_hour`` per route and mode (NULLs form groups)."""
    return (
        with_clock_minutes(trips)
        .where(F.col("dep_min") < before_hour * 60)
        .groupBy("Route", "TransportType")
        .agg(_count().alias("trips"), _sum0("Passengers").alias("passengers"))
    )


def short_turnaround_trips(trips: DataFrame, max_minutes: int = 5) -> DataFrame:
    """Per route, trips whose running time net of delay is 0 to ``max_minutes``."""
    t = with_clock_minutes(trips).where(_nonnull("Route", "Delay", "dep_min", "arr_min"))
    running = elapsed_minutes(F.col("dep_min"), F.col("arr_min")) - F.col("Delay")
    return (
        t.groupBy("Route")
        .agg(_count().alias("trips"), F.count_if(running.between(0, max_minutes)).alias("short_trips"))
        .withColumn("short_share", F.col("short_trips") / F.col("trips"))
    )


def duration_histogram(trips: DataFrame, bin_minutes: int = 10) -> DataFrame:
    """Trips per mode and duration bin of ``bin_minutes``."""
    t = with_clock_minutes(trips).where(_nonnull("TransportType", "dep_min", "arr_min"))
    duration = elapsed_minutes(F.col("dep_min"), F.col("arr_min"))
    bin_start = (F.floor(duration / bin_minutes) * bin_minutes).cast("int")
    return t.groupBy("TransportType", bin_start.alias("bin_start")).agg(_count().alias("trips"))


def on_time_share_by_day(trips: DataFrame) -> DataFrame:
    """Per date, the share of trips with no delay (delay zero or negative)."""
    return (
        trips.where(_nonnull("Date", "Delay"))
        .groupBy("Date")
        .agg(_count().alias("trips"), F.count_if(F.col("Delay") <= 0).alias("on_time"))
        .withColumn("on_time_share", F.col("on_time") / F.col("trips"))
    )


def monthly_route_delay(trips: DataFrame) -> DataFrame:
    """Mean delay per (year_month, Route) over rows with Route, Date and Delay."""
    return (
        trips.where(_nonnull("Route", "Date", "Delay"))
        .groupBy(year_month("Date").alias("year_month"), "Route")
        .agg(F.avg("Delay").alias("mean_delay"))
    )


def route_delay_rank_by_month(trips: DataFrame) -> DataFrame:
    """Dense rank of routes by mean delay (highest first) within each month."""
    w = Window.partitionBy("year_month").orderBy(F.col("mean_delay").desc())
    return monthly_route_delay(trips).withColumn("delay_rank", F.dense_rank().over(w))


def delay_month_over_month(trips: DataFrame) -> DataFrame:
    """Per route and month, mean delay and its change from the route's previous month with data."""
    w = Window.partitionBy("Route").orderBy("year_month")
    m = monthly_route_delay(trips)
    return m.select(
        "Route",
        "year_month",
        "mean_delay",
        F.lag("year_month").over(w).alias("previous_month"),
        (F.col("mean_delay") - F.lag("mean_delay").over(w)).alias("change"),
    )


def route_performance(trips: DataFrame) -> DataFrame:
    """Per route and mode: trips, mean duration, mean and p90 delay, delay-class shares.

    One scan feeds a histogram keyed by (Route, TransportType, Delay) that
    also carries duration sums and counts; a running count over each
    group's distinct delays gives the exact p90, and one final aggregation
    rolls every measure up from the histogram.
    """
    keys = ["Route", "TransportType"]
    t = with_clock_minutes(trips).where(_nonnull(*keys))
    duration = elapsed_minutes(F.col("dep_min"), F.col("arr_min"))
    hist = t.groupBy(*keys, "Delay").agg(
        _count().alias("w"),
        F.sum(duration).alias("dur_sum"),
        F.count(duration).alias("dur_n"),
    )
    known_w = F.when(F.col("Delay").isNotNull(), F.col("w")).otherwise(0)
    running = Window.partitionBy(*keys).orderBy(F.col("Delay").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hist = hist.withColumns(
        {"_run": F.sum(known_w).over(running), "_n_known": F.sum(known_w).over(Window.partitionBy(*keys))}
    )
    cls = delay_category("Delay")
    reaches_p90 = F.col("Delay").isNotNull() & (F.col("_run") * 100 >= F.col("_n_known") * 90)
    out = hist.groupBy(*keys).agg(
        F.sum("w").alias("trips"),
        F.try_divide(F.sum("dur_sum"), F.sum("dur_n")).alias("mean_duration_min"),
        (F.sum(F.col("Delay") * F.col("w")) / F.sum(F.when(F.col("Delay").isNotNull(), F.col("w")))).alias("mean_delay"),
        F.min(F.when(reaches_p90, F.col("Delay"))).alias("p90_delay"),
        *[F.sum(F.when(cls == label, F.col("w")).otherwise(0)).alias(f"_n_{i}") for i, (label, _, _) in enumerate(DELAY_BANDS)],
    )
    short, medium, long_ = (F.col(f"_n_{i}") / F.col("trips") for i in range(3))
    return out.select(
        *keys,
        F.col("trips").cast("bigint").alias("trips"),
        "mean_duration_min",
        "mean_delay",
        "p90_delay",
        ((F.col("trips") - F.col("_n_0") - F.col("_n_1") - F.col("_n_2")) / F.col("trips")).alias("share_none"),
        short.alias("share_short"),
        medium.alias("share_medium"),
        long_.alias("share_long"),
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of k rows
    per partition, so nothing but k rows meets in one task.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def routes_to_improve(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with the most passenger-minutes of delay, ties by route."""
    agg = (
        trips.where(_nonnull("Route", "Delay", "Passengers"))
        .groupBy("Route")
        .agg(
            F.sum(F.col("Delay").cast("bigint") * F.col("Passengers")).alias("passenger_delay_minutes"),
            _count().alias("trips"),
        )
    )
    ranked = top_k(agg, k, [F.col("passenger_delay_minutes").desc(), F.col("Route")])
    return ranked.select(F.col("rank").cast("int"), "Route", "passenger_delay_minutes", "trips")


def hourly_load(trips: DataFrame) -> DataFrame:
    """Per departure hour: trips, passengers, mean delay, and whether the load reaches the hourly mean."""
    hours = (
        with_clock_minutes(trips)
        .withColumn("hour", (F.col("dep_min") / 60).cast("int"))
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(_count().alias("trips"), _sum0("Passengers").alias("passengers"), F.avg("Delay").alias("mean_delay"))
    )
    # At most 24 rows reach this window.
    mean_load = F.avg("passengers").over(Window.partitionBy(F.lit(0)))
    return hours.withColumn("is_peak", F.col("passengers") >= mean_load)


def route_day_totals(trips: DataFrame) -> DataFrame:
    """Per (Route, Date): trips, passengers, delay sum, mean and max delay."""
    return (
        trips.where(_nonnull("Route", "Date"))
        .groupBy("Route", "Date")
        .agg(
            _count().alias("trips"),
            _sum0("Passengers").alias("passengers"),
            _sum0("Delay").alias("delay_sum"),
            F.avg("Delay").alias("mean_delay"),
            F.max("Delay").alias("max_delay"),
        )
    )


def ridership_trend(trips: DataFrame, days: int = 7) -> DataFrame:
    """Daily passengers per route with a trailing mean over the route's days in the last ``days``."""
    daily = route_day_totals(trips).select("Route", "Date", "passengers")
    w = Window.partitionBy("Route").orderBy(F.unix_date("Date")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("trailing_7d_mean", F.avg("passengers").over(w))


def cumulative_passengers_by_route(trips: DataFrame) -> DataFrame:
    """Daily passengers per route and their running total over the route's days."""
    daily = route_day_totals(trips).select("Route", "Date", "passengers")
    w = Window.partitionBy("Route").orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative", F.sum("passengers").over(w).cast("bigint"))


def delay_category_mix(trips: DataFrame) -> DataFrame:
    """Trips and share of each delay class per route."""
    counts = (
        trips.where(F.col("Route").isNotNull())
        .groupBy("Route", delay_category("Delay").alias("DelayCategory"))
        .agg(_count().alias("trips"))
    )
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("Route")))


def delay_category_pivot(trips: DataFrame) -> DataFrame:
    """One row per route with the trip count of each delay class as columns."""
    cls = delay_category("Delay")
    names = {NO_DELAY: "none_trips"} | dict(zip([b[0] for b in DELAY_BANDS], ["short_trips", "medium_trips", "long_trips"]))
    return (
        trips.where(F.col("Route").isNotNull())
        .groupBy("Route")
        .agg(*[F.count_if(cls == label).alias(col) for label, col in names.items()])
        .select("Route", "none_trips", "short_trips", "medium_trips", "long_trips")
    )


def mode_summary(trips: DataFrame) -> DataFrame:
    """Trips, mean delay and mean passengers per mode label as received."""
    return trips.groupBy("TransportType").agg(
        _count().alias("trips"), F.avg("Delay").alias("mean_delay"), F.avg("Passengers").alias("mean_passengers")
    )


def monthly_route_summary(trips: DataFrame) -> DataFrame:
    """Route summary per calendar month of the trip date."""
    return (
        trips.where(_nonnull("Route", "Date"))
        .groupBy(year_month("Date").alias("year_month"), "Route")
        .agg(_count().alias("trips"), F.avg("Delay").alias("mean_delay"), F.avg("Passengers").alias("mean_passengers"))
    )


def station_flows(trips: DataFrame) -> DataFrame:
    """Origin-destination matrix of trips and passengers."""
    return (
        trips.where(_nonnull("DepartureStation", "ArrivalStation"))
        .groupBy("DepartureStation", "ArrivalStation")
        .agg(_count().alias("trips"), _sum0("Passengers").alias("passengers"))
    )


def busiest_stations(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stations with the most boardings, ties by station."""
    agg = (
        trips.where(F.col("DepartureStation").isNotNull())
        .groupBy(F.col("DepartureStation").alias("station"))
        .agg(_sum0("Passengers").alias("boardings"), _count().alias("departures"))
    )
    ranked = top_k(agg, k, [F.col("boardings").desc(), F.col("station")])
    return ranked.select(F.col("rank").cast("int"), "station", "boardings", "departures")


def passenger_rollup(trips: DataFrame) -> DataFrame:
    """Trips and passengers per (mode, route), per mode, and in total.

    ``grouping_id`` tells subtotal rows from groups whose key is NULL.
    """
    agg = trips.rollup("TransportType", "Route").agg(
        _count().alias("trips"), _sum0("Passengers").alias("passengers"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "route").when(F.col("_gid") == 1, "mode").otherwise("total")
    return agg.select(level.alias("level"), "TransportType", "Route", "trips", "passengers")


def top_od_pairs_per_route(trips: DataFrame, k: int = 3) -> DataFrame:
    """Each route's ``k`` most travelled origin-destination pairs."""
    keys = ["Route", "DepartureStation", "ArrivalStation"]
    pairs = trips.where(_nonnull(*keys)).groupBy(*keys).agg(_count().alias("trips"))
    w = Window.partitionBy("Route").orderBy(F.col("trips").desc(), "DepartureStation", "ArrivalStation")
    ranked = pairs.withColumn("pair_rank", F.row_number().over(w)).where(F.col("pair_rank") <= k)
    return ranked.select("Route", "pair_rank", "DepartureStation", "ArrivalStation", "trips")


def station_hourly_departures(trips: DataFrame) -> DataFrame:
    """Departures and boardings per station and departure hour."""
    return (
        with_clock_minutes(trips)
        .withColumn("hour", (F.col("dep_min") / 60).cast("int"))
        .where(_nonnull("DepartureStation", "hour"))
        .groupBy("DepartureStation", "hour")
        .agg(_count().alias("trips"), _sum0("Passengers").alias("boardings"))
    )


def route_day_anomalies(trips: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Route-days whose mean delay is more than ``sigmas`` population deviations from the route's mean."""
    days = (
        trips.where(_nonnull("Route", "Date", "Delay"))
        .groupBy("Route", "Date")
        .agg(F.avg("Delay").alias("day_mean"))
    )
    w = Window.partitionBy("Route")
    scored = days.withColumns({"route_mean": F.avg("day_mean").over(w), "route_sd": F.stddev_pop("day_mean").over(w)})
    return scored.where(
        (F.col("route_sd") > 0) & (F.abs(F.col("day_mean") - F.col("route_mean")) > sigmas * F.col("route_sd"))
    ).select("Route", "Date", "day_mean", "route_mean", ((F.col("day_mean") - F.col("route_mean")) / F.col("route_sd")).alias("z"))


def delay_streaks(trips: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Per route, the longest run of consecutive days with mean delay above ``threshold``.

    Gaps and islands: among bad days, the date minus the row number is
    constant along a run of consecutive dates.
    """
    bad = (
        trips.where(_nonnull("Route", "Date", "Delay"))
        .groupBy("Route", "Date")
        .agg(F.avg("Delay").alias("day_mean"))
        .where(F.col("day_mean") > threshold)
    )
    island = F.unix_date("Date") - F.row_number().over(Window.partitionBy("Route").orderBy("Date"))
    runs = (
        bad.withColumn("island", island)
        .groupBy("Route", "island")
        .agg(F.count(F.lit(1)).alias("days"), F.min("Date").alias("start"))
    )
    return runs.groupBy("Route").agg(
        F.max(F.struct(F.col("days"), (-F.unix_date("start")).alias("neg_start"))).alias("best"),
        F.sum("days").alias("bad_days"),
    ).select(
        "Route",
        F.col("best.days").cast("int").alias("streak_days"),
        F.date_from_unix_date(-F.col("best.neg_start")).alias("streak_start"),
        F.col("bad_days").cast("bigint").alias("bad_days"),
    )


def same_station_trips(trips: DataFrame) -> DataFrame:
    """Per route, trips whose origin equals their destination."""
    return (
        trips.where(_nonnull("Route", "DepartureStation", "ArrivalStation"))
        .groupBy("Route")
        .agg(_count().alias("trips"), F.count_if(F.col("DepartureStation") == F.col("ArrivalStation")).alias("loops"))
        .withColumn("loop_share", F.col("loops") / F.col("trips"))
    )


def clock_overflow_report(trips: DataFrame) -> DataFrame:
    """Arrivals at hour 24 or later per route and hour; the repair rules differ from hour 25."""
    return (
        with_clock_minutes(trips)
        .withColumn("arrival_hour", (F.col("arr_min") / 60).cast("int"))
        .where(F.col("Route").isNotNull() & (F.col("arrival_hour") >= 24))
        .groupBy("Route", "arrival_hour")
        .agg(_count().alias("trips"))
        .withColumn("rule_differs", F.col("arrival_hour") >= 25)
    )


def route_punctuality_by_hour(trips: DataFrame, on_time_within: int = 5) -> DataFrame:
    """Per route and departure hour: trips with a known delay and the share at most ``on_time_within`` minutes late."""
    t = with_clock_minutes(trips).withColumn("hour", (F.col("dep_min") / 60).cast("int"))
    t = t.where(_nonnull("Route", "hour", "Delay"))
    return (
        t.groupBy("Route", "hour")
        .agg(
            _count().alias("trips"),
            F.count_if(F.col("Delay") <= on_time_within).alias("punctual"),
            F.avg("Delay").alias("mean_delay"),
        )
        .withColumn("punctual_share", F.col("punctual") / F.col("trips"))
        .select("Route", "hour", "trips", "punctual", "punctual_share", "mean_delay")
    )


def station_pair_travel_time(trips: DataFrame) -> DataFrame:
    """Per origin-destination pair: trips, exact median and p90 running time net of delay, in minutes.

    Running time is elapsed minutes (modulo one day) minus the delay, over
    rows with both clocks valid and a delay; percentiles come from a
    per-(pair, minutes) histogram.
    """
    keys = ["DepartureStation", "ArrivalStation"]
    t = with_clock_minutes(trips).where(_nonnull(*keys, "dep_min", "arr_min", "Delay"))
    running = (elapsed_minutes(F.col("dep_min"), F.col("arr_min")) - F.col("Delay")).alias("running")
    hist = t.groupBy(*keys, running).agg(_count().alias("w"))
    out = nearest_rank_from_histogram(hist, keys, "running", "w", {"median_running": 50, "p90_running": 90})
    return out.select(*keys, F.col("n").cast("bigint").alias("trips"), "median_running", "p90_running")


def route_headway_regularity(trips: DataFrame) -> DataFrame:
    """Per route and departure hour: gaps between consecutive departures from the same station and day.

    A gap belongs to the hour of the later departure. ``cv`` (standard
    deviation over mean) near 0 means even spacing; large values mean
    bunching. Departures are first counted per (route, station, day,
    minute), so the window over a station-day holds at most 1,440 rows
    however busy the route: ``c`` departures in one minute give ``c - 1``
    gaps of 0 and one gap back to the previous departure minute. Means and
    deviations come from weighted sums, the variance in exact decimals.
    """
    keys = ["Route", "DepartureStation", "Date"]
    t = with_clock_minutes(trips).where(_nonnull(*keys, "dep_min"))
    minutes = t.groupBy(*keys, "dep_min").agg(_count().alias("c"))
    w = Window.partitionBy(*keys).orderBy("dep_min")
    step = minutes.withColumns(
        {"_gap": F.col("dep_min") - F.lag("dep_min").over(w), "hour": (F.col("dep_min") / 60).cast("int")}
    )
    # Per minute row: (c - 1) gaps of 0, plus one gap to the previous minute when there is one.
    n = F.col("c") - 1 + F.when(F.col("_gap").isNotNull(), 1).otherwise(0)
    s1 = F.coalesce(F.col("_gap"), F.lit(0))
    per_hour = step.groupBy("Route", "hour").agg(
        F.sum(n).cast("decimal(38,0)").alias("_n"),
        F.sum(s1).cast("decimal(38,0)").alias("_s1"),
        F.sum(s1 * s1).cast("decimal(38,0)").alias("_s2"),
    ).where(F.col("_n") > 0)
    mean = F.col("_s1").cast("double") / F.col("_n").cast("double")
    var_num = F.col("_n") * F.col("_s2") - F.col("_s1") * F.col("_s1")
    sd = F.sqrt((var_num.cast("double")) / (F.col("_n").cast("double") * F.col("_n").cast("double")))
    return per_hour.select(
        "Route",
        "hour",
        F.col("_n").cast("bigint").alias("gaps"),
        mean.alias("mean_gap_min"),
        sd.alias("sd_gap_min"),
        F.when(mean > 0, sd / mean).alias("cv"),
    )


def station_transfer_load(trips: DataFrame) -> DataFrame:
    """Per station and hour: passengers arriving (arrival clock wrapped to the day) against passengers departing.

    Arrivals and departures are aggregated separately, each combined
    map-side, then joined on (station, hour): a hub station meets in one
    row per hour, never as raw trips.
    """
    t = with_clock_minutes(trips)
    arr_hour = (F.pmod(F.col("arr_min"), F.lit(1440)) / 60).cast("int")
    arrivals = (
        t.where(_nonnull("ArrivalStation", "arr_min"))
        .groupBy(F.col("ArrivalStation").alias("station"), arr_hour.alias("hour"))
        .agg(_count().alias("arrivals"), _sum0("Passengers").alias("arriving_passengers"))
    )
    departures = (
        t.where(_nonnull("DepartureStation", "dep_min"))
        .groupBy(F.col("DepartureStation").alias("station"), (F.col("dep_min") / 60).cast("int").alias("hour"))
        .agg(_count().alias("departures"), _sum0("Passengers").alias("departing_passengers"))
    )
    both = arrivals.join(departures, ["station", "hour"], "full")
    return both.select(
        "station",
        "hour",
        F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
        F.coalesce("arriving_passengers", F.lit(0)).cast("bigint").alias("arriving_passengers"),
        F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
        F.coalesce("departing_passengers", F.lit(0)).cast("bigint").alias("departing_passengers"),
        F.try_divide(F.col("arriving_passengers"), F.col("departing_passengers")).alias("transfer_ratio"),
    )


def delay_propagation(trips: DataFrame, late_after: int = 10) -> DataFrame:
    """Per station: late-departure share in hours after a late arrival against other hours.

    Hours are absolute (date and clock hour; an arrival past midnight falls
    in the next day). A departure hour "follows a late arrival" when some
    trip arrived at the station more than ``late_after`` minutes late in the
    hour before. Late arrivals and departures are counted together per (station,
    hour), so no trips are paired. They are brought together by these two first,
    as there are too many hours for each reading task to hold those it meets.
    """
    t = with_clock_minutes(trips).where(F.col("Date").isNotNull() & F.col("Delay").isNotNull())
    day_hours = F.unix_date("Date").cast("bigint") * 24
    late = F.col("Delay") > late_after

    def event(station: str, hour: Column, departs: bool) -> Column:
        return F.struct(F.col(station).alias("station"), (day_hours + hour).alias("k"), F.lit(departs).alias("departs"), late.alias("late"))

    arrival = F.when(_nonnull("ArrivalStation", "arr_min") & late, event("ArrivalStation", F.floor(F.col("arr_min") / 60) + 1, False))
    departure = F.when(_nonnull("DepartureStation", "dep_min"), event("DepartureStation", F.floor(F.col("dep_min") / 60), True))
    events = t.select(F.inline(F.array_compact(F.array(arrival, departure))))
    hours = events.repartition("station", "k").groupBy("station", "k").agg(
        F.count_if(~F.col("departs")).alias("late_arrivals"),
        F.count_if("departs").alias("departures"),
        F.count_if(F.col("departs") & F.col("late")).alias("late_departures"),
    ).where("departures > 0")
    after_late = F.col("late_arrivals") > 0
    out = hours.groupBy("station").agg(
        F.count_if(after_late).alias("hours_after_late"),
        F.sum(F.when(after_late, F.col("late_departures"))).alias("_ld_after"),
        F.sum(F.when(after_late, F.col("departures"))).alias("_d_after"),
        F.count_if(~after_late).alias("hours_after_calm"),
        F.sum(F.when(~after_late, F.col("late_departures"))).alias("_ld_calm"),
        F.sum(F.when(~after_late, F.col("departures"))).alias("_d_calm"),
    )
    share_after = F.try_divide(F.col("_ld_after"), F.col("_d_after"))
    share_calm = F.try_divide(F.col("_ld_calm"), F.col("_d_calm"))
    return out.select(
        "station",
        "hours_after_late",
        share_after.alias("late_share_after_late"),
        "hours_after_calm",
        share_calm.alias("late_share_after_calm"),
    )
