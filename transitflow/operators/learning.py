"""Models over trips: delay regression, long-delay classifier, demand forecast, route profiles.

Day context. A trip's delay mostly depends on its day (storms raise every
delay of a day). Each trip therefore gets the mean delay and the share of
long delays of the *other* trips of its date, computed from per-date sums
minus the trip's own contribution, so a trip's own delay never feeds its
own features. The per-date table is broadcast: it has one row per date, and
the calendar bounds how many there are, so trips are not shuffled by date.

Labels. Route and mode enter the models as hashed indicators, so no list of
labels is gathered and new routes need no retraining.

Models are Spark ML estimators trained on the cluster; scoring is a
distributed ``transform``. Nothing is collected but model coefficients and
per-cluster centres.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions.clock import with_clock_minutes
from transitflow.schema import TRIP_COLUMNS

LONG_DELAY = 20
FEATURES = ["day_mean_delay", "day_long_share", "day_known", "hour", "is_peak_hour"]
#: Places that route and mode labels are hashed to.
LABEL_PLACES = 1024


def with_day_context(trips: DataFrame) -> DataFrame:
    """Add leave-one-out day features: other trips' mean delay and long-delay share on the same date."""
    known = F.col("Delay").isNotNull()
    days = trips.where(F.col("Date").isNotNull() & known).groupBy("Date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("Delay").alias("_sum"),
        F.count_if(F.col("Delay") > LONG_DELAY).alias("_long"),
    )
    t = with_clock_minutes(trips.join(F.broadcast(days), "Date", "left"), dep_out="_dep", arr_out="_arr").drop("_arr")
    own_n = F.when(known, 1).otherwise(0)
    others = F.coalesce(F.col("_n"), F.lit(0)) - own_n
    other_sum = F.col("_sum") - F.coalesce(F.col("Delay"), F.lit(0))
    other_long = F.col("_long") - F.when(F.col("Delay") > LONG_DELAY, 1).otherwise(0)
    hour = (F.col("_dep") / 60).cast("int")
    return t.withColumns(
        {
            "day_mean_delay": F.when(others > 0, other_sum / others),
            "day_long_share": F.when(others > 0, other_long / others),
            "day_known": (others > 0).cast("double"),
            "hour": F.coalesce(hour, F.lit(12)).cast("double"),
            "is_peak_hour": F.coalesce(hour.isin(7, 8, 17, 18), F.lit(False)).cast("double"),
        }
    ).drop("_n", "_sum", "_long", "_dep")


def _features(df: DataFrame, fill_mean: float, fill_share: float) -> DataFrame:
    """Add ``features``: day context, time, and the hashed route and mode; a null label has no indicator."""
    filled = df.fillna({"day_mean_delay": fill_mean, "day_long_share": fill_share})
    hashed = FeatureHasher(inputCols=["Route", "TransportType"], outputCol="labels", numFeatures=LABEL_PLACES).transform(filled)
    return VectorAssembler(inputCols=[*FEATURES, "labels"], outputCol="features").transform(hashed)


def _split(trips: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    ctx = with_day_context(trips)
    train = ctx.where((F.col("Date") < F.lit(cutoff)) & F.col("Delay").isNotNull())
    score = ctx.where(F.col("Date") >= F.lit(cutoff))
    return train, score


def _fills(train: DataFrame) -> tuple[float, float]:
    row = train.agg(F.avg("Delay"), F.avg((F.col("Delay") > LONG_DELAY).cast("double"))).first()
    return float(row[0] or 0.0), float(row[1] or 0.0)


def delay_regression(trips: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict each trip's delay from dates on or after ``cutoff``, trained on earlier trips."""
    train, score = _split(trips, cutoff)
    fill_mean, fill_share = _fills(train)
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(
        _features(train, fill_mean, fill_share).withColumn("label", F.col("Delay").cast("double"))
    )
    scored = model.transform(_features(score, fill_mean, fill_share))
    return scored.select(*TRIP_COLUMNS, F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_delay"))


def long_delay_classifier(trips: DataFrame, cutoff: dt.date) -> DataFrame:
    """Chance that a trip is more than 20 minutes late, for dates on or after ``cutoff``."""
    train, score = _split(trips, cutoff)
    fill_mean, fill_share = _fills(train)
    labelled = _features(train, fill_mean, fill_share).withColumn("label", (F.col("Delay") > LONG_DELAY).cast("double"))
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=100).fit(labelled)
    scored = model.transform(_features(score, fill_mean, fill_share))
    return scored.select(*TRIP_COLUMNS, vector_to_array("probability")[1].alias("p_long"))


def daily_passengers(trips: DataFrame) -> DataFrame:
    """Passengers per (Route, Date) over rows with both, NULL passengers counting 0."""
    return (
        trips.where(F.col("Route").isNotNull() & F.col("Date").isNotNull())
        .groupBy("Route", "Date")
        .agg(F.coalesce(F.sum("Passengers"), F.lit(0)).cast("bigint").alias("passengers"))
    )


def seasonal_forecast(
    trips: DataFrame,
    start: dt.date,
    end: dt.date,
    half_life_weeks: float = 6.0,
    min_history_days: int = 200,
) -> DataFrame:
    """Forecast daily passengers per route from ``start`` to ``end`` inclusive.

    The forecast for a day is a weighted mean of the same weekday in every week
    from the route's first trip to ``start``, days without trips counting 0. A
    week's weight halves with every ``half_life_weeks`` of age. Only routes with
    trips on at least ``min_history_days`` dates before ``start`` are forecast.
    """
    daily = daily_passengers(trips).where(F.col("Date") < F.lit(start))
    fade = 0.5 ** (1 / half_life_weeks)
    # Whole weeks between a day and the last one of its weekday before the start.
    age = F.floor((F.datediff(F.lit(start), "Date") - 1) / 7)
    weighted = F.col("passengers") * F.pow(F.lit(fade), age)
    # One aggregation per route: history length, first day and the weighted total of each weekday.
    per_route = daily.groupBy("Route").agg(
        F.count(F.lit(1)).alias("_days"),
        F.min("Date").alias("_first"),
        F.array(*[F.sum(F.when(F.dayofweek("Date") == d, weighted).otherwise(0.0)) for d in range(1, 8)]).alias("_totals"),
    ).where(F.col("_days") >= min_history_days)
    calendar = per_route.select("Route", "_first", "_totals", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("Date"))
    # The same weekday occurs this often between the first day and the start.
    back = F.pmod(F.datediff("Date", F.lit(start)), F.lit(7))
    weeks = F.floor((F.datediff(F.lit(start), "_first") + back) / 7)
    weight = (1 - F.pow(F.lit(fade), weeks)) / (1 - fade)
    return calendar.select("Route", "Date", (F.element_at("_totals", F.dayofweek("Date")) / weight).alias("forecast"))


# Hours that make up the morning and evening rush, and night service.
RUSH_HOURS = [7, 8, 17, 18]
NIGHT_HOURS = [0, 1, 2, 3, 4, 22, 23]
PROFILE_LABELS = ["night", "commuter", "all-day"]


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Per route: share of its passengers departing in each hour 0-23, and its trip count."""
    t = trips.where(F.col("Route").isNotNull() & F.col("Passengers").isNotNull() & (F.col("Passengers") > 0))
    hourly = with_clock_minutes(t).withColumn("hour", (F.col("dep_min") / 60).cast("int")).where(F.col("hour").isNotNull()).groupBy("Route", "hour").agg(
        F.sum("Passengers").alias("p"), F.count(F.lit(1)).alias("n")
    )
    per_route = hourly.groupBy("Route").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "p"))).alias("_m"),
        F.sum("p").alias("_total"),
        F.sum("n").alias("trips"),
    )
    shares = F.array(*[F.coalesce(F.col("_m")[h], F.lit(0)) / F.col("_total") for h in range(24)])
    return per_route.select("Route", "trips", shares.alias("profile"))


def route_load_clusters(trips: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Cluster routes by hourly passenger profile and name clusters night, commuter or all-day.

    The cluster whose centre carries the largest night share is ``night``;
    of the others, the one with the largest rush-hour share is
    ``commuter``; the rest are ``all-day``.
    """
    profiles = hourly_profiles(trips).withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    centres = [list(c) for c in model.clusterCenters()]
    night = {i: sum(c[h] for h in NIGHT_HOURS) for i, c in enumerate(centres)}
    rush = {i: sum(c[h] for h in RUSH_HOURS) for i, c in enumerate(centres)}
    order = sorted(night, key=lambda i: -night[i])
    names = {order[0]: "night"}
    rest = sorted(order[1:], key=lambda i: -rush[i])
    if rest:
        names[rest[0]] = "commuter"
    for i in rest[1:]:
        names[i] = "all-day"
    label = F.element_at(F.create_map(*[x for i, n in names.items() for x in (F.lit(i), F.lit(n))]), F.col("cluster"))
    scored = model.transform(profiles)
    return scored.select(
        "Route",
        F.col("cluster").cast("int").alias("cluster"),
        label.alias("profile_label"),
        "trips",
        sum((F.col("profile")[h] for h in RUSH_HOURS), F.lit(0.0)).alias("rush_share"),
        sum((F.col("profile")[h] for h in NIGHT_HOURS), F.lit(0.0)).alias("night_share"),
    )


def early_day_profile(trips: DataFrame, before_hour: int = 9) -> DataFrame:
    """Per date: trips departing before ``before_hour`` with a delay, their mean delay and long-delay share."""
    t = with_clock_minutes(trips).where(
        F.col("Date").isNotNull() & F.col("Delay").isNotNull() & (F.col("dep_min") < before_hour * 60)
    )
    return t.groupBy("Date").agg(
        F.count(F.lit(1)).alias("early_trips"),
        F.avg("Delay").alias("early_mean_delay"),
        F.avg((F.col("Delay") > LONG_DELAY).cast("double")).alias("early_long_share"),
    )


def storm_day_forecast(trips: DataFrame, cutoff: dt.date, before_hour: int = 9, storm_mean: float = 25.0) -> DataFrame:
    """Chance that each date from ``cutoff`` on is a storm day, from its trips departing before ``before_hour``.

    A storm day has a mean delay of ``storm_mean`` minutes or more over all
    its trips. A logistic model learns the link from dates before ``cutoff``;
    in the morning. A date without early trips gets the share of storm days
    before ``cutoff``; ``storm`` is null where no trip of the date has a delay.
    """
    label = trips.where(F.col("Date").isNotNull()).groupBy("Date").agg((F.avg("Delay") >= storm_mean).cast("double").alias("label"))
    data = label.join(early_day_profile(trips, before_hour), "Date", "left")
    past = data.where((F.col("Date") < F.lit(cutoff)) & F.col("label").isNotNull())
    usual = past.agg(F.avg("label")).first()[0]
    assembler = VectorAssembler(inputCols=["early_mean_delay", "early_long_share"], outputCol="features")
    train = assembler.transform(past.where(F.col("early_trips").isNotNull()))
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=100).fit(train)
    days = data.where(F.col("Date") >= F.lit(cutoff)).fillna({"early_long_share": 0.0})
    # The model needs a number; what it says about a day without early trips is not used.
    filled = days.withColumn("seen", F.col("early_mean_delay")).fillna({"early_mean_delay": 0.0})
    scored = model.transform(assembler.transform(filled))
    return scored.select(
        "Date",
        F.coalesce("early_trips", F.lit(0)).cast("bigint").alias("early_trips"),
        F.col("seen").alias("early_mean_delay"),
        F.when(F.col("seen").isNull(), F.lit(usual)).otherwise(vector_to_array("probability")[1]).alias("p_storm"),
        (F.col("label") == 1.0).alias("storm"),
    )
