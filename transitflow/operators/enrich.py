"""Trip enrichment: repaired clocks, calendar parts, duration, delay class, peak label.

Every step is a projection over built-in expressions, so the whole chain
collapses into one ``Project`` inside whole-stage code generation. The only
extra work is the mean load behind the peak label: a scalar subquery for the
whole input, or a grouped mean joined back for per-file labels. Neither sends
all rows to one task; no row is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions.clock import elapsed_minutes, render_clock, repair_clock, with_clock_minutes
from transitflow.functions.joins import sent_if_small
from transitflow.functions.labels import OFF_PEAK, PEAK, delay_category


def normalize_clocks(
    df: DataFrame,
    departure: str = "DepartureTime",
    arrival: str = "ArrivalTime",
    overflow: str = "wrap",
    duration: str | None = "Duration",
) -> DataFrame:
    """Rewrite both clocks as ``HH:mm`` and optionally add the trip duration.

    Departure keeps hours 0-23 only. Arrival is brought into one day with
    ``overflow`` (see :func:`repair_clock`). Duration is elapsed minutes modulo
    one day between the parsed clocks, rendered ``HH:mm``. Malformed text
    becomes NULL.
    """
    parsed = with_clock_minutes(df, departure, arrival, "_dep", "_arr")
    dep, arr = F.col("_dep"), F.col("_arr_wrapped")
    parsed = parsed.withColumn("_arr_wrapped", repair_clock(F.col("_arr"), overflow))
    cols = {departure: render_clock(dep), arrival: render_clock(arr)}
    if duration:
        cols[duration] = render_clock(elapsed_minutes(dep, arr))
    return parsed.withColumns(cols).drop("_dep", "_arr", "_arr_wrapped")


def with_date_parts(df: DataFrame, date: str = "Date") -> DataFrame:
    """Add ``Year``, ``Month`` and ``Day`` (day of month) of ``date``."""
    d = F.col(date)
    return df.withColumns({"Year": F.year(d), "Month": F.month(d), "Day": F.dayofmonth(d)})


def with_delay_category(df: DataFrame, delay: str = "Delay", out: str = "DelayCategory") -> DataFrame:
    """Add the delay class; NULL, zero and negative delays get the no-delay label."""
    return df.withColumn(out, delay_category(delay))


def with_peak_label(
    df: DataFrame,
    by: Sequence[str] = (),
    passengers: str = "Passengers",
    out: str = "peakHours",
) -> DataFrame:
    """Label each row against the mean load of the input or of its group.

    Below the mean is off-peak; otherwise, including NULL loads and groups
    without any load, the row is peak. With ``by`` empty the mean is a scalar
    subquery computed once. With ``by`` it is a grouped mean joined back on
    the keys, without a shuffle of the rows unless there are very many groups.
    """
    p = F.col(passengers)
    if not by:
        mean = df.select(F.avg(p)).scalar()
        return df.withColumn(out, F.when(p < mean, OFF_PEAK).otherwise(PEAK))
    keys = list(by)
    means = df.groupBy(*keys).agg(F.avg(p).alias("__mean_load"))
    labelled = df.join(sent_if_small(means), keys, "left")
    label = F.when(p < F.col("__mean_load"), OFF_PEAK).otherwise(PEAK)
    return labelled.withColumn(out, label).select(*df.columns, out)


def enrich_trips(
    df: DataFrame,
    peak_by: Sequence[str] = (),
    overflow: str = "wrap",
) -> DataFrame:
    """Full enrichment: clocks, date parts, duration, delay class, peak label.

    Nine raw columns in, fifteen out; extra input columns pass through in
    place. Rows are never filtered.
    """
    out = normalize_clocks(df, overflow=overflow)
    out = with_date_parts(out)
    out = with_delay_category(out)
    ordered = [c for c in df.columns] + ["Year", "Month", "Day", "Duration", "DelayCategory"]
    out = out.select(*ordered)
    return with_peak_label(out, by=peak_by)
