"""Clock parsing and rendering on integer minutes.

Clock text is ``H:mm`` or ``HH:mm``. Arrival clocks are not wrapped at
midnight, so hours 24 to 26 occur. Every operator works on integer minutes
since midnight, which keeps results independent of the session time zone,
keeps malformed text NULL instead of raising under ANSI mode, and stays in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

# One or two ASCII digits, a colon, two digits 00-59; nothing else, no trimming.
# ``\z`` anchors at the very end (``$`` would also accept a trailing newline).
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-5][0-9])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_minutes(c: Column | str) -> Column:
    """Minutes since midnight of a clock text, unwrapped; NULL when malformed.

    One pattern test, then the two digit groups either side of the colon;
    the casts only run on text the pattern accepted, so they cannot fail.
    """
    c = _col(c)
    hours = F.substring_index(c, ":", 1).cast("int")
    minutes = F.substring_index(c, ":", -1).cast("int")
    return F.when(c.rlike(CLOCK_PATTERN), hours * 60 + minutes)


def clock_hour(c: Column | str) -> Column:
    """Hour of a well-formed clock text (may exceed 23); NULL when malformed."""
    return (clock_minutes(c) / 60).cast("int")


def departure_minutes(c: Column | str) -> Column:
    """Minutes of a departure clock; NULL when malformed or the hour is above 23."""
    m = clock_minutes(c)
    return F.when(m < MINUTES_PER_DAY, m)


def with_clock_minutes(
    df: DataFrame,
    departure: str = "DepartureTime",
    arrival: str = "ArrivalTime",
    dep_out: str = "dep_min",
    arr_out: str = "arr_min",
) -> DataFrame:
    """Add parsed departure minutes (hours 0-23, else NULL) and unwrapped arrival minutes.

    Each clock is parsed once into its own column; later expressions refer
    to these columns, so the optimizer keeps the parse in one projection
    instead of repeating it in every expression that uses the minutes.
    """
    parsed = df.withColumns({"_dep_raw": clock_minutes(departure), arr_out: clock_minutes(arrival)})
    raw = F.col("_dep_raw")
    return parsed.withColumn(dep_out, F.when(raw < MINUTES_PER_DAY, raw)).drop("_dep_raw")


def repair_clock(minutes: Column, overflow: str = "wrap") -> Column:
    """Bring an unwrapped clock back into one day.

    ``wrap`` takes the minutes modulo 24 hours (25:10 becomes 01:10).
    ``zero`` sets any hour above 23 to 00 and keeps the minutes
    (25:10 becomes 00:10), for comparison with outputs repaired that way.
    """
    if overflow == "wrap":
        return F.pmod(minutes, F.lit(MINUTES_PER_DAY))
    if overflow == "zero":
        return F.when(minutes >= MINUTES_PER_DAY, minutes % 60).otherwise(minutes)
    raise ValueError(f"unknown overflow rule: {overflow!r}")


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Elapsed minutes from ``start`` to ``end`` modulo one day; NULL if either is NULL."""
    return F.pmod(end - start, F.lit(MINUTES_PER_DAY))


def two_digits(n: Column) -> Column:
    """A number from 0 to 99 as two digits."""
    return F.lpad(n.cast("string"), 2, "0")


def render_clock(minutes: Column) -> Column:
    """Render minutes in ``[0, 6000)`` as ``HH:mm``; NULL stays NULL."""
    hours = F.floor(minutes / 60).cast("int")
    return F.concat(two_digits(hours), F.lit(":"), two_digits(F.pmod(minutes, F.lit(60))))
