"""Labels and formats shared by the trip operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay classes in minutes late: (label, lowest, highest); None means unbounded.
DELAY_BANDS = [
    ("Retard Court", 1, 10),
    ("Retard Moyen", 11, 20),
    ("Long Retard", 21, None),
]
# Label of every delay outside the bands: NULL, zero and negative delays.
NO_DELAY = "Pas de Retard"

# Peak labels: below the mean load is off-peak, otherwise peak.
OFF_PEAK = "Hors Pointe"
PEAK = "Pointe"

# Monthly raw files are named ``DataOf_MM_YYYY.csv``.
MONTH_FILE_PATTERN = r"DataOf_([0-9]{2})_([0-9]{4})"


def delay_category(
    delay: Column | str,
    bands: Sequence[tuple[str, int, int | None]] = DELAY_BANDS,
    default: str = NO_DELAY,
) -> Column:
    """Class label of a delay in minutes, from inclusive integer bands."""
    d = F.col(delay) if isinstance(delay, str) else delay
    expr = None
    for label, low, high in bands:
        cond = d >= low if high is None else d.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def format_metric(c: Column | str, digits: int = 2) -> Column:
    """Number as text with fixed decimals and comma thousands separators.

    Rounds the double half to even, so 0.125 gives ``0.12``.
    """
    return F.format_number(F.col(c) if isinstance(c, str) else c, digits)


def year_month(date: Column | str) -> Column:
    """``yyyy-MM`` label of a date; sorts correctly across years."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, "yyyy-MM")


def month_label(date: Column | str) -> Column:
    """``MM_yyyy`` label used in monthly file names."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, "MM_yyyy")


def file_month_start(name: Column | str) -> Column:
    """First day of the month named by a ``DataOf_MM_YYYY`` file name; NULL if none."""
    n = F.col(name) if isinstance(name, str) else name
    mm = F.regexp_extract(n, MONTH_FILE_PATTERN, 1).try_cast("int")
    yyyy = F.regexp_extract(n, MONTH_FILE_PATTERN, 2).try_cast("int")
    return F.when(n.rlike(MONTH_FILE_PATTERN) & mm.between(1, 12), F.make_date(yyyy, mm, F.lit(1)))


def processed_name(name: Column | str, suffix: str = "_processed.csv") -> Column:
    """Name of the processed output of a raw file.

    Removes only the final extension (the last '.' after the last '/'),
    keeps folders, then appends ``suffix``.
    """
    n = F.col(name) if isinstance(name, str) else name
    stem = F.regexp_replace(n, r"\.[^./]*\z", "")
    return F.concat(stem, F.lit(suffix))
