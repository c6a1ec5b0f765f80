"""Shared helpers of the text operators: batches of rows through NumPy code, and size-checked joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most rows of one number each that a join sends to every executor (about 32 MB).
BROADCAST_ROWS = 2_000_000
#: About how much text is measured at once, which bounds the memory of a task.
SLICE_BYTES = 8_000_000


def column(name: str) -> Column:
    """The column with exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, keep: Sequence[str] | None = None) -> Column:
    """All columns, or those in ``keep``, as one struct that no added name can clash with."""
    return F.struct(*[column(c) for c in (df.columns if keep is None else keep)])


def measured(
    df: DataFrame,
    text: str,
    measure: Callable[[pa.Array], Sequence[pa.Array]],
    fields: str,
    keep: Sequence[str] | None = None,
    kind: str = "string",
) -> DataFrame:
    """``(row, *fields)``: what ``measure`` finds for the text of each row.

    ``row`` holds the columns named in ``keep``, or all of them; one output row
    for each input row. ``measure`` gets the texts of a batch and returns one
    array for each of ``fields``. ``kind`` is the type they read ``text`` as.
    """
    source = df.select(packed(df, keep).alias("row"), column(text).cast(kind).alias("text"))
    added = T._parse_datatype_string(fields)
    schema = T.StructType([source.schema["row"], *added.fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.column("text").nbytes, 1)))
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                yield pa.RecordBatch.from_arrays([part.column("row"), *measure(part.column("text"))], names=["row", *added.names])

    return source.mapInArrow(run, schema)


def keys_small_enough(keys: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``keys`` marked for broadcast if it has at most ``most`` rows, else as it is."""
    return F.broadcast(keys) if keys.limit(most + 1).count() <= most else keys


def most_used(table: DataFrame, most: int) -> tuple[DataFrame, bool]:
    """The rows of ``table`` with the highest ``uses``, at most ``most``, and whether these are all."""
    size = F.floor(F.log2("uses"))
    # One row for each power of two.
    steps = table.groupBy(size.alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("size")).collect()
    total, least = 0, 64
    for step in steps:
        total += step.n
        if total > most:
            return table.where(size >= least), False
        least = step.size
    return table, True
