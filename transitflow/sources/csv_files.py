"""Raw trip files: readers and writers for header CSV.

Three CSV conventions are supported:

- ``FEED_CSV``, how operator feeds deliver raw files: a NULL is an empty
  field. An empty string cannot be told apart from NULL in this format.
- ``LOSSLESS_CSV``, for files this package writes: a NULL is ``\\N``, so an
  empty string (written ``""``) reads back as an empty string. Surrounding
  spaces are kept on both write and read.
- ``ESCAPED_CSV``, the default for monthly files and exports: as before, and line
  breaks, quotes and backslashes are percent codes. Any text reads back as it
  was, and files can be split at line ends.

Readers always apply an explicit schema; nothing is inferred from the data,
so a clock such as ``25:10`` stays text. With ``enforceSchema`` off, Spark
checks every file's header against the expected names in order and fails
the read rather than loading values into the wrong columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitflow.functions.labels import year_month
from transitflow.schema import RAW_COLUMNS, RAW_SCHEMA, TRIP_SCHEMA


@dataclass(frozen=True)
class CsvFormat:
    """Header CSV with a given text for NULL."""

    null_value: str = ""
    #: Whether characters that end a line, quote or escape are written as percent codes.
    escaped: bool = False

    def reader_options(self) -> dict[str, str]:
        return {
            "header": "true",
            "enforceSchema": "false",
            "nullValue": self.null_value,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "dateFormat": "yyyy-MM-dd",
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "header": "true",
            "nullValue": self.null_value,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "dateFormat": "yyyy-MM-dd",
        }


FEED_CSV = CsvFormat("")
LOSSLESS_CSV = CsvFormat("\\N")
ESCAPED_CSV = CsvFormat("\\N", escaped=True)

#: Percent codes of what could break a line or be taken for the NULL marker; the percent sign comes first.
PERCENT_CODES = {"%": "%25", "\\": "%5C", "\n": "%0A", "\r": "%0D", '"': "%22"}


def _encoded(df: DataFrame, fmt: CsvFormat) -> DataFrame:
    """Text columns as ``fmt`` writes them."""
    return _replaced(df, list(PERCENT_CODES.items())) if fmt.escaped else df


def _decoded(df: DataFrame, fmt: CsvFormat) -> DataFrame:
    """Text columns as they were before ``_encoded``."""
    return _replaced(df, [(code, char) for char, code in reversed(PERCENT_CODES.items())]) if fmt.escaped else df


def _replaced(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    columns = {}
    for name, kind in df.dtypes:
        if kind == "string":
            columns[name] = F.col(name)
            for old, new in pairs:
                columns[name] = F.replace(columns[name], F.lit(old), F.lit(new))
    return df.withColumns(columns)


def read_trip_file(spark: SparkSession, path: str, fmt: CsvFormat = FEED_CSV) -> DataFrame:
    """One raw trip file with the nine-column schema; fails on a mismatched header."""
    return spark.read.options(**fmt.reader_options()).schema(RAW_SCHEMA).csv(path)


def root_key(root: str) -> str:
    """Path part of a folder URI, without a trailing slash (``file:/a/b/`` gives ``/a/b``)."""
    return urlparse(root).path.rstrip("/") if "://" in root or root.startswith("file:") else root.rstrip("/")


def relative_to(file_path: Column, root: str) -> Column:
    """Path of a file relative to ``root``, decoded from the URI Spark reports.

    ``_metadata.file_path`` is a URI with escaped characters (a space is
    ``%20``); '+' is protected before decoding so that it stays '+'. Most paths
    have nothing to decode, which would cost more than parsing a row does.
    """
    decoded = F.url_decode(F.regexp_replace(file_path, r"\+", "%2B"))
    decoded = F.when(F.contains(file_path, F.lit("%")), decoded).otherwise(file_path)
    marker = root_key(root) + "/"
    pos = F.locate(marker, decoded)
    return F.when(pos > 0, decoded.substr(pos + F.lit(len(marker)), F.lit(1 << 30)))


def read_trips(
    spark: SparkSession,
    root: str,
    paths: Sequence[str] | None = None,
    fmt: CsvFormat = FEED_CSV,
    suffix: str = "*.csv",
) -> DataFrame:
    """Raw trip files under ``root`` (or the given ``paths``) as one table.

    Adds ``batch_id``, each file's path relative to ``root``, so equal file
    names in different feed folders stay apart. Repeated lines are kept.
    """
    reader = spark.read.options(**fmt.reader_options()).schema(RAW_SCHEMA)
    if paths is None:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", suffix)
        df = reader.csv(root)
    else:
        df = reader.csv(list(paths))
    return df.select(relative_to(F.col("_metadata.file_path"), root).alias("batch_id"), *RAW_COLUMNS)


def infer_schema(spark: SparkSession, path: str, fmt: CsvFormat = FEED_CSV) -> DataFrame:
    """The column types Spark's CSV reader infers from the text of one file, or of all raw files under a folder."""
    reader = spark.read.options(header="true", inferSchema="true", nullValue=fmt.null_value, recursiveFileLookup="true", pathGlobFilter="*.csv")
    df = reader.csv(path)
    rows = [(i, name, dtype) for i, (name, dtype) in enumerate(df.dtypes)]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("inferred_type", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def write_monthly(trips: DataFrame, root: str, fmt: CsvFormat = ESCAPED_CSV) -> None:
    """Write the nine raw columns as header CSV, one folder per month of ``Date``.

    Folders are ``year_month=yyyy-MM`` (NULL dates go to Spark's default
    partition). Dynamic partition overwrite replaces only the months present
    in ``trips``; other months stay as they were. Rows are clustered by
    month and by a hash of the whole row, so each task writes few files and
    a month holding most of the rows is still written by many tasks; the
    hash is deterministic, so a retried task writes the same rows.
    """
    monthly = _encoded(trips.select(*RAW_COLUMNS), fmt).withColumn("year_month", year_month("Date"))
    spread = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64(*RAW_COLUMNS), F.lit(spread))
    (
        monthly.repartition(spread, "year_month", salt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**fmt.writer_options())
        .partitionBy("year_month")
        .csv(root)
    )


def read_monthly(spark: SparkSession, root: str, fmt: CsvFormat = ESCAPED_CSV) -> DataFrame:
    """Read folders written by :func:`write_monthly`, with ``year_month`` from the folder name."""
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("year_month", T.StringType())])
    return _decoded(spark.read.options(**fmt.reader_options()).schema(schema).csv(root), fmt)


def write_batches(df: DataFrame, root: str, key: str = "batch_id", format: str = "parquet") -> None:
    """Write ``df`` partitioned by ``key``, replacing only the batches present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key)
    if format == "csv":
        writer = writer.options(**LOSSLESS_CSV.writer_options())
    writer.format(format).save(root)


def export_csv(df: DataFrame, path: str, single_file: bool = False, fmt: CsvFormat = ESCAPED_CSV) -> None:
    """Write a whole table to ``path`` as header CSV, replacing what was there.

    ``single_file`` funnels every row through one task to produce one file;
    use it only for outputs known to be small.
    """
    out = _encoded(df.repartition(1) if single_file else df, fmt)
    out.write.mode("overwrite").options(**fmt.writer_options()).csv(path)


def read_export(spark: SparkSession, path: str, fmt: CsvFormat = ESCAPED_CSV) -> DataFrame:
    """Read back a table written by :func:`export_csv` with the ten-column trip schema."""
    return _decoded(spark.read.options(**fmt.reader_options()).schema(TRIP_SCHEMA).csv(path), fmt)
