"""Operators over zone listings and the processing ledger.

A listing has one row per entry: ``path``, ``zone``, ``name`` (relative to
the zone; folders end in '/'), ``is_dir``, ``size_bytes``, ``modified_ms``.
Listings and ledgers grow with the number of files, not rows, and every
operator here is a filter, a grouped aggregation or an equi-join on names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.functions.labels import processed_name

MS_PER_MINUTE = 60000.0
MS_PER_DAY = 86400000.0
# A monthly raw file name ends in ``DataOf_MM_YYYY.csv``.
MONTH_FILE_SUFFIX = r"DataOf_([0-9]{2})_([0-9]{4})\.csv\z"


def files_of(listing: DataFrame, zone: str) -> DataFrame:
    """File (not folder) entries of one zone."""
    return listing.where((F.col("zone") == zone) & ~F.col("is_dir"))


def age_minutes(as_of_ms: int) -> Column:
    """Fractional minutes from last modification to ``as_of_ms``; negative if modified later."""
    return (F.lit(as_of_ms) - F.col("modified_ms")) / MS_PER_MINUTE


def zone_root() -> Column:
    """Root folder of an entry's zone: its ``path`` without its relative ``name``."""
    return F.expr("substr(path, 1, length(path) - length(name))")


def top_level_entries(listing: DataFrame) -> DataFrame:
    """Entries one level deep: names with no '/' except possibly a final one."""
    return listing.where(F.col("name").rlike(r"^[^/]*/?\z"))


def trip_files(listing: DataFrame, zone: str = "raw", suffix: str = ".csv") -> DataFrame:
    """Files of ``zone`` whose name ends with ``suffix`` (case-sensitive)."""
    return files_of(listing, zone).where(F.col("name").endswith(suffix))


def pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Raw CSV files whose name no ledger row records."""
    done = ledger.select("name").where(F.col("name").isNotNull()).distinct()
    return trip_files(listing).join(done, "name", "left_anti")


def next_batch(pending: DataFrame, max_files: int = 2) -> DataFrame:
    """The ``max_files`` pending names that sort first by code point."""
    return pending.orderBy("name").limit(max_files)


def archive_plan(listing: DataFrame, as_of_ms: int, after_minutes: float = 3.0) -> DataFrame:
    """Raw files aged ``after_minutes`` or more, with their target path in the archive zone.

    The target keeps the relative name under the archive zone next to the raw
    zone (``<lake>/raw/<name>`` goes to ``<lake>/archive/<name>``).
    """
    raw = files_of(listing, "raw").withColumn("age_minutes", age_minutes(as_of_ms))
    lake = F.regexp_replace(zone_root(), r"raw/\z", "")
    return raw.where(F.col("age_minutes") >= after_minutes).select(
        "name", "age_minutes", F.concat(lake, F.lit("archive/"), F.col("name")).alias("target")
    )


def purge_plan(listing: DataFrame, as_of_ms: int, after_minutes: float = 6.0) -> DataFrame:
    """Archive files aged ``after_minutes`` or more since modification."""
    arch = files_of(listing, "archive").withColumn("age_minutes", age_minutes(as_of_ms))
    return arch.where(F.col("age_minutes") >= after_minutes).select("name", "age_minutes")


def stuck_raw_entries(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Raw entries that neither ingest nor retention will ever clear, with the reason.

    ``not_csv``: ingest skips the file, and no ledger row lets retention take
    it. ``empty_folder``: no file lies anywhere below the folder.
    """
    files, raw = files_of(listing, "raw"), listing.where(F.col("zone") == "raw")
    done = ledger.select("name").where(F.col("name").isNotNull()).distinct()
    others = files.where(~F.col("name").endswith(".csv")).join(done, "name", "left_anti")
    parts = F.split("name", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    in_use = files.where(F.contains("name", F.lit("/"))).select(F.explode(above).alias("name")).distinct()
    empty = raw.where("is_dir").join(in_use, "name", "left_anti")
    columns = ["size_bytes", "modified_ms"]
    return others.select("path", "name", F.lit("not_csv").alias("reason"), *columns).unionAll(
        empty.select("path", "name", F.lit("empty_folder").alias("reason"), *columns)
    )


def processed_name_map(listing: DataFrame) -> DataFrame:
    """Raw files with their processed output name, name collisions and output presence."""
    raw = files_of(listing, "raw").select("name", processed_name("name").alias("processed_name"))
    counts = raw.groupBy("processed_name").agg(F.count(F.lit(1)).alias("_n"))
    outputs = files_of(listing, "processed").select(F.col("name").alias("processed_name")).distinct()
    outputs = outputs.withColumn("has_output", F.lit(True))
    return (
        raw.join(counts, "processed_name", "left")
        .join(outputs, "processed_name", "left")
        .select(
            "name",
            "processed_name",
            (F.col("_n") > 1).alias("collides"),
            F.coalesce(F.col("has_output"), F.lit(False)).alias("has_output"),
        )
    )


def zone_reconciliation(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every name known to the raw zone, the archive or the ledger, with where it is."""
    raw = files_of(listing, "raw").groupBy("name").agg(F.max("modified_ms").alias("raw_ms"))
    arch = files_of(listing, "archive").select("name").distinct().withColumn("in_archive", F.lit(True))
    led = ledger.groupBy("name").agg(F.max("processed_ms").alias("last_processed_ms"))
    names = (
        raw.withColumn("in_raw", F.lit(True))
        .join(arch, "name", "full")
        .join(led.withColumn("in_ledger", F.lit(True)), "name", "full")
    )
    in_raw = F.coalesce(F.col("in_raw"), F.lit(False))
    in_archive = F.coalesce(F.col("in_archive"), F.lit(False))
    in_ledger = F.coalesce(F.col("in_ledger"), F.lit(False))
    stale = in_raw & in_ledger & (F.col("raw_ms") > F.col("last_processed_ms"))
    return names.select(
        "name",
        in_raw.alias("in_raw"),
        in_archive.alias("in_archive"),
        in_ledger.alias("in_ledger"),
        F.coalesce(stale, F.lit(False)).alias("stale"),
        (in_archive & ~in_ledger).alias("archived_unprocessed"),
    )


def zone_storage_usage(listing: DataFrame) -> DataFrame:
    """Files, bytes, age range and empty files per zone and top-level folder."""
    folder = F.when(F.col("name").contains("/"), F.substring_index("name", "/", 1)).otherwise(F.lit(""))
    return (
        listing.where(~F.col("is_dir"))
        .groupBy("zone", folder.alias("folder"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").cast("bigint").alias("bytes"),
            F.min("modified_ms").alias("oldest_ms"),
            F.max("modified_ms").alias("newest_ms"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        )
    )


def file_arrival_lag(listing: DataFrame) -> DataFrame:
    """Days between the end of its month and the arrival of each monthly raw file."""
    raw = files_of(listing, "raw").where(F.col("name").rlike(MONTH_FILE_SUFFIX))
    mm = F.regexp_extract("name", MONTH_FILE_SUFFIX, 1).cast("int")
    yyyy = F.regexp_extract("name", MONTH_FILE_SUFFIX, 2).cast("int")
    # Month index of the following month, counted from year 0; no date parsing involved.
    nxt = yyyy * 12 + mm
    next_start = F.make_date((nxt / 12).cast("int"), (nxt % 12) + 1, F.lit(1))
    valid = mm.between(1, 12)
    month_end_ms = F.when(valid, F.unix_date(next_start).cast("bigint") * int(MS_PER_DAY))
    return raw.where(valid).select(
        "name",
        month_end_ms.alias("month_end_ms"),
        ((F.col("modified_ms") - month_end_ms) / MS_PER_DAY).alias("lag_days"),
    )


def feed_delivery_report(listing: DataFrame) -> DataFrame:
    """Per feed folder of the raw zone: monthly files, months covered, gaps, copies and mean arrival lag.

    A feed folder is the first path segment of a raw file's name. Monthly
    files are names ending in ``DataOf_MM_YYYY.csv``; a copy is a monthly
    file whose month the feed already delivered under another name.
    """
    raw = files_of(listing, "raw").where(F.col("name").contains("/"))
    lagged = file_arrival_lag(raw.select(*listing.columns)).withColumn("feed", F.substring_index("name", "/", 1))
    month_index = F.expr("CAST(month_end_ms / 86400000 AS INT)")
    per_month = lagged.withColumn("_month", month_index)
    months = per_month.groupBy("feed").agg(
        F.count(F.lit(1)).alias("monthly_files"),
        F.count_distinct("_month").alias("months"),
        F.min("month_end_ms").alias("_first_end"),
        F.max("month_end_ms").alias("_last_end"),
        F.avg("lag_days").alias("mean_lag_days"),
    )
    first = F.date_add(F.date_from_unix_date((F.col("_first_end") / MS_PER_DAY).cast("int")), -1)
    last = F.date_add(F.date_from_unix_date((F.col("_last_end") / MS_PER_DAY).cast("int")), -1)
    span = (F.months_between(F.trunc(last, "month"), F.trunc(first, "month")).cast("int") + 1)
    return months.select(
        "feed",
        "monthly_files",
        "months",
        F.date_format(first, "yyyy-MM").alias("first_month"),
        F.date_format(last, "yyyy-MM").alias("last_month"),
        (span - F.col("months")).cast("bigint").alias("missing_months"),
        (F.col("monthly_files") - F.col("months")).cast("bigint").alias("copies"),
        "mean_lag_days",
    )
