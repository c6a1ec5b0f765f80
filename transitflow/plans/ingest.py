"""Incremental processing of raw trip files, file by file.

A run finds raw CSV files that no ledger row records, takes at most a fixed
number of them in name order, and enriches and summarises each file on its own.

Both outputs and the ledger rows become visible together when the run adds its
record to the commit log (see ``sources.commits``). Until then, readers see the
earlier outputs of its files, so a run that fails midway can be repeated.

All files of a run are processed by one scan and one job per output; the
per-file peak label comes from a grouped mean, so a file's labels never
depend on which other files share the run.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitflow.functions.labels import PEAK
from transitflow.operators.enrich import enrich_trips
from transitflow.operators.summary import route_summary
from transitflow.operators.versions import changed_lines, replaced_files
from transitflow.operators.zones import next_batch, pending_files, trip_files
from transitflow.schema import LEDGER_SCHEMA, RAW_COLUMNS, SOURCE_COLUMN
from transitflow.sources import tables
from transitflow.sources.commits import CommitLog, Publication
from transitflow.sources.csv_files import (
    FEED_CSV,
    CsvFormat,
    export_csv,
    read_trips,
    read_export,
    read_monthly,
    write_monthly,
)
from transitflow.sources.workspace import ensure_checkpoint_dir, run_folder

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("TransportType", T.StringType()),
        T.StructField("Route", T.StringType()),
        T.StructField("DepartureTime", T.StringType()),
        T.StructField("ArrivalTime", T.StringType()),
        T.StructField("Passengers", T.IntegerType()),
        T.StructField("DepartureStation", T.StringType()),
        T.StructField("ArrivalStation", T.StringType()),
        T.StructField("Delay", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Duration", T.StringType()),
        T.StructField("DelayCategory", T.StringType()),
        T.StructField("peakHours", T.StringType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("Route", T.StringType()),
        T.StructField("RetardMoyen", T.StringType()),
        T.StructField("PassagersMoyen", T.StringType()),
        T.StructField("VoyagesTotal", T.LongType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


@dataclass(frozen=True)
class IngestOutputs:
    """Where a processing job writes: enriched rows, route summaries and the ledger."""

    root: str

    @property
    def log(self) -> CommitLog:
        return CommitLog(self.root)


#: Tables of a processing run.
OUTPUT_SCHEMAS = {"enriched": ENRICHED_SCHEMA, "route_summaries": SUMMARY_SCHEMA}


def read_enriched(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    """Enriched rows of all processed files, with the file of each in ``batch_id``."""
    return outputs.log.read(spark, "enriched", ENRICHED_SCHEMA)


def read_summaries(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    """Route summaries of all processed files, one set per ``batch_id``."""
    return outputs.log.read(spark, "route_summaries", SUMMARY_SCHEMA)


def compact_outputs(spark: SparkSession, outputs: IngestOutputs) -> None:
    """Gather the outputs of many small runs, so that reading them stays fast."""
    outputs.log.compact(spark, OUTPUT_SCHEMAS)


def read_ledger(spark: SparkSession, outputs: IngestOutputs, prior: DataFrame | None = None) -> DataFrame:
    """Ledger rows of runs into ``outputs``, plus an optional prior ledger."""
    own = outputs.log.ledger(spark)
    return own if prior is None else prior.select(*LEDGER_SCHEMA.names).unionByName(own)


def write_batch_outputs(batches: DataFrame, outputs: IngestOutputs, files: DataFrame) -> str:
    """Enrich and summarise each batch and write both outputs; the run's name, which a commit makes visible.

    ``files`` lists all batches delivered, also those without rows, with the
    ``processed_ms`` that the ledger gets.
    """
    enriched = enrich_trips(batches.select("batch_id", *RAW_COLUMNS), peak_by=["batch_id"]).select(*ENRICHED_SCHEMA.names)
    summary = route_summary(batches, by=["batch_id"]).select(*SUMMARY_SCHEMA.names)
    return outputs.log.write({"enriched": enriched, "route_summaries": summary}, files)


# Run ids from this value up belong to streamed micro-batches (see ``streaming``).
STREAM_RUN_BASE = 1 << 40


def next_run_id(ledger: DataFrame) -> int:
    """One more than the largest batch run id recorded (1 for an empty ledger).

    Streamed micro-batches record ids from ``STREAM_RUN_BASE`` up; batch runs
    stay below, so the two never collide in a shared ledger.
    """
    top = ledger.agg(F.max(F.when(F.col("run_id") < STREAM_RUN_BASE, F.col("run_id")))).first()[0]
    return 1 if top is None else int(top) + 1


def process_batches(
    spark: SparkSession,
    batches: DataFrame,
    outputs: IngestOutputs,
    run_id: int,
    names: DataFrame | None = None,
    now_ms: int | None = None,
) -> None:
    """Write enriched rows and summaries of ``batches``, then commit them with a ledger row for each of ``names``.

    ``names`` defaults to the batch ids present; pass all delivered files to
    cover those without lines too. They may bring their own ``processed_ms``.
    The input is persisted across the two writes so each file is read once.
    """
    now_ms = int(time.time() * 1000) if now_ms is None else now_ms
    cached = batches.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if names is None:
            names = cached.select(F.col("batch_id").alias("name")).distinct()
        if "processed_ms" not in names.columns:
            names = names.withColumn("processed_ms", F.lit(now_ms).cast("long"))
        outputs.log.commit(spark, write_batch_outputs(cached, outputs, names), run_id)
    finally:
        cached.unpersist()


BatchLoader = Callable[[Sequence[str]], DataFrame]


def table_loader(trips: DataFrame) -> BatchLoader:
    """Load batches from a trip table with a ``source_file`` column."""

    def load(names: Sequence[str]) -> DataFrame:
        return trips.where(F.col(SOURCE_COLUMN).isin(list(names))).withColumnRenamed(SOURCE_COLUMN, "batch_id")

    return load


def file_loader(spark: SparkSession, raw_root: str, fmt: CsvFormat = FEED_CSV) -> BatchLoader:
    """Load batches by reading the named raw files under ``raw_root``."""

    def load(names: Sequence[str]) -> DataFrame:
        root = raw_root.rstrip("/")
        return read_trips(spark, root, paths=[f"{root}/{n}" for n in names], fmt=fmt)

    return load


def run_pending(
    spark: SparkSession,
    listing: DataFrame,
    prior_ledger: DataFrame,
    load: BatchLoader,
    outputs: IngestOutputs,
    max_files: int = 2,
    now_ms: int | None = None,
) -> DataFrame:
    """One run of the incremental job; returns (name, trips, routes) per file taken.

    Only the capped list of file names comes to the driver.
    """
    ledger = read_ledger(spark, outputs, prior_ledger)
    chosen = [r.name for r in next_batch(pending_files(listing, ledger), max_files).collect()]
    taken = spark.createDataFrame([(n,) for n in chosen], "name string")
    if not chosen:
        return taken.select("name", F.lit(0).cast("bigint").alias("trips"), F.lit(0).cast("bigint").alias("routes"))
    batches = load(chosen)
    process_batches(spark, batches, outputs, next_run_id(ledger), names=taken, now_ms=now_ms)
    done = read_enriched(spark, outputs).where(F.col("batch_id").isin(chosen))
    return taken.join(_file_counts(done), "name", "left").select(
        "name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("trips", "routes")]
    )


def _file_counts(enriched: DataFrame) -> DataFrame:
    """Rows and distinct routes of each file."""
    return enriched.groupBy(F.col("batch_id").alias("name")).agg(F.count("*").alias("trips"), F.count_distinct("Route").alias("routes"))


def process_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run of the incremental job over the given zone listing, ledger and raw trips.

    Outputs and the new ledger rows go to a new run folder, so the given
    ledger is never modified and each call is one fresh run.
    """
    outputs = IngestOutputs(run_folder(spark, "process_pending_files"))
    trips = tables.trip_records(spark, data_dir)
    return run_pending(
        spark,
        tables.zone_files(spark, data_dir),
        tables.file_ledger(spark, data_dir),
        table_loader(trips),
        outputs,
    )


PROCESS_PENDING_FILES_SQL = """
WITH pending AS (
  SELECT name FROM zone_files
  WHERE zone = 'raw' AND NOT is_dir AND suffix(name, '.csv')
    AND name NOT IN (SELECT name FROM file_ledger WHERE name IS NOT NULL)
  ORDER BY name LIMIT 2
)
SELECT p.name, count(t.source_file) AS trips, count(DISTINCT t.Route) AS routes
FROM pending p LEFT JOIN trip_records t ON t.source_file = p.name
GROUP BY p.name
"""


def out_of_date_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """``(name, action, modified_ms)``: raw CSV files never processed (new), or modified after their last run (changed)."""
    last = ledger.groupBy("name").agg(F.max("processed_ms").alias("last_ms"))
    files = trip_files(listing).groupBy("name").agg(F.max("modified_ms").alias("modified_ms"))
    action = F.when(F.col("last_ms").isNull(), "new").when(F.col("modified_ms") > F.col("last_ms"), "changed")
    return files.join(last, "name", "left").select("name", action.alias("action"), "modified_ms").where("action is not null")


def sync_outputs(spark: SparkSession, listing: DataFrame, prior_ledger: DataFrame, trips: DataFrame, outputs: IngestOutputs) -> DataFrame:
    """Process every new and every changed raw file in one run; ``(name, action, trips, routes)`` for each.

    A changed file's new outputs replace the earlier ones, even if it has no
    rows now. ``trips`` holds the raw lines with their ``source_file``. A file
    modified while the run works counts as changed in the next one.
    """
    started = int(time.time() * 1000)
    ledger = read_ledger(spark, outputs, prior_ledger)
    ensure_checkpoint_dir(spark)
    # The ledger changes when the run commits, so what to take is settled before.
    taken = out_of_date_files(listing, ledger).checkpoint()
    if not taken.isEmpty():
        # A clock behind that of the storage must not make the file look changed for ever.
        files = taken.select("name", F.greatest(F.lit(started), "modified_ms").alias("processed_ms"))
        batches = trips.withColumnRenamed(SOURCE_COLUMN, "batch_id").join(files.select(F.col("name").alias("batch_id")), "batch_id", "left_semi")
        process_batches(spark, batches, outputs, next_run_id(ledger), files)
    done = read_enriched(spark, outputs).join(taken.select(F.col("name").alias("batch_id")), "batch_id", "left_semi")
    found = taken.select("name", "action").join(_file_counts(done), "name", "left")
    return found.select("name", "action", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("trips", "routes")])


def sync_processed_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring processed outputs up to date with the given zone listing, in a new run folder."""
    outputs = IngestOutputs(run_folder(spark, "sync_processed_outputs"))
    listing, ledger = tables.zone_files(spark, data_dir), tables.file_ledger(spark, data_dir)
    return sync_outputs(spark, listing, ledger, tables.trip_records(spark, data_dir), outputs)


SYNC_PROCESSED_OUTPUTS_SQL = """
WITH last AS (SELECT name, max(processed_ms) AS last_ms FROM file_ledger GROUP BY name),
taken AS (
  SELECT z.name, CASE WHEN l.name IS NULL THEN 'new' ELSE 'changed' END AS action
  FROM zone_files z LEFT JOIN last l ON l.name = z.name
  WHERE z.zone = 'raw' AND NOT z.is_dir AND suffix(z.name, '.csv') AND (l.name IS NULL OR z.modified_ms > l.last_ms)
)
SELECT k.name, k.action, count(t.source_file) AS trips, count(DISTINCT t.Route) AS routes
FROM taken k LEFT JOIN trip_records t ON t.source_file = k.name GROUP BY k.name, k.action
"""


def set_aside_resent_files(trips: DataFrame, listing: DataFrame, output: Publication) -> DataFrame:
    """Find files that a later delivery repeats or corrects, and publish what is left without them.

    Writes ``replaced`` (the files, as returned), ``changes`` (their withdrawn and
    added lines) and ``trips`` (all rows of files without a later version).
    """
    spark, folder = trips.sparkSession, output.new_folder()
    replaced_files(trips, listing).write.parquet(folder + "/replaced")
    replaced = spark.read.parquet(folder + "/replaced")
    changed_lines(trips, replaced).write.parquet(folder + "/changes")
    trips.join(replaced.select(SOURCE_COLUMN), SOURCE_COLUMN, "left_anti").write.parquet(folder + "/trips")
    output.publish(spark, folder)
    return replaced


def replace_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside raw files that a later delivery repeats or corrects, so that totals use only the latest version of each."""
    output = Publication(run_folder(spark, "replace_resent_files"))
    return set_aside_resent_files(tables.trip_records(spark, data_dir), tables.zone_files(spark, data_dir), output)


REPLACE_RESENT_FILES_SQL = f"""
WITH lines AS (
  SELECT DISTINCT source_file AS f, CAST(json_array({', '.join(RAW_COLUMNS)}) AS VARCHAR) AS line FROM trip_records
), sizes AS (SELECT f, count(*) AS n FROM lines GROUP BY f),
ages AS (
  SELECT f, n, coalesce(max(modified_ms), -9000000000000000000) AS ms
  FROM sizes LEFT JOIN zone_files ON name = f AND zone = 'raw' GROUP BY f, n
), common AS (SELECT a.f AS x, b.f AS y, count(*) AS kept FROM lines a JOIN lines b USING (line) WHERE a.f <> b.f GROUP BY a.f, b.f),
later AS (
  SELECT x, y, kept, a.n AS old_n, b.n AS new_n, row_number() OVER (PARTITION BY x ORDER BY b.ms DESC, y DESC) AS place
  FROM common JOIN ages a ON a.f = x JOIN ages b ON b.f = y
  WHERE 2 * kept > greatest(a.n, b.n) AND (b.ms, y) > (a.ms, x)
)
SELECT x AS source_file, y AS replaced_by, kept AS kept_lines, old_n - kept AS withdrawn_lines, new_n - kept AS added_lines
FROM later WHERE place = 1
"""


def month_files(trips: DataFrame, month: str) -> DataFrame:
    """Rows of the files whose name contains ``DataOf_<month>`` (``month`` as ``MM_YYYY``)."""
    return trips.where(F.col(SOURCE_COLUMN).contains(f"DataOf_{month}"))


def backfill(
    spark: SparkSession,
    trips: DataFrame,
    month: str,
    outputs: IngestOutputs,
    prior_ledger: DataFrame | None = None,
    now_ms: int | None = None,
) -> DataFrame:
    """Re-run enrichment for one month's files; other months' outputs stay as they were.

    Returns (source_file, rows, pointe) per file of the month.
    """
    batches = month_files(trips, month).withColumnRenamed(SOURCE_COLUMN, "batch_id")
    ledger = read_ledger(spark, outputs, prior_ledger)
    process_batches(spark, batches, outputs, next_run_id(ledger), now_ms=now_ms)
    done = read_enriched(spark, outputs).where(F.col("batch_id").contains(f"DataOf_{month}"))
    return done.groupBy(F.col("batch_id").alias(SOURCE_COLUMN)).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("peakHours") == PEAK).alias("pointe")
    )


BACKFILL_MONTH = "03_2024"


def backfill_month(spark: SparkSession, data_dir: str, month: str = BACKFILL_MONTH) -> DataFrame:
    """Re-enrich the files of one month (March 2024 by default) into a new run folder."""
    outputs = IngestOutputs(run_folder(spark, "backfill_month"))
    trips = tables.trip_records(spark, data_dir)
    return backfill(spark, trips, month, outputs, tables.file_ledger(spark, data_dir))


BACKFILL_MONTH_SQL = """
WITH f AS (SELECT * FROM trip_records WHERE contains(source_file, 'DataOf_03_2024')),
m AS (SELECT source_file, avg(Passengers) AS mean_load FROM f GROUP BY source_file)
SELECT f.source_file, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(Passengers < mean_load, false)) AS pointe
FROM f JOIN m ON f.source_file = m.source_file GROUP BY f.source_file
"""


def write_route_summary_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route summaries of every raw file, written per batch apart from enriched rows and read back."""
    outputs = IngestOutputs(run_folder(spark, "route_summary_per_file"))
    batches = tables.trips_as_batches(spark, data_dir)
    files = batches.select(F.col("batch_id").alias("name"), F.lit(None).cast("long").alias("processed_ms")).distinct()
    summary = route_summary(batches, by=["batch_id"]).select(*SUMMARY_SCHEMA.names)
    outputs.log.commit(spark, outputs.log.write({"route_summaries": summary}, files), 1)
    return read_summaries(spark, outputs).select("batch_id", "Route", "RetardMoyen", "PassagersMoyen", "VoyagesTotal")


# ---------------------------------------------------------------------------
# Route-by-day statistics kept current by merging delivered files.

DAILY_CONTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("Route", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("trips", T.LongType()),
        T.StructField("passengers", T.LongType()),
        T.StructField("delay_sum", T.LongType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


def daily_contributions(deliveries: DataFrame) -> DataFrame:
    """Per delivered file, its (Route, Date) totals."""
    return (
        deliveries.where(F.col("Route").isNotNull() & F.col("Date").isNotNull())
        .groupBy(F.col(SOURCE_COLUMN).alias("batch_id"), "Route", "Date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("Passengers"), F.lit(0)).cast("bigint").alias("passengers"),
            F.coalesce(F.sum("Delay"), F.lit(0)).cast("bigint").alias("delay_sum"),
        )
        .select(*DAILY_CONTRIBUTION_SCHEMA.names)
    )


def merge_route_daily_stats(deliveries: DataFrame, table_root: str) -> None:
    """Merge delivered files into the persistent route-by-day table.

    The table keeps each file's (Route, Date) contribution. A merge only adds
    the delivered files' new ones; its record in the commit log makes them
    replace the earlier ones of these files in one step. So merging a file again
    changes nothing, and a failed merge leaves the table as it was.
    """
    spark, log = deliveries.sparkSession, CommitLog(table_root)
    files = deliveries.select(F.col(SOURCE_COLUMN).alias("name"), F.lit(None).cast("long").alias("processed_ms")).distinct()
    run = log.write({"contributions": daily_contributions(deliveries)}, files)
    log.commit(spark, run, next_run_id(log.ledger(spark)))


def read_route_daily_stats(spark: SparkSession, table_root: str) -> DataFrame:
    """Current route-by-day totals folded from every file's contribution."""
    parts = CommitLog(table_root).read(spark, "contributions", DAILY_CONTRIBUTION_SCHEMA)
    return parts.groupBy("Route", "Date").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("passengers").cast("bigint").alias("passengers"),
        F.sum("delay_sum").cast("bigint").alias("delay_sum"),
        F.count(F.lit(1)).alias("files"),
    )


def upsert_route_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivered file into a route-by-day table, re-merging some files, then read it.

    All files are merged in one job, then the month's first files are
    delivered again to show that a re-merge never double counts.
    """
    table_root = run_folder(spark, "upsert_route_daily_stats") + "/route_daily"
    trips = tables.trip_records(spark, data_dir)
    merge_route_daily_stats(trips, table_root)
    merge_route_daily_stats(month_files(trips, "01_2023"), table_root)
    return read_route_daily_stats(spark, table_root)


UPSERT_ROUTE_DAILY_STATS_SQL = """
SELECT Route, Date, count(*) AS trips, CAST(coalesce(sum(Passengers), 0) AS BIGINT) AS passengers,
       CAST(coalesce(sum(Delay), 0) AS BIGINT) AS delay_sum, count(DISTINCT source_file) AS files
FROM trip_records WHERE Route IS NOT NULL AND Date IS NOT NULL GROUP BY Route, Date
"""


# ---------------------------------------------------------------------------
# Writers of raw trips.


def write_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw trips as header CSV, one folder per month of the trip date; rows per folder as read back."""
    root = run_folder(spark, "write_monthly_files") + "/monthly"
    write_monthly(tables.trip_records(spark, data_dir), root)
    return read_monthly(spark, root).groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"))


WRITE_MONTHLY_FILES_SQL = """
SELECT strftime(Date, '%Y-%m') AS year_month, count(*) AS rows FROM trip_records GROUP BY 1
"""


def export_trips_csv(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Export the whole raw trip table as header CSV and return it as read back."""
    path = run_folder(spark, "export_trips_csv") + "/trips_csv"
    export_csv(tables.trip_records(spark, data_dir), path, single_file=single_file)
    return read_export(spark, path)


EXPORT_TRIPS_CSV_SQL = "SELECT * FROM trip_records"
