"""Age-based retention: archive processed raw files, purge old archive files.

Everything is judged from one listing taken at ``as_of_ms``:

- a raw file aged ``archive_after`` minutes or more is archived when some
  ledger row records it and no archive entry has its name; a name already in
  the archive is reported as ``skip_collision`` and left in place;
- an archive file aged ``purge_after`` minutes or more is purged;
- a file archived by a sweep is never purged by the same sweep.

The sweep saves its plan before acting, then hands each action to an
executor running inside Spark tasks, and saves one status per acted entry.
Moving and deleting data files is the deployment's decision, so actions go
through a caller-supplied executor; the default executor only reports what
it would do. Every source and target must lie inside the configured zone
roots, or the action is refused. Executors must be idempotent (a move whose
source is gone and whose target exists is already done), so a retried task
or a retried sweep is harmless.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators.zones import age_minutes, files_of, zone_root
from transitflow.plans.zones import LISTING_TIME_MS
from transitflow.sources import tables
from transitflow.sources.workspace import run_folder

ARCHIVE = "archive"
PURGE = "purge"
KEEP = "keep"
SKIP_COLLISION = "skip_collision"

STATUS_SCHEMA = "zone string, name string, action string, source string, target string, status string"

# An executor performs one action and returns its status text.
Executor = Callable[[str, str, "str | None"], str]


def dry_run(action: str, source: str, target: str | None) -> str:
    """Executor that changes nothing and reports the planned action."""
    return f"would_{action}"


def retention_plan(
    listing: DataFrame,
    ledger: DataFrame,
    as_of_ms: int,
    archive_after: float = 3.0,
    purge_after: float = 6.0,
) -> DataFrame:
    """One row per raw or archive file: zone, name, age_minutes, action, source path, target path."""
    recorded = ledger.select("name").where(F.col("name").isNotNull()).distinct().withColumn("_recorded", F.lit(True))
    archived = files_of(listing, "archive").select("name").distinct().withColumn("_in_archive", F.lit(True))
    files = listing.where(~F.col("is_dir") & F.col("zone").isin("raw", "archive"))
    files = files.withColumn("age_minutes", age_minutes(as_of_ms))
    files = files.join(recorded, "name", "left").join(archived, "name", "left")
    recorded_ = F.coalesce(F.col("_recorded"), F.lit(False))
    in_archive = F.coalesce(F.col("_in_archive"), F.lit(False))
    raw_due = (F.col("age_minutes") >= archive_after) & recorded_
    action = (
        F.when(F.col("zone") == "raw", F.when(raw_due & in_archive, SKIP_COLLISION).when(raw_due, ARCHIVE).otherwise(KEEP))
        .otherwise(F.when(F.col("age_minutes") >= purge_after, PURGE).otherwise(KEEP))
    )
    lake = F.regexp_replace(zone_root(), r"(raw|archive)/\z", "")
    target = F.when(action == ARCHIVE, F.concat(lake, F.lit("archive/"), F.col("name")))
    return files.select(
        "zone", "name", "age_minutes", action.alias("action"), F.col("path").alias("source"), target.alias("target")
    )


@dataclass(frozen=True)
class ZoneRoots:
    """Absolute roots of the zones a sweep may touch."""

    raw: str
    archive: str

    def allows(self, path: str | None) -> bool:
        if path is None:
            return True
        norm = posixpath.normpath(path)
        if norm != path.rstrip("/") or ".." in path.split("/"):
            return False
        return any(norm.startswith(root.rstrip("/") + "/") for root in (self.raw, self.archive))


def _inside_zones(path: Column, roots: ZoneRoots) -> Column:
    """The same test as :meth:`ZoneRoots.allows`, as a Spark expression."""
    under = F.lit(False)
    for root in (roots.raw, roots.archive):
        under = under | path.startswith(root.rstrip("/") + "/")
    clean = ~path.rlike(r"(^|/)\.\.(/|$)") & ~path.contains("//") & ~path.rlike(r"/\.(/|$)")
    return path.isNull() | (under & clean)


def apply_plan(
    spark: SparkSession,
    plan_path: str,
    roots: ZoneRoots,
    status_path: str,
    executor: Executor = dry_run,
) -> DataFrame:
    """Apply a saved plan's archive and purge actions inside Spark tasks; save and return statuses.

    The dry-run executor needs no Python worker: its statuses are computed
    as column expressions.
    """
    acted = spark.read.parquet(plan_path).where(F.col("action").isin(ARCHIVE, PURGE))
    acted = acted.select("zone", "name", "action", "source", "target")
    if executor is dry_run:
        allowed = _inside_zones(F.col("source"), roots) & _inside_zones(F.col("target"), roots)
        status = F.when(allowed, F.concat(F.lit("would_"), F.col("action"))).otherwise(F.lit("refused"))
        acted.withColumn("status", status).write.mode("overwrite").parquet(status_path)
        return spark.read.parquet(status_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses = []
            for action, source, target in zip(pdf["action"], pdf["source"], pdf["target"]):
                target = None if pd.isna(target) else target
                if not (roots.allows(source) and roots.allows(target)):
                    statuses.append("refused")
                    continue
                try:
                    statuses.append(executor(action, source, target))
                except OSError as exc:
                    statuses.append(f"failed: {exc.__class__.__name__}")
            yield pdf.assign(status=statuses)

    acted.mapInPandas(run, STATUS_SCHEMA).write.mode("overwrite").parquet(status_path)
    return spark.read.parquet(status_path)


def sweep(
    spark: SparkSession,
    listing: DataFrame,
    ledger: DataFrame,
    as_of_ms: int,
    roots: ZoneRoots,
    folder: str,
    executor: Executor = dry_run,
) -> tuple[DataFrame, DataFrame]:
    """Plan from one listing, save the plan, apply it, save statuses; returns (plan, statuses)."""
    plan_path, status_path = folder + "/plan", folder + "/status"
    retention_plan(listing, ledger, as_of_ms).write.mode("overwrite").parquet(plan_path)
    statuses = apply_plan(spark, plan_path, roots, status_path, executor)
    return spark.read.parquet(plan_path), statuses


def zone_roots_of(listing: DataFrame) -> ZoneRoots:
    """Zone roots as the listing names them (``path`` minus ``name``)."""
    roots = {
        r.zone: r.root
        for r in listing.where(F.col("zone").isin("raw", "archive"))
        .select("zone", zone_root().alias("root"))
        .distinct()
        .collect()
    }
    return ZoneRoots(raw=roots.get("raw", "/raw/"), archive=roots.get("archive", "/archive/"))


def retention_sweep(spark: SparkSession, data_dir: str, as_of_ms: int = LISTING_TIME_MS) -> DataFrame:
    """The retention plan for the given listing and ledger, saved and applied with the dry-run executor."""
    listing = tables.zone_files(spark, data_dir)
    ledger = tables.file_ledger(spark, data_dir)
    plan, _ = sweep(spark, listing, ledger, as_of_ms, zone_roots_of(listing), run_folder(spark, "retention_sweep"))
    return plan.select("zone", "name", "age_minutes", "action")


RETENTION_SWEEP_SQL = f"""
WITH led AS (SELECT DISTINCT name FROM file_ledger WHERE name IS NOT NULL),
arch AS (SELECT DISTINCT name FROM zone_files WHERE zone = 'archive' AND NOT is_dir),
f AS (
  SELECT zone, name, ({LISTING_TIME_MS} - modified_ms) / 60000.0 AS age_minutes
  FROM zone_files WHERE NOT is_dir AND zone IN ('raw', 'archive')
)
SELECT zone, name, age_minutes,
  CASE WHEN zone = 'raw' THEN
         CASE WHEN age_minutes >= 3 AND name IN (SELECT name FROM led)
              THEN CASE WHEN name IN (SELECT name FROM arch) THEN 'skip_collision' ELSE 'archive' END
              ELSE 'keep' END
       ELSE CASE WHEN age_minutes >= 6 THEN 'purge' ELSE 'keep' END END AS action
FROM f
"""
