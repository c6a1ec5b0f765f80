"""Incremental processing, backfill, upsert, writers and retention."""

from __future__ import annotations

import os
import shutil
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from helpers import check_against_sql
from transitflow.plans import ingest as I
from transitflow.plans import retention as RT
from transitflow.schema import MANIFEST_SCHEMA, RAW_COLUMNS
from transitflow.sources import tables

CASES = [
    (I.process_pending_files, I.PROCESS_PENDING_FILES_SQL),
    (I.sync_processed_outputs, I.SYNC_PROCESSED_OUTPUTS_SQL),
    (I.replace_resent_files, I.REPLACE_RESENT_FILES_SQL),
    (I.backfill_month, I.BACKFILL_MONTH_SQL),
    (I.upsert_route_daily_stats, I.UPSERT_ROUTE_DAILY_STATS_SQL),
    (I.write_monthly_files, I.WRITE_MONTHLY_FILES_SQL),
    (I.export_trips_csv, I.EXPORT_TRIPS_CSV_SQL),
    (RT.retention_sweep, RT.RETENTION_SWEEP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir, job.__name__)


def _five_file_listing(spark, names):
    rows = [(f"/lake/raw/{n}", "raw", n, False, 10, 0) for n in names]
    rows.append(("/lake/raw/notes.txt", "raw", "notes.txt", False, 10, 0))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def test_runs_take_two_two_one_none(spark, sf001, scratch):
    trips = tables.trip_records(spark, sf001)
    names = sorted(r[0] for r in trips.select("source_file").distinct().collect())[:5]
    listing = _five_file_listing(spark, names)
    empty_ledger = spark.createDataFrame([], "name string, run_id bigint, processed_ms bigint")
    outputs = I.IngestOutputs(scratch + "/out")
    taken = []
    for _ in range(4):
        got = I.run_pending(spark, listing, empty_ledger, I.table_loader(trips), outputs)
        taken.append(sorted(r.name for r in got.collect()))
    assert [len(t) for t in taken] == [2, 2, 1, 0]
    assert sorted(sum(taken, [])) == names
    expected_rows = trips.where(F.col("source_file").isin(names)).count()
    assert I.read_enriched(spark, outputs).count() == expected_rows
    assert I.read_ledger(spark, outputs).count() == 5
    summaries = I.read_summaries(spark, outputs)
    assert summaries.select("batch_id").distinct().count() == 5


def test_rerun_after_failure_before_ledger_leaves_no_duplicates(spark, sf001, scratch):
    trips = tables.trip_records(spark, sf001)
    names = sorted(r[0] for r in trips.select("source_file").distinct().collect())[:2]
    listing = _five_file_listing(spark, names)
    empty_ledger = spark.createDataFrame([], "name string, run_id bigint, processed_ms bigint")
    outputs = I.IngestOutputs(scratch + "/out")
    # A run that wrote both outputs but died before its ledger write.
    files = spark.createDataFrame([(n, 0) for n in names], "name string, processed_ms long")
    I.write_batch_outputs(I.table_loader(trips)(names), outputs, files)
    assert I.read_enriched(spark, outputs).count() == 0
    assert I.read_ledger(spark, outputs).count() == 0
    got = I.run_pending(spark, listing, empty_ledger, I.table_loader(trips), outputs)
    assert sorted(r.name for r in got.collect()) == names
    expected_rows = trips.where(F.col("source_file").isin(names)).count()
    assert I.read_enriched(spark, outputs).count() == expected_rows
    assert I.read_ledger(spark, outputs).count() == 2


def test_backfill_leaves_other_months(spark, sf001, scratch):
    trips = tables.trip_records(spark, sf001)
    outputs = I.IngestOutputs(scratch + "/out")
    other = I.month_files(trips, "02_2024").withColumnRenamed("source_file", "batch_id")
    I.process_batches(spark, other, outputs, run_id=1)
    before = I.read_enriched(spark, outputs).where(F.col("batch_id").contains("DataOf_02_2024")).count()
    I.backfill(spark, trips, "03_2024", outputs)
    I.backfill(spark, trips, "03_2024", outputs)
    after = I.read_enriched(spark, outputs)
    assert after.where(F.col("batch_id").contains("DataOf_02_2024")).count() == before
    march = I.month_files(trips, "03_2024").count()
    assert after.where(F.col("batch_id").contains("DataOf_03_2024")).count() == march


def test_upsert_remerge_is_idempotent(spark, sf001, scratch):
    trips = tables.trip_records(spark, sf001)
    root = scratch + "/table"
    I.merge_route_daily_stats(trips, root)
    first = sorted(map(tuple, I.read_route_daily_stats(spark, root).collect()), key=repr)
    I.merge_route_daily_stats(I.month_files(trips, "05_2023"), root)
    I.merge_route_daily_stats(I.month_files(trips, "05_2023"), root)
    second = sorted(map(tuple, I.read_route_daily_stats(spark, root).collect()), key=repr)
    assert first == second


def test_monthly_round_trip_and_partial_rewrite(spark, odd, scratch):
    from transitflow.sources.csv_files import read_monthly, write_monthly

    trips = tables.trip_records(spark, odd)
    root = scratch + "/monthly"
    write_monthly(trips, root)
    back = read_monthly(spark, root).select(*RAW_COLUMNS)
    raw = trips.select(*RAW_COLUMNS)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    # Rewrite one month only: others keep their rows.
    one = trips.where(F.col("Date").between("2023-02-01", "2023-02-28")).limit(5)
    write_monthly(one, root)
    again = read_monthly(spark, root)
    assert again.where(F.col("year_month") == "2023-02").count() == 5
    others = again.where((F.col("year_month") != "2023-02") | F.col("year_month").isNull()).select(*RAW_COLUMNS)
    expected = raw.where(F.col("Date").isNull() | ~F.col("Date").between("2023-02-01", "2023-02-28"))
    assert others.exceptAll(expected).count() == 0 and expected.exceptAll(others).count() == 0


def test_export_keeps_empty_text_and_null_apart(spark, scratch):
    from transitflow.sources.csv_files import export_csv, read_export
    from transitflow.schema import TRIP_SCHEMA

    rows = [
        ("f.csv", None, "", None, " 08:15", "", 1, "Métro ", "x" * 300, None),
        ("f.csv", None, None, "Route_1", "7:05", "25:10", None, "a,b", 'q"t', -3),
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    export_csv(df, scratch + "/exp", single_file=True)
    assert len([f for f in os.listdir(scratch + "/exp") if f.endswith(".csv")]) == 1
    back = read_export(spark, scratch + "/exp")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


# Functions of this module run inside Spark tasks, where tests/ is not importable.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _local_executor(action, source, target):
    # Acts on files the test created in its own scratch folder.
    src = source.removeprefix("file:")
    if action == "archive":
        dst = target.removeprefix("file:")
        if not os.path.exists(src) and os.path.exists(dst):
            return "already_done"
        os.makedirs(os.path.dirname(dst), exist_ok=True)
        shutil.move(src, dst)
        return "archived"
    if not os.path.exists(src):
        return "already_done"
    os.remove(src)
    return "purged"


def test_retention_sweep_acts_on_local_files(spark, scratch):
    as_of = 1_700_000_000_000
    lake = scratch + "/lake"
    layout = [
        ("raw", "a.csv", 179, True),
        ("raw", "b.csv", 180, True),
        ("raw", "c/d.csv", 600, True),
        ("raw", "e.csv", 600, False),
        ("raw", "same.csv", 600, True),
        ("archive", "same.csv", 100, None),
        ("archive", "old.csv", 359, None),
        ("archive", "older.csv", 360, None),
        ("processed", "p.csv", 600, None),
    ]
    rows, ledger = [], []
    for zone, name, age_s, recorded in layout:
        path = f"{lake}/{zone}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("x\n")
        mtime = (as_of - age_s * 1000) / 1000
        os.utime(path, (mtime, mtime))
        rows.append((path, zone, name, False, 2, as_of - age_s * 1000))
        if recorded:
            ledger.append((name, 1, as_of - 10_000_000))
    listing = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    ledger_df = spark.createDataFrame(ledger, "name string, run_id bigint, processed_ms bigint")
    roots = RT.ZoneRoots(raw=lake + "/raw", archive=lake + "/archive")
    plan, statuses = RT.sweep(spark, listing, ledger_df, as_of, roots, scratch + "/sweep", _local_executor)
    actions = {(r.zone, r.name): r.action for r in plan.collect()}
    assert actions == {
        ("raw", "a.csv"): "keep",
        ("raw", "b.csv"): "archive",
        ("raw", "c/d.csv"): "archive",
        ("raw", "e.csv"): "keep",
        ("raw", "same.csv"): "skip_collision",
        ("archive", "same.csv"): "keep",
        ("archive", "old.csv"): "keep",
        ("archive", "older.csv"): "purge",
    }
    assert {r.status for r in statuses.collect()} == {"archived", "purged"}
    assert os.path.exists(f"{lake}/archive/b.csv") and os.path.exists(f"{lake}/archive/c/d.csv")
    assert not os.path.exists(f"{lake}/archive/older.csv")
    assert os.path.exists(f"{lake}/raw/same.csv") and os.path.exists(f"{lake}/raw/e.csv")
    # A retried sweep over the same saved plan changes nothing more.
    again = RT.apply_plan(spark, scratch + "/sweep/plan", roots, scratch + "/sweep/status2", _local_executor)
    assert {r.status for r in again.collect()} == {"already_done"}


def test_retention_refuses_paths_outside_zones(spark, scratch):
    roots = RT.ZoneRoots(raw=scratch + "/lake/raw", archive=scratch + "/lake/archive")
    assert roots.allows(scratch + "/lake/raw/x.csv")
    assert not roots.allows(scratch + "/lake/raw/../secret.csv")
    assert not roots.allows("/etc/passwd")


def test_dry_run_statuses_and_refusals(spark, scratch):
    as_of = 1_700_000_000_000
    rows = [
        (f"{scratch}/lake/raw/a.csv", "raw", "a.csv", False, 2, as_of - 600_000),
        (f"{scratch}/lake/archive/old.csv", "archive", "old.csv", False, 2, as_of - 600_000),
        (f"{scratch}/lake/raw/../escape.csv", "raw", "../escape.csv", False, 2, as_of - 600_000),
    ]
    listing = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    ledger = spark.createDataFrame([("a.csv", 1, 0), ("../escape.csv", 1, 0)], "name string, run_id bigint, processed_ms bigint")
    roots = RT.ZoneRoots(raw=f"{scratch}/lake/raw", archive=f"{scratch}/lake/archive")
    _, statuses = RT.sweep(spark, listing, ledger, as_of, roots, scratch + "/sweep")
    got = {r.name: r.status for r in statuses.collect()}
    assert got == {"a.csv": "would_archive", "old.csv": "would_purge", "../escape.csv": "refused"}
    assert os.path.exists(f"{scratch}") and not os.path.exists(f"{scratch}/lake")


def test_upsert_replaces_a_changed_delivery(spark, sf001, scratch):
    trips = tables.trip_records(spark, sf001)
    root = scratch + "/table"
    I.merge_route_daily_stats(trips, root)
    name = trips.select("source_file").first()[0]
    # A corrected delivery of one file: only its first route-day rows remain.
    one = trips.where(F.col("source_file") == name)
    corrected = one.orderBy(*one.columns).limit(10)
    I.merge_route_daily_stats(corrected, root)
    got = I.read_route_daily_stats(spark, root)
    expected = I.daily_contributions(trips.where(F.col("source_file") != name).unionByName(corrected))
    want = expected.groupBy("Route", "Date").agg(F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("files"))
    have = got.select("Route", "Date", "trips", "files")
    assert have.exceptAll(want).count() == 0 and want.exceptAll(have).count() == 0


def test_hot_month_is_written_by_many_tasks(spark, sf001, scratch):
    from transitflow.sources.csv_files import read_monthly, write_monthly

    # Every row moved into one month, as if one month held all the data.
    trips = tables.trip_records(spark, sf001).withColumn("Date", F.lit("2023-05-01").cast("date"))
    root = scratch + "/hot"
    write_monthly(trips, root)
    parts = [f for f in os.listdir(root + "/year_month=2023-05") if f.endswith(".csv")]
    assert len(parts) > 1
    assert read_monthly(spark, root).count() == trips.count()


def test_batch_run_ids_stay_below_stream_ids(spark):
    ledger = spark.createDataFrame([("a", 3, 0), ("b", I.STREAM_RUN_BASE + 7, 0)], "name string, run_id bigint, processed_ms bigint")
    assert I.next_run_id(ledger) == 4


def test_corrected_delivery_is_found_with_its_changed_lines(spark, scratch):
    from tests.test_planning import trip
    from transitflow.schema import TRIP_SCHEMA

    def file(name, days):
        return [(name, *trip(day=d)[1:]) for d in days]

    # "old" and its copy are corrected by "new"; "half" shares exactly half and is no version; "alone" has no entry.
    rows = file("old.csv", range(1, 11)) + file("copy.csv", range(1, 11)) + file("new.csv", range(3, 13)) + file("half.csv", range(8, 18))
    rows = spark.createDataFrame(rows + rows[:4] + file("alone.csv", [28]), TRIP_SCHEMA)
    listing = _listing(spark, {"old.csv": 5, "copy.csv": 5, "new.csv": 9, "half.csv": 20})
    output = I.Publication(scratch + "/latest")
    found = {tuple(r) for r in I.set_aside_resent_files(rows, listing, output).collect()}
    assert found == {("old.csv", "new.csv", 8, 2, 2), ("copy.csv", "new.csv", 8, 2, 2)}
    changes = spark.read.parquet(output.current(spark) + "/changes").where("source_file = 'old.csv'").collect()
    assert {(r.change, r.Date.day) for r in changes} == {("withdrawn", 1), ("withdrawn", 2), ("added", 11), ("added", 12)}
    left = spark.read.parquet(output.current(spark) + "/trips")
    assert {r.source_file for r in left.collect()} == {"new.csv", "half.csv", "alone.csv"} and left.count() == 21


def _listing(spark, files):
    return spark.createDataFrame([(f"/lake/raw/{n}", "raw", n, False, 10, ms) for n, ms in files.items()], MANIFEST_SCHEMA)


def test_sync_takes_new_and_changed_files_once(spark, sf001, scratch, monkeypatch):
    trips = tables.trip_records(spark, sf001)
    a, b, c = sorted(r[0] for r in trips.select("source_file").distinct().collect())[:3]
    ledger = spark.createDataFrame([], "name string, run_id bigint, processed_ms bigint")
    outputs = I.IngestOutputs(scratch + "/out")
    far = 9_000_000_000_000

    def run(files, rows):
        return {r.name: (r.action, r.trips) for r in I.sync_outputs(spark, _listing(spark, files), ledger, rows, outputs).collect()}

    size = {n: trips.where(F.col("source_file") == n).count() for n in (a, b, c)}
    # The second file is stamped far in the future, as by a storage clock that runs ahead.
    assert run({a: 5, b: far}, trips) == {a: ("new", size[a]), b: ("new", size[b])}
    assert run({a: 5, b: far}, trips) == {}
    before = I.read_enriched(spark, outputs).count()

    # A run that dies before its commit leaves the earlier outputs.
    with monkeypatch.context() as broken:
        broken.setattr(I.CommitLog, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run({a: 5, b: far + 1, c: 5}, trips)
    assert I.read_enriched(spark, outputs).count() == before == size[a] + size[b]

    # The changed file has no rows any more.
    assert run({a: 5, b: far + 1, c: 5}, trips.where(F.col("source_file") != b)) == {b: ("changed", 0), c: ("new", size[c])}
    found = I.read_enriched(spark, outputs)
    assert {r.batch_id: r["count"] for r in found.groupBy("batch_id").count().collect()} == {a: size[a], c: size[c]}
    assert I.read_ledger(spark, outputs).count() == 4


def test_compaction_keeps_what_is_visible(spark, sf001, scratch):
    trips = tables.trip_records(spark, sf001)
    names = sorted(r[0] for r in trips.select("source_file").distinct().collect())[:3]
    outputs = I.IngestOutputs(scratch + "/out")
    for run, name in enumerate([*names, names[0]], 1):
        I.process_batches(spark, I.table_loader(trips)([name]), outputs, run)
    rows, ledger = I.read_enriched(spark, outputs).count(), I.read_ledger(spark, outputs).count()
    I.compact_outputs(spark, outputs)
    assert outputs.log.current_files(spark).select("run").distinct().count() == 1
    assert (I.read_enriched(spark, outputs).count(), I.read_ledger(spark, outputs).count()) == (rows, ledger)
    # A run that started before the compaction and commits after it still counts.
    I.process_batches(spark, I.table_loader(trips)([names[1]]).limit(1), outputs, 5)
    left = trips.where(F.col("source_file").isin(names[0], names[2])).count()
    assert I.read_enriched(spark, outputs).count() == left + 1
