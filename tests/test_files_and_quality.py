"""Zone-listing and data-quality jobs against SQL statements of their results."""

from __future__ import annotations

import pytest

from helpers import check_against_sql
from transitflow.plans import quality as Q
from transitflow.plans import zones as Z

CASES = [
    (Z.list_zone_entries, Z.LIST_ZONE_ENTRIES_SQL),
    (Z.pending_files, Z.PENDING_FILES_SQL),
    (Z.archive_plan, Z.ARCHIVE_PLAN_SQL),
    (Z.purge_plan, Z.PURGE_PLAN_SQL),
    (Z.processed_name_map, Z.PROCESSED_NAME_MAP_SQL),
    (Z.zone_reconciliation, Z.ZONE_RECONCILIATION_SQL),
    (Z.zone_storage_usage, Z.ZONE_STORAGE_USAGE_SQL),
    (Z.file_arrival_lag, Z.FILE_ARRIVAL_LAG_SQL),
    (Z.feed_delivery_report, Z.FEED_DELIVERY_REPORT_SQL),
    (Q.validate_trip_rows, Q.VALIDATE_TRIP_ROWS_SQL),
    (Q.file_quality_report, Q.FILE_QUALITY_REPORT_SQL),
    (Q.dedupe_trip_rows, Q.DEDUPE_TRIP_ROWS_SQL),
    (Q.redelivered_files, Q.REDELIVERED_FILES_SQL),
    (Q.late_rows_report, Q.LATE_ROWS_REPORT_SQL),
    (Q.label_variants_report, Q.LABEL_VARIANTS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir, job.__name__)


def test_redelivered_copy_is_found(spark, sf001):
    pairs = Q.redelivered_files(spark, sf001).collect()
    assert pairs, "the raw zone holds one file delivered twice"
    for p in pairs:
        assert p.file_a < p.file_b


def test_infer_file_schema_types(spark, sf0001):
    out = Q.infer_file_schema(spark, sf0001)
    by_col = {}
    for r in out.collect():
        by_col.setdefault(r.column_name, set()).add(r.inferred_type)
    assert by_col["Date"] == {"date"}
    assert by_col["Passengers"] == {"int"}
    assert by_col["Route"] == {"string"}
    # Malformed clocks such as 'ab:cd' keep clocks as text in every file.
    assert by_col["DepartureTime"] <= {"string", "timestamp"}
    files = out.select("source_file").distinct().count()
    assert out.count() == files * 9


def test_feed_schema_drift_against_brute_force(spark, sf001):
    from collections import Counter

    types = [r.asDict() for r in Q.infer_file_schema(spark, sf001).collect()]
    expected = set()
    by_feed_col = {}
    for t in types:
        feed = t["source_file"].split("/")[0]
        by_feed_col.setdefault((feed, t["column_name"]), []).append(t)
    for (feed, col), rows in by_feed_col.items():
        counts = Counter(r["inferred_type"] for r in rows)
        usual = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        for r in rows:
            if r["inferred_type"] != usual:
                expected.add((feed, r["source_file"], col, r["inferred_type"], usual))
    got = {tuple(r) for r in Q.feed_schema_drift(spark, sf001).collect()}
    assert got == expected
