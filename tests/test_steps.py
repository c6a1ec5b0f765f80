"""Single-step jobs against SQL statements of their results."""

from __future__ import annotations

import pytest

from helpers import check_against_sql
from transitflow.plans import steps as S

CASES = [
    (S.repair_clock_overflow, S.REPAIR_CLOCK_OVERFLOW_SQL),
    (S.normalize_clock, S.NORMALIZE_CLOCK_SQL),
    (S.trip_duration, S.TRIP_DURATION_SQL),
    (S.date_parts, S.DATE_PARTS_SQL),
    (S.delay_class, S.DELAY_CATEGORY_SQL),
    (S.peak_label_global, S.PEAK_LABEL_GLOBAL_SQL),
    (S.peak_label_per_batch, S.PEAK_LABEL_PER_BATCH_SQL),
    (S.month_labels, S.MONTH_LABEL_SQL),
    (S.formatted_route_means, S.FORMAT_METRIC_SQL),
    (S.trip_count, S.TRIP_COUNT_SQL),
    (S.mean_passengers, S.MEAN_PASSENGERS_SQL),
    (S.route_mean_delay, S.ROUTE_MEAN_DELAY_SQL),
    (S.route_mean_passengers, S.ROUTE_MEAN_PASSENGERS_SQL),
    (S.route_trip_count, S.ROUTE_TRIP_COUNT_SQL),
    (S.csv_files, S.FILTER_CSV_FILES_SQL),
    (S.file_age, S.FILE_AGE_SQL),
    (S.next_file_batch, S.NEXT_FILE_BATCH_SQL),
    (S.calendar_days, S.CALENDAR_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_step_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir, job.__name__)


def test_write_enriched_equals_per_file_enrichment(spark, sf0001):
    from transitflow.plans.enrichment import ENRICH_TRIPS_PER_FILE_SQL

    check_against_sql(S.write_enriched(spark, sf0001), ENRICH_TRIPS_PER_FILE_SQL, sf0001, "write_enriched")


def test_feed_twins_mirror_each_feed(spark, sf001):
    from helpers import duck

    twins = {r.request_id: r for r in S.feed_twin_requests(spark, sf001).collect()}
    rows = duck(sf001).execute(
        """SELECT split_part(source_file, '/', 1), min(Date), max(Date), count(*),
                  count(DISTINCT Route), count(DISTINCT DepartureStation)
           FROM trip_records WHERE Date IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert set(twins) == {r[0] for r in rows}
    for feed, lo, hi, n, routes, stations in rows:
        t = twins[feed]
        days = (hi - lo).days + 1
        assert (t.start_date, t.end_date) == (lo, hi)
        assert t.trips_per_day >= 1 and abs(t.trips_per_day - max(1.0, n / days)) <= 0.5 + 1e-9
        assert (t.routes, t.stations) == (routes, stations)
        assert set(t.modes) <= {"Bus", "Train", "Tram", "Metro"} and t.modes
