"""Large tables are not shuffled to meet a small table of their files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from transitflow.functions.joins import sent_if_small
from transitflow.operators.enrich import with_peak_label
from transitflow.sources.csv_files import relative_to


@pytest.fixture()
def nothing_looks_small(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_peak_labels_by_file_do_not_shuffle_the_trips(spark, tmp_path, nothing_looks_small):
    spark.createDataFrame([("a", 1), ("a", 3), ("b", 9), (None, 2)], "batch_id string, Passengers int").write.parquet(f"{tmp_path}/trips")
    labelled = with_peak_label(spark.read.parquet(f"{tmp_path}/trips"), by=["batch_id"])
    assert "BroadcastHashJoin" in plan(labelled) and "SortMergeJoin" not in plan(labelled)
    assert labelled.count() == 4 and labelled.select("peakHours").distinct().count() == 2


def test_more_rows_than_allowed_are_left_to_spark(spark, nothing_looks_small):
    left, right = spark.range(9), spark.range(5)
    assert "BroadcastHashJoin" in plan(left.join(sent_if_small(right, 5), "id"))
    assert "BroadcastHashJoin" not in plan(left.join(sent_if_small(right, 4), "id"))


def test_paths_are_decoded_where_needed(spark):
    paths = {"file:/z/raw/a/b.csv": "a/b.csv", "file:/z/raw/a+b.csv": "a+b.csv", "file:/z/raw/a%20+%25.csv": "a +%.csv", "file:/y/b.csv": None}
    rows = spark.createDataFrame([(p,) for p in paths], "path string").select("path", relative_to(F.col("path"), "/z/raw").alias("name"))
    assert {r.path: r.name for r in rows.collect()} == paths
