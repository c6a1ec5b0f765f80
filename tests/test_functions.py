"""Column helpers: relative paths, month names in file names, draws, month labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from transitflow.functions.labels import file_month_start, month_label, year_month
from transitflow.sources.csv_files import relative_to, root_key


def test_relative_paths_decode_uri_escapes(spark):
    uris = [
        ("file:/lake/raw/net1/DataOf_01_2024%20(1).csv",),
        ("file:/lake/raw/a+b/c%2Bd.csv",),
        ("s3a://bucket/lake/raw/x.csv",),
        ("file:/elsewhere/x.csv",),
    ]
    df = spark.createDataFrame(uris, "p string")
    got = [r.r for r in df.select(relative_to(F.col("p"), "file:/lake/raw/").alias("r")).collect()]
    assert got[:2] == ["net1/DataOf_01_2024 (1).csv", "a+b/c+d.csv"]
    assert got[3] is None
    assert root_key("s3a://bucket/lake/raw/") == "/lake/raw"
    s3 = df.select(relative_to(F.col("p"), "s3a://bucket/lake/raw").alias("r")).collect()[2].r
    assert s3 == "x.csv"


def test_month_from_file_names(spark):
    names = ["net1/DataOf_03_2024.csv", "DataOf_13_2024.csv", "notes.txt", "f/DataOf_12_2023 (1).csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.m for r in df.select(file_month_start("n").alias("m")).collect()]
    assert got == [dt.date(2024, 3, 1), None, None, dt.date(2023, 12, 1)]


def test_month_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (None,)], "d date")
    got = df.select(year_month("d").alias("a"), month_label("d").alias("b")).collect()
    assert (got[0].a, got[0].b) == ("2024-02", "02_2024") and got[1].a is None
