"""Jobs over real files: raw CSV reading, zone listings and an incremental run from disk."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from transitflow.plans.ingest import IngestOutputs, read_ledger, read_summaries, run_pending
from transitflow.sources.csv_files import infer_schema, read_trip_file, read_trips

HEADER = "Date,TransportType,Route,DepartureTime,ArrivalTime,Passengers,DepartureStation,ArrivalStation,Delay\n"


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(HEADER + "".join(line + "\n" for line in lines))


@pytest.fixture()
def lake(tmp_path):
    # A small made-up raw zone: two feeds, a re-delivered copy, a non-trip file.
    root = str(tmp_path / "lake")
    _write(f"{root}/raw/net1/DataOf_01_2024.csv", [
        "2024-01-01,Bus,Route_1,08:00,08:45,10,Station_1,Station_2,3",
        "2024-01-01,Bus,Route_1,08:00,08:45,10,Station_1,Station_2,3",
        "2024-01-02,Tram,Route_2,22:50,25:10,,Station_2,Station_1,25",
    ])
    _write(f"{root}/raw/net1/DataOf_02_2024.csv", ["2024-02-01,Metro,Route_1,7:05,ab:cd,40,Station_3,Station_3,0"])
    _write(f"{root}/raw/net2/DataOf_01_2024 (1).csv", ["2024-01-05,Train,Route_9,12:00,12:30,5,Station_9,Station_1,12"])
    with open(f"{root}/raw/notes.txt", "w") as fh:
        fh.write("not trips\n")
    os.makedirs(f"{root}/processed", exist_ok=True)
    return root


def test_read_trips_tags_relative_paths(spark, lake):
    df = read_trips(spark, f"{lake}/raw")
    ids = sorted({r.batch_id for r in df.collect()})
    assert ids == ["net1/DataOf_01_2024.csv", "net1/DataOf_02_2024.csv", "net2/DataOf_01_2024 (1).csv"]
    assert df.count() == 5
    one = read_trip_file(spark, f"{lake}/raw/net1/DataOf_01_2024.csv")
    assert one.where(F.col("Passengers").isNull()).count() == 1
    assert one.where(F.col("ArrivalTime") == "25:10").count() == 1


def test_infer_schema_of_one_file(spark, lake):
    types = {r.column_name: r.inferred_type for r in infer_schema(spark, f"{lake}/raw/net1/DataOf_01_2024.csv").collect()}
    assert types["Passengers"] == "int" and types["Route"] == "string"
    # 25:10 keeps the arrival clock as text.
    assert types["ArrivalTime"] == "string"
