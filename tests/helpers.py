"""Comparison of Spark results with DuckDB statements of the same query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["trip_records", "zone_files", "file_ledger", "synth_requests", "mode_capacity", "vehicle_trips"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or (isinstance(v, type(pd.NA)) and v is pd.NA):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        # DuckDB hands dates to pandas as midnight timestamps.
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        return (2, f"{float(v):.9g}")
    return (3, str(v))


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, label: str = "") -> None:
    assert list(got.columns) == list(expected.columns), (label, list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), (label, len(g), len(e))
    for i, (rg, re_) in enumerate(zip(g, e)):
        if not all(same_value(a, b) for a, b in zip(rg, re_)):
            raise AssertionError(f"{label}: row {i} differs\n got {rg}\n exp {re_}")


def check_against_sql(spark_df, sql: str, data_dir: str, label: str = "") -> None:
    got = spark_df.toPandas()
    expected = duck(data_dir).execute(sql).fetchdf()
    assert_same(got, expected, label)
