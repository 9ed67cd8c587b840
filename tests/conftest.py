"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import pytest

from wayfare.session import build_session

TABLES = ["fare_taps", "station_codes", "route_stops", "bus_arrivals", "gps_cells",
          "gate_counts", "section_readings", "telemetry", "alerts", "reviews",
          "office_map", "feed_lines"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.sql.session.timeZone": "UTC"}
    session = build_session("local[8]", "wayfare-tests", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wayfare-ckpt-"))
    yield session


def duck_views(scale: str):
    import duckdb
    con = duckdb.connect()
    root = data_dir(scale)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_sf001():
    return duck_views("sf0.01")


@pytest.fixture(scope="session")
def duck_sf01():
    return duck_views("sf0.1")


@pytest.fixture(scope="session")
def duck_odd():
    if not os.path.isdir(data_dir("odd")):
        pytest.skip("no odd-rows copy of the tables next to the scale folders")
    return duck_views("odd")


def normalize(value):
    """Comparable form of a cell: floats and decimals rounded, times as text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        v = float(value)
        return None if math.isnan(v) else round(v, 6)
    if isinstance(value, int):
        return float(value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows, name=""):
    a, b = as_multiset(spark_rows), as_multiset(duck_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"{name}: {sum(a.values())} spark rows vs {sum(b.values())} sql rows;"
                             f"\n spark only: {only_a}\n sql only: {only_b}")
