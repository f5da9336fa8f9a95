"""Shared fixtures: one local Spark session and DuckDB views of the feed tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the small
``odd`` copy comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

FEEDS = [
    "cab_trips", "turnstile_readings", "remote_units", "fare_reports", "link_speeds",
    "subway_stations", "taxi_zones", "road_links", "fuel_prices", "weather_daily",
]


def data_root(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("metroflux-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="metroflux-test-"))
    yield session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def root(request):
    return data_root(request.param)


@pytest.fixture(scope="session")
def sf_root():
    return data_root("sf0.01")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
