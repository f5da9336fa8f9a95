"""Raw CSV readers: the landed tables written out as published files read back exactly."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from metroflux.functions import parse
from metroflux.sources import files
from metroflux.sources.tables import read_table
from tests.compare import rows_of

COLUMNS = ["ca", "unit", "scp", "station", "date_text", "time_text", "entries", "exits"]
HEADER = ["C/A", "UNIT", "SCP", "STATION", "DATE", "TIME", "ENTRIES", "EXITS"]


def _write_turnstile_files(spark, root: str, out: str) -> None:
    """One headerless CSV folder per weekly file, with the header line repeated inside (as merged files have)."""
    rows = read_table(spark, root, "turnstile_readings").filter(F.col("date_text") != "DATE")
    text = rows.select("source_file", *[F.col(c).cast("string").alias(c) for c in COLUMNS])
    header = text.select("source_file").distinct().select("source_file", *[F.lit(h).alias(c) for c, h in zip(COLUMNS, HEADER)])
    text.unionByName(header).write.partitionBy("source_file").csv(out)


def test_positional_scan_round_trips_and_drops_headers(spark, sf_root):
    out = os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "turnstile")
    _write_turnstile_files(spark, sf_root, out)
    back = files.scan_csv_positional(spark, out, {i: c for i, c in enumerate(COLUMNS)}, len(COLUMNS), {0: "c/a", 1: "UNIT"})
    back = back.withColumn("entries", F.col("entries").cast("long")).withColumn("exits", F.col("exits").cast("long"))
    want = read_table(spark, sf_root, "turnstile_readings").filter(F.col("date_text") != "DATE").select(*COLUMNS)
    assert rows_of(back) == rows_of(want)


def test_named_scan_matches_headers_loosely(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    # A made-up station file with padded, mixed-case header names.
    pd.DataFrame({" Station ID": [1, 2], "Stop Name ": ["Canal St", "Wall St"], "GTFS Latitude": [40.72, 40.71]}).to_csv(
        os.path.join(folder, "stations.csv"), index=False
    )
    df = files.scan_csv_named(spark, folder, ["station id", "stop name"])
    assert [tuple(r) for r in df.orderBy("station id").collect()] == [("1", "Canal St"), ("2", "Wall St")]


def test_files_with_another_column_order_are_refused(spark, tmp_path):
    for name, lines in {"a": "id,name\n1,Canal St\n", "b": "name,id\nBowery,4\n"}.items():
        (tmp_path / f"{name}.csv").write_text(lines)
    with pytest.raises(Exception, match="(?i)header"):
        files.scan_csv_named(spark, str(tmp_path), ["id", "name"]).collect()


def test_period_scan_reads_only_wanted_files(spark, sf_root):
    out = tempfile.mkdtemp(prefix="run-csv-")
    trips = read_table(spark, sf_root, "cab_trips").select("source_file", "pickup_datetime", "passenger_count")
    names = sorted(r[0] for r in trips.select("source_file").distinct().collect() if r[0].startswith("green"))[:3]
    for name in names:
        trips.filter(F.col("source_file") == name).drop("source_file").coalesce(1).write.option("header", True).csv(
            os.path.join(out, name)
        )
    months = [n[len("green_tripdata_") : -len(".csv")] for n in names] + ["2030-01"]
    got = files.scan_periods(
        spark,
        out,
        "green_tripdata_{period}.csv",
        months,
        lambda s, paths: files.scan_csv_named(s, paths, ["pickup_datetime", "passenger_count"]),
        r"green_tripdata_(\d{4}-\d{2})\.csv",
    )
    assert got.count() == trips.filter(F.col("source_file").isin(names)).count()
    assert {r.period for r in got.select("period").distinct().collect()} == set(months[:3])


def test_converters_and_partition_hook(spark, sf_root):
    raw = read_table(spark, sf_root, "fuel_prices")
    converted = files.apply_converters(raw, {"price_text": parse.to_number})
    assert dict(converted.dtypes)["price_text"] == "double"

    def upper(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(report_date=batch["report_date"].str.upper())

    hooked = files.apply_partitions(raw, upper, raw.schema)
    assert rows_of(hooked.select(F.lower("report_date"))) == rows_of(raw.select(F.lower("report_date")))
