"""Ingest plans, landing, change detection and streams over made-up objects."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from isobar import session
from isobar.plans import load, objects
from isobar.sources import datasets

WHOLE, CUT = b"GRIB made up for the test 7777", b"GRIB made up for the te"
HOURLY = f"{datasets.HOURLY.prefix}/date=20261104/cycle=00/steps=024-048-072/forecast.grib2"
RUNS = "run_id long, dataset string, logical_date timestamp, forecast_date string"


@pytest.fixture(scope="module")
def runs(spark):
    night = dt.datetime(2026, 11, 5, 2, tzinfo=dt.timezone.utc)  # still the 4th in New York
    return spark.createDataFrame(
        [
            (1, "ecmwf_hourly", night, None),
            (2, "ecmwf_seasonal", night, None),
            (3, "ecmwf_hourly", night, "2026-11-05"),
            (4, "ecmwf_hourly", None, None),
            (5, "ecmwf_seasonal", night, "20261102"),
            (6, "ecmwf_hourly", None, "20261104"),
        ],
        RUNS,
    )


def test_legacy_rows_and_ledger_keys_are_completed(spark):
    uri = "s3://lake/a/param=2t/fcmonth=03/x.grib"
    rows = spark.createDataFrame(
        [(uri, None, None, None), (uri, "kept", "europe", 5), (None, None, None, None)],
        "source_uri string, db_path string, region string, fcmonth int",
    )
    done = load.lead_month_from_keys(load.legacy_lineage(rows)).select("db_path", "region", "fcmonth").collect()
    moved = "s3://lake/a/param=2t/region=us48/fcmonth=03/x.grib"
    assert [tuple(r) for r in done] == [(moved, "us48", 3), ("kept", "europe", 5), (None, None, None)]
    ledger = spark.createDataFrame([(uri, "old", None), (moved, "new", None)], "db_path string, checksum string, seg string")
    assert [tuple(r) for r in load.legacy_ledger_keys(ledger).collect()] == [(moved, "new", None)]


def test_catalog_drops_all_named_tables_or_none(spark):
    place = session.new_work_dir(spark, "catalog")
    name = "made_" + place.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE {name} LOCATION '{place}'")
    for table in ("b", "a"):
        path = f"{place}-{table}"
        spark.range(3).write.parquet(path)
        spark.sql(f"CREATE TABLE {name}.{table} USING parquet LOCATION '{path}'")
    with pytest.raises(ValueError, match="no such tables"):
        objects.table_catalog(spark, name, ["a", "c"])
    assert [r["table_name"] for r in objects.table_catalog(spark, name).collect()] == ["a", "b"]
    assert [tuple(r) for r in objects.table_catalog(spark, name, ["a", "a"]).collect()] == [("a", "dropped")]
    assert [r["table_name"] for r in objects.table_catalog(spark, name).collect()] == ["b"]
    assert spark.read.parquet(f"{place}-a").count() == 3
