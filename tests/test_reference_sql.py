"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import math

import duckdb
import numpy as np
import pytest

from isobar.plans import ensembles, forecast, grids, objects, sql

TABLES = ["hourly_points", "seasonal_points", "map_grid", "lake_objects", "places"]

CASES = {
    "forecast_catalog": (forecast.forecast_catalog, sql.FORECAST_CATALOG),
    "lowest_member": (forecast.lowest_member, sql.LOWEST_MEMBER),
    "latest_cycle": (forecast.latest_cycle, sql.LATEST_CYCLE),
    "newest_per_valid_time": (forecast.newest_per_valid_time, sql.NEWEST_PER_VALID_TIME),
    "valid_time": (forecast.valid_times, sql.VALID_TIMES),
    "wrap_longitude": (grids.wrap_longitude, sql.WRAPPED_LONGITUDES),
    "object_integrity": (objects.object_integrity, sql.OBJECT_INTEGRITY),
    "geofilter": (forecast.geofilter, sql.GEOFILTER_US48),
    "dataset_scan": (objects.dataset_scan, sql.HOURLY_SCAN),
    "infer_units": (grids.infer_units, sql.GRID_UNITS),
    "lineage": (objects.lineage, sql.LINEAGE),
    "ensemble_summary": (ensembles.ensemble_summary, sql.ENSEMBLE_SUMMARY),
    "forecast_revision": (ensembles.forecast_revision, sql.FORECAST_REVISION),
    "lead_time_error": (ensembles.lead_time_error, sql.LEAD_TIME_ERROR),
    "freeze_spells": (ensembles.freeze_spells, sql.FREEZE_SPELLS),
    "place_forecast": (ensembles.place_forecast, sql.PLACE_FORECAST),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.001/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, data_dir, name):
    job, query = CASES[name]
    df = job(spark, f"{data_dir}/sf0.001")
    got = _rows(df.collect())
    want = _rows(duck.execute(query).fetchall())
    assert len(got) == len(want)
    assert got == want


def test_common_grid_matches_reference_sql(spark, duck, data_dir):
    """Apart from the others, since interpolated values differ in their last digits."""
    keys = ["region", "valid_time", "latitude", "longitude"]
    got = ensembles.regrid_forecast(spark, f"{data_dir}/sf0.001").toPandas().sort_values(keys, ignore_index=True)
    want = duck.execute(sql.REGRID_FORECAST).df().sort_values(keys, ignore_index=True)
    assert len(got) == len(want) > 0
    assert all((got[k] == want[k]).all() for k in keys)
    assert np.allclose(got["value"], want["value"], rtol=0, atol=1e-9)
