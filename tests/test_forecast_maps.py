"""The forecast map's frames, the regional outlook and outline selection on hand-worked input."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from isobar.functions import geo
from isobar.operators import ensemble, outlines, shapes
from isobar.sources.datasets import FORECAST_SCHEMA

SHAPES = "shape string, polygon int, rings array<array<struct<x double, y double>>>"


def _footprint(name, south, north, west, east):
    def at(lat, lon):
        return {"x": geo.EARTH_RADIUS * math.radians(lon), "y": geo.EARTH_RADIUS * math.asinh(math.tan(math.radians(lat)))}

    return (name, 0, [[at(south, west), at(south, east), at(north, east), at(north, west), at(south, west)]])


def _row(day, valid_day, lat, lon, value, source="a", member=1, region="us48"):
    values = {
        "dataDate": 20261100 + day, "dataTime": 0, "validityDate": 20261100 + valid_day, "validityTime": 0, "message": 0,
        "latitude": float(lat), "longitude": float(lon), "value": value, "units": "K", "perturbationNumber": member,
        "region": region, "source_uri": source,
    }
    return tuple(values.get(f.name) for f in FORECAST_SCHEMA.fields)


@pytest.fixture(scope="module")
def footprints(spark):
    # us48 leaves out the column at 97 W.
    return spark.createDataFrame([_footprint("us48", 39, 42, -101, -97.5), _footprint("europe", 47, 50, 3, 6)], SHAPES)


def test_outlook_weighs_cells_by_area_and_ranges_over_members(spark, footprints):
    rows = [_row(1, 2, 40, -99, 10.0), _row(1, 2, 41, -99, 20.0), _row(1, 2, 40, -97, 999.0), _row(1, 2, 40, -99, 12.0, member=None)]
    rows += [_row(0, 2, 40, -99, -50.0), _row(1, 3, 40, -97, 5.0)]
    table = ensemble.region_rows(spark.createDataFrame(rows * 2, FORECAST_SCHEMA))
    first, second = ensemble.outlook(table, shapes.polygon_edges(footprints)).orderBy("valid_time").collect()
    a, b = math.cos(math.radians(40)), math.cos(math.radians(41))
    weighted = (10 * a + 20 * b) / (a + b)
    assert (first.members, first.cycle, first.low) == (2, dt.datetime(2026, 11, 1), 12.0)
    assert first.high == pytest.approx(weighted) and first.mean == pytest.approx((weighted + 12) / 2)
    assert (second.members, second.mean, second.low, second.high) == (0, None, None, None)


def _square(lat, lon, side):
    ring = [(lon, lat), (lon + side, lat), (lon + side, lat + side), (lon, lat + side), (lon, lat)]
    return [[{"lon": float(x), "lat": float(y)} for x, y in ring]]


def test_outlines_of_regions_and_their_surroundings(spark):
    parts = "parts array<array<array<struct<lon double, lat double>>>>"
    # Invented state codes.
    codes = [(f"S{i}", f"{i:02d}") for i in range(1, 50)] + [("AK", "02"), ("HI", "15"), ("T1", "60")]
    states = spark.createDataFrame([(c, f, [_square(30, -100, 1)]) for c, f in codes], f"state_code string, fips string, {parts}")
    countries = spark.createDataFrame([
        ("AAA", "Europe", [_square(50, 5, 2), _square(4, -53, 1), _square(50, 9, 0.1)]),
        ("TUR", "Asia", [_square(38, 30, 2)]),
        ("USA", "North America", [_square(35, -100, 3), _square(60, -150, 3)]),
    ], f"country_code string, continent string, {parts}")
    found = outlines.region_outlines(states, countries)
    got = {(r.region, r.role, r.code, r.part): round(r.area_deg2, 6) for r in found.where("code NOT LIKE 'S%'").collect()}
    assert got == {
        ("europe", "region", "AAA", 0): 4.0, ("europe", "region", "AAA", 2): 0.01, ("europe", "region", "TUR", 0): 4.0,
        ("us48", "context", "AAA", 0): 4.0, ("us48", "context", "AAA", 1): 1.0, ("us48", "context", "TUR", 0): 4.0,
        ("us48", "context", "USA", 1): 9.0,
    }
    assert found.where("code LIKE 'S%'").count() == 49
    with pytest.raises(ValueError, match="49 contiguous states, found 48"):
        outlines.region_outlines(states.where(F.col("state_code") != "S7"), countries)
