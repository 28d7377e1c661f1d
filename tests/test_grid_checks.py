"""Input rules, axis lattices, extents and dense rasters of small grids worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from isobar.operators import grid

NOON = "2026-11-05 12:00"
SCHEMA = "grid_name string, valid_time string, latitude double, longitude double, temperature double"


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_each_broken_rule_is_counted(spark):
    rows = _rows(
        spark,
        ("good", NOON, 0.0, 0.0, 1.0),
        ("good", NOON, 0.0, 10.0, None),
        ("bad", "tomorrow", 0.0, 0.0, 1.0),
        ("bad", NOON, 86.0, 0.0, 1e39),
        ("bad", NOON, None, 0.0, float("nan")),
        ("bad", NOON, 5.0, 360.0, 2.0),
        # One cell three times: other notations of its time and longitude.
        ("bad", "2026-11-05T12:00:00Z", 5.0, 190.0, 3.0),
        ("bad", "2026/11/05 14:00+02:00", 5.0, -170.0, 3.0),
        ("bad", NOON, 5.0, 190.0, 3.0),
    )
    found = {r["grid_name"]: r for r in grid.validate_grid(rows).collect()}
    counts = ["rows", "bad_time", "bad_lat", "bad_lon", "finite", "overflow", "duplicates", "ok"]
    assert [found["good"][c] for c in counts] == [2, 0, 0, 0, 1, 0, 0, True]
    assert [found["bad"][c] for c in counts] == [7, 1, 2, 1, 6, 1, 1, False]
    repeated = grid.duplicate_cells(rows).first()
    assert (repeated["grid_name"], repeated["wrapped_longitude"], repeated["n"]) == ("bad", -170.0, 3)


@pytest.mark.parametrize("label", ["2026-11-05 12:00\n", "2026-02-30 12:00", "2026-11/05 12:00", "2026-11-05 24:00", "2026-11-05 12:00+19:00", " 2026-11-05 12:00", ""])
def test_labels_that_are_no_times(spark, label):
    rows = grid.with_instant(_rows(spark, ("g", label, 0.0, 0.0, 1.0)))
    assert rows.first()["instant"] is None


def test_lattices_of_even_axes_and_of_tiles(spark):
    # Longitudes 357, 358 and 1 are -3, -2 and 1: a lattice of one degree with a gap.
    rows = _rows(spark, *[("g", NOON, lat, lon, 1.0) for lat in (10.0, 12.0, 14.0) for lon in (357.0, 358.0, 1.0)])
    spacing = {r["axis"]: r for r in grid.grid_spacing(rows).collect()}
    assert (spacing["latitude"]["n"], spacing["latitude"]["spacing"], spacing["latitude"]["regular"]) == (3, 2.0, True)
    assert (spacing["longitude"]["spacing"], spacing["longitude"]["regular"]) == (2.0, False)
    gaps = {r["axis"]: r for r in grid.grid_gaps(rows).collect()}
    assert (gaps["longitude"]["spacing"], gaps["longitude"]["cells"], gaps["longitude"]["ok"]) == (1.0, 5, True)

    single = _rows(spark, ("one", NOON, 10.0, 0.0, 1.0), ("one", NOON, 10.0, 1.0, 1.0))
    lat = grid.grid_gaps(single).filter("axis = 'latitude'").first()
    assert (lat["n"], lat["cells"], lat["spacing"], lat["ok"]) == (1, 1, None, False)
