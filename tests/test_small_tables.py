"""Jobs over a folder of tables, on tables small enough to work out the answers by hand.

All objects and observations here are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F
from test_grib_and_load import KEY, encode

from isobar.functions import geo
from isobar.operators import grid, shapes
from isobar.plans import grids, load, maps, objects
from isobar.sources import datasets
from isobar.sources.store import ForecastStore


def box(west, south, east, north):
    """A closed ring in Web Mercator metres around a box in degrees."""
    x = lambda lon: 6378137 * math.radians(lon)
    y = lambda lat: 6378137 * math.asinh(math.tan(math.radians(lat)))
    return [{"x": x(a), "y": y(b)} for a, b in ((west, south), (east, south), (east, north), (west, north), (west, south))]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A 3 x 3 grid without its middle cell, footprints around it, probes and places."""
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    cells = [("g", "2026-11-26 00:00", 10.0 + i, 20.0 + j, 10.0 * i + j, " °C") for i in range(3) for j in range(3) if (i, j) != (1, 1)]
    write("map_grid", cells, "grid_name string, valid_time string, latitude double, longitude double, temperature double, units string")
    write("region_shapes", [
        ("us48", 0, [box(19.5, 9.5, 21.5, 11.5)]), ("europe", 0, [box(21.6, 11.6, 23, 13)]),
        ("land", 0, [box(19, 9, 23, 13)]), ("lakes", 0, [box(21.9, 9.9, 22.1, 10.1)]),
    ], "shape string, polygon int, rings array<array<struct<x double, y double>>>")
    write("probe_points", [
        (1, "g", "2026-11-26 00:00", 10.0, 22.0), (2, "g", "2026-11-26 00:00", 11.0, 21.0), (3, "g", "2026-11-26 00:00", None, 21.0),
        (4, "g", "2026-11-26 00:00", 12.1, 20.4), (5, "g", "2026-11-27 00:00", 10.0, 20.0), (6, "g", "2026-11-26 00:00", 10.0, 23.0),
    ], "probe_id long, grid_name string, valid_time string, latitude double, longitude double")
    inside, outside = box(20, 10, 21, 11)[0], box(22, 12, 23, 13)[0]
    write("places", [(1, "us48", "Aby", inside["x"], inside["y"]), (2, "us48", "Bex", outside["x"], outside["y"])], "place_id long, shape string, name string, x double, y double")
    listed = [("s3://b/" + KEY, encode([1.0] * 12) + encode([2.0] * 12) + encode([3.0] * 12)), ("s3://b/" + KEY + ".index", b"{}"),
              ("s3://b/" + KEY.replace("forecast.grib2", "LATE.GRIB"), b"GRIB"), ("s3://b/" + KEY.replace("type=pf", "type=cf"), b"GRIB7777")]
    write("lake_objects", [(p, None, len(c), bytearray(c)) for p, c in listed], datasets.LAKE_OBJECT_SCHEMA)
    rows = [(20261101, 1.5, 41.0, 260.0, "us48"), (20261102, 2.5, 24.0, -125.0, None), (20261103, None, 50.1, 260.0, "us48"), (20261103, 9.0, 30.0, 294.5, "europe")]
    hourly = spark.createDataFrame(rows, "dataDate int, value double, latitude double, longitude double, region string")
    datasets.to_forecast_schema(hourly.withColumn("source_uri", F.lit("s3://b/" + KEY))).write.parquet(f"{folder}/hourly_points.parquet")
    datasets.to_forecast_schema(hourly.limit(0)).write.parquet(f"{folder}/seasonal_points.parquet")
    return folder


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_preview_counts_messages(spark, root):
    preview = objects.message_preview(spark, root, 2)
    assert found(preview.groupBy("message").count(), "message", "count") == [(0, 12), (1, 12)]
    with pytest.raises(ValueError):
        objects.message_preview(spark, root, 0)


def test_stored_rows_by_dataset_box_and_query(spark, root):
    assert objects.dataset_scan(spark, root).count() == 4
    with pytest.raises(ValueError):
        objects.dataset_scan(spark, root, "ecmwf_daily")
    projected = objects.schema_project(spark, root)
    assert projected.columns == list(datasets.HOURLY.columns) and projected.count() == 4
    rows = datasets.read_forecast_table(spark, root, "hourly_points")
    kept = rows.filter(geo.in_box("latitude", geo.wrap_longitude("longitude"), geo.load_region_box("us48")))
    # Corners count, and stored longitudes stay as they are.
    assert found(kept, "dataDate", "longitude") == [(20261101, 260.0), (20261102, -125.0)]
    report = found(objects.sql_report(spark, root, 20261103), "dataset", "region", "n", "low", "high")
    assert report == [("ecmwf_hourly", "europe", 1, 9.0, 9.0), ("ecmwf_hourly", "us48", 1, None, None)]
    assert objects.sql_query(spark, "SELECT ? + ? AS n", [1, 2]).first().n == 3


def test_columns_are_found_by_name(spark, root):
    got = found(grids.infer_grid(spark, root), "table_name", "lat_col", "lon_col", "time_col", "raw", "error")
    assert got == [("hourly_points", "latitude", "longitude", None, True, False), ("map_grid", "latitude", "longitude", "valid_time", False, False),
                   ("seasonal_points", "latitude", "longitude", None, True, True)]
    other = spark.createDataFrame([(1.0, 2.0, "x", 3.0)], "lat double, lon double, timestamp string, t double")
    assert found(grid.infer_columns(other, "o", "t"), "lat_col", "lon_col", "time_col", "error") == [("lat", "lon", "timestamp", False)]


def test_regions_crop_by_any_of_their_boxes(spark):
    points = spark.createDataFrame([(40.0, 240.0), (50.0, 10.0), (50.0, 50.0), (0.0, 0.0)], "latitude double, longitude double")
    assert found(grid.crop_regions(points, [" CONUS", "euro"]), "latitude", "longitude") == [(40.0, 240.0), (50.0, 10.0)]
    assert grid.crop_regions(points, "europe").count() == 2


def test_units_of_a_grid_are_its_one_label(spark):
    rows = [("a", " °F"), ("a", "°F "), ("a", None), ("b", "K"), ("b", "k"), ("c", " "), ("c", None)]
    got = grid.infer_units(spark.createDataFrame(rows, "grid_name string, units string"))
    one = {r.grid_name: r.units for r in got.collect()}
    assert one["a"] == "°F" and not one["c"] and one["b"] != "K" and one["b"] != "k"


def test_masks_ranges_and_footprints(spark, root):
    mask = found(maps.region_mask(spark, root).where("shape = 'us48'"), "latitude", "longitude")
    assert mask == [(10.0, 20.0), (10.0, 21.0), (11.0, 20.0), (11.0, 21.0)]
    ranges = {r[0]: r[1:] for r in found(maps.masked_range(spark, root), "shape", "low", "high", "error")}
    assert ranges == {"us48": (0.0, 10.0, False), "europe": (22.0, 22.0, False), "land": (0.0, 22.0, False), "none": (0.0, 22.0, False)}
    composed = maps.compose_footprints(spark, root).groupBy("footprint").count()
    # The lake takes one cell from the land; no cell lies in the euro window.
    assert found(composed, "footprint", "count") == [("land", 8), ("us48+europe", 5)]
    assert found(maps.places_in_region(spark, root), "name", "inside") == [("Aby", True), ("Bex", False)]
    with pytest.raises(ValueError):
        maps.places_in_region(spark, root, ["Cul"])


def test_boundaries_keep_ring_and_vertex_order(spark, root):
    rows = found(maps.boundary_table(spark, root).where("shape = 'us48'").orderBy("vertex"), "ring", "vertex", "x")
    west, east = (round(6378137 * math.radians(lon), 1) for lon in (19.5, 21.5))
    assert rows == [(0, 0, west), (0, 1, east), (0, 2, east), (0, 3, west), (0, 4, west)]
    open_ring = spark.createDataFrame([("a", 0, [box(0, 0, 1, 1)[:-1]])], "shape string, polygon int, rings array<array<struct<x double, y double>>>")
    assert shapes.boundary_vertices(open_ring).count() == 0 and shapes.ring_errors(open_ring).count() == 1


def test_probes_read_the_cell_below_them(spark, root):
    got = {r.probe_id: (r.value, r.reading) for r in maps.point_lookup(spark, root).collect()}
    nothing = (None, "No data")
    assert got == {1: (2.0, "2.0 °C"), 2: nothing, 3: nothing, 4: (20.0, "20.0 °C"), 5: nothing, 6: nothing}


def test_late_columns_join_an_old_table(spark, tmp_path):
    store = ForecastStore(spark, str(tmp_path / "old"))
    store.create(spark.createDataFrame([(1, "K")], "dataDate int, units string"), columns=list(datasets.ORIGINAL_COLUMNS))
    assert store.table().columns == [c for c in datasets.FORECAST_COLUMNS if c in datasets.ORIGINAL_COLUMNS]
    load.evolve_schema(store)
    number = store.current().number
    load.evolve_schema(store)
    assert store.current().number == number and store.table().columns == list(datasets.FORECAST_COLUMNS)
    load.append_by_name(store, spark.createDataFrame([(2,)], "dataDate int"), "europe")
    assert found(store.table(), "dataDate", "units", "region") == [(1, "K", None), (2, None, "europe")]


def test_unions_fill_and_widen(spark):
    one, other = spark.createDataFrame([(1, "a")], "n int, s string"), spark.createDataFrame([(2.5, True)], "n double, b boolean")
    both = datasets.union_relaxed(one, other)
    assert found(both, "n", "s", "b") == [(1.0, "a", None), (2.5, None, True)] and dict(both.dtypes)["n"] == "double"
