"""Point-in-polygon against a brute-force test, and scalar functions on odd inputs."""

import datetime as dt

from pyspark.sql import functions as F

from isobar.functions import keys, times, units
from isobar.operators import shapes

SHAPES = "shape string, polygon int, rings array<array<struct<x double, y double>>>"


def _ring(pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def _inside_ring(px, py, ring):
    """Plain crossing-number test with the boundary reported separately."""
    on, odd = False, False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2) and (x2 - x1) * (py - y1) == (y2 - y1) * (px - x1):
            on = True
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return on, odd


def test_hole_island_and_edge_points(spark):
    shell = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
    hole = [(2, 2), (8, 2), (8, 8), (2, 8), (2, 2)]
    island = [(4, 4), (6, 4), (6, 6), (4, 6), (4, 4)]
    polys = spark.createDataFrame([("a", 0, [_ring(shell), _ring(hole)]), ("a", 1, [_ring(island)])], SHAPES)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate((x, y) for x in range(-1, 12) for y in range(-1, 12))]
    df = spark.createDataFrame(pts, "id int, x double, y double")
    got = {r.id for r in shapes.covering_shapes(df, shapes.polygon_edges(polys)).where("size(shapes) > 0").collect()}
    want = set()
    for i, x, y in pts:
        on_s, odd_s = _inside_ring(x, y, shell)
        on_h, odd_h = _inside_ring(x, y, hole)
        on_i, odd_i = _inside_ring(x, y, island)
        if ((on_s or odd_s) and not (odd_h and not on_h)) or on_i or odd_i:
            want.add(i)
    assert got == want
    assert any(x == 0 and y == 5 for i, x, y in pts if i in got)  # on the shell edge
    assert not any(x == 3 and y == 3 for i, x, y in pts if i in got)  # strictly in the hole


def test_forecast_instant_rejects_impossible_pairs(spark):
    rows = [(20261127, 30), (20261127, None), (20261131, 0), (20261127, 2400), (20261127, 1260), (None, 0), (99991231, 2359)]
    df = spark.createDataFrame(rows, "d int, t int").select(times.forecast_instant("d", "t").alias("ts"))
    got = [r.ts for r in df.collect()]
    assert got == [dt.datetime(2026, 11, 27, 0, 30), dt.datetime(2026, 11, 27), None, None, None, None, dt.datetime(9999, 12, 31, 23, 59)]


def test_time_labels_parse_and_format(spark):
    labels = ["2026-11-26T03:00:00-05:00", "2026/11/26 18:00", "2026-11-26 00:00:00Z", "tomorrow", " 2026-11-26T00:00", "2026-11/26 00:00"]
    df = spark.createDataFrame([(s,) for s in labels], "s string").select(times.parse_time_label("s").alias("i"))
    got = [r.i for r in df.collect()]
    assert got == [dt.datetime(2026, 11, 26, 8), dt.datetime(2026, 11, 26, 18), dt.datetime(2026, 11, 26), None, None, None]
    lab = spark.createDataFrame([(dt.datetime(2026, 11, 27, 0, 30),), (dt.datetime(2026, 11, 26, 18),)], "ts timestamp")
    assert [r[0] for r in lab.select(times.time_label("ts")).collect()] == ["Fri 27 Nov 2026 · 00:30Z", "Thu 26 Nov 2026 · 18Z"]


def test_units_and_keys(spark):
    df = spark.createDataFrame([(" °F",), ("degF",), ("ºc",), ("k ",), ("m/s",)], "u string").select(units.unit_code("u").alias("c"))
    assert [r.c for r in df.collect()] == ["F", None, "C", "K", None]
    conv = spark.createDataFrame([(32.0, "F")], "v double, c string").select(
        *[units.convert("v", "c", s).alias(s) for s in units.SCALES]
    ).first()
    assert abs(conv.F - 32) < 1e-9 and abs(conv.C) < 1e-9 and abs(conv.K - 273.15) < 1e-9
    paths = spark.createDataFrame(
        [("s3://b/x/param=2t/date=1/fcmonth=03/f.grib",), ("s3://b/x/param=2t/xfcmonth=3/f",), ("s3://b/y/fcmonth=3a/f",)], "p string"
    )
    got = paths.select(keys.region_path("p", "us48").alias("d"), keys.fcmonth_of("p").alias("m")).collect()
    assert got[0].d == "s3://b/x/param=2t/region=us48/date=1/fcmonth=03/f.grib" and got[0].m == 3
    assert got[1].m is None and got[2].m is None and got[2].d is None
    assert paths.select(keys.schema_key(keys.object_key("p")).alias("k")).first().k == "x/param=2t"
    assert F is not None


def test_pixel_coverage_equals_supersampling(spark):
    land = [[(0, 0), (9, 1), (8, 7), (1, 9), (0, 0)], [(3, 3), (6, 3), (6, 6), (3, 6), (3, 3)]]
    lake, other = [(1, 1), (2.5, 1), (2.5, 2.5), (1, 2.5), (1, 1)], [(7, 0), (10, 0), (10, 4), (7, 4), (7, 0)]
    polys = spark.createDataFrame([("land", 0, [_ring(r) for r in land]), ("lakes", 0, [_ring(lake)]), ("us48", 0, [_ring(other)]), ("europe", 0, [_ring(land[1])])], SHAPES)
    per_row, n = 16, 5
    ys = [(row, 2.0 * (row + (k + 0.5) / per_row)) for row in range(5) for k in range(per_row)]
    lines = spark.createDataFrame([(row, y, n, 0.0, 10.0) for row, y in ys], "row int, y double, n int, x0 double, x1 double")
    got = {(r.shape, r.row, r.col): r.share for r in shapes.pixel_coverage(lines, shapes.polygon_edges(polys), ["row"], ("land", "us48+europe")).collect()}
    inside = lambda x, y, ring: any(_inside_ring(x, y, ring))
    tests = {
        "land": lambda x, y: inside(x, y, land[0]) and not inside(x, y, land[1]) and not inside(x, y, lake),
        "us48+europe": lambda x, y: inside(x, y, other) or inside(x, y, land[1]),
    }
    assert len(got) == 2 * 25
    for (shape, row, col), share in got.items():
        samples = [tests[shape](2 * (col + (i + 0.5) / 64), y) for r, y in ys if r == row for i in range(64)]
        assert abs(share - sum(samples) / len(samples)) < 0.02, (shape, row, col)
