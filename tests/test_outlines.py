"""Polygons cut to a box: areas worked out by hand, and a comparison with dense sampling."""

import math
import random

import pytest

from isobar.operators import clipping, outlines

BOX = (0.0, 10.0, 0.0, 10.0)


def ring(*points):
    return [tuple(map(float, p)) for p in (*points, points[0])]


SQUARE = ring((2, 2), (8, 2), (8, 8), (2, 8))


@pytest.mark.parametrize("polygon, areas", [
    ([SQUARE], [36]),
    ([ring((0, 0), (10, 0), (10, 10), (0, 10))], [100]),
    ([ring((10, 2), (15, 2), (15, 8), (10, 8))], []),
    ([ring((5, 5), (15, 5), (15, 15), (5, 15))], [25]),
    ([ring((-5, -5), (15, -5), (15, 15), (-5, 15)), SQUARE], [64]),
    # A triangle with one corner outside, and a hole that the side cuts open.
    ([ring((0, 0), (20, 0), (0, 20))], [100]),
    ([ring((2, 2), (14, 2), (14, 8), (2, 8)), ring((8, 4), (12, 4), (12, 6), (8, 6))], [44]),
    # A comb whose teeth alone reach in, from beyond the east side.
    ([ring((8, 1), (12, 1), (12, 9), (8, 9), (8, 7), (11, 7), (11, 3), (8, 3))], [4, 4]),
    # A band around the corner, with only its ends inside: the corner stays out of it.
    ([ring((2, 9), (4, 9), (4, 12), (12, 12), (12, 4), (9, 4), (9, 2), (14, 2), (14, 14), (2, 14))], [2, 2]),
])
def test_areas_by_hand(polygon, areas):
    for turned in (polygon, [r[::-1] for r in polygon]):
        found = clipping.cut_to_box(turned, BOX)
        assert sorted(area for area, _ in found) == pytest.approx(areas)
        assert all(r[0] == r[-1] and all(0 <= c <= 10 for p in r for c in p) for _, rings in found for r in rings)
    if areas == [2, 2]:
        assert max(min(p) for _, rings in found for r in rings for p in r) < 9.5


def test_cut_stars_cover_the_same_points():
    rng = random.Random(8)
    for _ in range(40):
        x, y, n = rng.uniform(-2, 12), rng.uniform(-2, 12), rng.randint(5, 30)
        star = ring(*[(x + r * math.cos(2 * math.pi * i / n), y + r * math.sin(2 * math.pi * i / n)) for i in range(n) for r in [rng.uniform(2, 9)]])
        hole = ring(*[(x + math.cos(i), y + math.sin(i)) for i in range(6)])
        left = clipping.cut_to_box([star, hole], BOX)
        for _ in range(200):
            p = rng.uniform(0, 10), rng.uniform(0, 10)
            held = [sum(clipping.contains(r, p) for r in rings) % 2 for _, rings in left]
            assert sum(held) == (clipping.contains(star, p) and not clipping.contains(hole, p))


def test_countries_in_the_window(spark):
    box = lambda west, south, east, north: [[{"lon": float(a), "lat": float(b)} for a, b in ring((west, south), (east, south), (east, north), (west, north))]]
    rows = [
        ("AAA", "Europe", [box(50, 70, 70, 80), box(0, 40, 1, 41)]), ("BBB", "Europe", [box(-60, 0, -50, 10)]),
        ("TUR", "Asia", [box(30, 36, 40, 40)]), ("CCC", "Asia", [box(30, 36, 40, 40)]),
    ]
    table = spark.createDataFrame(rows, "country_code string, continent string, parts array<array<array<struct<lon: double, lat: double>>>>")
    found = {r.country_code: r for r in outlines.country_windows(table).collect()}
    assert set(found) == {"AAA", "TUR"} and found["TUR"].area == 40
    a = found["AAA"]
    assert a.area == pytest.approx(21) and (a.west, a.east, a.south, a.north) == (0, 60, 40, 72) and len(a.parts) == 2
    assert max(p.x for part in a.parts for r in part for p in r) == pytest.approx(6378137 * math.radians(60), abs=0.05)
    with pytest.raises(ValueError):
        outlines.country_windows(table.where("country_code = 'BBB'"))
