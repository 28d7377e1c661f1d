"""Region footprints: boundary tables and exact point-in-polygon membership.

Footprints are polygons in Web Mercator metres (ring 0 the shell, the rest holes).
Membership is computed on scanlines: each distinct y is joined to the polygon edges
that span it, through a y-band equi-join, and what lies inside on that line is worked out
once, as a few sorted stretches. A point then only looks for a stretch that holds it, and
a pixel adds up the lengths that it shares with them. The boundary counts as inside a
shell and as outside a hole's interior.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isobar import session
from isobar.functions import geo
from isobar.functions.geo import EARTH_RADIUS
from isobar.operators.common import spread

# Height of the y-bands used to pair point rows with polygon edges, in metres.
BAND_METRES = 100_000.0


def distinct_polygons(shapes: DataFrame) -> DataFrame:
    """One row per (shape, polygon); repeated copies of a polygon collapse."""
    return shapes.dropDuplicates(["shape", "polygon"])


def boundary_vertices(shapes: DataFrame) -> DataFrame:
    """One row per ring vertex (closing vertex included), rounded to 0.1 m.

    Polygons with a ring of fewer than four vertices, or a ring that does not
    close, are left out; :func:`ring_errors` names them.
    """
    rings = distinct_polygons(shapes).select("shape", "polygon", F.posexplode("rings").alias("ring", "pts"))
    bad = ring_errors(shapes).select("shape", "polygon")
    rings = rings.join(bad, ["shape", "polygon"], "left_anti")
    verts = rings.select("shape", "polygon", "ring", F.posexplode("pts").alias("vertex", "p"))
    return verts.select(
        "shape", "polygon", F.col("ring").cast("int"), F.col("vertex").cast("int"),
        F.bround("p.x", 1).alias("x"), F.bround("p.y", 1).alias("y"),
    )


def ring_errors(shapes: DataFrame) -> DataFrame:
    """Polygons with a ring of fewer than four vertices or an unclosed ring."""
    rings = distinct_polygons(shapes).select("shape", "polygon", F.posexplode("rings").alias("ring", "pts"))
    first, last = F.element_at("pts", 1), F.element_at("pts", -1)
    broken = (F.size("pts") < 4) | (first.x != last.x) | (first.y != last.y)
    return rings.filter(broken).select("shape", "polygon", "ring").distinct()


def polygon_edges(shapes: DataFrame) -> DataFrame:
    """One row per ring edge: (shape, polygon, ring, x1, y1, x2, y2)."""
    rings = distinct_polygons(shapes).select("shape", "polygon", F.posexplode("rings").alias("ring", "pts"))
    n = F.size("pts")
    pairs = F.arrays_zip(F.slice("pts", 1, n - 1).alias("a"), F.slice("pts", 2, n - 1).alias("b"))
    edges = rings.filter(n >= 2).select("shape", "polygon", "ring", F.explode(pairs).alias("e"))
    return edges.select(
        "shape", "polygon", "ring",
        F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
        F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"),
    )


def _band(y: Column) -> Column:
    return F.floor(y / F.lit(BAND_METRES)).cast("long")


def _edge_bands(edges: DataFrame) -> DataFrame:
    lo, hi = F.least("y1", "y2"), F.greatest("y1", "y2")
    return edges.withColumns({"ymin": lo, "ymax": hi}).withColumn(
        "band", F.explode(F.sequence(_band(F.col("ymin")), _band(F.col("ymax"))))
    )


def _held(x: np.ndarray, a: np.ndarray, b: np.ndarray, crosses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each x lies inside a ring by parity of its crossings, and whether it lies on the ring."""
    right = np.sort(a[crosses])
    odd = (len(right) - np.searchsorted(right, x, side="right")) % 2 == 1
    on = np.searchsorted(np.sort(a), x, side="right") > np.searchsorted(np.sort(b), x, side="left")
    return odd, on


def _footprint(name: str, inside: dict[str, np.ndarray], x: np.ndarray, y: float) -> np.ndarray:
    """Where a named footprint lies, from where its shapes do."""
    nowhere = np.zeros(len(x), dtype=bool)
    if "+" in name:
        return reduce(or_, [_footprint(part, inside, x, y) for part in name.split("+")])
    if name == "land":
        return inside.get("land", nowhere) & ~inside.get("lakes", nowhere)
    if name == "euro":
        (west, east), (south, north) = _euro_metres()
        return inside.get("europe", nowhere) & (x >= west) & (x <= east) & (south <= y <= north)
    return inside.get(name, nowhere)


def _euro_metres() -> tuple[tuple[float, float], tuple[float, float]]:
    south, north, west, east = EURO_BOX
    up = [EARTH_RADIUS * math.asinh(math.tan(math.radians(latitude))) for latitude in (south, north)]
    return tuple(EARTH_RADIUS * math.radians(longitude) for longitude in (west, east)), tuple(up)


def line_stretches(y: float, edges: dict[str, np.ndarray], footprints: Sequence[str] | None) -> list[dict]:
    """What lies inside on one line: stretches of each shape, or of each named footprint.

    Between two neighbouring ends of edges nothing changes, so each end and each gap is
    tested once.
    """
    ends = [edges["a"], edges["b"], *([np.array(_euro_metres()[0])] if footprints else [])]
    ends = np.unique(np.concatenate(ends))
    x = np.empty(2 * len(ends) - 1)
    x[::2], x[1::2] = ends, (ends[:-1] + ends[1:]) / 2
    inside: dict[str, np.ndarray] = {}
    keys = np.stack([edges["polygon"], edges["ring"]])
    for shape in np.unique(edges["shape"]):
        own = edges["shape"] == shape
        found = np.zeros(len(x), dtype=bool)
        for polygon in np.unique(keys[0, own]):
            shell, hole = np.zeros(len(x), dtype=bool), np.zeros(len(x), dtype=bool)
            for ring in np.unique(keys[1, own & (keys[0] == polygon)]):
                rows = own & (keys[0] == polygon) & (keys[1] == ring)
                odd, on = _held(x, edges["a"][rows], edges["b"][rows], edges["crosses"][rows])
                if ring:
                    hole |= odd & ~on
                else:
                    shell |= odd | on
            found |= shell & ~hole
        inside[str(shape)] = found
    named = inside if footprints is None else {name: _footprint(name, inside, x, y) for name in footprints}
    out = []
    for name, held in named.items():
        turns = np.flatnonzero(np.diff(np.concatenate(([0], held.astype(np.int8), [0]))))
        for first, last in zip(turns[::2].tolist(), (turns[1::2] - 1).tolist()):
            # Even places are ends of edges, odd ones the gaps between them.
            out.append({
                "shape": name, "low": float(ends[first // 2]), "high": float(ends[(last + 1) // 2]),
                "with_low": first % 2 == 0, "with_high": last % 2 == 0,
            })
    return out


STRETCHES = "array<struct<shape: string, low: double, high: double, with_low: boolean, with_high: boolean>>"


def scanlines(ys: DataFrame, edges: DataFrame, footprints: Sequence[str] | None = None) -> DataFrame:
    """For each distinct ``y`` that meets a polygon, the ``stretches`` that lie inside on that line."""
    rows = ys.select("y").distinct().withColumn("band", _band(F.col("y")))
    spans = rows.join(_edge_bands(edges), "band").filter((F.col("ymin") <= F.col("y")) & (F.col("y") <= F.col("ymax")))
    flat = F.col("y1") == F.col("y2")
    at = F.col("x1") + (F.col("y") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    edge = F.struct(
        "shape", F.col("polygon").cast("int").alias("polygon"), F.col("ring").cast("int").alias("ring"),
        F.when(flat, F.least("x1", "x2")).otherwise(at).alias("a"),
        F.when(flat, F.greatest("x1", "x2")).otherwise(at).alias("b"),
        (~flat & ((F.col("y1") > F.col("y")) != (F.col("y2") > F.col("y")))).alias("crosses"),
    )
    lines = spans.groupBy("y").agg(F.collect_list(edge).alias("edges"))
    session.ship_by_value(sys.modules[__name__])
    schema = f"y double, stretches {STRETCHES}"
    kind = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, ys = batch.column("edges"), batch.column("y").to_pylist()
            flat, starts = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            columns = {f.name: flat.field(f.name).to_numpy(zero_copy_only=False) for f in flat.type}
            columns["shape"] = columns["shape"].astype(str)
            found = [line_stretches(y, {n: v[i:j] for n, v in columns.items()}, footprints) for y, i, j in zip(ys, starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(ys, kind.types[0]), pa.array(found, kind.types[1])], schema=kind)

    return lines.mapInArrow(run, schema)


def covering_shapes(points: DataFrame, edges: DataFrame) -> DataFrame:
    """All ``points`` with the array ``shapes``: the names of the footprints that hold them.

    Points carry projected ``x`` and ``y``. A point is inside a polygon if it is in or on
    the shell and not strictly inside one of its holes; a shape's footprint is the union
    of its polygons. Points meet one row for their y, never the edges one by one.
    """
    lines = scanlines(points, edges).withColumnRenamed("y", "_line")
    x = F.col("x")

    def holds(s: Column) -> Column:
        return ((s.low < x) | (s.with_low & (s.low == x))) & ((x < s.high) | (s.with_high & (s.high == x)))

    names = F.array_distinct(F.transform(F.filter("stretches", holds), lambda s: s.shape))
    found = points.join(lines, F.col("y") == F.col("_line"), "left")
    return found.withColumn("shapes", F.coalesce(names, F.array().cast("array<string>"))).drop("_line", "stretches")


def pixel_coverage(lines: DataFrame, edges: DataFrame, keys: Sequence[str], footprints: Sequence[str]) -> DataFrame:
    """The share of each pixel that lies in each footprint: ``keys``, ``shape``, ``col`` and ``share``.

    ``lines`` holds, for each row of pixels, some lines ``y`` through it, and with them
    its ``n`` pixels between ``x0`` and ``x1``. Lengths are exact along each line.
    """
    found = lines.join(scanlines(lines, edges, footprints).withColumnRenamed("y", "_line"), F.col("y") == F.col("_line"), "left")
    rows = found.groupBy(*keys).agg(
        F.flatten(F.collect_list("stretches")).alias("stretches"), F.count("*").alias("lines"), *[F.any_value(c).alias(c) for c in ("n", "x0", "x1")]
    )
    pixels = rows.withColumn("shape", F.explode(F.array(*[F.lit(f) for f in footprints])))
    pixels = pixels.withColumn("stretches", F.filter("stretches", lambda s: s.shape == F.col("shape")))
    pixels = pixels.withColumn("col", F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)))
    width = (F.col("x1") - F.col("x0")) / F.col("n")
    left, right = F.col("x0") + F.col("col") * width, F.col("x0") + (F.col("col") + 1) * width
    length = F.aggregate("stretches", F.lit(0.0), lambda total, s: total + F.greatest(F.lit(0.0), F.least(s.high, right) - F.greatest(s.low, left)))
    return pixels.select(*keys, "shape", "col", F.least(F.lit(1.0), length / width / F.col("lines")).alias("share"))


def grid_cells(df: DataFrame, group: str = "grid_name") -> DataFrame:
    """Every distinct latitude × distinct wrapped longitude of each grid, projected.

    A grid's longitudes travel as one array to each of its latitudes, which are spread
    over all tasks before they unfold, so that one large grid is no single task.
    """
    lats = df.select(group, "latitude").filter(F.abs("latitude") < 90).distinct()
    lons = df.select(group, geo.wrap_longitude("longitude").alias("longitude")).groupBy(group).agg(
        F.collect_set("longitude").alias("_lons")
    )
    cells = spread(lats.join(lons, group), group, "latitude").withColumn("longitude", F.explode("_lons")).drop("_lons")
    return cells.withColumns({"x": geo.mercator_x("longitude"), "y": geo.mercator_y("latitude")})


FOOTPRINTS = ("us48", "europe", "land", "euro")
EURO_BOX = geo.MAP_WINDOWS["euro"]


def _in_footprint(name: str) -> Column:
    def within(shape: str) -> Column:
        return F.array_contains("shapes", shape)

    if "+" in name:
        return reduce(or_, [_in_footprint(part) for part in name.split("+")])
    if name in ("us48", "europe", "lakes"):
        return within(name)
    if name == "land":
        return within("land") & ~within("lakes")
    if name == "euro":
        south, north, west, east = (F.lit(v) for v in EURO_BOX)
        x, y = F.col("x"), F.col("y")
        box = x.between(geo.mercator_x(west), geo.mercator_x(east)) & y.between(geo.mercator_y(south), geo.mercator_y(north))
        return within("europe") & box
    raise ValueError(f"unknown footprint {name!r}")


def footprint_cells(cells: DataFrame, shapes: DataFrame, keys: Sequence[str], footprints: Sequence[str] = FOOTPRINTS) -> DataFrame:
    """(keys..., shape) for cells inside each named footprint, all from one pass.

    us48 and europe are the union of their polygons; land is land without lakes
    (a lake's boundary counts as lake); euro is europe within the euro window. Names
    joined by "+" stand for the union of their footprints.
    """
    names = F.array_compact(F.array(*[F.when(_in_footprint(name), F.lit(name)) for name in footprints]))
    covered = covering_shapes(cells, polygon_edges(shapes))
    return covered.select(*keys, F.explode(names).alias("shape"))


def polygon_areas(shapes: DataFrame) -> DataFrame:
    """Shell area of each polygon in square degrees (shoelace, holes subtracted)."""
    v = boundary_vertices(shapes).withColumns(
        {"lon": geo.inverse_mercator_lon("x"), "lat": geo.inverse_mercator_lat("y")}
    )
    ring = v.groupBy("shape", "polygon", "ring").agg(
        F.array_sort(F.collect_list(F.struct("vertex", "lon", "lat"))).alias("pts")
    )
    n = F.size("pts")
    pairs = F.arrays_zip(F.slice("pts", 1, n - 1).alias("a"), F.slice("pts", 2, n - 1).alias("b"))
    cross = F.aggregate(
        pairs, F.lit(0.0), lambda acc, e: acc + e.a.lon * e.b.lat - e.b.lon * e.a.lat
    )
    ring = ring.withColumn("area", F.abs(cross) / 2)
    return ring.groupBy("shape", "polygon").agg(
        (F.sum(F.when(F.col("ring") == 0, F.col("area")).otherwise(-F.col("area")))).alias("area_deg2")
    )
