"""Which state and country outlines make up each map region.

An outline is a row with ``parts``: polygons in degrees, each a list of rings, ring 0
the shell and the rest holes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isobar import session
from isobar.functions import geo
from isobar.operators import clipping
from isobar.operators.common import require

# The contiguous states have FIPS codes up to 56, without Alaska and Hawaii; with the
# District of Columbia there are 49.
LAST_STATE_FIPS = 56
DETACHED_STATES = ("AK", "HI")
CONTIGUOUS_STATES = 49
# Countries that the Europe map shows although they belong to another continent or to none.
EXTRA_EUROPEAN = ("TUR", "CYP", "CYN", "ESB", "WSB")
# Land around the contiguous states: (south, north, west, east) that their own country fills.
US48_SURROUNDINGS = (23.0, 50.0, -126.0, -65.0)
# Surrounding parts smaller than this many square degrees are specks and are not shown.
MIN_PART_AREA_DEG2 = 0.0125


def ring_area(ring: Column) -> Column:
    """Area of a closed ring in square degrees, by the shoelace formula from its first vertex."""
    first = ring[0]
    pairs = F.zip_with(
        F.slice(ring, F.lit(1), F.size(ring) - 1), F.slice(ring, F.lit(2), F.size(ring) - 1),
        lambda a, b: (a.lon - first.lon) * (b.lat - first.lat) - (b.lon - first.lon) * (a.lat - first.lat),
    )
    return F.abs(F.aggregate(pairs, F.lit(0.0), lambda total, v: total + v)) / 2


def _parts(outlines: DataFrame, code: str, *more: str) -> DataFrame:
    """One row per polygon with its area (holes taken off) and the box around its shell."""
    rows = outlines.select(F.col(code).alias("code"), *more, F.posexplode("parts").alias("part", "rings"))
    rows = rows.filter(F.size("rings") > 0).filter(F.size(F.col("rings")[0]) > 3)
    areas = F.transform("rings", ring_area)
    total = F.aggregate(areas, F.lit(0.0), lambda sum_, a: sum_ + a)
    shell = F.col("rings")[0]
    return rows.withColumns({
        "area_deg2": 2 * areas[0] - total,
        "south": F.array_min(shell.lat), "north": F.array_max(shell.lat),
        "west": F.array_min(shell.lon), "east": F.array_max(shell.lon),
    })


def _meets(box: tuple[float, float, float, float]) -> Column:
    south, north, west, east = box
    return (F.col("north") >= south) & (F.col("south") <= north) & (F.col("east") >= west) & (F.col("west") <= east)


def european(code: str) -> Column:
    """Whether a country is on the Europe map."""
    return (F.col("continent") == "Europe") | F.col(code).isin(*EXTRA_EUROPEAN)


def cut_outlines(outlines: DataFrame, code: str, box: tuple[float, float, float, float]) -> DataFrame:
    """(code, part, area, rings) of what is left of each outline part inside a box, in degrees.

    A part that the box cuts into several gives a row for each.
    """
    polygons = outlines.select(F.col(code).alias("code"), F.posexplode("parts").alias("part", "rings"))
    polygons = polygons.filter(F.size("rings") > 0).filter(F.size(F.col("rings")[0]) > 3)
    schema = "code string, part int, area double, rings array<array<struct<lon: double, lat: double>>>"
    kind = to_arrow_schema(StructType.fromDDL(schema))
    session.ship_by_value(clipping, sys.modules[__name__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = []
            for row in batch.to_pylist():
                polygon = [[(p["lon"], p["lat"]) for p in ring] for ring in row["rings"] if len(ring) > 3]
                for area, rings in clipping.cut_to_box(polygon, box):
                    left.append({"code": row["code"], "part": row["part"], "area": area, "rings": [[{"lon": x, "lat": y} for x, y in ring] for ring in rings]})
            yield pa.RecordBatch.from_pylist(left, schema=kind)

    return polygons.mapInArrow(run, schema)


def country_windows(countries: DataFrame, box: tuple[float, float, float, float] = geo.MAP_WINDOWS["europe"]) -> DataFrame:
    """Each European country as it shows in a map window: area, extent and projected polygons.

    An error if no country reaches into the window.
    """
    left = session.save(cut_outlines(countries.filter(european("country_code")), "country_code", box), "outlines")
    require(not left.isEmpty(), "no country reaches into the map window")
    shell = F.col("rings")[0]
    metres = F.transform("rings", lambda ring: F.transform(
        ring, lambda p: F.struct(F.bround(geo.mercator_x(p.lon), 1).alias("x"), F.bround(geo.mercator_y(p.lat), 1).alias("y"))
    ))
    return left.groupBy(F.col("code").alias("country_code")).agg(
        F.sum("area").alias("area"), F.min(F.array_min(shell.lon)).alias("west"), F.max(F.array_max(shell.lon)).alias("east"),
        F.min(F.array_min(shell.lat)).alias("south"), F.max(F.array_max(shell.lat)).alias("north"), F.collect_list(metres).alias("parts"),
    )


def region_outlines(states: DataFrame, countries: DataFrame) -> DataFrame:
    """(region, role, code, part, area_deg2, rings) of all outline parts on the maps.

    Role 'region' marks the parts that form us48 (the contiguous states, an error unless
    all are there) and europe (what its countries show in the map window, cut to it).
    Role 'context' marks land shown around us48: other countries, and parts of the USA
    whose box stays clear of the map, specks left out.
    """
    contiguous = states.filter((F.col("fips").cast("int") <= LAST_STATE_FIPS) & ~F.col("state_code").isin(*DETACHED_STATES))
    found = contiguous.select("state_code").distinct().count()
    require(found == CONTIGUOUS_STATES, f"expected {CONTIGUOUS_STATES} contiguous states, found {found}")
    us48 = _parts(contiguous, "state_code").withColumns({"region": F.lit("us48"), "role": F.lit("region")})

    land = _parts(countries, "country_code", "continent")
    europe = cut_outlines(countries.filter(european("country_code")), "country_code", geo.MAP_WINDOWS["europe"])
    europe = europe.withColumnRenamed("area", "area_deg2").withColumns({"region": F.lit("europe"), "role": F.lit("region")})
    around = (F.col("code") != "USA") | ~_meets(US48_SURROUNDINGS)
    context = land.filter(around & (F.col("area_deg2") >= MIN_PART_AREA_DEG2)).withColumns({"region": F.lit("us48"), "role": F.lit("context")})
    columns = ["region", "role", "code", "part", "area_deg2", "rings"]
    return us48.select(*columns).unionByName(europe.select(*columns)).unionByName(context.select(*columns))
