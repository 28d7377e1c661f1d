"""Forecast values at other places than the grid's own: a common lattice, or named places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar import session
from isobar.functions import geo
from isobar.operators.common import require, tasks_for
from isobar.operators.ensemble import CELL, FRAME

#: Tile sizes in degrees for the search of nearest cells; the last one holds everything.
SEARCH_TILES = (1.0, 8.0, 360.0)


def _grid_lines(cells: DataFrame, axis: str) -> DataFrame:
    """Each frame's grid lines along ``axis`` in order, as one short array ``_lines``."""
    lines = cells.select(*FRAME, axis).distinct().groupBy(*FRAME).agg(F.sort_array(F.collect_list(axis)).alias("_lines"))
    return session.save(lines, "grid-lines")


def _between_lines(cells: DataFrame, lines: DataFrame, axis: str, across: str, spacing: float) -> DataFrame:
    """Bring values onto the multiples of ``spacing`` along ``axis``.

    A multiple between two neighbouring grid lines needs a value on both; one on a line
    takes that line's value alone. ``lines`` are the frames' grid lines.
    """
    line = Window.partitionBy(*FRAME, across).orderBy(axis)
    # Positions count from 1 and places in the array from 0, so that this is the line after.
    near = cells.join(lines, FRAME).withColumn("_next", F.get("_lines", F.array_position("_lines", F.col(axis)).cast("int"))).drop("_lines")
    near = near.withColumns({"_found": F.lead(axis).over(line), "_value": F.lead("value").over(line)})

    def steps(c: str) -> Column:
        # Rounded, so that a line at 24.1 is the 241st multiple of 0.1.
        return F.round(F.col(c) / F.lit(spacing), 6)

    last = F.when(F.col("_found") == F.col("_next"), F.ceil(steps("_next")) - 1).otherwise(F.floor(steps(axis)))
    first = F.ceil(steps(axis))
    held = near.withColumns({"_first": first, "_last": last}).filter(F.col("_first") <= F.col("_last"))
    placed = held.withColumn("_step", F.explode(F.sequence("_first", "_last")))
    share = (F.col("_step") * F.lit(spacing) - F.col(axis)) / (F.col("_next") - F.col(axis))
    value = F.when(F.col("_step") == steps(axis), F.col("value")).otherwise(F.col("value") + (F.col("_value") - F.col("value")) * share)
    return placed.select(*FRAME, across, F.round(F.col("_step") * F.lit(spacing), 9).alias(axis), value.alias("value"))


def regrid(cells: DataFrame, spacing: float = 0.25) -> DataFrame:
    """Interpolate each frame's ``value`` onto all multiples of ``spacing`` in its area's window.

    Interpolation is linear in latitude and longitude. Gaps are not filled, and nothing
    is extrapolated beyond the outermost cells.
    """
    require(spacing > 0, "spacing must be above zero")
    cells = session.save(cells.select(*CELL, "value"), "regrid-cells")
    # A frame's cells stay in one task, so that neither direction moves them again.
    found = cells.repartition(tasks_for(cells.sparkSession, cells.count()), *FRAME)
    found = _between_lines(found, _grid_lines(cells, "longitude"), "longitude", "latitude", spacing)
    found = _between_lines(found, _grid_lines(cells, "latitude"), "latitude", "longitude", spacing)
    inside = F.lit(False)
    for name, box in geo.FORECAST_WINDOWS.items():
        inside = inside | ((F.col("region") == name) & geo.in_box("latitude", "longitude", box))
    return found.filter(inside).select(*CELL, "value")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere between points in degrees."""
    across, up = F.sin(F.radians(lon2 - lon1) / 2), F.sin(F.radians(lat2 - lat1) / 2)
    chord = up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across * across
    return F.lit(2 * geo.EARTH_RADIUS / 1000) * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def _search(wanted: DataFrame, cells: DataFrame, tile: float) -> DataFrame:
    """The nearest cell in the 3 x 3 tiles around each wanted place and time, and whether it is surely the nearest."""
    def tile_of(c: str) -> Column:
        return F.floor(F.col(c) / F.lit(tile))

    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    asked = wanted.withColumn("_t", F.explode(around)).withColumns({"_row": tile_of("_lat") + F.col("_t.i"), "_col": tile_of("_lon") + F.col("_t.j")})
    # Most cells lie in no tile around a place. These tiles are few, as they are the same at all times.
    tiles = session.save(asked.select("region", "_row", "_col").distinct(), "search-tiles")
    near = cells.withColumns({"_row": tile_of("latitude"), "_col": tile_of("longitude")}).join(tiles, ["region", "_row", "_col"], "left_semi")
    met = asked.join(near, [*FRAME, "_row", "_col"], "left")
    km = great_circle_km(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude"))
    figures = [c for c in cells.columns if c not in FRAME]
    # Distances that differ by less than a millimetre are a tie.
    cell = F.struct(F.round(km, 6).alias("order"), *figures, km.alias("distance_km"))
    nearest = met.groupBy(*wanted.columns).agg(F.min(F.when(F.col("latitude").isNotNull(), cell)).alias("_cell"))
    if tile >= 90:
        return nearest.withColumn("_sure", F.lit(True))
    # All cells closer than the meridian one tile away lie in the tiles searched.
    reach = F.lit(geo.EARTH_RADIUS / 1000) * F.asin(F.cos(F.radians("_lat")) * F.sin(F.radians(F.lit(tile))))
    return nearest.withColumn("_sure", F.coalesce(F.col("_cell.order") < reach - 1e-3, F.lit(False)))


def at_places(places: DataFrame, cells: DataFrame) -> DataFrame:
    """The nearest cell to each place at each valid time of its area, with the cell's columns.

    ``places`` have projected ``x`` and ``y`` and belong to the area ``shape``. Ties go to
    the smaller latitude, then longitude. Places meet only the cells of the tiles around
    them; the few that find none near enough are searched again in larger tiles.
    """
    cells = session.save(cells, "place-cells")
    located = places.select(
        "place_id", "name", F.col("shape").alias("region"),
        geo.inverse_mercator_lat("y").alias("_lat"), geo.inverse_mercator_lon("x").alias("_lon"),
    )
    wanted = located.join(cells.select(*FRAME).distinct(), "region")
    figures = [c for c in cells.columns if c not in CELL]
    done = None
    for tile in SEARCH_TILES:
        found = session.save(_search(wanted, cells, tile), "nearest-cells")
        sure = found.filter("_sure")
        done = sure if done is None else done.unionByName(sure)
        wanted = found.filter("not _sure").drop("_cell", "_sure")
        if wanted.isEmpty():
            break
    return done.select("place_id", "name", "valid_time", *[F.col(f"_cell.{c}").alias(c) for c in ("latitude", "longitude", "distance_km", *figures)])
