"""Jobs that turn preselected grids and region footprints into masks, rasters and scales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import session
from isobar.functions import geo
from isobar.operators import grid, outlines, raster, shapes
from isobar.operators.common import require
from isobar.plans.grids import read_map_grid
from isobar.sources import datasets

REGION_SHAPES = "region_shapes"
PLACES = "places"
RANGE_FOOTPRINTS = ("us48", "europe", "land")
GRID = grid.GRID


def read_shapes(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return datasets.read_table(spark, root, REGION_SHAPES)


def boundary_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per footprint vertex with polygon, ring and vertex order."""
    return shapes.boundary_vertices(read_shapes(spark, root))


def select_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """The outline parts that make up us48 and europe, and the land parts shown around us48."""
    session.configure(spark)
    states = datasets.read_table(spark, root, "state_outlines")
    countries = datasets.read_table(spark, root, "country_outlines")
    return outlines.region_outlines(states, countries)


def europe_outlines(spark: SparkSession, root: str) -> DataFrame:
    """The outlines of Europe's countries, cut to the forecast window and projected."""
    session.configure(spark)
    return outlines.country_windows(datasets.read_table(spark, root, "country_outlines"))


def footprint_areas(spark: SparkSession, root: str) -> DataFrame:
    """Each footprint polygon's area, and whether it is large enough to draw as context."""
    areas = shapes.polygon_areas(read_shapes(spark, root))
    return areas.withColumn("kept", F.col("area_deg2") >= outlines.MIN_PART_AREA_DEG2)


def region_mask(spark: SparkSession, root: str) -> DataFrame:
    """Grid cells whose centres lie in each footprint (us48, europe, land, euro)."""
    cells = shapes.grid_cells(read_map_grid(spark, root))
    inside = shapes.footprint_cells(cells, read_shapes(spark, root), [GRID, "latitude", "longitude"])
    return inside.select(GRID, "shape", "latitude", "longitude")


def compose_footprints(spark: SparkSession, root: str) -> DataFrame:
    """Combined footprints as cell sets: us48+europe, land without lakes, and euro."""
    cells = shapes.grid_cells(read_map_grid(spark, root))
    found = shapes.footprint_cells(cells, read_shapes(spark, root), [GRID, "latitude", "longitude"], ("us48+europe", "land", "euro"))
    return found.select(GRID, F.col("shape").alias("footprint"), "latitude", "longitude")


def places_in_region(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Each named place and whether its region's footprint covers it."""
    session.configure(spark)
    places = datasets.read_table(spark, root, PLACES)
    if names is not None:
        found = {r[0] for r in places.filter(F.col("name").isin(*names)).select("name").distinct().collect()}
        missing = sorted(set(names) - found)
        require(not missing, f"places not found: {missing}")
        places = places.filter(F.col("name").isin(*names))
    covered = shapes.covering_shapes(places, shapes.polygon_edges(read_shapes(spark, root)))
    return covered.select("place_id", "shape", "name", "x", "y", F.expr("array_contains(shapes, shape)").alias("inside"))


def masked_range(spark: SparkSession, root: str) -> DataFrame:
    """Each grid's finite value range within each footprint, and over all cells ('none')."""
    mg = read_map_grid(spark, root)
    cells = shapes.grid_cells(mg)
    inside = shapes.footprint_cells(cells, read_shapes(spark, root), [GRID, "latitude", "longitude"], RANGE_FOOTPRINTS)
    ranges = raster.masked_range(mg, inside, "temperature")
    t = F.col("temperature")
    unclipped = mg.filter(grid.is_finite(t)).groupBy(GRID).agg(F.min(t).alias("low"), F.max(t).alias("high"))
    ranges = ranges.unionByName(unclipped.withColumn("shape", F.lit("none")))
    wanted = mg.select(GRID).distinct().withColumn(
        "shape", F.explode(F.array(*[F.lit(s) for s in (*RANGE_FOOTPRINTS, "none")]))
    )
    out = wanted.join(ranges, [GRID, "shape"], "left")
    return out.withColumn("error", F.col("low").isNull()).select(GRID, "shape", "low", "high", "error")


def scale_bounds(spark: SparkSession, root: str, vmin: float | None = None, vmax: float | None = None) -> DataFrame:
    """Colour-scale bounds of each grid's unclipped range, plain and symmetric."""
    rng = masked_range(spark, root).filter(F.col("shape") == "none").select(GRID, "low", "high")
    frames = [
        raster.scale_bounds(rng, vmin, vmax, symmetric=s).withColumn("symmetric", F.lit(s))
        for s in (False, True)
    ]
    return frames[0].unionByName(frames[1]).select(GRID, "symmetric", "low", "high", "error")


class GridRaster:
    """The usable grids of a map-grid table with their lattice, frames and dense values.

    The checked rows and the lattices are computed once and saved, since all that
    follows reads them several times.
    """

    def __init__(self, spark: SparkSession, root: str):
        mg = read_map_grid(spark, root)
        ok = session.save(grid.validate_grid(mg).filter("ok").select(GRID), "usable-grids")
        usable = grid.with_instant(grid.clean_values(mg.join(ok, GRID, "left_semi")))
        self.rows = session.save(usable.select(GRID, "instant", "latitude", "longitude", "value"), "grid-rows")
        self.lattice = session.save(grid.grid_lattice(self.rows), "lattice")
        self.frames = raster.frame_times(self.rows)
        obs = self.rows.join(self.frames, [GRID, "instant"]).select(GRID, "t", "latitude", "longitude", "value")
        self.observed = raster.lattice_positions(obs, self.lattice).select(GRID, "t", "y", "x", F.col("value").cast("float").alias("value"))
        self.dense = raster.dense_grid(obs, self.lattice, self.frames)
        extent = grid.grid_extent(self.lattice)
        self.extent = extent
        good = extent.filter("ok").select(GRID)
        self.resample = raster.mercator_resample(self.lattice.join(good, GRID, "left_semi"))
        self.units = grid.infer_units(mg)


def dense_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each usable grid's observations on its full time × latitude × longitude lattice."""
    return GridRaster(spark, root).dense


def mercator_resample(spark: SparkSession, root: str) -> DataFrame:
    """Evenly spaced Mercator rows of each usable grid and their nearest native row."""
    return GridRaster(spark, root).resample.drop("H")


def projected_frames(spark: SparkSession, root: str) -> DataFrame:
    gr = GridRaster(spark, root)
    return raster.projected_frames(gr.dense, gr.resample)


def classify_values(spark: SparkSession, root: str) -> DataFrame:
    """Colour bin of every dense cell on a 256-colour linear palette."""
    gr = GridRaster(spark, root)
    bounds = scale_bounds(spark, root).filter(~F.col("symmetric"))
    binned = raster.colour_bins(gr.dense, bounds, [GRID])
    return binned.select(GRID, "t", "y", "x", "bin")


def point_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The map value and a reading under each probe point of a usable grid at its time."""
    session.configure(spark)
    gr = GridRaster(spark, root)
    probes = datasets.read_table(spark, root, "probe_points")
    probes = grid.with_instant(probes)
    geom = gr.lattice.join(gr.extent.select(GRID, "south", "north", "west"), GRID)
    geom = raster.raster_rows(geom).select(GRID, "nx", "dx", "west", "ys", "yn", "H")
    p = probes.join(geom, GRID).join(gr.frames, [GRID, "instant"], "left")
    col = F.floor((geo.wrap_longitude("longitude") - F.col("west")) / F.col("dx")).cast("int")
    r = F.floor((geo.mercator_y("latitude") - F.col("ys")) * F.col("H") / (F.col("yn") - F.col("ys"))).cast("int")
    p = p.withColumns({"x": col, "row": r})
    inside = (F.col("x") >= 0) & (F.col("x") < F.col("nx")) & (F.col("row") >= 0) & (F.col("row") < F.col("H"))
    p = p.withColumn("_use", F.coalesce(inside & F.col("t").isNotNull(), F.lit(False)))
    rows = gr.resample.select(GRID, "row", F.col("source_row").alias("y"))
    p = p.join(rows, [GRID, "row"], "left")
    # Probes meet the observed cells alone; a cell without one has no data anyway.
    vals = gr.observed.withColumnRenamed("value", "_v")
    p = p.join(vals, [GRID, "t", "y", "x"], "left")
    p = p.join(gr.units.select(GRID, "units"), GRID, "left")
    value = F.when(F.col("_use"), F.col("_v"))
    text = F.format_string("%.1f", value.cast("double"))
    reading = F.when(value.isNull(), F.lit("No data")).when(
        F.coalesce(F.col("units"), F.lit("")) != "", F.concat(text, F.lit(" "), F.col("units"))
    ).otherwise(text)
    return p.select("probe_id", GRID, value.alias("value"), reading.alias("reading"))


def coverage_fraction(spark: SparkSession, root: str, footprints: tuple[str, ...] = RANGE_FOOTPRINTS) -> DataFrame:
    """0-255 coverage of each projected pixel by each footprint, for smooth edges."""
    gr = GridRaster(spark, root)
    lines = raster.coverage_lines(gr.extent, raster.raster_rows(gr.lattice).select(GRID, "nx", "H"))
    covered = shapes.pixel_coverage(lines, shapes.polygon_edges(read_shapes(spark, root)), [GRID, "row"], footprints)
    return covered.select(GRID, "shape", "row", "col", F.round(F.col("share") * 255).cast("int").alias("coverage"))


def map_frames(spark: SparkSession, root: str) -> DataFrame:
    """The map analysis of every usable grid: projected frames, labels and colour bins.

    Grids that break an input rule are left out (see ``validate_grid``) rather
    than failing the whole job.
    """
    from isobar.functions import times

    gr = GridRaster(spark, root)
    proj = raster.projected_frames(gr.dense, gr.resample)
    bounds = scale_bounds(spark, root).filter(~F.col("symmetric"))
    binned = raster.colour_bins(proj, bounds, [GRID])
    stamps = gr.frames.select(GRID, "t", F.col("instant").alias("valid_time"))
    out = binned.join(stamps, [GRID, "t"])
    return out.select(GRID, "t", "valid_time", times.time_label("valid_time").alias("label"), "row", "x", "value", "bin")
