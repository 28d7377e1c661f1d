"""Jobs over the preselected map grids: inference, cleaning, checks and lattices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import session
from isobar.functions import geo, times
from isobar.operators import grid
from isobar.operators.common import require
from isobar.sources import datasets

MAP_GRID = "map_grid"


def read_map_grid(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return datasets.read_table(spark, root, MAP_GRID)


def infer_grid(spark: SparkSession, root: str) -> DataFrame:
    """Latitude, longitude and time columns of each table, and whether it holds raw rows."""
    session.configure(spark)
    tables = [(MAP_GRID, "temperature"), (datasets.HOURLY.table, "value"), (datasets.SEASONAL.table, "value")]
    frames = [grid.infer_columns(datasets.read_table(spark, root, t), t, m) for t, m in tables]
    return datasets.union_relaxed(*frames)


def clean_values(spark: SparkSession, root: str) -> DataFrame:
    return grid.clean_values(read_map_grid(spark, root)).select(
        "grid_name", "valid_time", "latitude", "longitude", "value", "error"
    )


def infer_units(spark: SparkSession, root: str) -> DataFrame:
    return grid.infer_units(read_map_grid(spark, root))


def convert_temperature(spark: SparkSession, root: str) -> DataFrame:
    mg = read_map_grid(spark, root)
    return grid.convert_temperature(mg, grid.infer_units(mg)).select(
        "grid_name", "valid_time", "latitude", "longitude", "value_f", "value_c", "value_k"
    )


def validate_grid(spark: SparkSession, root: str) -> DataFrame:
    return grid.validate_grid(read_map_grid(spark, root)).select(
        "grid_name", "rows", "bad_time", "bad_lat", "bad_lon", "finite", "overflow", "duplicates", "ok"
    )


def duplicate_cells(spark: SparkSession, root: str) -> DataFrame:
    return grid.duplicate_cells(read_map_grid(spark, root))


def grid_spacing(spark: SparkSession, root: str) -> DataFrame:
    return grid.grid_spacing(read_map_grid(spark, root))


def grid_gaps(spark: SparkSession, root: str) -> DataFrame:
    return grid.grid_gaps(read_map_grid(spark, root))


def grid_extent(spark: SparkSession, root: str) -> DataFrame:
    return grid.grid_extent(grid.grid_lattice(read_map_grid(spark, root)))


def crop_regions(spark: SparkSession, root: str, names: Sequence[str] = (" US48 ", "Euro", "conus")) -> DataFrame:
    """Map-grid rows inside any named region's box; an empty result is an error."""
    out = grid.crop_regions(read_map_grid(spark, root), list(names))
    require(not out.isEmpty(), "no map-grid rows fall inside the named regions")
    return out


def normalize_time(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct time label and its UTC instant (null when it does not parse)."""
    labels = read_map_grid(spark, root).select("valid_time").distinct()
    return labels.withColumn("instant", times.parse_time_label("valid_time"))


def time_label(spark: SparkSession, root: str) -> DataFrame:
    """Map label and short label of each distinct frame instant."""
    inst = normalize_time(spark, root).select("instant").filter(F.col("instant").isNotNull()).distinct()
    return inst.select("instant", times.time_label("instant").alias("label"), times.short_time_label("instant").alias("short"))


def wrap_longitude(spark: SparkSession, root: str) -> DataFrame:
    lon = read_map_grid(spark, root).select("longitude").filter(F.col("longitude").isNotNull()).distinct()
    return lon.withColumn("wrapped", geo.wrap_longitude("longitude"))


def mercator(spark: SparkSession, root: str) -> DataFrame:
    """Web Mercator metres of each distinct finite cell centre, and the inverse back."""
    cells = read_map_grid(spark, root).select("latitude", "longitude").distinct()
    cells = cells.filter(grid.is_finite(F.col("latitude")) & grid.is_finite(F.col("longitude")) & (F.abs("latitude") < 90))
    x = cells.withColumns({"x": geo.mercator_x(geo.wrap_longitude("longitude")), "y": geo.mercator_y("latitude")})
    return x.withColumns({"lat_back": geo.inverse_mercator_lat("y"), "lon_back": geo.inverse_mercator_lon("x")})
