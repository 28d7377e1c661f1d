"""Preselected map grids: column inference, value cleaning, validation and lattices.

A map grid is a table of (grid, time label, latitude, longitude, metric). These
operators check it against the map's input rules and fit the regular lattice the
raster is built on. Every aggregation is keyed by the grid; windows run only over
a grid's distinct axis values, never over its points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions import geo, times, units

FLOAT32_MAX = 3.4028234663852886e38
GRID = "grid_name"

LAT_NAMES = ("latitude", "lat")
LON_NAMES = ("longitude", "lon")
TIME_NAMES = ("valid_time", "timestamp", "time", "datetime")


def _first_present(columns: Sequence[str], names: Sequence[str]) -> str | None:
    return next((n for n in names if n in columns), None)


def infer_columns(df: DataFrame, table_name: str, metric: str) -> DataFrame:
    """One row naming the latitude, longitude and time columns and whether rows are raw."""
    cols = df.columns
    lat = _first_present(cols, LAT_NAMES)
    lon = _first_present(cols, LON_NAMES)
    tcol = _first_present(cols, TIME_NAMES)
    raw = tcol is None and "validityDate" in cols
    static_error = metric not in cols or lat is None or lon is None or (tcol is None and not raw)
    n = df.limit(1).agg(F.count(F.lit(1)).alias("n"))
    return n.select(
        F.lit(table_name).alias("table_name"),
        F.lit(metric).alias("metric"),
        F.lit(lat).cast("string").alias("lat_col"),
        F.lit(lon).cast("string").alias("lon_col"),
        F.lit(tcol).cast("string").alias("time_col"),
        F.lit(raw).alias("raw"),
        (F.lit(static_error) | (F.col("n") == 0)).alias("error"),
    )


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def clean_values(df: DataFrame, metric: str = "temperature") -> DataFrame:
    """Metric to single precision; NaN/±inf become null, overflow is flagged as an error."""
    t = F.col(metric)
    finite = is_finite(t)
    overflow = finite & (F.abs(t) > FLOAT32_MAX)
    return df.withColumns(
        {
            "value": F.when(finite & ~overflow, t.cast("float")),
            "error": F.coalesce(overflow, F.lit(False)),
        }
    )


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def metric_units(metric: str) -> str:
    """Units implied by a 'temp*' metric's suffix: _f, _c or _k; otherwise empty."""
    suffix = metric.rsplit("_", 1)[-1].lower() if metric.lower().startswith("temp") else ""
    return {"f": "°F", "c": "°C", "k": "K"}.get(suffix, "") if "_" in metric else ""


def infer_units(df: DataFrame, metric: str = "temperature", group: str = GRID) -> DataFrame:
    """Each grid's single trimmed, non-empty units label; several labels mark it mixed."""
    label = _strip(F.col("units"))
    labels = df.groupBy(group).agg(
        F.array_sort(F.collect_set(F.when(label != "", label))).alias("labels")
    )
    n = F.size("labels")
    return labels.select(
        group,
        F.when(n == 1, F.element_at("labels", 1))
        .when(n == 0, F.lit(metric_units(metric)))
        .alias("units"),
        (n > 1).alias("mixed"),
    )


def convert_temperature(df: DataFrame, grid_units: DataFrame, metric: str = "temperature", group: str = GRID) -> DataFrame:
    """°F, °C and K values for rows of grids whose single label names a temperature scale."""
    convertible = grid_units.filter(~F.col("mixed")).select(group, units.unit_code("units").alias("_code"))
    convertible = convertible.filter(F.col("_code").isNotNull())
    t = F.col(metric)
    v = F.when(is_finite(t), t)
    joined = df.join(convertible, group)
    return joined.withColumns(
        {f"value_{s.lower()}": units.convert(v, F.col("_code"), s) for s in units.SCALES}
    ).drop("_code")


def with_instant(df: DataFrame, time_col: str = "valid_time") -> DataFrame:
    """Add the UTC ``instant`` of each row's time label."""
    return df.withColumn("instant", times.parse_time_label(time_col))


def validate_grid(df: DataFrame, metric: str = "temperature", group: str = GRID) -> DataFrame:
    """Per grid: how many rows break each input rule, and whether the grid is usable.

    Rows are counted per cell first, which finds repeated cells and spreads a large grid.
    """
    lat, lon, t = F.col("latitude"), F.col("longitude"), F.col(metric)
    finite_t = is_finite(t)
    cells = with_instant(df).withColumn("_w", geo.wrap_longitude("longitude")).groupBy(group, "instant", "latitude", "_w").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~is_finite(lon) | (lon < -180.0) | (lon >= 360.0)).alias("bad_lon"),
        F.count_if(finite_t).alias("finite"),
        F.count_if(finite_t & (F.abs(t) > FLOAT32_MAX)).alias("overflow"),
    )
    located = F.col("instant").isNotNull() & lat.isNotNull() & F.col("_w").isNotNull()

    def rows_where(broken: Column) -> Column:
        return F.sum(F.when(broken, F.col("n")).otherwise(F.lit(0)))

    out = cells.groupBy(group).agg(
        F.sum("n").alias("rows"),
        rows_where(F.col("instant").isNull()).alias("bad_time"),
        rows_where(~is_finite(lat) | (F.abs(lat) > geo.MERCATOR_LAT_LIMIT)).alias("bad_lat"),
        *[F.sum(c).alias(c) for c in ("bad_lon", "finite", "overflow")],
        F.count_if(located & (F.col("n") > 1)).alias("duplicates"),
    )
    ok = (
        (F.col("rows") > 0) & (F.col("finite") > 0) & (F.col("bad_time") == 0) & (F.col("bad_lat") == 0)
        & (F.col("bad_lon") == 0) & (F.col("overflow") == 0) & (F.col("duplicates") == 0)
    )
    return out.withColumn("ok", ok)


def duplicate_cells(df: DataFrame, group: str = GRID) -> DataFrame:
    """Cells (instant, latitude, wrapped longitude) observed more than once in a grid."""
    x = with_instant(df).withColumn("wrapped_longitude", geo.wrap_longitude("longitude"))
    x = x.filter(F.col("instant").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (
        x.groupBy(group, "instant", "latitude", "wrapped_longitude")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def axis_values(df: DataFrame, group: str = GRID) -> DataFrame:
    """Distinct non-null (grid, axis, value): latitudes and wrapped longitudes."""
    lat = df.select(group, F.lit("latitude").alias("axis"), F.col("latitude").alias("v"))
    lon = df.select(group, F.lit("longitude").alias("axis"), geo.wrap_longitude("longitude").alias("v"))
    return lat.unionByName(lon).filter(F.col("v").isNotNull()).distinct()


def _tolerance(spacing: Column) -> Column:
    return F.least(F.lit(3.1e-5), F.lit(0.005) * spacing)


def _indexed_axes(df: DataFrame, group: str) -> DataFrame:
    w = Window.partitionBy(group, "axis").orderBy("v")
    wa = Window.partitionBy(group, "axis")
    return (
        axis_values(df, group)
        .withColumn("i", F.row_number().over(w) - 1)
        .withColumn("gap", F.col("v") - F.lag("v").over(w))
        .withColumn("a0", F.min("v").over(wa))
        .withColumn("a_last", F.max("v").over(wa))
        .withColumn("n", F.count(F.lit(1)).over(wa))
        .withColumn("min_gap", F.min("gap").over(wa))
    )


def grid_spacing(df: DataFrame, group: str = GRID) -> DataFrame:
    """Per grid and axis: mean spacing and whether every value sits on the even lattice."""
    x = _indexed_axes(df, group)
    spacing = (F.col("a_last") - F.col("a0")) / (F.col("n") - 1)
    x = x.withColumn("spacing", F.when(F.col("n") >= 2, spacing))
    off = F.abs(F.col("v") - (F.col("a0") + F.col("i") * F.col("spacing")))
    return x.groupBy(group, "axis").agg(
        F.first("n").cast("long").alias("n"),
        F.first("spacing").alias("spacing"),
        F.coalesce(F.bool_and(off <= _tolerance(F.col("spacing"))), F.lit(False)).alias("regular"),
    ).withColumn("regular", F.col("regular") & (F.col("n") >= 2))


def grid_gaps(df: DataFrame, group: str = GRID) -> DataFrame:
    """Per grid and axis: the common lattice of disjoint tiles (spacing, cells, ok)."""
    return lattice_index(df, group).groupBy(group, "axis").agg(
        F.first("n").cast("long").alias("n"),
        F.first("cells").cast("long").alias("cells"),
        F.first("spacing").alias("spacing"),
        F.coalesce(F.bool_and(F.col("on_lattice")), F.lit(False)).alias("ok"),
    ).withColumn("ok", F.col("ok") & (F.col("n") >= 2))


def lattice_index(df: DataFrame, group: str = GRID) -> DataFrame:
    """Each distinct axis value with its lattice index ``idx`` and the axis's fit."""
    x = _indexed_axes(df, group)
    span = F.col("a_last") - F.col("a0")
    intervals = F.bround(span / F.col("min_gap"), 0)
    x = x.withColumn("intervals", F.when(F.col("n") >= 2, intervals))
    x = x.withColumn("spacing", F.when(F.col("intervals") > 0, span / F.col("intervals")))
    x = x.withColumn("cells", F.when(F.col("n") >= 2, F.col("intervals") + 1).otherwise(F.lit(1)).cast("long"))
    idx = F.bround((F.col("v") - F.col("a0")) / F.col("spacing"), 0)
    x = x.withColumn("idx", F.when(F.col("n") >= 2, idx.cast("long")).otherwise(F.lit(0).cast("long")))
    fit = F.abs(F.col("v") - (F.col("a0") + F.col("idx") * F.col("spacing"))) <= _tolerance(F.col("spacing"))
    return x.withColumn("on_lattice", F.coalesce(fit, F.lit(False)))


def grid_lattice(df: DataFrame, group: str = GRID) -> DataFrame:
    """One row per grid whose axes both fit a lattice: origin, spacing and cell counts."""
    g = grid_gaps_with_origin(df, group)
    lat = g.filter(F.col("axis") == "latitude").select(
        group, F.col("a0").alias("lat0"), F.col("a_last").alias("lat1"), F.col("spacing").alias("dy"),
        F.col("cells").alias("ny"), F.col("ok").alias("_oky"), F.col("n").alias("nlat"),
        F.col("min_abs").alias("min_abs_lat"),
    )
    lon = g.filter(F.col("axis") == "longitude").select(
        group, F.col("a0").alias("lon0"), F.col("a_last").alias("lon1"), F.col("spacing").alias("dx"),
        F.col("cells").alias("nx"), F.col("ok").alias("_okx"),
    )
    return lat.join(lon, group).filter(F.col("_oky") & F.col("_okx")).drop("_oky", "_okx")


def grid_gaps_with_origin(df: DataFrame, group: str = GRID) -> DataFrame:
    return lattice_index(df, group).groupBy(group, "axis").agg(
        F.first("n").cast("long").alias("n"),
        F.first("cells").cast("long").alias("cells"),
        F.first("spacing").alias("spacing"),
        F.first("a0").alias("a0"),
        F.first("a_last").alias("a_last"),
        F.min(F.abs("v")).alias("min_abs"),
        F.coalesce(F.bool_and(F.col("on_lattice")), F.lit(False)).alias("ok"),
    ).withColumn("ok", F.col("ok") & (F.col("n") >= 2))


VIEW_PAD = 0.06
VIEW_ASPECT = 5.0 / 3.0


def grid_extent(lattice: DataFrame, group: str = GRID) -> DataFrame:
    """Half-cell edges in degrees and metres, and the padded view fitting the aspect."""
    dy, dx = F.col("dy"), F.col("dx")
    x = lattice.select(
        group,
        (F.col("lat0") - dy / 2).alias("south"),
        (F.col("lat1") + dy / 2).alias("north"),
        (F.col("lon0") - dx / 2).alias("west"),
        (F.col("lon1") + dx / 2).alias("east"),
    )
    ok = (
        (F.col("west") >= -180.0) & (F.col("east") <= 180.0)
        & (F.abs("south") <= geo.MERCATOR_LAT_LIMIT) & (F.abs("north") <= geo.MERCATOR_LAT_LIMIT)
    )
    x = x.withColumn("ok", ok)

    def metres(c: Column) -> Column:
        return F.when(F.col("ok"), c)

    x = x.withColumns(
        {
            "x0": metres(geo.mercator_x("west")),
            "y0": metres(geo.mercator_y("south")),
            "x1": metres(geo.mercator_x("east")),
            "y1": metres(geo.mercator_y("north")),
        }
    )
    scale = 1.0 + 2 * VIEW_PAD
    w = F.lit(scale) * (F.col("x1") - F.col("x0"))
    h = F.lit(scale) * (F.col("y1") - F.col("y0"))
    half_w = F.greatest(w, h * VIEW_ASPECT) / 2
    half_h = F.greatest(h, w / VIEW_ASPECT) / 2
    cx = (F.col("x0") + F.col("x1")) / 2
    cy = (F.col("y0") + F.col("y1")) / 2
    return x.withColumns(
        {
            "view_x0": cx - half_w,
            "view_x1": cx + half_w,
            "view_y0": cy - half_h,
            "view_y1": cy + half_h,
        }
    ).select(
        group, "south", "north", "west", "east", "x0", "y0", "x1", "y1",
        "view_x0", "view_x1", "view_y0", "view_y1", "ok",
    )


def crop_regions(df: DataFrame, names: Sequence[str] | str) -> DataFrame:
    """Rows inside any named region's box; names are trimmed, lower-cased and aliased."""
    windows = geo.resolve_map_windows(names)
    return df.filter(geo.in_any_box("latitude", geo.wrap_longitude("longitude"), list(windows.values())))
