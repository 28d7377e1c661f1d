"""Longitude wrapping, region boxes and Web Mercator projection as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 equatorial radius used by Web Mercator, in metres.
EARTH_RADIUS = 6378137.0
# Latitude at which Web Mercator becomes square, in degrees.
MERCATOR_LAT_LIMIT = 85.0511287798066

# Load regions: (south, north, west, east) in degrees, longitudes signed.
LOAD_REGIONS: dict[str, tuple[float, float, float, float]] = {
    "us48": (24.0, 50.0, -125.0, -66.0),
    "europe": (34.0, 72.0, -25.0, 60.0),
}

# Map windows for cropping preselected grids, and the names that stand for them.
MAP_WINDOWS: dict[str, tuple[float, float, float, float]] = {
    "conus": (24.0, 50.0, -125.0, -66.0),
    "europe": (34.0, 72.0, -25.0, 60.0),
    "euro": (34.0, 72.0, -25.0, 45.0),
}
MAP_WINDOW_ALIASES = {"us48": "conus", "western_europe": "euro"}

# Windows of the forecast map view, keyed by the region label stored with the rows.
FORECAST_WINDOWS: dict[str, tuple[float, float, float, float]] = {
    "us48": (24.0, 50.0, -125.0, -66.0),
    "europe": (34.0, 72.0, -25.0, 60.0),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrap_longitude(lon: Column | str) -> Column:
    """Longitudes in 0-360 onto the signed range: values at or above 180 lose 360."""
    lon = _col(lon)
    return F.when(lon >= 180.0, lon - 360.0).otherwise(lon)


def signed_longitude(lon: Column | str) -> Column:
    """((lon + 180) mod 360) - 180 with a non-negative modulus: always in [-180, 180)."""
    return F.pmod(_col(lon) + 180.0, F.lit(360.0)) - 180.0


def in_box(lat: Column | str, lon: Column | str, box: Sequence[float]) -> Column:
    """Inclusive box test; ``lon`` must already be on the box's signed range."""
    south, north, west, east = box
    lat, lon = _col(lat), _col(lon)
    return lat.between(float(south), float(north)) & lon.between(float(west), float(east))


def in_any_box(lat: Column | str, lon: Column | str, boxes: Sequence[Sequence[float]]) -> Column:
    cond = F.lit(False)
    for box in boxes:
        cond = cond | in_box(lat, lon, box)
    return cond


def load_region_box(region: str) -> tuple[float, float, float, float]:
    if region not in LOAD_REGIONS:
        raise ValueError(f"unknown region {region!r}; use one of {sorted(LOAD_REGIONS)}")
    return LOAD_REGIONS[region]


def resolve_map_windows(names: Sequence[str] | str) -> dict[str, tuple[float, float, float, float]]:
    """The boxes of the named map regions, by their main names; order and repeats don't matter."""
    asked = [str(name).strip().lower() for name in ([names] if isinstance(names, str) else names)]
    known = {**{name: name for name in MAP_WINDOWS}, **MAP_WINDOW_ALIASES}
    strange = sorted(set(asked) - set(known))
    if strange or not asked:
        raise ValueError(f"map regions must be some of {', '.join(sorted(known))}; got {', '.join(strange) or 'none'}")
    return {known[name]: MAP_WINDOWS[known[name]] for name in asked}


def mercator_x(lon: Column | str) -> Column:
    return F.lit(EARTH_RADIUS) * F.radians(_col(lon))


def mercator_y(lat: Column | str) -> Column:
    """Mercator y, exactly opposite for opposite latitudes (``asinh`` alone is not, below zero)."""
    slope = F.tan(F.radians(_col(lat)))
    return F.lit(EARTH_RADIUS) * F.signum(slope) * F.asinh(F.abs(slope))


def clamped_mercator_y(lat: Column | str) -> Column:
    """Mercator y for boundary paths, with latitude clamped to the projection limit."""
    lat = _col(lat)
    clamped = F.least(F.greatest(lat, F.lit(-MERCATOR_LAT_LIMIT)), F.lit(MERCATOR_LAT_LIMIT))
    return mercator_y(clamped)


def inverse_mercator_lat(y: Column | str) -> Column:
    return F.degrees(F.atan(F.sinh(_col(y) / F.lit(EARTH_RADIUS))))


def inverse_mercator_lon(x: Column | str) -> Column:
    return F.degrees(_col(x) / F.lit(EARTH_RADIUS))


def windows_frame(spark, windows: Mapping[str, Sequence[float]]):
    """A small literal table of named windows in request order (for joins and reports)."""
    rows = [(i, n, *map(float, b)) for i, (n, b) in enumerate(windows.items())]
    return spark.createDataFrame(
        rows, "ord int, name string, south double, north double, west double, east double"
    )
