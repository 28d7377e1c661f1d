"""Reads GRIB edition 2 messages: grid template 3.0, products 4.0 and 4.1, simple packing, bitmaps."""

from __future__ import annotations

import datetime as dt
import struct

import numpy as np

from isobar.sources import grib
from isobar.sources.grib import Field, GribError, signed, unsigned

# Hours per unit of the product's forecast time (code table 4.4).
TIME_UNIT_HOURS = {0: 1 / 60, 1: 1.0, 2: 24.0, 10: 3.0, 11: 6.0, 12: 12.0, 13: 1 / 3600}
# Level types (code table 4.5) and their usual names.
LEVEL_TYPES = {1: "surface", 100: "isobaricInhPa", 101: "meanSea", 103: "heightAboveGround"}
# (discipline, category, number) -> (short name, units) for the fields the lake holds.
PARAMETERS = {(0, 0, 0): ("t", "K")}
# Short names that depend on the level: 2 m temperature.
LEVEL_SHORT_NAMES = {("t", 103, 2): "2t"}


def _sections(m: memoryview) -> dict[int, tuple[int, int]]:
    """Start and length of each section of a message, 1 through 7."""
    found, p, end = {}, 16, len(m) - 4
    while p < end:
        if p + 5 > end:
            raise GribError("section header runs past the message end")
        length, number = unsigned(m, p, 4), m[p + 4]
        if length < 5 or p + length > end:
            raise GribError(f"section {number} runs past the message end")
        found[number] = (p, length)
        p += length
    for number in (1, 3, 4, 5, 7):
        if number not in found:
            raise GribError(f"section {number} is missing")
    return found


def _grid_points(m: memoryview, s: int, length: int) -> int:
    """The number of points of a regular grid; other grids are refused."""
    template = unsigned(m, s + 12, 2)
    if template != 0:
        raise GribError(f"grid template 3.{template} is not supported (regular lat/lon only)")
    if length < 72:
        raise GribError("grid section too short")
    if m[s + 71] & 0x10:
        raise GribError("boustrophedonic scanning is not supported")
    npts = unsigned(m, s + 6, 4)
    if unsigned(m, s + 30, 4) * unsigned(m, s + 34, 4) != npts:
        raise GribError("grid size does not match the number of points")
    return npts


def _coordinates(m: memoryview, s: int) -> tuple[np.ndarray, np.ndarray]:
    """Latitude and longitude of every point of a regular grid, in scanning order."""
    ni, nj = unsigned(m, s + 30, 4), unsigned(m, s + 34, 4)
    basic, sub = unsigned(m, s + 38, 4), unsigned(m, s + 42, 4)
    unit = 1e-6 if basic in (0, 0xFFFFFFFF) or sub in (0, 0xFFFFFFFF) else basic / sub
    la1, lo1 = signed(m, s + 46, 4), signed(m, s + 50, 4)
    di, dj = unsigned(m, s + 63, 4), unsigned(m, s + 67, 4)
    scan = m[s + 71]
    i = np.arange(ni, dtype=np.int64)
    j = np.arange(nj, dtype=np.int64)
    lon_i = lo1 + (-1 if scan & 0x80 else 1) * i * di
    lat_j = la1 + (1 if scan & 0x40 else -1) * j * dj
    if scan & 0x20:  # adjacent points run along j (columns consecutive)
        lats = np.tile(lat_j, ni)
        lons = np.repeat(lon_i, nj)
    else:
        lats = np.repeat(lat_j, ni)
        lons = np.tile(lon_i, nj)
    if unit == 1e-6:
        return lats / 1e6, lons / 1e6
    return lats * unit, lons * unit


def _bitmap(m: memoryview, found: dict[int, tuple[int, int]], shared: dict) -> bytes | None:
    """The message's bitmap, its own or one that an earlier message defined."""
    start, length = found.get(6, (None, 0))
    indicator = 255 if start is None else m[start + 5]
    if indicator == 0:
        shared["bitmap"] = bytes(m[start + 6 : start + length])
    elif indicator == 254 and "bitmap" not in shared:
        raise GribError("it reuses a bitmap that was never defined")
    elif indicator not in (254, 255):
        raise GribError(f"predefined bitmap {indicator} is not supported")
    return None if indicator == 255 else shared["bitmap"]


def read(m: memoryview, shared: dict) -> Field:
    """Check one message and describe its field."""
    found = _sections(m)
    s1, s3, s4, s5, s7 = (found[n][0] for n in (1, 3, 4, 5, 7))
    product, unit = unsigned(m, s4 + 7, 2), m[s4 + 17]
    if product not in (0, 1):
        raise GribError(f"product template 4.{product} is not supported")
    if unit not in TIME_UNIT_HOURS:
        raise GribError(f"time unit {unit} is not supported")
    level_type, scale, value = m[s4 + 22], signed(m, s4 + 23, 1), unsigned(m, s4 + 24, 4)
    level = None if value == 0xFFFFFFFF else int(round(value / (10**scale)))
    packing, count, nbits = unsigned(m, s5 + 9, 2), unsigned(m, s5 + 5, 4), m[s5 + 19]
    if packing != 0:
        raise GribError(f"data template 5.{packing} is not supported (simple packing only)")
    npts, bitmap = _grid_points(m, *found[3]), _bitmap(m, found, shared)
    grib.check_counts(bitmap, npts, count, nbits, found[7][1] - 5)
    reference_value = struct.unpack(">f", m[s5 + 11 : s5 + 15])[0]
    binary, decimal = signed(m, s5 + 15, 2), signed(m, s5 + 17, 2)
    name, units = PARAMETERS.get((m[6], m[s4 + 9], m[s4 + 10]), ("unknown", "unknown"))

    def points() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = bytes(m[s7 + 5 : s7 + found[7][1]])
        return *_coordinates(m, s3), grib.simple_values(data, bitmap, npts, count, nbits, reference_value, binary, decimal)

    return Field(
        reference=dt.datetime(unsigned(m, s1 + 12, 2), *m[s1 + 14 : s1 + 19]),
        hours=unsigned(m, s4 + 18, 4) * TIME_UNIT_HOURS[unit],
        perturbation=m[s4 + 35] if product == 1 and found[4][1] >= 37 else None,
        short_name=LEVEL_SHORT_NAMES.get((name, level_type, level), name), units=units,
        type_of_level=LEVEL_TYPES.get(level_type, str(level_type)), level=level, points=points,
    )


grib.register_reader(2, read, length_at=8, length_bytes=8)
