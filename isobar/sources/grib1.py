"""Reads GRIB edition 1 messages: regular latitude/longitude grids in simple packing, with or without a bitmap."""

from __future__ import annotations

import datetime as dt

import numpy as np

from isobar.sources import grib
from isobar.sources.grib import Field, GribError, signed, unsigned

# Hours per unit of the forecast time (code table 4).
TIME_UNIT_HOURS = {0: 1 / 60, 1: 1.0, 2: 24.0, 10: 3.0, 11: 6.0, 12: 12.0, 254: 1 / 3600}
# Level types (code table 3) and their usual names.
LEVEL_TYPES = {1: "surface", 100: "isobaricInhPa", 102: "meanSea", 105: "heightAboveGround"}
# (parameter table, number) -> (short name, units); tables up to 127 are international and alike here.
PARAMETERS = {(2, 11): ("t", "K"), (128, 130): ("t", "K"), (128, 167): ("2t", "K")}
LEVEL_SHORT_NAMES = {("t", 105, 2): "2t"}
# Time ranges whose forecast time is one instant: P1, an analysis, and P1 in two bytes.
INSTANT, ANALYSIS, LONG_INSTANT = 0, 1, 10


def ibm_float(four: bytes | memoryview) -> float:
    """A hexadecimal floating-point number: sign, exponent of 16 plus 64, and 24 bits of fraction."""
    value = unsigned(four, 1, 3) / (1 << 24) * 16.0 ** ((four[0] & 0x7F) - 64)
    return -value if four[0] & 0x80 else value


def _coordinates(m: memoryview, s: int) -> tuple[np.ndarray, np.ndarray]:
    """Latitude and longitude of every point, in scanning order, from thousandths of a degree."""
    ni, nj, scan = unsigned(m, s + 6, 2), unsigned(m, s + 8, 2), m[s + 27]
    corners = [signed(m, s + at, 3) for at in (10, 13, 17, 20)]
    # Steps are exact in the corners; those that the grid states may be rounded or left out.
    latitudes = np.rint(np.linspace(corners[0], corners[2], nj))
    width = corners[3] - corners[1]
    if scan & 0x80:
        width -= 360_000 * (width > 0)
    else:
        width += 360_000 * (width < 0)
    longitudes = np.rint(corners[1] + np.linspace(0, width, ni))
    if scan & 0x20:  # adjacent points run along j
        return np.tile(latitudes, ni) / 1e3, np.repeat(longitudes, nj) / 1e3
    return np.repeat(latitudes, ni) / 1e3, np.tile(longitudes, nj) / 1e3


def read(m: memoryview, shared: dict) -> Field:
    """Check one message and describe its field."""
    product, end = 8, len(m) - 4
    flags, start, places = m[product + 7], product + unsigned(m, product, 3), []
    # Grid and bitmap may be left out; with the least length of each section.
    for has, least in ((flags & 0x80, 28), (flags & 0x40, 6), (True, 11)):
        length = unsigned(m, start, 3) if has else 0
        if has and (length < least or start + length > end):
            raise GribError("a section is too short or runs past the message end")
        places.append((start, length))
        start += length
    (grid, grid_length), (bits, bits_length), (data, data_length) = places
    if not grid_length:
        raise GribError("it has no grid description")
    if m[grid + 5] != 0:
        raise GribError(f"grid type {m[grid + 5]} is not supported (regular lat/lon only)")
    if unsigned(m, grid + 6, 2) == 0xFFFF:
        raise GribError("reduced grids are not supported")
    if m[data + 3] & 0xF0 & ~0x20:
        raise GribError("only simple packing of grid points is supported")
    if bits_length and unsigned(m, bits + 4, 2):
        raise GribError("predefined bitmaps are not supported")
    unit, time_range = m[product + 17], m[product + 20]
    if unit not in TIME_UNIT_HOURS or time_range not in (INSTANT, ANALYSIS, LONG_INSTANT):
        raise GribError(f"time unit {unit} with range {time_range} is not supported")
    ahead = {INSTANT: m[product + 18], ANALYSIS: 0, LONG_INSTANT: unsigned(m, product + 18, 2)}[time_range]

    npts, nbits = unsigned(m, grid + 6, 2) * unsigned(m, grid + 8, 2), m[data + 10]
    bitmap = bytes(m[bits + 6 : bits + bits_length]) if bits_length else None
    # Edition 1 doesn't state how many values follow.
    count = npts if bitmap is None else int(grib.present(bitmap, npts).sum())
    grib.check_counts(bitmap, npts, count, nbits, data_length - 11)
    reference_value, binary, decimal = ibm_float(m[data + 6 : data + 10]), signed(m, data + 4, 2), signed(m, product + 26, 2)
    table, level_type = m[product + 3], m[product + 9]
    level = unsigned(m, product + 10, 2)
    name, units = PARAMETERS.get((table if table > 127 else 2, m[product + 8]), ("unknown", "unknown"))

    def points() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        packed = bytes(m[data + 11 : data + data_length])
        return *_coordinates(m, grid), grib.simple_values(packed, bitmap, npts, count, nbits, reference_value, binary, decimal)

    return Field(
        reference=dt.datetime(100 * (m[product + 24] - 1) + m[product + 12], *m[product + 13 : product + 17]),
        hours=ahead * TIME_UNIT_HOURS[unit],
        # The originating centre's own part of the product section: its ensemble member.
        perturbation=m[product + 49] if unsigned(m, product, 3) >= 50 and m[product + 40] == 1 else None,
        short_name=LEVEL_SHORT_NAMES.get((name, level_type, level), name), units=units,
        type_of_level=LEVEL_TYPES.get(level_type, str(level_type)), level=level, points=points,
    )


grib.register_reader(1, read, length_at=4, length_bytes=3)
