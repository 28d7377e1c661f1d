"""Decodes GRIB objects message by message, each by the edition that it states.

A reader takes the bytes of one message and returns its :class:`Field`: what the headers
say, and a function that builds coordinates and values. Readers for editions 1 and 2
take regular latitude/longitude fields in simple packing; :func:`register_reader` puts
another in their place, for instance one that hands other packings to a codec library.
This is the per-object helper that the decode job runs inside Spark tasks; it never sees
more than one object at a time.
"""

from __future__ import annotations

import datetime as dt
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np


class GribError(ValueError):
    """The object cannot be decoded; the message says why."""


@dataclass(frozen=True)
class Field:
    """One checked message: ``points`` gives latitudes, longitudes and values (NaN where missing)."""

    reference: dt.datetime
    hours: float
    perturbation: int | None
    short_name: str
    units: str
    type_of_level: str
    level: int | None
    points: Callable[[], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass
class Message:
    index: int
    data_date: int
    data_time: int
    validity_date: int
    validity_time: int
    step_range: str
    perturbation: int | None
    short_name: str
    units: str
    type_of_level: str
    level: int | None
    latitudes: np.ndarray
    longitudes: np.ndarray
    values: np.ndarray  # float64, NaN where the bitmap is 0


#: A message's bytes, and what earlier messages of the object defined for later ones.
Reader = Callable[[memoryview, dict], Field]
#: For each edition, where a message states its length, in how many bytes, and its reader.
EDITIONS: dict[int, tuple[int, int, Reader]] = {}


def register_reader(edition: int, reader: Reader, length_at: int | None = None, length_bytes: int | None = None) -> None:
    """Read an edition's messages with ``reader``; a new edition also needs the place of its length."""
    at, size, _ = EDITIONS.get(edition, (length_at, length_bytes, None))
    EDITIONS[edition] = (at, size, reader)


def unsigned(b: memoryview | bytes, off: int, n: int) -> int:
    return int.from_bytes(b[off : off + n], "big")


def signed(b: memoryview | bytes, off: int, n: int) -> int:
    """Sign-and-magnitude integer, as GRIB stores signed values."""
    v = unsigned(b, off, n)
    top = 1 << (8 * n - 1)
    return -(v & (top - 1)) if v & top else v


def unpack(data: bytes, count: int, nbits: int) -> np.ndarray:
    """``count`` whole numbers of ``nbits`` bits each."""
    if nbits == 0:
        return np.zeros(count, dtype=np.float64)
    need = (count * nbits + 7) // 8
    if len(data) < need:
        raise GribError("data section is shorter than its packed values")
    bits = np.unpackbits(np.frombuffer(data, dtype=np.uint8, count=need))[: count * nbits]
    bits = bits.reshape(count, nbits).astype(np.uint64)
    weights = (np.uint64(1) << np.arange(nbits - 1, -1, -1, dtype=np.uint64))
    return (bits * weights).sum(axis=1).astype(np.float64)


def present(bitmap: bytes, npts: int) -> np.ndarray:
    """Which points of the grid hold a value."""
    return np.unpackbits(np.frombuffer(bitmap, dtype=np.uint8))[:npts].astype(bool)


def check_counts(bitmap: bytes | None, npts: int, count: int, nbits: int, data_bytes: int) -> None:
    """Refuse a message whose grid, bitmap and packed values don't fit together."""
    if bitmap is None:
        if count != npts:
            raise GribError(f"it holds {count} values for {npts} points")
    elif len(bitmap) * 8 < npts:
        raise GribError("its bitmap is shorter than the grid")
    elif int(present(bitmap, npts).sum()) != count:
        raise GribError("its bitmap does not match its value count")
    if (count * nbits + 7) // 8 > data_bytes:
        raise GribError("its data section is shorter than its packed values")


def simple_values(data: bytes, bitmap: bytes | None, npts: int, count: int, nbits: int, reference: float, binary: int, decimal: int) -> np.ndarray:
    """Values of a field in simple packing: (reference + packed * 2^binary) / 10^decimal."""
    values = (reference + unpack(data, count, nbits) * (2.0**binary)) / (10.0**decimal)
    if bitmap is None:
        return values
    out = np.full(npts, np.nan)
    out[present(bitmap, npts)] = values
    return out


def split_messages(buf: bytes) -> list[tuple[int, int, Reader]]:
    """(offset, length, reader) of every message; raises when the bytes are not whole messages."""
    out, off = [], 0
    if not buf:
        raise GribError("empty object")
    while off < len(buf):
        if buf[off : off + 4] != b"GRIB":
            raise GribError(f"unexpected bytes after message {len(out) - 1}" if out else "no GRIB messages")
        if off + 16 > len(buf):
            raise GribError(f"truncated message {len(out)}")
        edition = buf[off + 7]
        if edition not in EDITIONS:
            raise GribError(f"message {len(out)} is GRIB edition {edition}, which has no reader")
        at, size, reader = EDITIONS[edition]
        total = unsigned(buf, off + at, size)
        if total < 20 or off + total > len(buf):
            raise GribError(f"truncated message {len(out)}")
        if buf[off + total - 4 : off + total] != b"7777":
            raise GribError(f"message {len(out)} does not end with 7777")
        out.append((off, total, reader))
        off += total
    return out


def _hhmm(t: dt.datetime) -> int:
    return t.hour * 100 + t.minute


def _ymd(t: dt.datetime) -> int:
    return t.year * 10000 + t.month * 100 + t.day


def decode(buf: bytes, max_messages: int | None = None) -> Iterator[Message]:
    """Yield each message of an object; the whole object is checked before the first.

    Raises :class:`GribError` before yielding anything when any message is truncated,
    malformed or in a form that its reader doesn't take. Coordinates and values are
    built for one message at a time.
    """
    fields, shared = [], {}
    for index, (off, total, reader) in enumerate(split_messages(buf)):
        try:
            found = reader(memoryview(buf)[off : off + total], shared)
            fields.append((found, found.reference + dt.timedelta(hours=found.hours)))
        except GribError as error:
            raise GribError(f"message {index}: {error}") from error
        except (ValueError, IndexError, OverflowError, struct.error) as error:
            raise GribError(f"malformed message {index}: {error}") from error
    for index, (found, valid) in enumerate(fields[:max_messages]):
        latitudes, longitudes, values = found.points()
        step = int(found.hours) if float(found.hours).is_integer() else found.hours
        yield Message(
            index=index, data_date=_ymd(found.reference), data_time=_hhmm(found.reference), validity_date=_ymd(valid),
            validity_time=_hhmm(valid), step_range=str(step), perturbation=found.perturbation, short_name=found.short_name,
            units=found.units, type_of_level=found.type_of_level, level=found.level,
            latitudes=latitudes, longitudes=longitudes, values=values,
        )


def has_grib_markers(buf: bytes | None) -> bool:
    """Complete iff the bytes start with 'GRIB' and end with '7777'."""
    return bool(buf) and buf[:4] == b"GRIB" and buf[-4:] == b"7777"
