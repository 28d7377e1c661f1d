"""Decode lake objects into grid-point rows on the executors (``mapInArrow``).

Each task walks its objects one at a time and yields one Arrow batch per message,
so memory is bounded by the largest message, not by the partition. An object that
does not decode yields no point rows and a single ``reject`` row with the reason;
with ``markers`` every decoded object also yields one ``object`` row, which lets a
loader see objects that decoded but had no points inside its region box.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from isobar import session
from isobar.sources import grib, grib1, grib2

POINT, OBJECT, REJECT = "point", "object", "reject"

DECODED_FIELDS = [
    StructField("path", StringType()),
    StructField("message", IntegerType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("value", DoubleType()),
    StructField("shortName", StringType()),
    StructField("units", StringType()),
    StructField("typeOfLevel", StringType()),
    StructField("level", IntegerType()),
    StructField("dataDate", IntegerType()),
    StructField("dataTime", IntegerType()),
    StructField("stepRange", StringType()),
    StructField("validityDate", IntegerType()),
    StructField("validityTime", IntegerType()),
    StructField("perturbationNumber", IntegerType()),
    StructField("kind", StringType()),
    StructField("reason", StringType()),
]
DECODED_COLUMNS = [f.name for f in DECODED_FIELDS]


def _repeat(value, n: int, typ: pa.DataType) -> pa.Array:
    return pa.array([value], typ).take(pa.array(np.zeros(n, dtype=np.int32)))


def _decoder(schema: StructType, carry: Sequence[str], box, max_messages, markers: bool):
    arrow_types = {f.name: f.dataType for f in schema.fields}
    from pyspark.sql.pandas.types import to_arrow_type

    types = {name: to_arrow_type(t) for name, t in arrow_types.items()}
    south = north = west = east = None
    if box is not None:
        south, north, west, east = box

    def single(path, carried, kind, reason) -> pa.RecordBatch:
        cols = {n: pa.nulls(1, types[n]) for n in DECODED_COLUMNS}
        cols["path"] = pa.array([path], pa.string())
        cols["kind"] = pa.array([kind], pa.string())
        cols["reason"] = pa.array([reason], pa.string())
        for c in carry:
            cols[c] = pa.array([carried[c]], types[c])
        return pa.RecordBatch.from_pydict({n: cols[n] for n in schema.names}, schema=pa.schema([(n, types[n]) for n in schema.names]))

    out_schema = pa.schema([(n, types[n]) for n in schema.names])

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            carried_cols = {c: batch.column(c).to_pylist() for c in carry}
            for i, path in enumerate(paths):
                carried = {c: carried_cols[c][i] for c in carry}
                raw = contents[i].as_py()
                # The decoder checks the whole object before its first message,
                # so a failure here means no point rows were produced for it.
                messages = grib.decode(raw or b"", max_messages)
                try:
                    first = next(messages)
                except StopIteration:
                    first = None
                except grib.GribError as err:
                    yield single(path, carried, REJECT, str(err))
                    continue
                for m in itertools.chain([first] if first is not None else [], messages):
                    lat, lon, val = m.latitudes, m.longitudes, m.values
                    if box is not None:
                        w = np.mod(lon + 180.0, 360.0) - 180.0
                        keep = (lat >= south) & (lat <= north) & (w >= west) & (w <= east)
                        lat, lon, val = lat[keep], lon[keep], val[keep]
                    n = len(lat)
                    if n == 0:
                        continue
                    cols = {
                        "path": _repeat(path, n, pa.string()),
                        "message": _repeat(m.index, n, pa.int32()),
                        "latitude": pa.array(lat, pa.float64()),
                        "longitude": pa.array(lon, pa.float64()),
                        "value": pa.array(val, pa.float64(), mask=np.isnan(val)),
                        "shortName": _repeat(m.short_name, n, pa.string()),
                        "units": _repeat(m.units, n, pa.string()),
                        "typeOfLevel": _repeat(m.type_of_level, n, pa.string()),
                        "level": _repeat(m.level, n, pa.int32()),
                        "dataDate": _repeat(m.data_date, n, pa.int32()),
                        "dataTime": _repeat(m.data_time, n, pa.int32()),
                        "stepRange": _repeat(m.step_range, n, pa.string()),
                        "validityDate": _repeat(m.validity_date, n, pa.int32()),
                        "validityTime": _repeat(m.validity_time, n, pa.int32()),
                        "perturbationNumber": _repeat(m.perturbation, n, pa.int32()),
                        "kind": _repeat(POINT, n, pa.string()),
                        "reason": pa.nulls(n, pa.string()),
                    }
                    for c in carry:
                        cols[c] = _repeat(carried[c], n, types[c])
                    yield pa.RecordBatch.from_pydict({k: cols[k] for k in schema.names}, schema=out_schema)
                if markers:
                    yield single(path, carried, OBJECT, None)

    return fn


def decode_objects(
    objects: DataFrame,
    *,
    box: tuple[float, float, float, float] | None = None,
    max_messages: int | None = None,
    carry: Sequence[str] = (),
    markers: bool = False,
) -> DataFrame:
    """Point rows (kind 'point') and reject rows (kind 'reject') of ``(path, content)`` objects.

    ``box`` keeps only points inside (south, north, west, east) on longitude wrapped
    to [-180, 180); stored longitudes are not rewritten. ``max_messages`` decodes
    only messages with a 0-based position below it. ``carry`` columns of the input
    are copied onto every output row.
    """
    if max_messages is not None and max_messages < 1:
        raise ValueError("max_messages must be at least 1")
    in_fields = {f.name: f for f in objects.schema.fields}
    fields = list(DECODED_FIELDS) + [in_fields[c] for c in carry if c not in DECODED_COLUMNS]
    schema = StructType(fields)
    session.ship_by_value(grib, grib1, grib2, sys.modules[__name__])
    fn = _decoder(schema, list(carry), box, max_messages, markers)
    return objects.select("path", "content", *[c for c in carry if c not in ("path", "content")]).mapInArrow(fn, schema)


def points(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("kind") == POINT)


def rejects(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("kind") == REJECT).select("path", "reason")
