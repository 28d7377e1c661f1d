"""Forecast selection and map timelines on small frames built here."""

import datetime as dt

from pyspark.sql import functions as F

from isobar.functions import geo
from isobar.operators import selection as sel

RAW = "dataDate int, dataTime int, perturbationNumber int, validityDate int, validityTime int, latitude double, longitude double, value double, units string"


def _tiles(cells, message_rows):
    out = []
    for (d, t, m, vd, vt, v) in message_rows:
        for lat, lon in cells:
            out.append((d, t, m, vd, vt, float(lat), float(lon), float(v), "K"))
    return out


def test_newest_cycle_lowest_member_wins(spark):
    cells = [(41, 236), (41, 237), (42, 236), (42, 237), (65, 58), (65, 59), (66, 58), (66, 59)]
    messages = []
    for vt in (30, 1230):
        messages += [
            (20261125, 1800, 1, 20261127, vt, 240),
            (20261126, 0, 1, 20261127, vt, 250),
            (20261126, 1200, 1, 20261127, vt, 280),
            (20261126, 1200, 2, 20261127, vt, 310),
        ]
    df = spark.createDataFrame(_tiles(cells, messages), RAW)
    assert df.count() == 64
    picked = sel.map_rows(df.withColumn("region", F.lit(None).cast("string")), geo.FORECAST_WINDOWS, None, sel.HOURLY_AXES)
    got = picked.select("value", "valid_time").distinct().collect()
    assert {r.value for r in got} == {280.0}
    assert {r.valid_time for r in got} == {dt.datetime(2026, 11, 27, 0, 30), dt.datetime(2026, 11, 27, 12, 30)}


def _box(name, lat0, lat1, lon0, lon1):
    import math

    r = geo.EARTH_RADIUS

    def xy(lat, lon):
        return {"x": r * math.radians(lon), "y": r * math.asinh(math.tan(math.radians(lat)))}

    ring = [xy(lat0, lon0), xy(lat0, lon1), xy(lat1, lon1), xy(lat1, lon0), xy(lat0, lon0)]
    return (name, 0, [ring])
