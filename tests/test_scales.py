"""Temperature conversion, colour scales and bins against values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from isobar.functions import geo, units


def test_temperatures_convert_between_all_scales(spark):
    rows = spark.createDataFrame([(32.0, " °F"), (100.0, "celsius"), (273.15, "K"), (5.0, "mm")], "v double, label string")
    code = units.unit_code("label")
    got = rows.select(*[units.convert("v", code, s).alias(s) for s in "FCK"]).collect()
    assert [tuple(r) for r in got[:3]] == [pytest.approx(x) for x in [(32, 0, 273.15), (212, 100, 373.15), (32, 0, 273.15)]]
    assert tuple(got[3]) == (None, None, None)


def test_map_regions_are_found_by_any_spelling():
    assert len(geo.resolve_map_windows([" US48 ", "conus"])) == 1
    for wrong in ([], ["atlantis"]):
        with pytest.raises(ValueError):
            geo.resolve_map_windows(wrong)
