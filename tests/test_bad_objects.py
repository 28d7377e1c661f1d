"""Objects that can't be decoded give one reject row each and never stop a job."""

import os

import pytest
from pyspark.sql import functions as F

from isobar.sources import decode, grib


@pytest.fixture(scope="module")
def good(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/lake_objects.parquet")
    return bytes(next(r.content for r in rows.collect() if grib.has_grib_markers(r.content)))


def test_bad_objects_are_rejected_beside_good_ones(spark, good):
    # These damaged copies are made up for the test: month 13, cut sections, random bytes.
    bad_date = bytearray(good)
    bad_date[16 + 14] = 13
    short = good[:16] + b"\x00\x00\x00\x05\x01" + good[21:]
    rows = [("good", good), ("bad_date", bytes(bad_date)), ("short", short), ("random", b"GRIB" + os.urandom(200) + b"7777"), ("empty", b"")]
    decoded = decode.decode_objects(spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary"))
    kinds = {(r.path, r.kind): r.n for r in decoded.groupBy("path", "kind").agg(F.count("*").alias("n")).collect()}
    assert kinds.pop(("good", "point")) > 0
    assert kinds == {(p, "reject"): 1 for p in ("bad_date", "short", "random", "empty")}
