"""GRIB decoding round trips and loader idempotency on objects built in the test."""

import hashlib
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from isobar.operators.membership import key_filter
from isobar.plans import load, upkeep
from isobar.sources import datasets, decode, grib
from isobar.sources.store import ForecastStore


def _sec(num, body):
    return struct.pack(">IB", 5 + len(body), num) + body


def _signed(v, n):
    return ((1 << (8 * n - 1)) | -v).to_bytes(n, "big") if v < 0 else v.to_bytes(n, "big")


def encode(values, *, member=1, hours=24, ref=(2026, 11, 26, 12), ni=4, nj=3, d=1, nbits=12):
    """A made-up single-field GRIB 2 message: 10-degree grid, lat 60-40, lon 240-270, north row first."""
    vals = np.asarray(values, dtype=float)
    present = ~np.isnan(vals)
    r = float(np.nanmin(vals)) * 10**d
    packed = np.rint(vals[present] * 10**d - r).astype(np.int64)
    bits = "".join(format(int(x), f"0{nbits}b") for x in packed)
    bits += "0" * (-len(bits) % 8)
    data = int(bits, 2).to_bytes(len(bits) // 8, "big") if bits else b""
    s1 = struct.pack(">HHBBBHBBBBBBB", 98, 0, 28, 0, 1, ref[0], ref[1], ref[2], ref[3], 0, 0, 0, 4)
    grid = (
        struct.pack(">BIBBH", 0, ni * nj, 0, 0, 0) + bytes([6]) + b"\xff" * 15
        + struct.pack(">IIII", ni, nj, 0, 0xFFFFFFFF)
        + _signed(60_000_000, 4) + _signed(240_000_000, 4) + bytes([0x30]) + _signed(40_000_000, 4)
        + _signed(270_000_000, 4) + struct.pack(">II", 10_000_000, 10_000_000) + bytes([0])
    )
    prod = struct.pack(">HHBBBBBHBBI", 0, 1, 0, 0, 4, 255, 255, 0, 0, 1, hours) + bytes([103, 0]) + struct.pack(">I", 2)
    prod += bytes([255, 0]) + struct.pack(">I", 0) + bytes([3, member, 50])
    rep = struct.pack(">IH", int(present.sum()), 0) + struct.pack(">f", r) + _signed(0, 2) + _signed(d, 2) + bytes([nbits, 0])
    bitmap = bytes([0]) + np.packbits(present.astype(np.uint8)).tobytes()
    body = _sec(1, s1) + _sec(3, grid) + _sec(4, prod) + _sec(5, rep) + _sec(6, bitmap) + _sec(7, data)
    total = 16 + len(body) + 4
    return b"GRIB" + b"\x00\x00" + bytes([0, 2]) + struct.pack(">Q", total) + body + b"7777"


def test_round_trip_with_bitmap():
    vals = [250.1, 251.2, np.nan, 253.4, 260.0, np.nan, 262.5, 263.0, 270.0, 271.1, 272.2, 273.3]
    obj = encode(vals, member=3) + encode([v + 1 for v in vals], member=4, hours=48)
    msgs = list(grib.decode(obj))
    assert len(msgs) == 2
    m = msgs[0]
    assert (m.data_date, m.data_time, m.validity_date, m.validity_time) == (20261126, 1200, 20261127, 1200)
    assert m.step_range == "24" and m.perturbation == 3 and m.short_name == "2t" and m.level == 2
    assert list(m.latitudes[:4]) == [60.0] * 4 and list(m.longitudes[:4]) == [240.0, 250.0, 260.0, 270.0]
    np.testing.assert_allclose(np.nan_to_num(m.values, nan=-1), np.nan_to_num(np.array(vals), nan=-1), atol=1e-9)
    assert msgs[1].validity_date == 20261128 and msgs[1].perturbation == 4


def edition_1(packed, *, grid_type=0, flags=0, time_range=0):
    """A made-up edition 1 message: 2 m temperature on a 2 x 2 grid from 50.5 N 359.5 E, one value missing."""
    section = lambda body: (len(body) + 3).to_bytes(3, "big") + body
    product = section(bytes([128, 98, 1, 255, 0xC0, 167, 1, 0, 0, 26, 11, 30, 18, 30, 1, 48, 0, time_range, 0, 0, 0, 21, 0, 0, 1]) + bytes(12) + bytes([1, 1, 11, 4, 3, 48, 48, 48, 49, 7, 51]))
    corners = [(50500).to_bytes(3, "big"), (359500).to_bytes(3, "big"), (50000).to_bytes(3, "big"), (0).to_bytes(3, "big")]
    grid = section(bytes([0, 255, grid_type, 0, 2, 0, 2]) + corners[0] + corners[1] + b"\x80" + corners[2] + corners[3] + b"\x01\xf4\x01\xf4" + bytes(5))
    bitmap = section(bytes([4, 0, 0, 0b11010000]))
    # Reference 2500 = 0x9c4 as hexadecimal fraction 0.9c4 * 16^3, scaled by 10.
    data = section(bytes([flags, 0, 0, 67, 0x9C, 0x40, 0x00, 8]) + bytes(packed))
    body = product + grid + bitmap + data
    return b"GRIB" + (len(body) + 12).to_bytes(3, "big") + bytes([1]) + body + b"7777"


def test_editions_mix_within_an_object():
    first, second = grib.decode(encode([1.0] * 12) + edition_1([0, 5, 255]))
    assert (first.index, second.index, second.perturbation, second.short_name, second.units) == (0, 1, 7, "2t", "K")
    assert (second.data_date, second.data_time, second.validity_date, second.validity_time) == (20261130, 1830, 20261202, 1830)
    assert second.step_range == "48" and second.type_of_level == "surface"
    assert second.latitudes.tolist() == [50.5, 50.5, 50.0, 50.0] and second.longitudes.tolist() == [359.5, 360.0, 359.5, 360.0]
    np.testing.assert_array_equal(second.values, [250.0, 250.5, np.nan, 275.5])


@pytest.mark.parametrize("message", [
    edition_1([0, 5]), edition_1([0, 5, 9], grid_type=4), edition_1([0, 5, 9], flags=0x40), edition_1([0, 5, 9], time_range=3),
    b"GRIB" + (40).to_bytes(3, "big") + bytes([3]) + bytes(28) + b"7777",
])
def test_other_packings_grids_and_editions_are_refused(message):
    with pytest.raises(grib.GribError, match="message 1"):
        list(grib.decode(encode([1.0] * 12) + message))


def test_a_reader_can_take_over_an_edition(monkeypatch):
    monkeypatch.setattr(grib, "EDITIONS", dict(grib.EDITIONS))
    grib.register_reader(1, lambda message, shared: grib.EDITIONS[2][2](memoryview(encode([9.0] * 12)), shared))
    assert [m.values[0] for m in grib.decode(encode([1.0] * 12) + edition_1([0, 5, 9], flags=0x40))] == [1.0, 9.0]


def test_truncated_and_foreign_bytes_are_rejected():
    good = encode([1.0] * 12)
    with pytest.raises(grib.GribError):
        list(grib.decode(good[:-10]))
    with pytest.raises(grib.GribError):
        list(grib.decode(b"<html>made-up error page</html>"))
    with pytest.raises(grib.GribError):
        list(grib.decode(b""))
    assert grib.has_grib_markers(good) and not grib.has_grib_markers(good[:-1])


def _lake(spark, objects):
    rows = [(p, None, len(c), bytearray(c)) for p, c in objects]
    return spark.createDataFrame(rows, datasets.LAKE_OBJECT_SCHEMA)


KEY = datasets.HOURLY.prefix + "/date=20261126/cycle=12/steps=024-048-072/forecast.grib2"


def test_decode_job_splits_rejects(spark):
    lake = _lake(spark, [("s3://b/" + KEY, encode([5.0] * 12)), ("s3://b/bad.grib2", b"GRIB\x00\x00\x00\x02short")])
    d = decode.decode_objects(lake, markers=True)
    assert decode.points(d).count() == 12
    assert [r.path for r in decode.rejects(d).collect()] == ["s3://b/bad.grib2"]


def test_load_is_idempotent_and_replaces_whole_objects(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    store = ForecastStore(spark, root)
    store.create()
    # The us48 box keeps latitudes 40 and 50 of this grid (longitudes -120..-90 signed).
    v1 = [float(i) for i in range(12)]
    lake1 = _lake(spark, [("s3://b/" + KEY, encode(v1)), ("s3://b/" + KEY.replace("forecast", "cut"), encode(v1)[:-3])])
    r1 = load.load_prefix(store, lake1, "ecmwf_hourly", "us48")
    assert r1.loaded == 1
    assert [r.reason for r in r1.rejects.collect()] == ["incomplete object"]
    first = r1.table.collect()
    assert len(first) == 8 and all(r.region == "us48" and r.db_path.endswith(KEY.split("/param=2t")[1]) for r in first)
    assert load.load_prefix(store, lake1, "ecmwf_hourly", "us48").loaded == 0
    v2 = [x + 100 for x in v1]
    lake2 = _lake(spark, [("s3://b/" + KEY, encode(v2))])
    r2 = load.load_prefix(store, lake2, "ecmwf_hourly", "us48")
    assert r2.loaded == 1
    values = sorted(r.value for r in r2.table.collect())
    assert len(values) == len(first) and min(values) >= 100
    ledger = {r.db_path: r.checksum for r in store.ledger().collect()}
    assert list(ledger.values()) == [hashlib.sha256(encode(v2)).hexdigest()]


def test_load_decodes_once_and_shuffles_no_content(spark):
    lake = _lake(spark, [("s3://b/" + KEY, encode([5.0] * 12))])
    ledger = spark.createDataFrame([("s3://b/other", "0")], datasets.LEDGER_SCHEMA)
    rows = load.decoded_rows(lake, key_filter(ledger, "db_path", "checksum"), datasets.HOURLY, "us48")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # The exchange that counts is that of the filter's bits; objects are joined where they are read.
    assert plan.count("MapInArrow") == 1 and "SortMergeJoin" not in plan
    assert not any("content" in line for line in plan.splitlines() if "hashpartitioning" in line)
    assert rows.where("_status IS NULL").count() == 8 and rows.where("_status = 'loaded'").count() == 1


def test_key_filter_knows_all_keys_and_few_others(spark):
    held = spark.range(5000).selectExpr("string(id) AS a", "if(id % 7 = 0, null, id) AS b")
    keys = key_filter(held, "a", "b")
    assert keys.may_hold(held, "a", "b", name="known").where("known").count() == 5000
    others = spark.range(5000).selectExpr("string(id) AS a", "id + 1 AS b")
    assert keys.may_hold(others, "a", "b", name="known").where("known").count() < 50


def test_upkeep_rewrites_only_files_with_affected_rows(spark, tmp_path_factory):
    store = ForecastStore(spark, str(tmp_path_factory.mktemp("upkeep")))
    rows = spark.range(0, 60, numPartitions=6).selectExpr("int(id) AS dataDate", "'s3://b/param=2t/' || id AS source_uri", "string(null) AS db_path")
    store.create(datasets.to_forecast_schema(rows))
    # An object that a load replaced stays replaced when other rows move.
    replaced = "s3://b/param=2t/region=us48/x"
    store.append(datasets.to_forecast_schema(spark.createDataFrame([(500, replaced)], "dataDate int, db_path string")))
    load.replace_objects(store, spark.createDataFrame([(501, replaced)], "dataDate int, db_path string"), spark.createDataFrame([(replaced, "1")], datasets.LEDGER_SCHEMA))
    files = lambda: {r[0] for r in store.rows().select("_file").distinct().collect()}
    before = files()
    load.delete_where(store, "dataDate = 15 OR dataDate = 501 AND false")
    after = files()
    assert len(before) == 7 and len(before - after) == 1 and len(after - before) == 1
    assert sorted(r.dataDate for r in store.table().collect()) == [*range(15), *range(16, 60), 501]
    load.delete_where(store, "dataDate = 16")
    load.update_where(store, {"units": "K"}, "dataDate in (3, 501)")
    assert {r.dataDate for r in store.table().where("units = 'K'").collect()} == {3, 501}
    assert len(before & files()) == 4
    number = store.current().number
    load.delete_where(store, "dataDate = 1000")
    assert store.current().number == number
    # A legacy row that gets the path of a loaded object stays beside its rows.
    load.update_where(store, {"source_uri": "s3://b/param=2t/x"}, "dataDate = 20")
    store.rewrite_where(load.lacks_lineage(), load.legacy_lineage)
    assert sorted(r.dataDate for r in store.table().where(F.col("db_path") == replaced).collect()) == [20, 501]
    assert store.table().count() == 59


def test_table_starts_from_files_without_copying(spark, tmp_path_factory):
    files = str(tmp_path_factory.mktemp("files") / "rows.parquet")
    datasets.to_forecast_schema(spark.range(3).selectExpr("int(id) AS dataDate")).write.parquet(files)
    store = ForecastStore(spark, str(tmp_path_factory.mktemp("adopted")))
    store.create(files=files)
    assert store._fs.list_names(store.data_dir) == []
    store.append(spark.createDataFrame([(7,)], "dataDate int"))
    load.delete_where(store, "dataDate = 1")
    assert sorted(r.dataDate for r in store.table().collect()) == [0, 2, 7]
    assert spark.read.parquet(files).count() == 3


def test_delete_and_update_rewrite(spark, tmp_path_factory):
    store = ForecastStore(spark, str(tmp_path_factory.mktemp("rw")))
    rows = spark.createDataFrame(
        [(20261101, "europe", None), (20261120, "europe", "K"), (20261101, None, None)],
        "dataDate int, region string, units string",
    )
    store.create(datasets.to_forecast_schema(rows))
    load.delete_where(store, "region = 'europe' AND dataDate < 20261110")
    assert sorted((r.dataDate, r.region) for r in store.table().collect()) == [(20261101, None), (20261120, "europe")]
    load.update_where(store, {"units": "K"}, F.col("units").isNull())
    assert {r.units for r in store.table().collect()} == {"K"}
    with pytest.raises(ValueError):
        load.update_where(store, {}, "true")


def test_tidy_removes_copies_and_merges_small_files(spark, tmp_path_factory):
    store = ForecastStore(spark, str(tmp_path_factory.mktemp("tidy")))
    columns = "dataDate int, value double, units string, source_uri string"
    nan = float("nan")
    store.create(datasets.to_forecast_schema(spark.createDataFrame([(1, 1.0, "K", "a"), (2, nan, None, "a"), (3, 0.0, "K", "b")], columns)))
    store.append(datasets.to_forecast_schema(spark.createDataFrame([(1, 1.0, "K", "a"), (2, nan, None, "a"), (3, -0.0, "K", "b"), (1, 1.0, "k", "a")], columns)))
    store.append(datasets.to_forecast_schema(spark.createDataFrame([(2, None, None, "a"), (1, 1.0, "K", "a")], columns)))
    large = store.current().files[0]
    assert {r.source_uri: r.removed for r in upkeep.tidy(store, target_bytes=1).collect()} == {"a": 3, "b": 1}
    kept = sorted((r.dataDate, str(r.value).strip("-"), r.units) for r in store.table().collect())
    assert kept == [(1, "1.0", "K"), (1, "1.0", "k"), (2, "None", None), (2, "nan", None), (3, "0.0", "K")]
    # With files that count as large, only those that lose rows are rewritten.
    assert large in store.current().files
    assert upkeep.tidy(store).count() == 0 and len(store.current().files) == 1
    number = store.current().number
    assert upkeep.tidy(store).count() == 0 and store.current().number == number
    assert store.table().count() == 5


def test_merging_shares_out_many_small_rows(spark, tmp_path_factory):
    store = ForecastStore(spark, str(tmp_path_factory.mktemp("shared")))
    rows = spark.range(0, 800, numPartitions=16).selectExpr("int(id) AS dataDate", "'o' || id % 40 AS source_uri")
    store.create(datasets.to_forecast_schema(rows))
    # Copies of rows lie in their own file and in another one.
    store.append(datasets.to_forecast_schema(rows.where("dataDate < 10").unionByName(rows.where("dataDate < 5")).coalesce(1)))
    removed = upkeep.tidy(store, target_rows=200)
    assert {r.source_uri: r.removed for r in removed.collect()} == {f"o{i}": 2 if i < 5 else 1 for i in range(10)}
    # Few bytes, but too many rows for one task to write.
    assert 3 <= len(store.file_sizes(store.current())) <= 5
    assert sorted(r.dataDate for r in store.table().collect()) == list(range(800))
