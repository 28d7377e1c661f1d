"""Degree days, freezes, lead-time errors, common grids and places, on hand-worked forecasts."""

import datetime as dt
import math

import pytest
from test_forecast_maps import _footprint, _row

from isobar import session
from isobar.functions import geo
from isobar.operators import common, ensemble, impacts, interpolation, shapes
from isobar.plans import ensembles
from isobar.sources.datasets import FORECAST_SCHEMA


def _rows(spark, rows):
    """Every row twice, as after loading an object again."""
    return ensemble.region_rows(spark.createDataFrame(rows * 2, FORECAST_SCHEMA))


def _tasks(df):
    return df.rdd.getNumPartitions()


def _at(hour, row):
    """The same row with another valid hour."""
    place = FORECAST_SCHEMA.fieldNames().index("validityTime")
    return (*row[:place], 100 * hour, *row[place + 1 :])


def kelvin(fahrenheit):
    return (fahrenheit - 32) / 1.8 + 273.15


def test_degree_days_take_cells_known_all_day(spark):
    day = [(40, -99, 50.0, 60.0), (41, -99, 75.0, 85.0), (40, -97, 0.0, 0.0)]  # 97 W lies outside the footprint
    rows = [_at(h, _row(1, 2, lat, lon, kelvin(t))) for lat, lon, night, noon in day for h, t in ((0, night), (12, noon))]
    rows += [_at(12, _row(1, 2, 41, -98, kelvin(200.0))), _row(1, 3, 40, -97, kelvin(10.0))]
    edges = shapes.polygon_edges(spark.createDataFrame([_footprint("us48", 39, 42, -101, -97.5)], "shape string, polygon int, rings array<array<struct<x double, y double>>>"))
    first, second = impacts.degree_days(_rows(spark, rows), edges).orderBy("day").collect()
    a, b = math.cos(math.radians(40)), math.cos(math.radians(41))
    assert (first.day, first.times, first.cells) == (dt.date(2026, 11, 2), 2, 2)
    assert first.heating == pytest.approx(10 * a / (a + b)) and first.cooling == pytest.approx(15 * b / (a + b))
    assert first.temperature - 65 == pytest.approx(first.cooling - first.heating)
    assert tuple(second)[2:] == (1, 0, None, None, None)


def test_spells_end_at_thaws_and_gaps(spark):
    cold, mild = 270.0, 280.0
    values = {2: cold, 3: cold - 1, 4: mild, 5: cold, 7: cold}  # no value on day 6
    rows = [_row(1, day, 40, -99, value) for day, value in values.items()]
    rows += [_row(1, day, 41, -99, 273.15) for day in range(2, 8)]
    rows += [_row(1, 2, 42, -99, v, member=m) for m, v in enumerate((cold, mild))] + [_row(1, 3, 42, -99, v, member=m) for m, v in enumerate((cold, mild, mild))]
    found = impacts.freeze_spells(_rows(spark, rows)).orderBy("latitude", "first_time").collect()
    assert [(r.latitude, r.first_time.day, r.last_time.day, r.times, r.lowest) for r in found] == [
        (40.0, 2, 3, 2, 269.0), (40.0, 5, 5, 1, 270.0), (40.0, 7, 7, 1, 270.0), (42.0, 2, 2, 1, 270.0),
    ]


def test_older_cycles_are_measured_against_the_newest(spark):
    rows = [_row(3, 4, 40, -99, 10.0), _row(3, 4, 41, -99, 10.0), _row(2, 4, 40, -99, 13.0), _row(2, 4, 42, -99, 99.0)]
    rows += [_row(1, 4, 40, -99, 9.0), _row(1, 4, 41, -99, 12.0), _row(1, 5, 40, -99, 50.0)]
    rows += [_row(3, 6, 40, -99, None), _row(2, 6, 40, -99, 5.0)]  # the newest cycle has no value here
    found = ensemble.lead_time_error(_rows(spark, rows)).orderBy("lead_hours").collect()
    assert [(r.lead_hours, r.newest_lead_hours, r.pairs, r.cells) for r in found] == [(48.0, 24.0, 1, 1), (72.0, 24.0, 1, 2)]
    assert found[0].bias == found[0].mae == pytest.approx(3.0)
    a, b = math.cos(math.radians(40)), math.cos(math.radians(41))
    assert found[1].bias == pytest.approx((2 * b - a) / (a + b)) and found[1].mae == pytest.approx((2 * b + a) / (a + b))
    assert found[1].rmse == pytest.approx(math.sqrt((4 * b + a) / (a + b)))


def _cells(spark, cells):
    noon = dt.datetime(2026, 11, 2, 12)
    return spark.createDataFrame([("us48", noon, float(a), float(b), float(v)) for a, b, v in cells], "region string, valid_time timestamp, latitude double, longitude double, value double")


def test_common_grid_leaves_gaps_open(spark):
    cells = [(40 + i, -100 + j, 10 * i + j) for i in range(2) for j in range(4) if (i, j) != (1, 2)]
    found = {(r.latitude, r.longitude): r.value for r in interpolation.regrid(_cells(spark, cells), 0.5).collect()}
    assert found[40.5, -99.5] == 5.5 and found[41.0, -99.5] == 10.5 and found[40.5, -97.0] == 8.0
    # Beside the missing cell only the complete line remains, and nothing is drawn across it.
    assert {place for place in found if -99 < place[1] < -97} == {(40.0, -98.5), (40.0, -98.0), (40.0, -97.5)}
    assert len(found) == 15


def test_common_grid_meets_lines_at_decimal_fractions(spark):
    found = interpolation.regrid(_cells(spark, [(24.1, -70.3, 1.0), (24.0, -66.0, 2.0), (23.9, -70.3, 3.0)]), 0.1).collect()
    assert sorted((r.latitude, r.longitude, r.value) for r in found) == [(24.0, -66.0, 2.0), (24.1, -70.3, 1.0)]


def test_places_take_the_nearest_cell_however_far(spark):
    x, y = (geo.EARTH_RADIUS * math.radians(-100.0), geo.EARTH_RADIUS * math.asinh(math.tan(math.radians(40.5))))
    places = spark.createDataFrame([(1, "us48", "Aby", x, y), (2, "us48", "Aby", x, y), (3, "lakes", "Bex", x, y)], "place_id long, shape string, name string, x double, y double")

    def nearest(cells):
        found = interpolation.at_places(places, _cells(spark, cells)).orderBy("place_id").collect()
        assert [r.place_id for r in found] == [1, 2]
        return found[0].latitude, found[0].longitude, found[0].distance_km

    assert nearest([(41, -100, 1), (40, -100, 2), (40.5, -99, 3)])[:2] == (40.0, -100.0)
    # East by 1.2 degrees is nearer than north by one, though it lies a tile further.
    assert nearest([(41.5, -100, 1), (40.5, -98.8, 2)])[:2] == (40.5, -98.8)
    assert nearest([(26, -70, 1), (25, -70, 2)])[:2] == (26.0, -70.0)
    assert nearest([(41.5, -100, 1)])[2] == pytest.approx(geo.EARTH_RADIUS / 1000 * math.radians(1))


def test_footprints_are_tested_once_per_grid_cell(spark):
    rows = [_row(1, day, lat, -99, 1.0, member=m) for day in (2, 3, 4) for lat in (40, 43) for m in (1, 2)]
    edges = shapes.polygon_edges(spark.createDataFrame([_footprint("us48", 39, 42, -101, -97.5)], "shape string, polygon int, rings array<array<struct<x double, y double>>>"))
    assert [tuple(r) for r in ensemble.footprint_cells(_rows(spark, rows), edges).collect()] == [("us48", 40.0, -99.0)]


def test_tasks_grow_in_number_with_the_rows_to_summarise(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 4)
    rows = _rows(spark, [_row(2, 4, lat, -99, 1.0) for lat in range(30, 40)] + [_row(1, 4, 40, -99, 1.0)])
    assert _tasks(ensemble.summarise(rows)) == 5


def test_tasks_grow_in_number_with_the_rows_to_revise(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 4)
    rows = _rows(spark, [_row(day, 4, lat, -99, 1.0) for lat in range(30, 40) for day in (1, 2, 3)])
    assert _tasks(ensemble.revise(rows)) == 10


def test_tasks_grow_in_number_with_frozen_cells(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 4)
    rows = _rows(spark, [_row(1, 4, lat, -99, 1.0) for lat in range(24, 48)])
    assert _tasks(impacts.freeze_spells(rows)) == 6


def _moves(df):
    """How often rows change tasks by a key, from the job's plan."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_cells_move_once_onto_the_common_grid(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 1)
    assert _moves(interpolation.regrid(_cells(spark, [(40, -99, 1.0), (41, -99, 2.0)]))) == 1


def test_lead_times_are_compared_where_members_were_averaged(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 1)
    rows = _rows(spark, [_row(day, 4, 40, -99, 1.0) for day in (1, 2)])
    plan = ensemble.lead_time_error(rows)._jdf.queryExecution().executedPlan().toString()
    # Points move once by their place; other moves are of messages and of totals.
    assert sum("Exchange hashpartitioning" in line and "spot#" in line for line in plan.splitlines()) == 1


def test_tasks_read_small_parts_unless_the_session_sets_them(spark, data_dir):
    size = "spark.sql.files.maxPartitionBytes"
    try:
        for own, used in ((None, ensembles.READ_BYTES), ("64m", "64m")):
            spark.conf.unset(size) if own is None else spark.conf.set(size, own)
            ensembles.ensemble_summary(spark, f"{data_dir}/sf0.001")
            assert spark.conf.get(size) == used
    finally:
        spark.conf.unset(size)


def test_rows_to_revise_move_with_few_columns(spark):
    rows = [_row(day, 4, 40, -99, value) for day, value in ((1, 1.0), (2, None), (3, 3.0))]
    table = _rows(spark, rows)
    moved = ensemble.rows_of(table, ensemble.choose_runs(ensemble.messages(table), 2, least=2), "age")
    assert moved.columns == ["frame", "latitude", "longitude", "age", "perturbationNumber", "value"]
    assert moved.count() == 2  # the row without a value stays behind
    # With a second source, a missing value in the last one hides the first one's.
    found = ensemble.revise(_rows(spark, [*rows, _row(2, 4, 40, -99, 5.0, source="0"), _row(2, 4, 41, -99, 6.0), _row(3, 4, 41, -99, 8.0)]))
    assert [(r.region, r.valid_time, r.latitude, r.previous, r.change) for r in found.collect()] == [("us48", dt.datetime(2026, 11, 4), 41.0, 6.0, 2.0)]


def test_lead_times_need_no_source_names_where_cycles_have_one(spark):
    table = session.save(spark.createDataFrame([_row(day, 4, 40, -99, 1.0) for day in (1, 2)], FORECAST_SCHEMA), "points")
    rows = ensemble.region_rows(table)
    moved = ensemble.rows_of(rows, ensemble.choose_runs(ensemble.messages(rows), None, least=2), "age", by=["frame", "spot"])
    assert "source_uri" not in moved._jdf.queryExecution().executedPlan().toString()
