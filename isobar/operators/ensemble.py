"""Statistics over all members of a forecast ensemble, per grid cell and valid time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar import session
from isobar.functions import geo, times
from isobar.operators import selection, shapes
from isobar.operators.common import require, tasks_for
from isobar.operators.grid import is_finite

FRAME = ["region", "valid_time"]
CELL = [*FRAME, "latitude", "longitude"]
PLACE = ["region", "latitude", "longitude"]
#: A cell while rows are moved and grouped: ``frame`` stands for its area and valid time.
SPOT = ["frame", "latitude", "longitude"]
AREAS = list(geo.FORECAST_WINDOWS)


def _instant(moment: str):
    return times.forecast_instant(f"{moment}.date", f"{moment}.clock")


def frame_number():
    """One number for area and valid time, so that the many rows that carry it stay small."""
    return (F.unix_seconds("valid_time") * len(AREAS) + F.array_position(F.lit(AREAS), F.col("region")) - 1).alias("frame")


def frame_columns() -> list:
    """The area and valid time (``FRAME``) that ``frame`` stands for."""
    area = F.pmod("frame", F.lit(len(AREAS)))
    seconds = ((F.col("frame") - area) / len(AREAS)).cast("long")
    return [F.element_at(F.lit(AREAS), (area + 1).cast("int")).alias("region"), F.timestamp_seconds(seconds).alias("valid_time")]


def region_rows(rows: DataFrame) -> DataFrame:
    """Rows inside the map windows with their area and wrapped longitude.

    ``valid`` and ``run`` are the (date, clock) of the valid time and of the cycle, null
    clocks being midnight. Rows of no area are left out. Dates become times only in
    :func:`messages`, once for each message instead of each grid point.
    """
    labelled = selection.assign_region(selection.crop_to_windows(rows, geo.FORECAST_WINDOWS), geo.FORECAST_WINDOWS)

    def moment(date: str, clock: str):
        return F.struct(F.col(date).alias("date"), times.clock_or_midnight(clock).alias("clock"))

    return labelled.select(
        "region", moment("validityDate", "validityTime").alias("valid"), moment("dataDate", "dataTime").alias("run"),
        "latitude", geo.wrap_longitude("longitude").alias("longitude"),
        "perturbationNumber", "value", "units", "source_uri",
    ).filter(F.col("region") != selection.FALLBACK_AREA)


def messages(rows: DataFrame) -> DataFrame:
    """The few distinct areas, valid times, cycles, sources and units, with their numbers of rows.

    Those without a real valid time are left out.
    """
    found = session.save(rows.groupBy("region", "valid", "run", "source_uri", "units").agg(F.count("*").alias("rows")), "messages")
    found = found.withColumns({"valid_time": _instant("valid"), "cycle": _instant("run")})
    return found.filter(F.col("valid_time").isNotNull())


def choose_runs(messages: DataFrame, count: int | None = 1, least: int = 1) -> DataFrame:
    """The messages of the ``count`` newest cycles (default: all) of each area and valid time.

    ``age`` numbers the cycles from 0, the newest, and ``source`` the sources of each in
    order. Areas and times with fewer than ``least`` cycles are left out. Several units
    among the chosen are an error.
    """
    frame = Window.partitionBy(*FRAME)
    chosen = messages.withColumn("age", F.dense_rank().over(frame.orderBy(F.desc("run"))) - 1)
    chosen = chosen.withColumn("_runs", F.max("age").over(frame) + 1).filter(F.col("_runs") >= least)
    if count is not None:
        chosen = chosen.filter(F.col("age") < count)
    source = F.dense_rank().over(Window.partitionBy(*FRAME, "run").orderBy("source_uri"))
    # Saved, the few chosen messages have a known size, so that the join can broadcast them.
    chosen = session.save(chosen.withColumn("source", source).drop("_runs"), "chosen-runs")
    label = F.trim("units")
    labels = chosen.agg(F.collect_set(F.when(label != "", label)).alias("labels")).first()["labels"]
    require(len(labels) <= 1, f"forecast rows carry several units: {sorted(labels)}")
    return chosen


def spot():
    """A number for each place, by which rows can be spread for windows.

    Windows compare numbers with fractions in a form of their own, and would otherwise
    move rows that are already spread by latitude and longitude once more.
    """
    return F.xxhash64(F.col("latitude") + 0.0, F.col("longitude") + 0.0).alias("spot")


def rows_of(rows: DataFrame, chosen: DataFrame, *columns: str, by: Sequence[str] = SPOT) -> DataFrame:
    """The rows of the chosen messages with their cell (``SPOT``) and other ``columns`` of the messages.

    They are spread by cell, or by other columns, which serves the aggregations that
    follow as well, over as many tasks as their number asks for. ``source`` is there only
    if some cycle has several; else missing values matter to nobody and are left out.
    """
    keys = ["region", "valid.date", "valid.clock", "run.date", "run.clock"]
    count, sources = chosen.agg(F.sum("rows"), F.max("source")).first()
    if (sources or 0) > 1:
        keys, columns = [*keys, "source_uri"], (*columns, "source")
    else:
        rows = rows.filter(is_finite(F.col("value")))
    found = chosen.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(keys)], frame_number(), *columns).distinct()
    met = rows.join(found, [F.col(k).eqNullSafe(F.col(f"_{i}")) for i, k in enumerate(keys)])
    met = met.select(*SPOT, *columns, "perturbationNumber", "value", *([spot()] if "spot" in by else []))
    return met.repartition(tasks_for(rows.sparkSession, count or 0), *by)


def newest_runs(rows: DataFrame) -> DataFrame:
    """The rows of the newest cycle of each area and valid time."""
    return rows_of(rows, choose_runs(messages(rows)))


def member_values(rows: DataFrame, *keys: str) -> DataFrame:
    """One value per cell (``SPOT``), member and ``keys``: the greatest finite one of the last source.

    Objects that are stored twice thus count once.
    """
    member = [*SPOT, *keys, "perturbationNumber"]
    finite = F.max(F.when(is_finite(F.col("value")), F.col("value"))).alias("value")
    if "source" in rows.columns:
        found = rows.groupBy(*member, "source").agg(finite).groupBy(*member).agg(F.max_by("value", "source").alias("value"))
    else:
        found = rows.groupBy(*member).agg(finite)
    return found.filter(F.col("value").isNotNull())


def summarise(rows: DataFrame) -> DataFrame:
    """Mean, spread and quantiles over the members of the newest cycle, per cell."""
    cells = member_values(newest_runs(rows)).groupBy(*SPOT).agg(
        F.count("value").alias("members"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("spread"),
        F.min("value").alias("low"), F.max("value").alias("high"),
        F.percentile("value", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias("_q"),
    )
    quantiles = [F.col("_q")[i].alias(name) for i, name in enumerate(("p10", "median", "p90"))]
    return cells.select(*frame_columns(), "latitude", "longitude", "members", "mean", "spread", "low", "high", *quantiles)


def revise(rows: DataFrame) -> DataFrame:
    """Change of the cells' ensemble means from the second newest cycle to the newest."""
    chosen = choose_runs(messages(rows), 2, least=2)

    def of_age(age: int, column: str):
        return F.when(F.col("age") == age, F.col(column))

    cells = member_values(rows_of(rows, chosen, "age"), "age").groupBy(*SPOT).agg(
        F.avg(of_age(0, "value")).alias("value"), F.avg(of_age(1, "value")).alias("previous")
    ).filter(F.col("value").isNotNull() & F.col("previous").isNotNull())
    # One row per area and valid time: always small enough to broadcast.
    cycles = F.broadcast(chosen.groupBy(frame_number()).agg(
        F.max(of_age(0, "cycle")).alias("cycle"), F.max(of_age(1, "cycle")).alias("previous_cycle")
    ))
    return cells.join(cycles, "frame").select(
        *frame_columns(), "latitude", "longitude", "cycle", "previous_cycle", "value", "previous",
        (F.col("value") - F.col("previous")).alias("change"),
    )


def lead_time_error(rows: DataFrame) -> DataFrame:
    """How far ensemble means at each lead time were from the last forecast for the same time.

    Each older cycle is compared with the newest one of its area and valid time, at the
    cells where both have a value. Cells are weighted by area.
    """
    chosen = choose_runs(messages(rows).filter(F.col("cycle").isNotNull()), None, least=2)
    values = member_values(rows_of(rows, chosen, "age", by=["frame", "spot"]), "spot", "age")
    means = values.groupBy(*SPOT, "spot", "age").agg(F.avg("value").alias("value"))
    last = F.max(F.when(F.col("age") == 0, F.col("value"))).over(Window.partitionBy("spot", *SPOT))
    errors = means.withColumn("error", F.col("value") - last).filter("age > 0 and error is not null")
    weight, error = F.cos(F.radians("latitude")), F.col("error")
    cycles = chosen.select(frame_number(), *FRAME, "age", "cycle").distinct()
    pairs = errors.groupBy("frame", "age").agg(
        F.count("*").alias("cells"), F.sum(weight).alias("weight"), F.sum(weight * error).alias("sum"),
        F.sum(weight * F.abs(error)).alias("absolute"), F.sum(weight * error * error).alias("squared"),
    ).join(cycles, ["frame", "age"]).join(cycles.filter("age = 0").select("frame", F.col("cycle").alias("newest")), "frame")

    def hours(run: str):
        return ((F.unix_timestamp("valid_time") - F.unix_timestamp(run)) / 3600).cast("double")

    return pairs.groupBy("region", hours("cycle").alias("lead_hours"), hours("newest").alias("newest_lead_hours")).agg(
        F.count("*").alias("pairs"), F.sum("cells").alias("cells"), (F.sum("sum") / F.sum("weight")).alias("bias"),
        (F.sum("absolute") / F.sum("weight")).alias("mae"), F.sqrt(F.sum("squared") / F.sum("weight")).alias("rmse"),
    )


def footprint_cells(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """The distinct grid cells (``PLACE``) of ``cells`` that lie in their area's footprint.

    A grid has few cells beside its values over all times and members, so that each cell
    is tested once.
    """
    places = session.save(cells.select(*PLACE).filter(F.abs("latitude") < 90).distinct(), "grid-places")
    points = places.withColumns({"x": geo.mercator_x("longitude"), "y": geo.mercator_y("latitude")})
    inside = shapes.covering_shapes(points, edges).filter(F.expr("array_contains(shapes, region)"))
    return session.save(inside.select(*PLACE), "footprint-places")


def outlook(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Each area's mean over its footprint, cells weighted by area, and its range over members.

    ``edges`` are the footprints' ring edges. Areas and times without a value in the
    footprint stay, with no members and null figures.
    """
    chosen = choose_runs(messages(rows))
    frames = chosen.select(*FRAME, "cycle").distinct()
    inside = member_values(rows_of(rows.join(footprint_cells(rows, edges), PLACE, "left_semi"), chosen))
    weight = F.cos(F.radians("latitude"))
    members = inside.groupBy("frame", "perturbationNumber").agg((F.sum(F.col("value") * weight) / F.sum(weight)).alias("_mean"))
    regions = members.groupBy("frame").agg(
        F.count("_mean").alias("members"), F.avg("_mean").alias("mean"), F.min("_mean").alias("low"), F.max("_mean").alias("high")
    ).select(*frame_columns(), "members", "mean", "low", "high")
    return frames.join(regions, FRAME, "left").select(
        *FRAME, "cycle", F.coalesce("members", F.lit(0)).cast("long").alias("members"), "mean", "low", "high"
    )
