"""Best-forecast selection: which cycle and member to show per area and valid time.

The selection runs on the small catalog of distinct forecast messages, never on
grid points: the catalog is ranked with aggregations (no unpartitioned windows),
and only the chosen keys are joined back to the point rows. They are saved first,
so the planner knows their size: small ones are broadcast, and points stay in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar import session
from isobar.functions import geo, times
from isobar.operators.common import require

STORED_AREAS = ("us48", "europe")
FALLBACK_AREA = "forecast"


@dataclass(frozen=True)
class TimeAxes:
    """Which integer columns make up the forecast cycle and the valid time."""

    cycle: tuple[str, ...]
    valid: tuple[str, ...]

    @property
    def clocks(self) -> tuple[str, ...]:
        return tuple(c for c in (*self.cycle, *self.valid) if c.endswith("Time"))


HOURLY_AXES = TimeAxes(cycle=("dataDate", "dataTime"), valid=("validityDate", "validityTime"))
SEASONAL_AXES = TimeAxes(cycle=("dataDate",), valid=("validityDate",))


def axes_for(df: DataFrame) -> TimeAxes:
    """Cycle and valid time over the columns present: no clocks means dates alone."""
    cycle = tuple(c for c in ("dataDate", "dataTime") if c in df.columns)
    valid = tuple(c for c in ("validityDate", "validityTime") if c in df.columns)
    return TimeAxes(cycle=cycle, valid=valid)


def area_name(window_name: str) -> str:
    return "europe" if window_name == "euro" else window_name


def assign_region(
    df: DataFrame,
    windows: Mapping[str, Sequence[float]],
    requested: Sequence[str] | None = None,
) -> DataFrame:
    """Replace ``region`` by the row's map area and keep requested areas and 'forecast'.

    A stored 'us48'/'europe' label is kept; otherwise the first window (in request
    order) containing the point names it, 'euro' counting as 'europe'; otherwise
    the area is 'forecast'. Without windows the area is coalesce(region, 'forecast').
    """
    region = F.col("region") if "region" in df.columns else F.lit(None).cast("string")
    if not windows:
        return df.withColumn("region", F.coalesce(region, F.lit(FALLBACK_AREA)))
    w = geo.wrap_longitude("longitude")
    area = F.lit(FALLBACK_AREA)
    for name, box in reversed(list(windows.items())):
        area = F.when(geo.in_box("latitude", w, box), F.lit(area_name(name))).otherwise(area)
    area = F.when(region.isin(*STORED_AREAS), region).otherwise(area)
    keep = {area_name(n) for n in (requested if requested is not None else windows.keys())}
    keep.add(FALLBACK_AREA)
    return df.withColumn("region", area).filter(F.col("region").isin(*sorted(keep)))


def _with_midnight_clocks(df: DataFrame, axes: TimeAxes) -> DataFrame:
    return df.withColumns({c: times.clock_or_midnight(c) for c in axes.clocks})


def forecast_catalog(df: DataFrame, axes: TimeAxes | None = None) -> DataFrame:
    """Distinct (region, cycle, valid, member); null clocks read as midnight.

    ``df`` must already carry its area in ``region`` (see :func:`assign_region`).
    """
    axes = axes or axes_for(df)
    cols = ["region", *axes.cycle, *axes.valid, "perturbationNumber"]
    return _with_midnight_clocks(df.select(*cols), axes).distinct()


def lowest_member(catalog: DataFrame, axes: TimeAxes) -> DataFrame:
    """The lowest member per (region, cycle, valid); null only when all are null."""
    keys = ["region", *axes.cycle, *axes.valid]
    return catalog.groupBy(*keys).agg(F.min("perturbationNumber").alias("perturbationNumber"))


def _cycle_order(axes: TimeAxes) -> Column:
    return F.struct(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in axes.cycle])


def latest_cycle(lowest: DataFrame, axes: TimeAxes) -> DataFrame:
    """Flag rows from their region's own newest cycle (null cycle parts read as 0)."""
    if not axes.cycle:
        return lowest.withColumn("latest", F.lit(True))
    newest = lowest.groupBy("region").agg(F.max(_cycle_order(axes)).alias("_newest"))
    # One row per region: always small enough to broadcast.
    return (
        lowest.join(F.broadcast(newest), lowest["region"].eqNullSafe(newest["region"]), "left")
        .drop(newest["region"])
        .withColumn("latest", _cycle_order(axes) == F.col("_newest"))
        .drop("_newest")
    )


def newest_per_valid_time(flagged: DataFrame, axes: TimeAxes) -> DataFrame:
    """Per (region, valid time) the row of the newest cycle: the history view."""
    keys = ["region", *axes.valid]
    payload = F.struct(
        _cycle_order(axes).alias("_order"),
        *[F.col(c) for c in axes.cycle],
        F.col("perturbationNumber"),
        F.col("latest"),
    )
    best = flagged.groupBy(*keys).agg(F.max(payload).alias("_best"))
    return best.select(
        *keys,
        *[F.col(f"_best.{c}").alias(c) for c in axes.cycle],
        F.col("_best.perturbationNumber").alias("perturbationNumber"),
        F.col("_best.latest").alias("latest"),
    )


def choose_forecasts(rows: DataFrame, axes: TimeAxes | None = None) -> DataFrame:
    """Chosen (region, cycle, valid, member, latest) keys for area-labelled rows."""
    axes = axes or axes_for(rows)
    catalog = forecast_catalog(rows, axes)
    return newest_per_valid_time(latest_cycle(lowest_member(catalog, axes), axes), axes)


def best_forecast(rows: DataFrame, chosen: DataFrame, axes: TimeAxes | None = None) -> DataFrame:
    """Rows whose (region, cycle, valid, member) equals a chosen key, nulls equal.

    Clocks are compared as read (null = midnight) but returned as stored. The key
    table has one row per area and valid time, and is saved before the join.
    """
    axes = axes or axes_for(rows)
    keys = ["region", *axes.cycle, *axes.valid, "perturbationNumber"]
    probe = rows.withColumns({f"_k_{c}": times.clock_or_midnight(c) if c in axes.clocks else F.col(c) for c in keys})
    small = session.save(chosen.select(*[F.col(c).alias(f"_c_{c}") for c in keys], "latest"), "chosen-forecasts")
    cond = [probe[f"_k_{c}"].eqNullSafe(small[f"_c_{c}"]) for c in keys]
    joined = probe.join(small, cond, "inner")
    return joined.drop(*[f"_k_{c}" for c in keys], *[f"_c_{c}" for c in keys])


def crop_to_windows(df: DataFrame, windows: Mapping[str, Sequence[float]]) -> DataFrame:
    """Rows whose (latitude, wrapped longitude) lies in some window, inclusive."""
    return df.filter(geo.in_any_box("latitude", geo.wrap_longitude("longitude"), list(windows.values())))


def map_rows(
    rows: DataFrame,
    windows: Mapping[str, Sequence[float]] = geo.FORECAST_WINDOWS,
    requested: Sequence[str] | None = None,
    axes: TimeAxes | None = None,
) -> DataFrame:
    """The map's forecast rows: area, best cycle and member, latest flag, crop, valid time.

    Selection happens before the crop, per message, so holes in a newer cycle are
    never filled from older cycles.
    """
    axes = axes or axes_for(rows)
    wins = dict(windows) if requested is None else {n: windows[n] for n in requested}
    labelled = assign_region(rows, wins)
    chosen = choose_forecasts(labelled, axes)
    picked = crop_to_windows(best_forecast(labelled, chosen, axes), wins)
    if axes.valid:
        clock = axes.valid[1] if len(axes.valid) > 1 else None
        picked = picked.withColumn("valid_time", times.forecast_instant(axes.valid[0], clock))
    return picked


def check_map_rows(picked: DataFrame) -> DataFrame:
    """Fail on an empty crop or on several distinct non-empty units labels."""
    label = F.trim(F.col("units"))
    stats = picked.agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_set(F.when(label != "", label)).alias("labels"),
    ).first()
    require(stats["n"] > 0, "no forecast rows fall inside the requested regions")
    require(len(stats["labels"]) <= 1, f"forecast rows carry several units: {sorted(stats['labels'])}")
    return picked


def duplicate_map_cells(picked: DataFrame) -> DataFrame:
    """Cells the selection leaves with several rows: their row and distinct-source counts."""
    src = F.col("source_uri")
    return (
        picked.filter(F.col("valid_time").isNotNull())
        .groupBy("valid_time", "latitude", geo.wrap_longitude("longitude").alias("wrapped_longitude"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.count_distinct(src) + F.max(F.when(src.isNull(), 1).otherwise(0))).cast("long").alias("sources"),
        )
        .filter(F.col("n") > 1)
    )
