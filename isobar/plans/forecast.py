"""Jobs over the stored forecast tables: selection views and time stamping.

Each job takes a session and the folder holding the tables (``<root>/<table>.parquet``)
and returns a DataFrame; only the choice of forecasts is computed at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import session
from isobar.functions import geo, times
from isobar.operators import selection as sel
from isobar.sources import datasets

# Windows used to label unlabelled rows in the region-assignment report.
ASSIGN_WINDOWS = {"us48": geo.MAP_WINDOWS["conus"], "euro": geo.MAP_WINDOWS["euro"]}


def _hourly(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return datasets.read_forecast_table(spark, root, datasets.HOURLY.table)


def _stored_areas(df: DataFrame) -> DataFrame:
    return df.withColumn("region", F.coalesce(F.col("region"), F.lit(sel.FALLBACK_AREA)))


def assign_region(spark: SparkSession, root: str, windows: dict | None = None) -> DataFrame:
    """Hourly rows labelled with their map area, keeping requested areas and 'forecast'."""
    return sel.assign_region(_hourly(spark, root), windows or ASSIGN_WINDOWS)


def forecast_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct forecast messages: area, cycle, valid time and member."""
    return sel.forecast_catalog(_stored_areas(_hourly(spark, root)), sel.HOURLY_AXES)


def lowest_member(spark: SparkSession, root: str) -> DataFrame:
    cat = sel.forecast_catalog(_stored_areas(_hourly(spark, root)), sel.HOURLY_AXES)
    return sel.lowest_member(cat, sel.HOURLY_AXES)


def latest_cycle(spark: SparkSession, root: str) -> DataFrame:
    low = lowest_member(spark, root)
    return sel.latest_cycle(low, sel.HOURLY_AXES).select(
        "region", "dataDate", "dataTime", "validityDate", "validityTime", "perturbationNumber", "latest"
    )


def newest_per_valid_time(spark: SparkSession, root: str) -> DataFrame:
    return sel.choose_forecasts(_stored_areas(_hourly(spark, root)), sel.HOURLY_AXES)


def best_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of the chosen cycle and member per area and valid time."""
    rows = _stored_areas(_hourly(spark, root))
    chosen = sel.choose_forecasts(rows, sel.HOURLY_AXES)
    return sel.best_forecast(rows, chosen, sel.HOURLY_AXES).select(
        "region", "dataDate", "dataTime", "validityDate", "validityTime", "perturbationNumber",
        "latitude", "longitude", "value", "units", "latest",
    )


MAP_ROW_COLUMNS = [
    "region", "dataDate", "dataTime", "validityDate", "validityTime", "perturbationNumber",
    "latitude", "longitude", "value", "units", "valid_time", "latest",
]


def map_rows(spark: SparkSession, root: str, regions: Sequence[str] = ("us48", "europe"), check: bool = True) -> DataFrame:
    """All stored columns of the map's chosen, cropped rows, plus valid_time and latest."""
    picked = sel.map_rows(_hourly(spark, root), geo.FORECAST_WINDOWS, list(regions), sel.HOURLY_AXES)
    return sel.check_map_rows(picked) if check else picked


def forecast_map_rows(spark: SparkSession, root: str, regions: Sequence[str] = ("us48", "europe")) -> DataFrame:
    """Per region and valid time: newest cycle's lowest member, latest flag, cropped, timed."""
    return map_rows(spark, root, regions).select(*MAP_ROW_COLUMNS)


def seasonal_map_rows(spark: SparkSession, root: str, regions: Sequence[str] = ("us48", "europe")) -> DataFrame:
    """The same choice on the seasonal table: cycle is the run date, valid the month."""
    session.configure(spark)
    rows = datasets.read_forecast_table(spark, root, datasets.SEASONAL.table).drop("dataTime", "validityTime")
    picked = sel.check_map_rows(
        sel.map_rows(rows, geo.FORECAST_WINDOWS, list(regions), sel.SEASONAL_AXES)
    )
    return picked.select(
        "region", "dataDate", "validityDate", "perturbationNumber", "latitude", "longitude",
        "value", "units", "valid_time", "latest",
    )


def forecast_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Cells the selection leaves with more than one value, such as objects loaded twice."""
    return sel.duplicate_map_cells(map_rows(spark, root, check=False))


def valid_times(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (validityDate, validityTime) pair and its UTC instant."""
    return (
        _hourly(spark, root)
        .select("validityDate", "validityTime")
        .distinct()
        .withColumn("valid_time", times.forecast_instant("validityDate", "validityTime"))
    )


def geofilter(spark: SparkSession, root: str, region: str = "us48") -> DataFrame:
    """Seasonal rows inside a load region's box, tested on signed longitude."""
    box = geo.load_region_box(region)
    session.configure(spark)
    rows = datasets.read_forecast_table(spark, root, datasets.SEASONAL.table)
    return rows.filter(geo.in_box("latitude", geo.signed_longitude("longitude"), box))
