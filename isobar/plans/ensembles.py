"""Jobs over all members of the stored hourly forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar import session
from isobar.operators import ensemble, impacts, interpolation, shapes
from isobar.plans.maps import PLACES, read_shapes
from isobar.sources import datasets

#: How much of the table one task reads, unless the session sets it. A packed row takes
#: about a byte, so that Spark's usual 128 MB would be 100 million rows, which the task
#: gathers in memory to pass them on.
READ_BYTES = "8m"


def _rows(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    if spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None:
        spark.conf.set("spark.sql.files.maxPartitionBytes", READ_BYTES)
    session.shared_dir(spark)
    return ensemble.region_rows(datasets.read_forecast_table(spark, root, datasets.HOURLY.table))


def ensemble_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, spread and quantiles of the newest forecast at every cell and valid time."""
    return ensemble.summarise(_rows(spark, root))


def forecast_revision(spark: SparkSession, root: str) -> DataFrame:
    """How the newest cycle changed the ensemble mean at every cell and valid time."""
    return ensemble.revise(_rows(spark, root))


def region_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature of each region for each valid time, with the range across members."""
    return ensemble.outlook(_rows(spark, root), shapes.polygon_edges(read_shapes(spark, root)))


def lead_time_error(spark: SparkSession, root: str) -> DataFrame:
    """Error of forecasts at each lead time against the last forecast for the same valid time."""
    return ensemble.lead_time_error(_rows(spark, root))


def degree_days(spark: SparkSession, root: str) -> DataFrame:
    """Heating and cooling degree days per region and day, which drive energy demand."""
    return impacts.degree_days(_rows(spark, root), shapes.polygon_edges(read_shapes(spark, root)))


def freeze_spells(spark: SparkSession, root: str, threshold: float = impacts.FREEZING) -> DataFrame:
    """When and how long each grid cell is forecast to stay below freezing."""
    return impacts.freeze_spells(_rows(spark, root), threshold)


def regrid_forecast(spark: SparkSession, root: str, spacing: float = 0.25) -> DataFrame:
    """The newest forecast's ensemble mean on one common grid, whatever grid its cycle has."""
    means = ensemble.summarise(_rows(spark, root)).select(*ensemble.CELL, "mean")
    return interpolation.regrid(means.withColumnRenamed("mean", "value"), spacing)


def place_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The newest forecast at every named place over time, with its range across members."""
    cells = ensemble.summarise(_rows(spark, root)).select(*ensemble.CELL, "members", "mean", "low", "high")
    return interpolation.at_places(datasets.read_table(spark, root, PLACES), cells)
