"""What forecast temperatures mean for energy demand and crops: degree days and freezes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar import session
from isobar.operators.common import tasks_for
from isobar.operators.ensemble import CELL, FRAME, PLACE, SPOT, footprint_cells, frame_columns, member_values, newest_runs, spot, summarise

#: Outdoor temperature in °F at which buildings need neither heating nor cooling.
BALANCE_POINT = 65.0
FREEZING = 273.15


def degree_days(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Heating and cooling degree days of each region and UTC day, cells weighted by area.

    ``edges`` are the footprints' ring edges. A cell counts for a day only with a mean at
    all of the day's valid times, since its nights or afternoons alone would mislead.
    """
    means = summarise(rows).select(*CELL, "mean", F.to_date("valid_time").alias("day"))
    means = session.save(means, "daily-means")
    # Saved, the few days have a known size, so that cells need not move to meet them.
    days = session.save(means.groupBy("region", "day").agg(F.count_distinct("valid_time").alias("times")), "days")
    inside = means.join(footprint_cells(means, edges), PLACE, "left_semi").repartition(tasks_for(means.sparkSession, means.count()), *PLACE, "day")
    inside = inside.groupBy(*PLACE, "day").agg(F.count("*").alias("times"), F.avg("mean").alias("_kelvin"))
    inside = inside.join(days, ["region", "day", "times"], "left_semi")
    excess = (F.col("_kelvin") - 273.15) * 1.8 + 32 - BALANCE_POINT
    weight = F.cos(F.radians("latitude"))

    def mean(of):
        return F.sum(of * weight) / F.sum(weight)

    found = inside.groupBy("region", "day").agg(
        F.count("*").alias("cells"), (mean(excess) + BALANCE_POINT).alias("temperature"),
        mean(F.greatest(F.lit(0.0), -excess)).alias("heating"), mean(F.greatest(F.lit(0.0), excess)).alias("cooling"),
    )
    return days.join(found, ["region", "day"], "left").select(
        "region", "day", "times", F.coalesce("cells", F.lit(0)).cast("long").alias("cells"), "temperature", "heating", "cooling"
    )


def freeze_spells(rows: DataFrame, threshold: float = FREEZING) -> DataFrame:
    """Unbroken runs of valid times at which at least half of a cell's members are below ``threshold``.

    A time without a value at the cell ends its spell, as does one above the threshold.
    """
    below = F.count_if(F.col("value") < threshold)
    cells = member_values(newest_runs(rows)).groupBy(*SPOT).agg(
        (2 * below >= F.count("*")).alias("freezes"), F.min("value").alias("lowest")
    )
    cells = session.save(cells.select(*frame_columns(), "latitude", "longitude", "freezes", "lowest"), "freezing-cells")
    # One row per area and valid time, numbered in time order.
    order = Window.partitionBy("region").orderBy("valid_time")
    frames = session.save(cells.select(*FRAME).distinct().withColumn("_n", F.row_number().over(order)), "frames")
    freezing = cells.filter("freezes")
    freezing = freezing.join(frames, FRAME).select("*", spot()).repartition(tasks_for(cells.sparkSession, freezing.count()), "spot")
    # The frame's number runs ahead of the cell's own count at each break.
    spell = F.col("_n") - F.row_number().over(Window.partitionBy("spot", *PLACE).orderBy("_n"))
    return freezing.withColumn("_spell", spell).groupBy("spot", *PLACE, "_spell").agg(
        F.min("valid_time").alias("first_time"), F.max("valid_time").alias("last_time"),
        F.count("*").alias("times"), F.min("lowest").alias("lowest"),
    ).drop("_spell", "spot")
