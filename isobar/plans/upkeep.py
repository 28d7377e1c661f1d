"""Tidies a stored forecast table between loads: removes repeated rows and merges small files.

Only files that lose rows, and small files that fit together, are rewritten; the others
stay as they are. Readers see the table before or after, never a mix, and a second run
changes nothing.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar import session
from isobar.operators.common import tasks_for
from isobar.plans import load
from isobar.sources import datasets
from isobar.sources.store import FILE, PLACE, ForecastStore

#: Size of the files that merging aims at; files below half of it are small.
TARGET_BYTES = 128 << 20
#: Grids compress so well that such a file may hold a hundred million rows. One task writes
#: a file, so that one with half as many rows as this is large as well, whatever its size.
TARGET_ROWS = 4_000_000


def row_key() -> list[Column]:
    """128 bits that equal rows share: null equals null, NaN equals NaN and -0 equals 0."""
    parts = []
    for f in datasets.FORECAST_SCHEMA.fields:
        # Hashes pass over nulls, so where they are counts as well.
        parts += [F.col(f.name) + 0.0 if f.dataType.simpleString() == "double" else F.col(f.name), F.col(f.name).isNull()]
    return [F.xxhash64(F.lit(seed), *parts).alias(f"_key{seed}") for seed in (1, 2)]


def with_row_id(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """Add ``_id``, which orders rows by the number of their file, then by their place in it."""
    met = rows.join(F.broadcast(numbers), FILE)
    return met.withColumn("_id", F.shiftleft("_number", 40) + F.col(PLACE)).drop("_number")


def repeated_rows(rows: DataFrame, count: int) -> DataFrame:
    """The ``_id`` of each of ``count`` rows that equals one with a smaller ``_id``."""
    keys = rows.select(*row_key(), "_id").repartition(tasks_for(rows.sparkSession, count), "_key1")
    copy = F.row_number().over(Window.partitionBy("_key1", "_key2").orderBy("_id"))
    return keys.withColumn("_copy", copy).where("_copy > 1").select("_id")


def tidy(store: ForecastStore, target_bytes: int = TARGET_BYTES, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Tidy the table and return the number of ``removed`` rows per ``source_uri``."""
    before = store.current()
    # Names, sizes and row counts of files, not rows, come to the driver.
    sizes = store.file_sizes(before)
    counts = {r[0]: r[1] for r in store.rows(before).groupBy(FILE).count().collect()}
    names = sorted(sizes)
    numbers = store.spark.createDataFrame([(name, i) for i, name in enumerate(names)], f"{FILE} string, _number long")
    rows = with_row_id(store.rows(before), numbers)
    repeated = session.save(repeated_rows(rows, sum(counts.values())), "repeated")
    losing = {names[r[0]] for r in repeated.select(F.shiftright("_id", 40)).distinct().collect()}
    report = with_row_id(store.rows(before, sorted(map(unquote, losing))), numbers).join(repeated, "_id", "left_semi")
    report = session.save(report.groupBy("source_uri").agg(F.count("*").alias("removed")), "removed")

    def files_for(files: set[str]) -> int:
        return max(1, -(-sum(sizes[f] for f in files) // target_bytes), -(-sum(counts.get(f, 0) for f in files) // target_rows))

    small = {file for file, size in sizes.items() if 2 * size < target_bytes and 2 * counts.get(file, 0) < target_rows}
    merged = losing | small
    made = files_for(merged)
    if len(merged) <= made:
        merged = losing

    def once(rows: DataFrame) -> DataFrame:
        loses = F.col(FILE).isin(sorted(losing))
        kept = with_row_id(rows.where(loses), numbers).join(repeated, "_id", "left_anti").drop("_id")
        # Rows of one object and message stay together, so that readers can skip files. Files
        # without copies are put together as they are, which moves no rows between tasks.
        kept = kept.repartitionByRange(files_for(losing), "source_uri", "message", "latitude")
        return kept.unionByName(rows.where(~loses)).coalesce(made)

    store.rewrite_files(before, sorted(merged), once)
    return report


def hourly_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Tidy the stored hourly table and return it."""
    store = load.seed_store(spark, root, datasets.HOURLY, "upkeep")
    tidy(store)
    return store.table()
