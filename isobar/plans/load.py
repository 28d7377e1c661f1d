"""Incremental, idempotent loading of lake objects into forecast tables, and table upkeep.

``load_objects`` is the loader: candidates under the dataset prefix are hashed, looked
up in a filter of the ledger before any decoding, decoded on the executors with the
region box pushed into the decoder, written once as a segment of the table, and
published together with their ledger entries in one version commit. Objects are never
shuffled, however large the ledger is. A rerun sees the ledger and loads nothing twice;
a stopped run leaves only unreferenced files.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import session
from isobar.functions import geo, keys
from isobar.operators.common import require
from isobar.operators.membership import KeyFilter, key_filter
from isobar.sources import datasets, decode, lake
from isobar.sources.datasets import Dataset
from isobar.sources.store import CHECKSUM, STATUS, ForecastStore

LOADED = "loaded"
REJECTED = "rejected"
#: The ledger's filter knows the object, so it was not decoded.
KNOWN = "known"


@dataclass
class LoadResult:
    loaded: int
    segments: list[str]
    rejects: DataFrame
    table: DataFrame


def _segment_rows(decoded: DataFrame, dataset: Dataset, region: str) -> DataFrame:
    """All decoder output in the stored layout: points, and a marked row per object.

    Points have no status. An object's own row says that it was loaded, or why not.
    """
    point = F.col("kind") == decode.POINT

    def of_hourly(name: str) -> Column:
        return (F.lit(None) if dataset.has_lead_month else F.col(name)).cast("int").alias(name)

    refused = F.when(F.col("refusal") == KNOWN, F.lit(KNOWN)).otherwise(F.concat(F.lit(f"{REJECTED}: "), F.coalesce("refusal", "reason")))
    return decoded.select(
        "dataDate", "validityDate",
        (F.col("fcmonth") if dataset.has_lead_month else F.lit(None)).cast("int").alias("fcmonth"),
        "stepRange", "message", "latitude", "longitude", "value", "units", "perturbationNumber",
        F.lit(region).alias("region"), F.col("path").alias("source_uri"), "db_path",
        of_hourly("dataTime"), of_hourly("validityTime"),
        F.when(F.col("kind") == decode.OBJECT, F.lit(LOADED)).when(~point, refused).alias(STATUS),
        F.when(~point, F.col("checksum")).alias(CHECKSUM),
    )


def open_store(spark: SparkSession, table_root: str) -> ForecastStore:
    """The table at ``table_root``, created empty (with an empty ledger) if absent."""
    store = ForecastStore(spark, table_root)
    if not store.exists():
        store.create()
    return store


def decoded_rows(objects: DataFrame, known: KeyFilter | None, dataset: Dataset, region: str) -> DataFrame:
    """Stored rows of all objects, but for those that the ledger's filter knows.

    Objects are read, hashed, looked up and decoded in one pass. Known and refused ones
    go to the decoder without their bytes, to get their marked row there.
    """
    todo = lake.candidates(objects, dataset, region)
    _, complete = lake.grib_markers()
    refusal = F.when(~complete, F.lit("incomplete object"))
    carry = ["db_path", "checksum", "refusal"]
    if dataset.has_lead_month:
        todo = todo.withColumn("fcmonth", keys.fcmonth_of("key"))
        refusal = F.when(F.col("fcmonth").isNull(), F.lit("key has no fcmonth segment")).otherwise(refusal)
        carry.append("fcmonth")
    if known is not None:
        todo = known.may_hold(todo, "db_path", "checksum", name="_known")
        refusal = F.when(F.col("_known"), F.lit(KNOWN)).otherwise(refusal)
    todo = todo.withColumn("refusal", refusal)
    todo = todo.withColumn("content", F.when(F.col("refusal").isNull(), F.col("content")))
    decoded = decode.decode_objects(todo, box=geo.load_region_box(region), carry=carry, markers=True)
    return _segment_rows(decoded, dataset, region)


def load_objects(store: ForecastStore, objects: DataFrame, dataset: Dataset, region: str) -> LoadResult:
    """Load new or changed objects of ``dataset`` for ``region`` into ``store``.

    Objects that are incomplete, fail to decode or (seasonal) lack an fcmonth key
    segment are quarantined with the reason instead of loaded.
    """
    before = store.current()
    ledger = store.ledger_with_segments(before)
    known = key_filter(ledger, "db_path", "checksum")
    segments = [store.write_segment(decoded_rows(objects, known, dataset, region), before)]
    # The filter rarely takes a new object for a known one; the ledger itself tells, by keys alone.
    unsure = store.markers(segments[0]).filter(F.col(STATUS) == KNOWN).select(F.col("source_uri").alias("path"), "db_path", F.col(CHECKSUM).alias("checksum"))
    missed = session.save(unsure.join(ledger, ["db_path", "checksum"], "left_anti").select("path"), "missed")
    if not missed.isEmpty():
        segments.append(store.write_segment(decoded_rows(lake.pick(objects, missed), None, dataset, region), before))
    written = reduce(DataFrame.union, [store.markers(s) for s in segments]).cache()
    loaded = written.filter(F.col(STATUS) == LOADED).select("db_path", F.col(CHECKSUM).alias("checksum"))
    n = loaded.count()
    if n:
        store.replace_objects(segments, loaded, before)
    rejects = written.filter(F.col(STATUS).startswith(REJECTED)).select(
        F.col("source_uri").alias("path"), "db_path",
        F.regexp_replace(F.col(STATUS), f"^{REJECTED}: ", "").alias("reason"),
    )
    return LoadResult(loaded=n, segments=segments, rejects=rejects, table=store.table())


def load_prefix(store: ForecastStore, objects: DataFrame, dataset_name: str, region: str) -> LoadResult:
    """Load the objects under a dataset's prefix; unknown datasets or regions are errors."""
    ds = datasets.dataset(dataset_name)
    geo.load_region_box(region)
    return load_objects(store, objects, ds, region)


def load_key(store: ForecastStore, objects: DataFrame, dataset_name: str, key: str, region: str) -> LoadResult:
    """Load one named object, as the command-line entry point does."""
    ds = datasets.dataset(dataset_name)
    geo.load_region_box(region)
    require(key.startswith(ds.prefix + "/"), f"key {key!r} is not under the {ds.name} prefix")
    one = lake.object_by_key(objects, key)
    return load_objects(store, one, ds, region)


# Table upkeep -------------------------------------------------------------

def lacks_lineage() -> Column:
    return F.col("source_uri").isNotNull() & F.col("db_path").isNull()


def lacks_lead_month() -> Column:
    """Whether a null lead month can be read from the row's keys."""
    return F.col("fcmonth").isNull() & F.coalesce(keys.fcmonth_of("source_uri"), keys.fcmonth_of("db_path")).isNotNull()


def legacy_lineage(df: DataFrame) -> DataFrame:
    """Rows with a source URI but no db_path get region us48 and a derived db_path."""
    legacy = lacks_lineage()
    return df.withColumns(
        {
            "region": F.when(legacy, F.lit("us48")).otherwise(F.col("region")),
            "db_path": F.when(legacy, keys.region_path("source_uri", "us48")).otherwise(F.col("db_path")),
        }
    )


def lead_month_from_keys(df: DataFrame) -> DataFrame:
    """Null lead months filled from the fcmonth segment of source_uri, else db_path."""
    filled = F.coalesce(keys.fcmonth_of("source_uri"), keys.fcmonth_of("db_path"))
    return df.withColumn("fcmonth", F.when(F.col("fcmonth").isNull(), filled).otherwise(F.col("fcmonth")))


def legacy_ledger_keys(ledger: DataFrame) -> DataFrame:
    """Ledger keys written before regions (no '/region=' segment) move to region us48."""
    legacy = ~F.col("db_path").contains("/region=")
    flagged = ledger.withColumn("_legacy", legacy.cast("int"))
    moved = flagged.withColumn(
        "db_path", F.when(F.col("_legacy") == 1, F.coalesce(keys.region_path("db_path", "us48"), F.col("db_path"))).otherwise(F.col("db_path"))
    )
    # Keep an entry that already had the region-qualified key over a moved legacy one.
    best = moved.groupBy("db_path").agg(F.min(F.struct("_legacy", "checksum", "seg")).alias("b"))
    return best.select("db_path", F.col("b.checksum").alias("checksum"), F.col("b.seg").alias("seg"))


def prepare_loads(store: ForecastStore) -> None:
    """Migrate legacy rows and ledger keys; running it twice equals running once."""
    ledger = legacy_ledger_keys(store.ledger_with_segments())
    store.rewrite_where(lacks_lineage() | lacks_lead_month(), lambda df: lead_month_from_keys(legacy_lineage(df)), ledger)


def _holds(predicate: str | Column) -> Column:
    return F.coalesce(F.expr(predicate) if isinstance(predicate, str) else predicate, F.lit(False))


def delete_where(store: ForecastStore, predicate: str | Column) -> None:
    """Remove rows where the predicate is true; false or null keeps the row."""
    store.rewrite_where(_holds(predicate), lambda df: df.filter(~_holds(predicate)))


def update_where(store: ForecastStore, values: Mapping[str, object], predicate: str | Column) -> None:
    """Set constant values on rows where the predicate is true."""
    require(bool(values), "update needs at least one column value")
    unknown = sorted(set(values) - set(store.current().columns))
    require(not unknown, f"unknown columns {unknown}")
    types = {f.name: f.dataType for f in datasets.FORECAST_SCHEMA.fields}
    changed = {c: F.when(_holds(predicate), F.lit(v).cast(types[c])).otherwise(F.col(c)) for c, v in values.items()}
    store.rewrite_where(_holds(predicate), lambda df: df.withColumns(changed))


def append_by_name(store: ForecastStore, batch: DataFrame, region: str) -> None:
    """Append decoded rows by column name, stamping the region; not idempotent."""
    store.append(datasets.to_forecast_schema(batch.withColumn("region", F.lit(region))))


def evolve_schema(store: ForecastStore) -> None:
    """Add the late columns (region, lineage and clocks) where the table lacks them."""
    store.evolve(list(datasets.FORECAST_COLUMNS))


def replace_objects(store: ForecastStore, rows: DataFrame, checksums: DataFrame) -> None:
    """Each object's rows become exactly ``rows``, with its checksum recorded, in one commit."""
    before = store.current()
    store.replace_objects([store.write_segment(datasets.to_forecast_schema(rows), before)], checksums, before)


# Jobs over a folder of tables ---------------------------------------------

def seed_store(spark: SparkSession, root: str, dataset: Dataset, purpose: str) -> ForecastStore:
    """A table under the shared folder that starts from a stored one and its ledger entries.

    The stored files are read where they are, never copied or changed.
    """
    session.configure(spark)
    store = ForecastStore(spark, session.new_work_dir(spark, purpose))
    ledger = datasets.read_table(spark, root, "object_ledger", datasets.LEDGER_SCHEMA)
    ledger = ledger.filter(keys.under_prefix(keys.object_key("db_path"), dataset.prefix))
    store.create(ledger=ledger, files=f"{root.rstrip('/')}/{dataset.table}.parquet")
    return store


def _lake(spark: SparkSession, root: str) -> DataFrame:
    return datasets.read_table(spark, root, "lake_objects", datasets.LAKE_OBJECT_SCHEMA)


def load_hourly_prefix(spark: SparkSession, root: str, region: str = "us48") -> DataFrame:
    store = seed_store(spark, root, datasets.HOURLY, "hourly-load")
    return load_prefix(store, _lake(spark, root), datasets.HOURLY.name, region).table


def load_seasonal_prefix(spark: SparkSession, root: str, region: str = "us48") -> DataFrame:
    store = seed_store(spark, root, datasets.SEASONAL, "seasonal-load")
    return load_prefix(store, _lake(spark, root), datasets.SEASONAL.name, region).table


def load_one_object(
    spark: SparkSession,
    root: str,
    dataset: str = "ecmwf_hourly",
    key: str | None = None,
    region: str = "us48",
) -> DataFrame:
    """Load one object; without a key, the newest complete object under the prefix."""
    ds = datasets.dataset(dataset)
    objects = _lake(spark, root)
    if key is None:
        key = lake.newest_complete_key(objects, ds.prefix)
    store = seed_store(spark, root, ds, "one-load")
    return load_key(store, objects, ds.name, key, region).table


def _dataset_store(spark: SparkSession, root: str, dataset: Dataset, purpose: str) -> ForecastStore:
    return seed_store(spark, root, dataset, purpose)


def prepare_hourly_loads(spark: SparkSession, root: str) -> DataFrame:
    store = _dataset_store(spark, root, datasets.HOURLY, "prepare")
    prepare_loads(store)
    return store.table()


def lineage_backfill(spark: SparkSession, root: str) -> DataFrame:
    store = _dataset_store(spark, root, datasets.HOURLY, "lineage")
    store.rewrite_where(lacks_lineage(), legacy_lineage)
    return store.table()


def lead_month_backfill(spark: SparkSession, root: str) -> DataFrame:
    store = _dataset_store(spark, root, datasets.SEASONAL, "lead-month")
    store.rewrite_where(lacks_lead_month(), lead_month_from_keys)
    return store.table()


# Retention rule used by the example clean-up job: drop early Europe cycles.
EXAMPLE_RETENTION = "region = 'europe' AND dataDate < 20261110"
# Repair used by the example update job: label legacy rows that lost their units.
EXAMPLE_REPAIR = ({"units": "K"}, "units IS NULL AND source_uri IS NOT NULL")


def delete_rows(spark: SparkSession, root: str, predicate: str = EXAMPLE_RETENTION) -> DataFrame:
    store = _dataset_store(spark, root, datasets.HOURLY, "delete")
    delete_where(store, predicate)
    return store.table()


def update_rows(spark: SparkSession, root: str, values: Mapping[str, object] | None = None, predicate: str | None = None) -> DataFrame:
    vals, pred = EXAMPLE_REPAIR
    store = _dataset_store(spark, root, datasets.HOURLY, "update")
    update_where(store, values if values is not None else vals, predicate or pred)
    return store.table()
