"""Jobs over the raw lake and the table catalog: scans, decoding, audits and SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import session
from isobar.functions import keys
from isobar.operators.common import require
from isobar.sources import datasets, decode, lake


def _objects(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return datasets.read_table(spark, root, "lake_objects", datasets.LAKE_OBJECT_SCHEMA)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return datasets.read_table(spark, root, "object_ledger", datasets.LEDGER_SCHEMA)


def object_scan(spark: SparkSession, root: str, prefix: str = datasets.HOURLY.prefix, key: str | None = None) -> DataFrame:
    """Objects under a lake prefix, or exactly one named key."""
    objects = _objects(spark, root)
    if key is not None:
        return lake.object_by_key(objects, key)
    return lake.object_scan(objects, prefix)


def object_integrity(spark: SparkSession, root: str) -> DataFrame:
    return lake.object_integrity(_objects(spark, root))


DECODED_OUTPUT = [
    "path", "message", "latitude", "longitude", "value", "shortName", "units", "typeOfLevel", "level",
    "dataDate", "dataTime", "stepRange", "validityDate", "validityTime", "perturbationNumber",
]


def _grib_objects(objects: DataFrame) -> DataFrame:
    header, _ = lake.grib_markers()
    return objects.filter(header)


def decoded_points(objects: DataFrame) -> DataFrame:
    """One row per message and grid point of (``path``, ``content``) objects, whatever editions they hold."""
    return decode.points(decode.decode_objects(objects)).select(*DECODED_OUTPUT)


def grib_decode(spark: SparkSession, root: str) -> DataFrame:
    """One row per object, message and grid point of every object that starts 'GRIB'."""
    return decoded_points(_grib_objects(_objects(spark, root)))


def grib_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The side output of decoding: objects that start 'GRIB' but do not decode, with why."""
    return decode.rejects(decode.decode_objects(_grib_objects(_objects(spark, root))))


def message_preview(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Only the first ``n`` messages of each object (a limit on messages, not rows)."""
    require(n >= 1, "the message limit must be at least 1")
    decoded = decode.decode_objects(_grib_objects(_objects(spark, root)), max_messages=n)
    return decode.points(decoded).select(
        "path", "message", "latitude", "longitude", "value", "dataDate", "dataTime", "stepRange",
        "validityDate", "validityTime", "perturbationNumber", "units",
    )


def lineage(spark: SparkSession, root: str) -> DataFrame:
    return lake.lineage(_objects(spark, root))


def lead_month(spark: SparkSession, root: str) -> DataFrame:
    return lake.lead_months(_objects(spark, root))


def changed_objects(spark: SparkSession, root: str, dataset: str = datasets.HOURLY.name, region: str = "us48") -> DataFrame:
    """Lake objects of a dataset that are new or changed against the ledger."""
    return lake.changed_objects(_objects(spark, root), _ledger(spark, root), datasets.dataset(dataset), region)


def lake_load_status(spark: SparkSession, root: str) -> DataFrame:
    return lake.load_status(_objects(spark, root), _ledger(spark, root))


def dataset_scan(spark: SparkSession, root: str, name: str = datasets.HOURLY.name) -> DataFrame:
    session.configure(spark)
    return datasets.dataset_scan(spark, root, name)


def schema_project(spark: SparkSession, root: str) -> DataFrame:
    """Stored hourly rows projected onto the columns their key's dataset defines."""
    session.configure(spark)
    rows = datasets.read_forecast_table(spark, root, datasets.HOURLY.table)
    return datasets.project_to_dataset(rows)


def register_tables(spark: SparkSession, root: str, names: Sequence[str]) -> None:
    """Expose tables of the folder as temporary views for SQL."""
    for n in names:
        datasets.read_table(spark, root, n).createOrReplaceTempView(n)


def sql_query(spark: SparkSession, sql: str, args: Mapping[str, object] | Sequence[object] | None = None) -> DataFrame:
    """Run a user statement with named (``:name``) or positional (``?``) parameters."""
    return spark.sql(sql, args=args) if args else spark.sql(sql)


# Example report: rows and value range per dataset and region since a cycle date.
EXAMPLE_SQL = """
SELECT 'ecmwf_hourly' AS dataset, region, count(*) AS n, min(value) AS low, max(value) AS high
FROM hourly_points WHERE dataDate >= :since GROUP BY region
UNION ALL
SELECT 'ecmwf_seasonal' AS dataset, region, count(*) AS n, min(value) AS low, max(value) AS high
FROM seasonal_points WHERE dataDate >= :since GROUP BY region
"""


def sql_report(spark: SparkSession, root: str, since: int = 20261101) -> DataFrame:
    session.configure(spark)
    register_tables(spark, root, [datasets.HOURLY.table, datasets.SEASONAL.table])
    return sql_query(spark, EXAMPLE_SQL, {"since": since})


def table_catalog(spark: SparkSession, database: str, names: Sequence[str] | None = None) -> DataFrame:
    """List the database's tables sorted (action 'listed'), or drop named tables.

    Repeated names count once; if any name is not a table nothing is dropped.
    Tables are external, so dropping them leaves their files in place.
    """
    present = sorted(r.tableName for r in spark.sql(f"SHOW TABLES IN {database}").collect() if not r.isTemporary)
    if not names:
        rows = [(n, "listed") for n in present]
    else:
        wanted = list(dict.fromkeys(names))
        missing = [n for n in wanted if n not in present]
        require(not missing, f"no such tables: {missing}")
        for n in wanted:
            spark.sql(f"DROP TABLE {database}.`{n}`")
        rows = [(n, "dropped") for n in wanted]
    return spark.createDataFrame(rows, "table_name string, action string")


def catalog_job(spark: SparkSession, root: str, drop: Sequence[str] | None = ("hourly_points", "seasonal_points", "object_ledger")) -> DataFrame:
    """Register the forecast tables as external tables of a fresh database, then drop them."""
    session.configure(spark)
    location = session.new_work_dir(spark, "catalog")
    db = "isobar_" + location.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE {db} LOCATION '{location}'")
    for n in ("hourly_points", "seasonal_points", "object_ledger"):
        spark.sql(f"CREATE TABLE {db}.{n} USING parquet LOCATION '{root.rstrip('/')}/{n}.parquet'")
    return table_catalog(spark, db, drop)
