"""Forecast dataset registry: key prefixes, stored schema and decoded-column projections."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from isobar.functions import keys

# The stored forecast table: one row per object, region, message and grid point.
FORECAST_SCHEMA = StructType(
    [
        StructField("dataDate", IntegerType()),
        StructField("validityDate", IntegerType()),
        StructField("fcmonth", IntegerType()),
        StructField("stepRange", StringType()),
        StructField("message", IntegerType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("value", DoubleType()),
        StructField("units", StringType()),
        StructField("perturbationNumber", IntegerType()),
        StructField("region", StringType()),
        StructField("source_uri", StringType()),
        StructField("db_path", StringType()),
        StructField("dataTime", IntegerType()),
        StructField("validityTime", IntegerType()),
    ]
)
FORECAST_COLUMNS = [f.name for f in FORECAST_SCHEMA.fields]
# Columns of the first table layout; the rest were added later.
ORIGINAL_COLUMNS = FORECAST_COLUMNS[:10]
LATE_COLUMNS = FORECAST_COLUMNS[10:]

LEDGER_SCHEMA = StructType([StructField("db_path", StringType()), StructField("checksum", StringType())])

LAKE_OBJECT_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)


@dataclass(frozen=True)
class Dataset:
    name: str
    prefix: str
    columns: tuple[str, ...]
    table: str

    @property
    def has_lead_month(self) -> bool:
        return "fcmonth" in self.columns


HOURLY = Dataset(
    name="ecmwf_hourly",
    prefix="ecmwf/source=opendata/model=aifs-ens/resolution=0p25/stream=enfo/type=pf/param=2t",
    columns=(
        "dataDate", "dataTime", "validityDate", "validityTime", "stepRange", "message",
        "latitude", "longitude", "value", "units", "perturbationNumber",
    ),
    table="hourly_points",
)
SEASONAL = Dataset(
    name="ecmwf_seasonal",
    prefix="ecmwf/source=cds/system=51/product=seasonal-monthly-mean/param=2t",
    columns=(
        "dataDate", "validityDate", "fcmonth", "stepRange", "message", "latitude",
        "longitude", "value", "units", "perturbationNumber",
    ),
    table="seasonal_points",
)

DATASETS: dict[str, Dataset] = {d.name: d for d in (HOURLY, SEASONAL)}


def register(dataset: Dataset) -> None:
    """Add a dataset (for example the control-forecast stream) to the registry."""
    DATASETS[dataset.name] = dataset


def dataset(name: str) -> Dataset:
    if name not in DATASETS:
        raise ValueError(f"unknown dataset {name!r}; known: {sorted(DATASETS)}")
    return DATASETS[name]


def dataset_for_prefix(prefix: str) -> Dataset:
    for d in DATASETS.values():
        if d.prefix == prefix.rstrip("/"):
            return d
    raise ValueError(f"no dataset is stored under prefix {prefix!r}")


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``; with a schema, columns come back in that shape."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_forecast_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name, FORECAST_SCHEMA)


def dataset_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every stored row of a named dataset; unknown names are an error."""
    return read_forecast_table(spark, root, dataset(name).table)


def to_forecast_schema(df: DataFrame) -> DataFrame:
    """Align a frame to the stored schema by name; absent columns become null."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in FORECAST_SCHEMA.fields
        ]
    )


def project_to_dataset(df: DataFrame, key_col: str = "source_uri") -> DataFrame:
    """Project decoded rows onto their dataset's columns, chosen by each key's prefix.

    The projection is per dataset, so a frame mixing prefixes is an error; so is a
    prefix no dataset is stored under.
    """
    prefixes = [
        r[0]
        for r in df.select(keys.schema_key(keys.object_key(F.col(key_col))).alias("p"))
        .distinct()
        .limit(3)
        .collect()
    ]
    if len(prefixes) != 1:
        raise ValueError(f"rows must come from exactly one dataset prefix, found {prefixes!r}")
    ds = dataset_for_prefix(prefixes[0])
    return df.select(*ds.columns)


def union_relaxed(*frames: DataFrame) -> DataFrame:
    """Union by name; absent columns are null and shared columns take the wider type."""
    if not frames:
        raise ValueError("union_relaxed needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
