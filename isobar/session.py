"""Session settings and shared-folder helpers.

Every job in the package assumes UTC session time (forecast clocks are UTC) and
adaptive execution. Jobs that persist tables or cut lineage write under the
shared folder named by ``spark.checkpoint.dir``, or inside the SQL warehouse where
that is unset; they never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on; applied only where the session leaves them unset.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin UTC session time and the other settings the jobs assume."""
    for key, value in SESSION_DEFAULTS.items():
        if key == "spark.sql.session.timeZone":
            spark.conf.set(key, value)
        elif spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def builder(app_name: str = "isobar", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the package's settings; callers add cluster settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in SESSION_DEFAULTS.items():
        b = b.config(key, value)
    return b.config("spark.ui.enabled", "false")


def shared_dir(spark: SparkSession) -> str:
    """The folder, shared by all executors, for checkpoints and job-owned tables.

    ``spark.checkpoint.dir`` names it. Where that is unset, a folder inside the SQL
    warehouse serves, which executors share as well.
    """
    sc = spark.sparkContext
    value = (
        sc.getConf().get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_isobar"
    )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def ship_by_value(*modules) -> None:
    """Send these modules' code along with task closures instead of importing it there.

    Executor-side helpers (the GRIB decoder, object landing) then run even where
    the package is not installed on the workers; on a cluster, shipping the package
    with ``--py-files`` works as well.
    """
    from pyspark import cloudpickle

    for m in modules:
        cloudpickle.register_pickle_by_value(m)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/isobar-{purpose}-{uuid.uuid4().hex[:12]}"


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new folder in the cluster's shared storage and read it back.

    The result no longer depends on the plan that made it, so it is computed once
    and a lost executor costs only the tasks that read the files.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
