"""A forecast table on plain Parquet with per-object atomic replacement.

Without a table format such as Delta, replacing one object's rows in place is not
atomic, and dynamic partition overwrite leaves stale rows when a new version of an
object has no rows at all. The table therefore keeps:

* ``data/seg=<id>/`` - immutable Parquet segments of rows, written once; later ids sort
  after earlier ones;
* ``ledger/v=<n>/`` - the load ledger of version n: (db_path, checksum, seg), where
  ``seg`` names the segment of the object's last load (null if it never was loaded here);
* ``_versions/<n>.json`` - the version record: its files and its ledger. Files are whole
  segments, single files of a segment that was partly rewritten, or paths of Parquet
  files that the table started from.

A row counts unless its object was loaded again after the row was written. Deletes,
updates and migrations copy on write: they find the files that hold affected rows and
write what remains of those to a new segment; all other files stay as they are. Writers
put segments and ledger down first and publish the version record last, with a
create-then-rename, so readers see an object's old rows or its new rows, never both,
and a stopped job leaves only unreferenced files behind. Of two writers that start from
one version, the second fails.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from isobar.sources import datasets

# Marker columns: null on point rows; set on per-object 'loaded' and 'rejected' rows.
STATUS = "_status"
CHECKSUM = "_checksum"
STORE_SCHEMA = StructType(
    list(datasets.FORECAST_SCHEMA.fields) + [StructField(STATUS, StringType()), StructField(CHECKSUM, StringType())]
)
LEDGER_SCHEMA = "db_path string, checksum string, seg string"
#: Where a row was read from: its segment (empty for adopted files), its file and its place there, from 0.
SEGMENT, FILE, PLACE = "_seg", "_file", "_place"


class _FS:
    """Driver-side file operations through the cluster's Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.fs.exists(self._Path(path))

    def list_names(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._Path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write ``text`` to a hidden file, then rename it into place; fails if taken."""
        final = self._Path(path)
        tmp = self._Path(final.getParent(), f".tmp-{uuid.uuid4().hex}")
        out = self.fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self.fs.rename(tmp, final):
            self.fs.delete(tmp, False)
            raise RuntimeError(f"another writer published {path} first")


@dataclass(frozen=True)
class Version:
    number: int = -1
    files: list[str] = field(default_factory=list)
    ledger: str | None = None
    columns: list[str] = field(default_factory=lambda: list(datasets.FORECAST_COLUMNS))
    #: Whether any object was loaded, so that older rows may be hidden.
    loaded: bool = False


def _bare(path: str) -> str:
    """A path without its scheme, for comparison."""
    return re.sub(r"^[A-Za-z0-9+.-]+:/+", "/", path).rstrip("/")


def _folders(path: str) -> list[str]:
    parts = path.split("/")
    return ["/".join(parts[:n]) for n in range(1, len(parts))]


class ForecastStore:
    """One forecast table with its load ledger under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    # Layout -----------------------------------------------------------------
    @property
    def data_dir(self) -> str:
        return f"{self.root}/data"

    def _version_path(self, n: int) -> str:
        return f"{self.root}/_versions/{n:010d}.json"

    def exists(self) -> bool:
        return bool(self._version_numbers())

    def _version_numbers(self) -> list[int]:
        names = self._fs.list_names(f"{self.root}/_versions")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and not n.startswith("."))

    def current(self) -> Version:
        nums = self._version_numbers()
        if not nums:
            raise ValueError(f"no table at {self.root}")
        return Version(number=nums[-1], **json.loads(self._fs.read_text(self._version_path(nums[-1]))))

    # Reading ----------------------------------------------------------------
    def _read(self, files: list[str]) -> DataFrame:
        """All rows of segments (by id) and files (by path), with where they come from."""
        if not files:
            return self.spark.createDataFrame([], STORE_SCHEMA).withColumns({SEGMENT: F.lit(""), FILE: F.lit(""), PLACE: F.lit(0)})
        rows = self.spark.read.schema(STORE_SCHEMA).parquet(*[f if "/" in f else f"{self.data_dir}/seg={f}" for f in files])
        file = F.col("_metadata.file_path")
        return rows.withColumns({SEGMENT: F.regexp_extract(file, "/seg=([^/]+)/[^/]+$", 1), FILE: file, PLACE: F.col("_metadata.row_index")})

    def ledger_with_segments(self, version: Version | None = None) -> DataFrame:
        v = version or self.current()
        if v.ledger is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(v.ledger)

    def ledger(self) -> DataFrame:
        return self.ledger_with_segments().select("db_path", "checksum")

    def rows(self, version: Version | None = None, files: list[str] | None = None) -> DataFrame:
        """The rows that count at a version, of all its files or some, with where they come from."""
        v = version or self.current()
        rows = self._read(v.files if files is None else files).where(F.col(STATUS).isNull()).drop(STATUS, CHECKSUM)
        if v.loaded:
            later = self.ledger_with_segments(v).where("seg is not null").select(F.col("db_path").alias("_object"), F.col("seg").alias("_last"))
            rows = rows.join(later, (F.col("db_path") == F.col("_object")) & (F.col("_last") > F.col(SEGMENT)), "left_anti")
        return rows

    def table(self, version: Version | None = None) -> DataFrame:
        """The rows readers see at a version (default: the newest)."""
        v = version or self.current()
        return self.rows(v).select([f.name for f in datasets.FORECAST_SCHEMA.fields if f.name in v.columns])

    def file_sizes(self, version: Version) -> dict[str, int]:
        """Bytes of each file of a version, under the names that rows carry."""
        paths = [f if "/" in f else f"{self.data_dir}/seg={f}" for f in version.files]
        listed = self.spark.read.format("binaryFile").load(paths).select("_metadata.file_path", "length").collect() if paths else []
        return {r[0]: r[1] for r in listed}

    def markers(self, seg: str) -> DataFrame:
        """Object and reject rows written with a load segment."""
        return self._read([seg]).filter(F.col(STATUS).isNotNull())

    # Writing ----------------------------------------------------------------
    def write_segment(self, rows: DataFrame, after: Version) -> str:
        """Write rows (stored columns, plus an optional status) as an immutable segment, and return its id."""
        seg = f"{after.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        present = set(rows.columns)
        out = rows.select(
            [
                (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in STORE_SCHEMA.fields
            ]
        )
        out.write.mode("errorifexists").parquet(f"{self.data_dir}/seg={seg}")
        return seg

    def _commit(self, after: Version, ledger: DataFrame | None = None, **changes) -> Version:
        """Publish the version that follows ``after``, with a new ledger or the same."""
        n = after.number + 1
        if ledger is not None:
            changes["ledger"] = f"{self.root}/ledger/v={n:010d}-{uuid.uuid4().hex[:8]}"
            ledger.select("db_path", "checksum", "seg").write.mode("errorifexists").parquet(changes["ledger"])
        v = replace(after, number=n, **changes)
        record = {"files": v.files, "ledger": v.ledger, "columns": v.columns, "loaded": v.loaded}
        self._fs.publish_text(self._version_path(n), json.dumps(record))
        return v

    def create(self, rows: DataFrame | None = None, ledger: DataFrame | None = None, columns: list[str] | None = None, files: str | None = None) -> Version:
        """Create the table from initial rows and ledger entries.

        ``files`` names existing Parquet files to start from instead; they stay where they are.
        """
        if self.exists():
            raise ValueError(f"a table already exists at {self.root}")
        start = Version(columns=columns or list(datasets.FORECAST_COLUMNS))
        held = ([files] if files else []) + ([self.write_segment(rows, start)] if rows is not None else [])
        known = ledger if ledger is not None else self.spark.createDataFrame([], "db_path string, checksum string")
        return self._commit(start, known.select("db_path", "checksum", F.lit(None).cast("string").alias("seg")), files=held)

    def append(self, rows: DataFrame) -> Version:
        """Append rows by name as a new segment; absent columns are null."""
        v = self.current()
        return self._commit(v, files=[*v.files, self.write_segment(rows, v)])

    def replace_objects(self, segments: list[str], checksums: DataFrame, after: Version) -> Version:
        """Make the rows of new segments the only rows of each db_path in ``checksums``, and record the checksums."""
        new = checksums.select("db_path", "checksum").distinct().withColumn("seg", F.lit(min(segments)))
        old = self.ledger_with_segments(after).join(new.select("db_path"), "db_path", "left_anti")
        return self._commit(after, old.unionByName(new), files=[*after.files, *segments], loaded=True)

    def evolve(self, columns: list[str]) -> Version:
        """Record added columns; Parquet reads absent columns as null, so no data moves."""
        v = self.current()
        merged = list(dict.fromkeys([*v.columns, *columns]))
        return v if merged == v.columns else self._commit(v, columns=merged)

    def rewrite_where(self, affected: Column, transform: Callable[[DataFrame], DataFrame], ledger: DataFrame | None = None) -> Version:
        """Pass the rows of all files that hold ``affected`` rows through ``transform``; other files stay.

        ``ledger`` replaces the load ledger in the same version.
        """
        v = self.current()
        # One name for each file at most.
        touched = [r[0] for r in self.rows(v).where(affected).select(FILE).distinct().collect()]
        return self.rewrite_files(v, touched, transform, ledger)

    def rewrite_files(self, after: Version, touched: list[str], transform: Callable[[DataFrame], DataFrame], ledger: DataFrame | None = None) -> Version:
        """Put the transformed rows of some files in their place."""
        if not touched:
            return after if ledger is None else self._commit(after, ledger)
        names = {unquote(t) for t in touched}
        gone = {_bare(name) for name in names}
        folders = {folder for name in gone for folder in _folders(name)}
        kept = []
        for held in after.files:
            path = _bare(held if "/" in held else f"{self.data_dir}/seg={held}")
            if path in folders:
                kept += [f for f in map(unquote, self._read([held]).inputFiles()) if _bare(f) not in gone]
            elif path not in gone:
                kept.append(held)
        rows = transform(self.rows(after, sorted(names)))
        return self._commit(after, ledger, files=[*kept, self.write_segment(rows, after)])
