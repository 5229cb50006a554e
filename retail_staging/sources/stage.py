"""The stage: staged file versions and their records.

A stage holds file versions (name, size, modification time, checksum).  The
file a name denotes at clock ``T`` is its latest version not after ``T``.  A
load of table ``X`` reads the current files whose name starts with the exact,
case-sensitive prefix ``X.csv``; compressed ``.gz`` names match like plain ones.

Two kinds of stage share one interface:

* :class:`TableStage` reads a catalog of file versions (``stage_files``) and
  the records of each version as text (``raw_<table>``), as a CSV reader with
  an all-text schema returns them, with their physical line numbers.
* :class:`DirectoryStage` is a folder of CSV files on any Hadoop file system,
  listed with the ``binaryFile`` source and parsed with the staging format.
"""

from __future__ import annotations

import datetime as dt
import threading
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_staging import specs
from retail_staging.operators.lineage import rank_by_line
from retail_staging.session import materialize, sized_join
from retail_staging.specs import TABLES, TableSpec

VERSION_COLUMNS = ["file_id", "file_name", "file_size", "modified_ts", "checksum"]

# Up to this many file versions are pushed into a record scan as an IN filter.
PUSHED_IDS_MAX = 10_000

# Files above this size are digested line by line, so that no task holds a whole file.
MAX_DIGEST_BYTES = 128 << 20

# Plain files above this size are read by many tasks.
SPLIT_BYTES = 256 << 20


def table_of_file(name: Column) -> Column:
    """Short table name whose prefix ``name`` starts with, NULL when none matches."""
    expr = F.lit(None).cast("string")
    for spec in reversed(TABLES):
        expr = F.when(name.startswith(spec.prefix), F.lit(spec.name)).otherwise(expr)
    return expr


def current_versions(versions: DataFrame, clock=None) -> DataFrame:
    """The stage as it stands at ``clock``: per name, the latest version not after it.

    Ties on modification time go to the greater ``file_id``.  ``clock=None``
    keeps every version (the stage as it stands now).
    """
    seen = versions if clock is None else versions.where(F.col("modified_ts") <= F.lit(clock))
    latest = F.max_by(F.struct(*VERSION_COLUMNS), F.struct("modified_ts", "file_id"))
    return seen.groupBy("file_name").agg(latest.alias("_v")).select("_v.*")


def latest_modified(versions: DataFrame):
    """Greatest modification time in the stage: the default clock."""
    return versions.agg(F.max("modified_ts")).first()[0]


def as_timestamp(value) -> dt.datetime:
    """Normalize a clock value (datetime, date or ISO text) to a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


class Stage:
    """Interface of a stage: versions, and records of chosen versions."""

    location: str = "@retail_stage/"

    def versions(self) -> DataFrame:
        """Every file version: file_id, file_name, file_size, modified_ts, checksum."""
        raise NotImplementedError

    def records(self, spec: TableSpec, files: DataFrame, files_count: int | None = None) -> DataFrame:
        """Records of the versions in ``files`` (which has ``file_id``), all fields as text.

        Columns: ``file_id``, ``stg_row_number`` and the spec's source columns,
        null tokens not yet applied.
        """
        raise NotImplementedError

    def record_counts(self, spec: TableSpec) -> DataFrame:
        """``file_id, records`` for every version holding records of ``spec``."""
        raise NotImplementedError

    def default_clock(self) -> dt.datetime:
        return latest_modified(self.versions())


class TableStage(Stage):
    """A stage given as a table of file versions and per-table tables of staged records."""

    def __init__(self, versions: DataFrame, raw: dict[str, DataFrame], location: str = "@retail_stage/"):
        self._versions = versions.select(*VERSION_COLUMNS)
        self._raw = raw
        self.location = location

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, location: str = "@retail_stage/") -> "TableStage":
        """Read ``stage_files`` and the ``raw_<table>`` Parquet tables from ``folder``."""
        versions = spark.read.parquet(f"{folder}/stage_files.parquet")
        raw = {s.name: spark.read.schema(s.record_schema()).parquet(f"{folder}/raw_{s.name}.parquet") for s in TABLES}
        return cls(versions, raw, location)

    def versions(self) -> DataFrame:
        return self._versions

    def raw(self, spec: TableSpec) -> DataFrame:
        return self._raw[spec.name]

    def records(self, spec: TableSpec, files: DataFrame, files_count: int | None = None) -> DataFrame:
        raw = self.raw(spec).select("file_id", "line_no", *spec.column_names)
        ids = files.select("file_id").distinct()
        count = ids.count() if files_count is None else files_count
        if count <= PUSHED_IDS_MAX:
            # A short id list goes into the scan itself, so Parquet statistics skip
            # row groups of other file versions.
            wanted = [r.file_id for r in ids.collect()]
            chosen = raw.where(F.col("file_id").isin(wanted))
        else:
            chosen = sized_join(raw, ids, ["file_id"], "left_semi", small_rows=count)
        return rank_by_line(chosen).select("file_id", "stg_row_number", *spec.column_names)

    def record_counts(self, spec: TableSpec) -> DataFrame:
        return self.raw(spec).groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))


class DirectoryStage(Stage):
    """A folder of staged CSV files, plain or gzip."""

    def __init__(self, spark: SparkSession, path: str, fmt: specs.CsvFormat = specs.STAGING_FORMAT):
        self.spark = spark
        self.path = path.rstrip("/")
        self.location = self.path + "/"
        self.fmt = fmt
        self._digests: DataFrame | None = None
        self._lock = threading.Lock()

    def _listing(self) -> DataFrame:
        """Paths, sizes and modification times; the binary source reads no content for these."""
        return (
            self.spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(self.path)
            .select("path", "length", "modificationTime")
        )

    def _digest(self, paths: list[str]) -> DataFrame:
        """Digests of the given files: MD5 of the bytes or, for large files, of their numbered lines."""
        from retail_staging.sources.csv_io import line_digests, literal_path

        base = self.spark.read.format("binaryFile").load(paths)
        key = ["path", "length", "modificationTime"]
        digests = base.where(F.col("length") <= MAX_DIGEST_BYTES).select(*key, F.md5("content").alias("checksum"))
        large = materialize(base.where(F.col("length") > MAX_DIGEST_BYTES).select(*key))
        names = [literal_path(r.path) for r in large.select("path").collect()]
        if names:
            # only the name, since the two sources write the rest of a path in different ways
            name = F.element_at(F.split("path", "/"), -1).alias("file_name")
            lines = line_digests(self.spark, names)
            whole = F.md5(F.concat_ws(":", F.col("length").cast("string"), "digest"))
            digests = digests.unionByName(large.withColumn("file_name", name).join(lines, "file_name").select(*key, whole.alias("checksum")))
        return digests

    def versions(self) -> DataFrame:
        """List the folder; the checksum is the MD5 digest of the bytes.

        Each file version (path, size, modification time) is digested once per
        stage object: later listings reuse the digests and read only new files.
        """
        from retail_staging.sources.csv_io import literal_path

        key = ["path", "length", "modificationTime"]
        with self._lock:
            listed = materialize(self._listing())
            unknown = listed if self._digests is None else listed.join(self._digests.select(*key), key, "left_anti")
            paths = [literal_path(r.path) for r in unknown.select("path").collect()]
            if paths:
                fresh = self._digest(paths)
                merged = fresh if self._digests is None else self._digests.unionByName(fresh)
                self._digests = materialize(merged.dropDuplicates(key))
            digests = self._digests
        if digests is None:
            return self.spark.createDataFrame([], specs.STAGE_FILES_SCHEMA)
        current = listed.join(digests, key)
        name = F.element_at(F.split(F.col("path"), "/"), -1)
        return current.select(
            F.xxhash64("path", "checksum").alias("file_id"),
            name.alias("file_name"),
            F.col("length").alias("file_size"),
            # in UTC like all stored times, whatever zone the session shows
            F.convert_timezone(None, F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz")).alias("modified_ts"),
            "checksum",
        )

    def records(self, spec: TableSpec, files: DataFrame, files_count: int | None = None) -> DataFrame:
        from retail_staging.sources.csv_io import literal_path, read_csv
        from retail_staging.sources.split_csv import read_split_csv

        plain = ~F.col("file_name").endswith(".gz") & (F.col("file_size") > SPLIT_BYTES)
        names = {r.file_name: r.split for r in files.select("file_name", plain.alias("split")).distinct().collect()}
        if not names:
            return self.spark.createDataFrame(
                [], "file_id bigint, stg_row_number bigint, " + ", ".join(f"`{c}` string" for c in spec.column_names)
            )
        parts = []
        for split, read in ((False, read_csv), (True, read_split_csv)):
            paths = [literal_path(f"{self.path}/{name}") for name, large in names.items() if large == split]
            if paths:
                parts.append(read(self.spark, paths, spec, self.fmt, normalize=False))
        rows = reduce(DataFrame.unionByName, parts)
        ids = files.select("file_id", F.col("file_name").alias("stg_file_name"))
        return sized_join(rows, ids, ["stg_file_name"], small_rows=len(names)).select(
            "file_id", "stg_row_number", *spec.column_names
        )

    def record_counts(self, spec: TableSpec) -> DataFrame:
        files = self.versions().where(F.col("file_name").startswith(spec.prefix))
        recs = self.records(spec, files)
        return recs.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
