"""Storage of the staging layer: staging tables, the load ledger and the load log.

Everything lives under one root folder on a shared file system:

* ``<root>/staging/<table>/<generation>/`` — a staging table as Parquet,
  partitioned by an internal ``stg_file_key`` (a hash of file name and
  checksum).  Loads write with dynamic partition overwrite, so replaying the
  load of a file replaces its rows instead of adding them again.
* ``<root>/staging/load_ledger/<generation>/`` — one row per load attempt of
  one file into one table; a file counts as loaded only by a ``LOADED`` row.
* ``<root>/staging/stg_load_log/<generation>/`` — the load log.
* ``<root>/staging/load_runs/<generation>/`` — one row per scheduled run.
* ``<root>/dw_core/`` and ``<root>/dw_marts/`` — the other two schemas.

Resetting a table starts a new, empty generation and points the table at it by
a marker file in ``<root>/_catalog``; old generations are left in place and are
never read again.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_staging import specs
from retail_staging.specs import TableSpec

# Partitions of one load that are moved into a table at the same time.
MOVES_AT_ONCE = 16

STAGING = "staging"
SCHEMAS = (STAGING, "dw_core", "dw_marts")
LEDGER = "load_ledger"
LOAD_LOG = "stg_load_log"
LOAD_RUNS = "load_runs"
FILE_REPORTS = "_file_reports"
#: Same columns as :func:`monitoring.last_load_by_table`.
LAST_LOAD_VIEW = f"""
CREATE VIEW IF NOT EXISTS {STAGING}.vw_ultima_carga AS
SELECT table_name, max(load_end_ts) AS ultima_carga,
       CAST(sum(rows_loaded) AS BIGINT) AS total_linhas_carregadas_execucao, max(status) AS ultimo_status
FROM {STAGING}.{LOAD_LOG}
GROUP BY table_name
ORDER BY ultima_carga DESC, table_name
"""
LEDGER_KEY = ["table_name", "file_name", "checksum", "run_start_ts"]

FILE_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("rows_parsed", T.LongType()),
    T.StructField("bad_rows", T.LongType()),
    T.StructField("first_bad_row", T.LongType()),
    T.StructField("first_bad_column", T.StringType()),
    T.StructField("first_bad_value", T.StringType()),
    T.StructField("first_bad_reason", T.StringType()),
])


class StagingStore:
    """Staging tables, ledger and log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._generations: dict[str, str | None] = {}
        self._named: set[str] = set()

    # -- catalog ---------------------------------------------------------------------------
    def _marker_dir(self, name: str) -> str:
        return f"{self.root}/_catalog/{name}"

    def _generation(self, name: str) -> str | None:
        if name in self._generations:
            return self._generations[name]
        path = self._Path(self._marker_dir(name))
        gen = None
        if self._fs.exists(path):
            names = sorted(str(s.getPath().getName()) for s in self._fs.listStatus(path))
            gen = names[-1] if names else None
        if gen is not None:
            self._generations[name] = gen
        return gen

    def _new_generation(self, name: str) -> str:
        current = self._generation(name)
        seq = int(current.split("-")[0]) + 1 if current else 1
        gen = f"{seq:08d}-{uuid.uuid4().hex[:8]}"
        self._fs.mkdirs(self._Path(f"{self.root}/staging/{name}/{gen}"))
        self._fs.create(self._Path(f"{self._marker_dir(name)}/{gen}")).close()
        self._generations[name] = gen
        return gen

    def _path(self, name: str) -> str:
        gen = self._generation(name)
        if gen is None:
            gen = self._new_generation(name)
        return f"{self.root}/staging/{name}/{gen}"

    def exists(self, spec: TableSpec) -> bool:
        return self._generation(spec.table) is not None

    # -- creation --------------------------------------------------------------------------
    def create(self, tables=specs.TABLES, replace: bool = False) -> None:
        """Create the schemas if missing and the staging tables, the ledger and the log.

        With ``replace`` each named table starts empty and its ledger rows are
        forgotten, so its files load again.
        """
        for schema in SCHEMAS:
            self._fs.mkdirs(self._Path(f"{self.root}/{schema}"))
        for spec in tables:
            if replace and self.exists(spec):
                self.reset(spec)
            elif not self.exists(spec):
                self._new_generation(spec.table)
        for name in (LEDGER, LOAD_LOG, LOAD_RUNS, FILE_REPORTS):
            if self._generation(name) is None:
                self._new_generation(name)

    def reset(self, spec: TableSpec) -> None:
        """Start the table over empty and drop its rows from the ledger."""
        kept = self.ledger().where(F.upper("table_name") != F.lit(spec.ledger_name))
        kept_path = f"{self.root}/staging/_rewrite/{uuid.uuid4().hex}"
        kept.write.parquet(kept_path)
        gen = self._new_generation(LEDGER)
        self.spark.read.schema(specs.LEDGER_SCHEMA).parquet(kept_path).write.mode("append").parquet(
            f"{self.root}/staging/{LEDGER}/{gen}"
        )
        self._fs.delete(self._Path(kept_path), True)
        self._new_generation(spec.table)
        self._relocate(spec.table)

    # -- staging tables ---------------------------------------------------------------------
    def table_path(self, spec: TableSpec) -> str:
        return self._path(spec.table)

    def read_table(self, spec: TableSpec) -> DataFrame:
        """The staging table: typed source columns, then the lineage columns."""
        schema = spec.staging_schema().add("stg_file_key", "long")
        df = self.spark.read.schema(schema).parquet(self.table_path(spec))
        return df.select(*spec.staging_schema().fieldNames())

    def publish(self, spec: TableSpec, rows: DataFrame, folder: str) -> None:
        """Add ``rows`` (at least the staging columns and ``stg_file_key``), which lie in ``folder``, to the table.

        The folder has one partition per file, and each is moved into the table.  If an interrupted
        load left rows of one of the files, all are written again in place of those.
        """
        table = self.table_path(spec)
        parts = [s.getPath().getName() for s in self._fs.listStatus(self._Path(folder)) if s.isDirectory()]

        def move(part: str) -> None:
            if not self._fs.rename(self._Path(f"{folder}/{part}"), self._Path(f"{table}/{part}")):
                raise OSError(f"cannot move {folder}/{part} to {table}")

        held = {s.getPath().getName() for s in self._fs.listStatus(self._Path(table))} if parts else set()
        if held.intersection(parts):
            columns = [*spec.staging_schema().fieldNames(), "stg_file_key"]
            rows.select(*columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "stg_file_key").parquet(table)
        else:
            with ThreadPoolExecutor(max_workers=MOVES_AT_ONCE) as pool:
                list(pool.map(move, parts))
        self._refresh(spec.table)

    def results_path(self) -> str:
        return f"{self.root}/staging/_results/{uuid.uuid4().hex}"

    def incoming_path(self) -> str:
        return f"{self.root}/staging/_incoming/{uuid.uuid4().hex}"

    def discard(self, path: str) -> None:
        """Remove a scratch folder this store made for one load."""
        if "/_incoming/" in path or "/_rewrite/" in path:
            self._fs.delete(self._Path(path), True)

    # -- validation reports of file versions ----------------------------------------------
    def file_reports(self) -> DataFrame:
        """Validation reports of file versions already checked: a version's bytes never change."""
        return self.spark.read.schema(FILE_REPORT_SCHEMA).parquet(self._path(FILE_REPORTS))

    def append_file_reports(self, rows: DataFrame) -> None:
        """Record reports of versions not recorded yet."""
        key = ["table_name", "file_name", "checksum"]
        new = rows.select(*FILE_REPORT_SCHEMA.fieldNames()).join(self.file_reports().select(*key), key, "left_anti")
        new.write.mode("append").parquet(self._path(FILE_REPORTS))

    # -- ledger and log -------------------------------------------------------------------
    def ledger(self) -> DataFrame:
        return self.spark.read.schema(specs.LEDGER_SCHEMA).parquet(self._path(LEDGER))

    def append_ledger(self, rows: DataFrame) -> None:
        """Append ledger rows, skipping any already recorded for the same run."""
        new = rows.select(*specs.LEDGER_SCHEMA.fieldNames()).join(
            self.ledger().select(*LEDGER_KEY), LEDGER_KEY, "left_anti"
        )
        new.write.mode("append").parquet(self._path(LEDGER))

    def append_runs(self, rows: DataFrame) -> None:
        """Record scheduled runs: all of them or, if the write stops, none, since they are one file."""
        rows.select(*specs.LOAD_RUN_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self._path(LOAD_RUNS))

    def load_runs(self) -> DataFrame:
        """One row per scheduled run."""
        return self.spark.read.schema(specs.LOAD_RUN_SCHEMA).parquet(self._path(LOAD_RUNS))

    def seed_ledger(self, rows: DataFrame) -> None:
        """Start the ledger from earlier load history."""
        rows.select(*specs.LEDGER_SCHEMA.fieldNames()).write.mode("append").parquet(self._path(LEDGER))

    def load_log(self) -> DataFrame:
        return self.spark.read.schema(specs.LOAD_LOG_SCHEMA).parquet(self._path(LOAD_LOG))

    def append_log(self, rows: DataFrame) -> None:
        rows.select(*specs.LOAD_LOG_SCHEMA.fieldNames()).write.mode("append").parquet(self._path(LOAD_LOG))
        self._refresh(LOAD_LOG)

    # -- names in the catalog --------------------------------------------------------------
    def create_names(self, tables=specs.TABLES) -> None:
        """Name the staging tables and the load log in the catalog, and define the last-load view over the log.

        Creates the schemas, ``staging.stg_<table>``, ``staging.stg_load_log`` and ``staging.vw_ultima_carga`` where they are
        missing, and points existing tables at this store.  Later loads show under the same names.  A
        session that has read a table sees another session's loads after ``REFRESH TABLE``.
        """
        self.create(tables)
        for schema in SCHEMAS:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{self.root}/{schema}'")
        schemas = {spec.table: spec.staging_schema() for spec in tables} | {LOAD_LOG: specs.LOAD_LOG_SCHEMA}
        for name, schema in schemas.items():
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
            # Partition folders are only the store's layout: the table has no partition column.
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {STAGING}.{name} ({columns}) USING parquet "
                           f"OPTIONS (recursiveFileLookup 'true') LOCATION '{self._path(name)}'")
            self._named.add(name)
            self._relocate(name)
        self.spark.sql(LAST_LOAD_VIEW)

    def _relocate(self, name: str) -> None:
        if name in self._named:
            self.spark.sql(f"ALTER TABLE {STAGING}.{name} SET LOCATION '{self._path(name)}'")
            self._refresh(name)

    def _refresh(self, name: str) -> None:
        """Let the session see files added to a named table."""
        if name in self._named:
            self.spark.catalog.refreshTable(f"{STAGING}.{name}")
