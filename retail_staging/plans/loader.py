"""The all-or-nothing staging load of one table (``copy_into``).

One load of table ``X`` at clock ``T``:

1. find the pending files of ``X`` (current at ``T``, not loaded before);
2. read their records, number them within each file, convert every field to
   its staging type and flag bad fields, writing the result once to a scratch
   folder with one partition per file and counting bad records on the way;
3. count the rows per file from the file footers of that folder; only when a
   record is bad, read the bad ones to find each file's first error;
4. if no field is bad, publish the rows by moving the partitions into the
   staging table, replacing rows of the same files left by an interrupted earlier attempt;
5. append one ledger row per file, only after the rows are published;
6. on any bad field publish nothing, record every file as ``LOAD_FAILED`` and
   raise :class:`LoadFailed`.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_staging import specs
from retail_staging.operators.pending import pending_files
from retail_staging.operators.typed import check_records, error_message, file_report
from retail_staging.plans.store import StagingStore
from retail_staging.session import materialize, sized_join, stored
from retail_staging.sources.stage import Stage, as_timestamp
from retail_staging.specs import TableSpec

RESULT_COLUMNS = [
    "table_name", "file_id", "file_name", "checksum", "file_size", "modified_ts", "status",
    "rows_parsed", "rows_loaded", "first_error_row", "first_error_column", "first_error_message",
    "run_start_ts", "load_time",
]

# Table loads prepared at the same time in one run.
MAX_CONCURRENT_LOADS = 4

RESULT_SCHEMA = (
    "table_name string, file_id bigint, file_name string, checksum string, file_size bigint, "
    "modified_ts timestamp_ntz, status string, rows_parsed bigint, rows_loaded bigint, "
    "first_error_row bigint, first_error_column string, first_error_message string, "
    "run_start_ts timestamp_ntz, load_time timestamp_ntz"
)


class LoadFailed(RuntimeError):
    """A table's load found a bad field; nothing was published."""

    def __init__(self, spec: TableSpec, results: DataFrame, message: str):
        super().__init__(message)
        self.spec = spec
        self.results = results


def empty_results(store: StagingStore) -> DataFrame:
    # Not from a Python list, for which reading the result would start Python workers.
    return store.spark.range(0).select(F.from_json(F.lit("{}"), RESULT_SCHEMA).alias("_r")).select("_r.*")


def staged_rows(stage: Stage, spec: TableSpec, files: DataFrame, files_count: int) -> DataFrame:
    """Checked records of ``files``: file identity, row number, typed fields, bad-field flags."""
    recs = stage.records(spec, files, files_count)
    ids = files.select("file_id", "file_name", "checksum")
    named = sized_join(recs, ids, ["file_id"], small_rows=files_count)
    return check_records(named, spec, keep=["file_id", "file_name", "checksum", "stg_row_number"])


@dataclass
class PreparedLoad:
    """A table load checked and staged in a scratch folder, not yet published."""

    spec: TableSpec
    per_file: DataFrame
    staged: DataFrame | None
    incoming: str | None
    failed: bool
    clock: dt.datetime
    load_time: dt.datetime | None  # None: when the load finishes


def now() -> dt.datetime:
    """The time now, in UTC without a zone, as all times are stored."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def prepare_load(store: StagingStore, stage: Stage, spec: TableSpec, clock=None, *, run_start=None,
                 load_time=None, timed: bool = False, use_ledger: bool = True) -> PreparedLoad | None:
    """Find the pending files of ``spec``, read, number, convert and check their records.

    Writes only to new scratch folders, so loads of different tables can be
    prepared concurrently.  Returns ``None`` when nothing is pending.  The ledger's finish
    time is ``load_time``, by default the clock; with ``timed``, or without a clock, it is the real one.
    """
    spark = store.spark
    timed = timed or clock is None
    clock = as_timestamp(clock) if clock is not None else now()
    run_start = as_timestamp(run_start) if run_start is not None else clock
    load_time = as_timestamp(load_time) if load_time is not None else None if timed else clock
    ledger = store.ledger() if use_ledger else spark.createDataFrame([], specs.LEDGER_SCHEMA)

    files = materialize(pending_files(stage.versions(), ledger, clock, [spec]))
    known = store.file_reports().where(F.col("table_name") == F.lit(spec.ledger_name)).drop("table_name")
    seen = files.join(known, ["file_name", "checksum"], "left").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("rows_parsed").alias("known"),
        F.coalesce(F.max(F.col("bad_rows") > 0), F.lit(False)).alias("bad"),
    ).first()
    n_files = seen["n"]
    if n_files == 0:
        return None

    incoming = None
    staged = None
    if seen["known"] == n_files and seen["bad"]:
        # Every pending version was checked before and one of them is bad: the load
        # fails again without reading any record.
        report = sized_join(files.select("file_id", "file_name", "checksum"), known, ["file_name", "checksum"],
                            small_rows=n_files).drop("file_name", "checksum")
    else:
        incoming = store.incoming_path()
        try:
            staged, report = _stage_rows(stage, spec, files, n_files, incoming, clock)
        except BaseException:
            store.discard(incoming)
            raise

    per_file = sized_join(files, report, ["file_id"], "left", small_rows=n_files).select(
        F.lit(spec.ledger_name).alias("table_name"),
        "file_id", "file_name", "checksum", "file_size", "modified_ts",
        F.coalesce("rows_parsed", F.lit(0)).cast("long").alias("rows_parsed"),
        F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"),
        F.col("first_bad_row").cast("long").alias("first_error_row"),
        F.col("first_bad_column").alias("first_error_column"),
        "first_bad_value", "first_bad_reason",
        error_message(F.col("file_name"), F.col("first_bad_row"), F.col("first_bad_column"),
                      F.col("first_bad_value"), F.col("first_bad_reason")).alias("first_error_message"),
        F.lit(run_start).cast("timestamp_ntz").alias("run_start_ts"),
    )
    results_path = store.results_path()
    per_file.write.parquet(results_path)
    per_file = spark.read.parquet(results_path)
    failed = per_file.where(F.col("bad_rows") > 0).limit(1).count() > 0
    return PreparedLoad(spec, per_file, staged, incoming, failed, clock, load_time)


def _stage_rows(stage: Stage, spec: TableSpec, files: DataFrame, n_files: int, incoming: str,
                clock: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Write the checked records of ``files`` to ``incoming``; return them and a report per file.

    The folder has the layout of the staging table, so that it can be moved there.
    """
    bad = Observation()
    rows = staged_rows(stage, spec, files, n_files).withColumns({
        "stg_file_name": F.col("file_name"),
        "stg_load_ts": F.lit(clock).cast("timestamp_ntz"),
        "stg_file_key": F.xxhash64("file_name", "checksum"),
    }).drop("file_name", "checksum").observe(bad, F.count_if("_bad").alias("records"))
    write_by_file(rows, incoming)
    staged = rows.sparkSession.read.schema(rows.schema).parquet(incoming)
    keys = files.select("file_id", F.xxhash64("file_name", "checksum").alias("stg_file_key"))
    counts = staged.groupBy("stg_file_key").agg(F.count(F.lit(1)).alias("rows_parsed"))
    report = sized_join(keys, counts, ["stg_file_key"], small_rows=n_files).drop("stg_file_key")
    empty = staged.limit(0) if not bad.get["records"] else staged.where("_bad")
    return staged, report.join(file_report(empty).drop("rows_parsed"), "file_id", "left")


def write_by_file(rows: DataFrame, incoming: str) -> None:
    """Write ``rows`` to the scratch folder ``incoming``, one partition per file version.

    Nobody reads the folder before the write has ended, so each task may put its files in place by itself; otherwise
    one thread would move them all at the end.
    """
    rows.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy("stg_file_key").parquet(incoming)


def finish_load(store: StagingStore, stage: Stage, prepared: PreparedLoad, *, raise_on_failure: bool = True,
                on_published: Callable[[TableSpec], None] | None = None) -> DataFrame:
    """Publish a prepared load (unless it failed), then record its ledger rows.

    Appends to the table, the ledger and the report cache, so finish loads one
    at a time.
    """
    spec = prepared.spec
    per_file = prepared.per_file
    if prepared.incoming is not None:
        store.append_file_reports(per_file.select(
            "table_name", "file_name", "checksum", "rows_parsed", "bad_rows",
            F.col("first_error_row").alias("first_bad_row"), F.col("first_error_column").alias("first_bad_column"),
            "first_bad_value", "first_bad_reason",
        ))
    failed = prepared.failed
    if not failed:
        store.publish(spec, prepared.staged, prepared.incoming)
        if on_published is not None:
            on_published(spec)

    out = per_file.select(
        "table_name", "file_id", "file_name", "checksum", "file_size", "modified_ts",
        F.lit(specs.LOAD_FAILED if failed else specs.LOADED).alias("status"),
        "rows_parsed",
        (F.lit(0).cast("long") if failed else F.col("rows_parsed")).alias("rows_loaded"),
        "first_error_row", "first_error_column", "first_error_message", "run_start_ts",
        F.lit(prepared.load_time or now()).cast("timestamp_ntz").alias("load_time"),
    )
    store.append_ledger(ledger_rows(out, stage.location))
    if prepared.incoming is not None:
        store.discard(prepared.incoming)
    if failed and raise_on_failure:
        raise LoadFailed(spec, out, f"load of {spec.table} failed: a staged field cannot be converted")
    return out


def copy_into(store: StagingStore, stage: Stage, spec: TableSpec, clock=None, *, run_start=None,
              load_time=None, timed: bool = False, use_ledger: bool = True, raise_on_failure: bool = True,
              on_published: Callable[[TableSpec], None] | None = None) -> DataFrame:
    """Append the pending staged files of ``spec`` to its staging table in one load.

    Returns one row per file tried (see ``RESULT_COLUMNS``); none when nothing
    is pending.  ``clock`` is the load time ``T`` (default: now); it fixes the
    stage, ``stg_load_ts`` and the ledger times.  ``on_published`` is called
    after the rows are published and before the ledger is written.
    """
    prepared = prepare_load(store, stage, spec, clock, run_start=run_start, load_time=load_time,
                            timed=timed, use_ledger=use_ledger)
    if prepared is None:
        return empty_results(store)
    return finish_load(store, stage, prepared, raise_on_failure=raise_on_failure, on_published=on_published)


def prepare_many(store: StagingStore, stage: Stage, tables, clock, stop_at_failure: bool = False,
                 **kwargs) -> list[PreparedLoad | None]:
    """Prepare the loads of several tables concurrently (one Spark job stream per table).

    With ``stop_at_failure`` the first table, in order, that cannot load ends the list: jobs of
    later tables are cancelled, and what they staged is removed.
    """
    tables = list(tables)
    context = store.spark.sparkContext
    tags = [f"load-{uuid.uuid4().hex}" for _ in tables]

    def prepare(spec: TableSpec, tag: str) -> PreparedLoad | None:
        context.addJobTag(tag)
        try:
            return prepare_load(store, stage, spec, clock, **kwargs)
        finally:
            context.removeJobTag(tag)

    def stop(later: list[tuple[Future, str]]) -> None:
        for future, tag in later:
            future.cancel()
        for future, tag in later:
            while not future.done():
                # again and again, since a load runs several jobs
                context.cancelJobsWithTag(tag)
                wait([future], timeout=0.2)
            if not future.cancelled() and not future.exception() and future.result() and future.result().incoming:
                store.discard(future.result().incoming)

    prepared = []
    with ThreadPoolExecutor(max_workers=max(1, min(len(tables), MAX_CONCURRENT_LOADS))) as pool:
        loads = [(pool.submit(prepare, spec, tag), tag) for spec, tag in zip(tables, tags)]
        for place, (future, _) in enumerate(loads):
            try:
                prepared.append(future.result())
            except BaseException:
                stop(loads[place + 1:])
                raise
            if stop_at_failure and prepared[-1] is not None and prepared[-1].failed:
                stop(loads[place + 1:])
                break
    return prepared


def ledger_rows(results: DataFrame, stage_location: str) -> DataFrame:
    """Ledger rows for load results."""
    return results.select(
        "table_name",
        F.lit(stage_location).alias("stage_location"),
        "file_name", "checksum", "file_size",
        F.col("modified_ts").alias("file_modified"),
        "run_start_ts", "load_time", "status",
        F.col("rows_loaded").alias("row_count"),
        F.col("rows_parsed").alias("row_parsed"),
        "first_error_message",
    )



def validated_table(stage: Stage, spec: TableSpec, clock, spark=None) -> DataFrame:
    """The rows a load of ``spec`` at ``clock`` would stage into an empty table, without writing.

    Current files named ``X.csv*`` at ``clock``, typed, with lineage; no rows
    at all when any field is bad, as an all-or-nothing load leaves it.
    """
    from retail_staging.sources.stage import current_versions, table_of_file

    clock = as_timestamp(clock)
    versions = current_versions(stage.versions(), clock)
    files = materialize(versions.where(table_of_file(F.col("file_name")) == F.lit(spec.name)))
    n_files = files.count()
    spark = spark or files.sparkSession
    if n_files == 0:
        return spark.createDataFrame([], spec.staging_schema().add("modified_ts", T.TimestampNTZType())
                                     .add("file_id", T.LongType()))
    checked = stored(staged_rows(stage, spec, files, n_files).drop("_bad_column", "_bad_value", "_bad_reason"))
    if checked.where("_bad").limit(1).count() > 0:
        checked = checked.where(F.lit(False))
    times = files.select("file_id", "modified_ts")
    return sized_join(checked, times, ["file_id"], small_rows=n_files).select(
        *spec.column_names,
        F.col("file_name").alias("stg_file_name"),
        "stg_row_number",
        F.lit(clock).cast("timestamp_ntz").alias("stg_load_ts"),
        "modified_ts",
        "file_id",
    )
