"""Load monitoring: row counts, copy history, the load log and reports over them.

All reports are grouped aggregates over the ledger (one row per load attempt
of one file into one table) or the log built from it.  They read only the
columns they need, so the Parquet scans are pruned, and they filter by table
and time before aggregating, so the filters reach the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_staging import specs
from retail_staging.session import materialize, sized_join


def staging_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per staging table (``tabela``, ``linhas``), 0 when empty."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("linhas")).select(F.lit(name).alias("tabela"), "linhas")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def copy_history(ledger: DataFrame, table: str, start_time) -> DataFrame:
    """Load results of one table at or after ``start_time``, one row per file attempt."""
    return ledger.where(
        (F.upper("table_name") == F.lit(table.upper())) & (F.col("load_time") >= F.lit(start_time))
    ).select(
        "table_name", "stage_location", "file_name", "checksum", "run_start_ts", "load_time",
        "row_count", "row_parsed", "status", "first_error_message",
    )


def log_rows(history: DataFrame, first_id: int = 1) -> DataFrame:
    """Load-log rows from ledger rows: one per attempt, ids increasing run by run.

    A run is one ``run_start_ts``; all its rows share ``load_end_ts``, the
    greatest ``load_time`` of the run.  Ids start at ``first_id``; ids of a run
    are all below those of any later run.  Runs are numbered from a small
    per-run table, and rows only within their run.
    """
    runs = history.groupBy("run_start_ts").agg(
        F.count(F.lit(1)).alias("_n"), F.max("load_time").alias("load_end_ts")
    )
    earlier = Window.orderBy("run_start_ts").rowsBetween(Window.unboundedPreceding, -1)
    runs = materialize(runs.select(
        "run_start_ts", "load_end_ts", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    ))
    within = Window.partitionBy("run_start_ts").orderBy("table_name", "file_name", "checksum", "load_time")
    joined = sized_join(history, runs, ["run_start_ts"])
    return joined.select(
        (F.lit(first_id - 1) + F.col("_offset") + F.row_number().over(within)).cast("long").alias("log_id"),
        "table_name",
        F.col("stage_location").alias("stage_path"),
        F.col("row_count").alias("rows_loaded"),
        F.col("row_parsed").alias("rows_parsed"),
        "status",
        F.col("first_error_message").alias("error_message"),
        F.col("run_start_ts").alias("load_start_ts"),
        "load_end_ts",
    )


def append_load_log(store, history: DataFrame) -> DataFrame:
    """Append log rows for ``history`` to the store's log, continuing above its greatest id."""
    top = store.load_log().agg(F.max("log_id")).first()[0] or 0
    rows = log_rows(history, top + 1)
    store.append_log(rows)
    return rows


def complete_load_log(store, first, last) -> None:
    """Log what runs from ``first`` to ``last`` put in the ledger but, being stopped, not in the log.

    A log row names no file, so equal rows of a run are told apart by their number.
    """
    said = {"table_name": "table_name", "stage_location": "stage_path", "row_count": "rows_loaded", "row_parsed": "rows_parsed",
            "status": "status", "first_error_message": "error_message", "run_start_ts": "load_start_ts"}
    ledger = store.ledger().where(F.col("run_start_ts").between(F.lit(first), F.lit(last)))
    log = store.load_log().where(F.col("load_start_ts").between(F.lit(first), F.lit(last))).select(
        *[F.col(there).alias(here) for here, there in said.items()], "log_id")
    nth = {"_said": F.xxhash64(*said)}
    ledger = ledger.withColumns(nth).withColumn("_nth", F.row_number().over(Window.partitionBy("_said").orderBy("file_name", "checksum")))
    log = log.withColumns(nth).withColumn("_nth", F.row_number().over(Window.partitionBy("_said").orderBy("log_id")))
    missing = materialize(ledger.join(log.select("_said", "_nth"), ["_said", "_nth"], "left_anti").drop("_said", "_nth"))
    if missing.count():
        append_load_log(store, missing)


def _last_load(log: DataFrame) -> DataFrame:
    return log.groupBy("table_name").agg(
        F.max("load_end_ts").alias("ultima_carga"),
        F.sum("rows_loaded").cast("long").alias("total_linhas_carregadas_execucao"),
        F.max("status").alias("ultimo_status"),
    ).orderBy(F.desc("ultima_carga"), "table_name")


def last_load_by_table(log: DataFrame, latest_run: bool = False) -> DataFrame:
    """The last-load view: per table, newest end time, rows loaded and greatest status.

    The row total sums every run and the status is the greatest text, so one
    ``LOAD_FAILED`` anywhere outranks ``LOADED``.  With ``latest_run`` only each
    table's newest run counts.  Newest first, then by table name.
    """
    if latest_run:
        newest = log.groupBy("table_name").agg(F.max("load_start_ts").alias("_newest"))
        log = log.join(newest, "table_name").where(F.col("load_start_ts") == F.col("_newest")).drop("_newest")
    return _last_load(log)


def register_last_load_view(log: DataFrame, name: str = "vw_ultima_carga", latest_run: bool = False) -> DataFrame:
    view = last_load_by_table(log, latest_run)
    view.createOrReplaceTempView(name)
    return view


def load_run_summary(ledger: DataFrame) -> DataFrame:
    """One row per run: tables and files tried, failures, rows and duration."""
    failed = F.col("status") == specs.LOAD_FAILED
    return ledger.groupBy("run_start_ts").agg(
        F.countDistinct("table_name").alias("tables_tried"),
        F.count(F.lit(1)).alias("files_tried"),
        F.count_if(failed).alias("files_failed"),
        F.sum("row_count").cast("long").alias("rows_loaded"),
        F.sum("row_parsed").cast("long").alias("rows_parsed"),
        F.max("load_time").alias("_end"),
        F.array_sort(F.collect_set(F.when(failed, F.col("table_name")))).alias("failed_tables"),
    ).select(
        "run_start_ts", "tables_tried", "files_tried", "files_failed", "rows_loaded", "rows_parsed",
        (F.unix_micros(F.col("_end").cast("timestamp")) - F.unix_micros(F.col("run_start_ts").cast("timestamp")))
        .cast("double").__truediv__(1e6).alias("duration_s"),
        "failed_tables",
    )


def failed_load_attempts(ledger: DataFrame) -> DataFrame:
    """Per file version that ever failed: attempts, first and last failure, first error, fix."""
    key = ["table_name", "file_name", "checksum"]
    failures = ledger.where(F.col("status") == specs.LOAD_FAILED).groupBy(*key).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("load_time").alias("first_failed"),
        F.max("load_time").alias("last_failed"),
        F.min(F.struct("load_time", "run_start_ts", "first_error_message"))["first_error_message"].alias("first_error"),
    )
    loads = ledger.where(F.col("status") == specs.LOADED).select(
        "table_name", "file_name", F.col("load_time").alias("_loaded_at")
    )
    fixes = failures.select(*key, "first_failed").join(loads, ["table_name", "file_name"]).where(
        F.col("_loaded_at") >= F.col("first_failed")
    ).groupBy(*key).agg(F.min("_loaded_at").alias("fixed_at"))
    return failures.join(fixes, key, "left").select(
        *key, "attempts", "first_failed", "last_failed", "first_error", "fixed_at",
        F.col("fixed_at").isNotNull().alias("fixed"),
    )


def file_load_latency(ledger: DataFrame) -> DataFrame:
    """Per loaded file version: how long it waited before its first successful load."""
    key = ["table_name", "file_name", "checksum"]
    loaded = F.col("status") == specs.LOADED
    per = ledger.groupBy(*key).agg(
        F.min("file_modified").alias("file_modified"),
        F.min(F.when(loaded, F.col("load_time"))).alias("loaded_at"),
        F.countDistinct("run_start_ts").alias("runs"),
    ).where(F.col("loaded_at").isNotNull())
    failed_before = ledger.where(F.col("status") == specs.LOAD_FAILED).select(
        *key, F.col("load_time").alias("_t")
    ).join(per.select(*key, "loaded_at"), key).where(F.col("_t") < F.col("loaded_at")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("failed_before")
    )
    minutes = (
        F.unix_micros(F.col("loaded_at").cast("timestamp")) - F.unix_micros(F.col("file_modified").cast("timestamp"))
    ).cast("double") / 6e7
    return per.join(failed_before, key, "left").select(
        *key, "file_modified", "loaded_at", minutes.alias("latency_minutes"),
        F.coalesce("failed_before", F.lit(0)).cast("long").alias("failed_before"),
        F.col("runs").cast("long"),
    )


def staging_freshness(ledger: DataFrame, clock) -> DataFrame:
    """Per table: last successful load, newest loaded file, lag to ``clock``, failures since."""
    seen = ledger.where(F.col("load_time") <= F.lit(clock))
    loaded = F.col("status") == specs.LOADED
    per = seen.groupBy("table_name").agg(
        F.max(F.when(loaded, F.col("load_time"))).alias("last_success"),
        F.max(F.when(loaded, F.col("file_modified"))).alias("newest_file"),
    )
    fails = seen.where(F.col("status") == specs.LOAD_FAILED).select("table_name", F.col("load_time").alias("_t"))
    since = fails.join(per.select("table_name", "last_success"), "table_name").where(
        F.col("last_success").isNull() | (F.col("_t") > F.col("last_success"))
    ).groupBy("table_name").agg(F.count(F.lit(1)).alias("failures_since"))
    lag = (
        F.unix_micros(F.lit(clock).cast("timestamp_ntz").cast("timestamp"))
        - F.unix_micros(F.col("newest_file").cast("timestamp"))
    ).cast("double") / 3.6e9
    return per.join(since, "table_name", "left").select(
        "table_name", "last_success", "newest_file", lag.alias("lag_hours"),
        F.coalesce("failures_since", F.lit(0)).cast("long").alias("failures_since"),
    )


def load_throughput(ledger: DataFrame, starts: DataFrame) -> DataFrame:
    """Records and bytes per second of every successful table load.

    A load lasts from the first start of one of its files to its last finish.  Without a known
    start, or without a positive duration, it has no rates.
    """
    attempt = ["table_name", "file_name", "checksum", "run_start_ts"]
    began = starts.groupBy(*attempt).agg(F.min("started_ts").alias("started_ts"))
    loads = ledger.where(F.col("status") == specs.LOADED).join(began, attempt, "left").groupBy("table_name", "run_start_ts").agg(
        F.count(F.lit(1)).alias("files"), F.sum("row_count").alias("records"), F.sum("file_size").alias("bytes"),
        ((F.unix_micros(F.max("load_time").cast("timestamp")) - F.unix_micros(F.min("started_ts").cast("timestamp"))) / 1e6).alias("seconds"),
    )
    return loads.withColumns({
        f"{what}_per_s": F.when(F.col("seconds") > 0, F.col(what) / F.col("seconds")) for what in ("records", "bytes")
    })
