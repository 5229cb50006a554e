"""Ready-made jobs over a folder of staging inputs.

Each function takes a Spark session and a folder holding ``stage_files``
(file versions), the ``raw_<table>`` record tables and ``load_ledger`` (earlier
load history) as Parquet, runs one job of the staging layer and returns its
result as a DataFrame.  Jobs that write (loads, logs, snapshots, exports) write
into a new folder under the session's checkpoint folder and return a frame
read back from what they wrote.

The clock ``T`` of stage-based jobs defaults to the latest modification time
in the stage, so results are reproducible.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_staging import specs
from retail_staging.operators.lineage import rank_by_line
from retail_staging.operators.pending import pending_files
from retail_staging.operators.typed import normalize_nulls, project_typed
from retail_staging.plans import (
    customers, forecast, generate_checks, monitoring, quality, restatements, snapshots, stage_reports, warehouse)
from retail_staging.plans.loader import LoadFailed, copy_into, finish_load, prepare_many, validated_table
from retail_staging.plans.refresh import Warehouse
from retail_staging.plans.store import StagingStore
from retail_staging.session import materialize, new_workspace, same_rows
from retail_staging.sources.stage import TableStage, as_timestamp
from retail_staging.specs import TABLES

# Start of the copy-history window reported by default.
DEFAULT_HISTORY_START = dt.datetime(2025, 1, 1)


# -- inputs ------------------------------------------------------------------------------------
def stage_of(spark: SparkSession, folder: str) -> TableStage:
    return TableStage.from_folder(spark, folder)


def ledger_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/load_ledger.parquet")


def stage_clock(stage: TableStage) -> dt.datetime:
    return as_timestamp(stage.default_clock())


def fresh_store(spark: SparkSession, label: str, ledger: DataFrame | None = None) -> StagingStore:
    """A new, empty staging store; optionally seeded with earlier load history."""
    store = StagingStore(spark, new_workspace(spark, label))
    store.create()
    if ledger is not None:
        store.seed_ledger(ledger)
    return store


# -- the stage ---------------------------------------------------------------------------------
def list_stage(spark: SparkSession, folder: str) -> DataFrame:
    stage = stage_of(spark, folder)
    return stage_reports.list_stage(stage, stage_clock(stage))


def scan_stage_prefix(spark: SparkSession, folder: str) -> DataFrame:
    stage = stage_of(spark, folder)
    return stage_reports.scan_stage_prefix(stage, stage_clock(stage))


def ignored_stage_files(spark: SparkSession, folder: str) -> DataFrame:
    stage = stage_of(spark, folder)
    return stage_reports.ignored_stage_files(stage, stage_clock(stage))


def daily_stage_volume(spark: SparkSession, folder: str) -> DataFrame:
    return stage_reports.daily_stage_volume(stage_of(spark, folder))


def repeated_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return stage_reports.repeated_uploads(stage_of(spark, folder).versions())


def changed_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    return stage_reports.changed_file_versions(stage_of(spark, folder).versions(), ledger_of(spark, folder))


def reconcile_ledger_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stage_reports.reconcile_ledger_counts(stage_of(spark, folder), ledger_of(spark, folder))


def load_error_report(spark: SparkSession, folder: str) -> DataFrame:
    return stage_reports.load_error_report(stage_of(spark, folder))


def bad_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every bad staged field, written as a quarantine table and read back."""
    path = f"{new_workspace(spark, 'quarantine')}/bad_values"
    stage_reports.bad_value_report(stage_of(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def bad_values_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, month of arrival and reason, how many staged fields would make a load fail."""
    return stage_reports.bad_values_by_reason(stage_of(spark, folder))


def late_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    stage = stage_of(spark, folder)
    return stage_reports.late_order_arrivals(stage, stage_clock(stage))


def pending_stage_files(spark: SparkSession, folder: str) -> DataFrame:
    stage = stage_of(spark, folder)
    return pending_files(stage.versions(), ledger_of(spark, folder), stage_clock(stage)).select(
        "table_name", "file_name", "file_id", "checksum", "modified_ts", "reason"
    )


def stage_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per staging table: pending files, bytes, oldest waiting file and retries."""
    stage = stage_of(spark, folder)
    clock = stage_clock(stage)
    pending = pending_files(stage.versions(), ledger_of(spark, folder), clock)
    names = spark.createDataFrame([(s.table,) for s in TABLES], "table_name string")
    per = pending.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("pending_files"),
        F.sum("file_size").alias("pending_bytes"),
        F.min("modified_ts").alias("oldest_pending"),
        F.count_if(F.col("reason") == "retry").alias("retry_files"),
    )
    wait = (
        F.unix_micros(F.lit(clock).cast("timestamp_ntz").cast("timestamp"))
        - F.unix_micros(F.col("oldest_pending").cast("timestamp"))
    ).cast("double") / 3.6e9
    return names.join(per, "table_name", "left").select(
        "table_name",
        F.coalesce("pending_files", F.lit(0)).cast("long").alias("pending_files"),
        F.coalesce("pending_bytes", F.lit(0)).cast("long").alias("pending_bytes"),
        "oldest_pending",
        wait.alias("wait_hours"),
        F.coalesce("retry_files", F.lit(0)).cast("long").alias("retry_files"),
    )


# -- record transforms -----------------------------------------------------------------------
def normalize_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    raw = spark.read.parquet(f"{folder}/raw_customers.parquet")
    return normalize_nulls(raw, specs.CUSTOMERS.column_names)


def project_typed_fields(spark: SparkSession, folder: str) -> DataFrame:
    raw = spark.read.parquet(f"{folder}/raw_orders.parquet")
    return project_typed(raw, specs.ORDERS, keep=["file_id", "line_no"], with_bad_fields=True)


def file_row_lineage(spark: SparkSession, folder: str) -> DataFrame:
    stage = stage_of(spark, folder)
    raw = stage.raw(specs.ORDER_ITEMS).select("file_id", "line_no", "item_id")
    names = stage.versions().select("file_id", F.col("file_name").alias("stg_file_name"))
    return rank_by_line(raw).join(names, "file_id", "left").select(
        "file_id", "line_no", "item_id", "stg_file_name", "stg_row_number"
    )


# -- loads -------------------------------------------------------------------------------------
def _load_into_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one table from the current stage into an empty staging table."""
    spec = specs.spec_for(name)
    stage = stage_of(spark, folder)
    store = fresh_store(spark, f"load-{name}")
    try:
        copy_into(store, stage, spec, stage_clock(stage))
    except LoadFailed:
        pass
    return store.read_table(spec)


def load_regions(spark: SparkSession, folder: str) -> DataFrame:
    return _load_into_empty(spark, folder, "regions")


def load_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _load_into_empty(spark, folder, "categories")


def load_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return _load_into_empty(spark, folder, "suppliers")


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    return _load_into_empty(spark, folder, "products")


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _load_into_empty(spark, folder, "customers")


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _load_into_empty(spark, folder, "orders")


def load_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _load_into_empty(spark, folder, "order_items")


def copy_into_table(spark: SparkSession, folder: str) -> DataFrame:
    """One all-or-nothing load of the pending orders files, after the recorded history."""
    stage = stage_of(spark, folder)
    store = fresh_store(spark, "copy-orders", ledger_of(spark, folder))
    out = copy_into(store, stage, specs.ORDERS, stage_clock(stage), raise_on_failure=False)
    return out.select("file_name", "checksum", "status", "rows_parsed", "rows_loaded", "first_error_row")


def reset_staging_table(spark: SparkSession, folder: str) -> DataFrame:
    """Reset stg_customers (table and its history), then load it again from the stage."""
    stage = stage_of(spark, folder)
    store = fresh_store(spark, "reset", ledger_of(spark, folder))
    store.create([specs.CUSTOMERS], replace=True)
    out = copy_into(store, stage, specs.CUSTOMERS, stage_clock(stage), raise_on_failure=False)
    return out.select("file_name", "checksum", "status", "rows_loaded")


def initial_load_and_count(spark: SparkSession, folder: str) -> DataFrame:
    """Create the seven empty tables, load each from the stage, report the row counts."""
    stage = stage_of(spark, folder)
    clock = stage_clock(stage)
    store = fresh_store(spark, "initial")
    for prepared in prepare_many(store, stage, TABLES, clock):
        if prepared is not None:
            finish_load(store, stage, prepared, raise_on_failure=False)
    return monitoring.staging_row_counts({s.table: store.read_table(s) for s in TABLES})


# -- monitoring -------------------------------------------------------------------------------
def staging_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each staging table holds after the recorded loads, counted from the staged files."""
    stage = stage_of(spark, folder)
    per_entry = stage_reports.reconcile_ledger_counts(stage, ledger_of(spark, folder))
    per_table = per_entry.groupBy(F.lower("table_name").alias("tabela")).agg(
        F.sum(F.coalesce("staged_records", F.lit(0))).cast("long").alias("_n")
    )
    names = spark.createDataFrame([(s.table,) for s in TABLES], "tabela string")
    return names.join(per_table, "tabela", "left").select(
        "tabela", F.coalesce("_n", F.lit(0)).cast("long").alias("linhas")
    )


def copy_history(spark: SparkSession, folder: str, table: str = "stg_orders",
                 start_time: dt.datetime = DEFAULT_HISTORY_START) -> DataFrame:
    return monitoring.copy_history(ledger_of(spark, folder), table, start_time)


def append_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the load log of the recorded history to an empty log and return it."""
    store = fresh_store(spark, "log")
    monitoring.append_load_log(store, ledger_of(spark, folder))
    return store.load_log()


def _log_of(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.log_rows(ledger_of(spark, folder))


def last_load_by_table(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.register_last_load_view(_log_of(spark, folder))


def last_load_latest_run(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.last_load_by_table(_log_of(spark, folder), latest_run=True)


def load_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.load_run_summary(ledger_of(spark, folder))


def failed_load_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.failed_load_attempts(ledger_of(spark, folder))


def file_load_latency(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.file_load_latency(ledger_of(spark, folder))


def staging_freshness(spark: SparkSession, folder: str) -> DataFrame:
    ledger = ledger_of(spark, folder)
    clock = ledger.agg(F.max("load_time")).first()[0]
    return monitoring.staging_freshness(ledger, clock)


def load_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per table load, how many records and bytes per second it took in."""
    return monitoring.load_throughput(ledger_of(spark, folder), spark.read.parquet(f"{folder}/load_starts.parquet"))


def stage_arrival_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per staging table, the longest stretch without a new file version and the silence since the last one."""
    stage = stage_of(spark, folder)
    return stage_reports.stage_arrival_gaps(stage.versions(), stage_clock(stage))


# -- checks on the staged data -----------------------------------------------------------------
def staged_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """The staging tables each load would build at the stage clock (empty when it fails).

    The tables are independent, so they are built concurrently.
    """
    stage = stage_of(spark, folder)
    clock = stage_clock(stage)
    with ThreadPoolExecutor(max_workers=min(len(names), 4)) as pool:
        built = pool.map(lambda n: validated_table(stage, specs.spec_for(n), clock), names)
        return dict(zip(names, built))


def check_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_price_bands(staged_tables(spark, folder, ["products"])["products"])


def check_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_line_totals(staged_tables(spark, folder, ["order_items"])["order_items"])


def check_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = staged_tables(spark, folder, ["orders", "order_items"])
    return quality.check_order_totals(t["orders"], t["order_items"])


def check_status_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_status_by_age(staged_tables(spark, folder, ["orders"])["orders"])


def check_customer_rules(spark: SparkSession, folder: str) -> DataFrame:
    t = staged_tables(spark, folder, ["customers", "regions"])
    return quality.check_customer_rules(t["customers"], t["regions"])


def check_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_orphan_references(staged_tables(spark, folder, [s.name for s in TABLES]))


def duplicate_staged_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = staged_tables(spark, folder, [s.name for s in TABLES])
    return quality.duplicate_staged_keys(t)


def latest_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """The latest copy of every key of the staging tables ``names``, stored once for all who read it."""
    stage = stage_of(spark, folder)
    return warehouse.latest_tables(stage, stage_clock(stage), names)


# -- warehouse and marts -----------------------------------------------------------------------
def build_sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the dimensions and the sales facts of the warehouse core; return the facts."""
    latest = latest_tables(spark, folder, [s.name for s in TABLES])
    for name, dimension in warehouse.dimensions(latest).items():
        warehouse.publish(dimension, warehouse.CORE, name)
    return warehouse.publish(warehouse.sales_facts(latest), warehouse.CORE, "fact_sales")


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's periods of unchanged data."""
    stage = stage_of(spark, folder)
    return warehouse.publish(warehouse.customer_history(stage, stage_clock(stage)), warehouse.CORE, "customer_history")


def refresh_warehouse(spark: SparkSession, folder: str, first: dt.datetime = dt.datetime(2025, 1, 1),
                      second: dt.datetime | None = None) -> DataFrame:
    """Build the warehouse, bring it up to date, and report what changed in each table."""
    stage = stage_of(spark, folder)
    built = Warehouse(spark, new_workspace(spark, "warehouse"))
    built.refresh(stage, first)
    return built.refresh(stage, second or stage_clock(stage))


def monthly_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per month, region, category and channel."""
    latest = latest_tables(spark, folder, [s.name for s in TABLES if s.name != "suppliers"])
    return warehouse.publish(warehouse.monthly_sales(warehouse.sales_facts(latest), latest), warehouse.MARTS, "monthly_sales")


def customer_value_mart(spark: SparkSession, folder: str) -> DataFrame:
    """What each customer bought and is worth."""
    latest = latest_tables(spark, folder, ["products", "customers", "orders", "order_items"])
    return warehouse.publish(warehouse.customer_value(latest), warehouse.MARTS, "customer_value")


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each cohort order again in each later month."""
    latest = latest_tables(spark, folder, ["orders"])
    return warehouse.publish(customers.retention(latest["orders"], stage_clock(stage_of(spark, folder))), warehouse.MARTS, "customer_retention")


def match_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each customer id."""
    return customers.match_customers(latest_tables(spark, folder, ["customers"])["customers"])


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue as it was known at the end of that and every later month."""
    stage = stage_of(spark, folder)
    return restatements.revenue_restatements(stage, stage_clock(stage))


def forecast_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Units each product will sell in the next four weeks, and how well the last four were predicted."""
    latest = latest_tables(spark, folder, ["products", "orders", "order_items"])
    return forecast.product_demand(latest, stage_clock(stage_of(spark, folder)))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs that share orders, for bundles and recommendations."""
    return warehouse.bought_together(latest_tables(spark, folder, ["order_items"])["order_items"])


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Days each product's stock lasts at the recent rate of sales."""
    latest = latest_tables(spark, folder, ["products", "orders", "order_items"])
    return warehouse.stock_cover(latest, stage_clock(stage_of(spark, folder)))


# -- current rows ------------------------------------------------------------------------------
def _current_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Merge the snapshot at the end of the recorded history, then the one at the stage clock."""
    spec = specs.spec_for(name)
    stage = stage_of(spark, folder)
    clock = stage_clock(stage)
    earlier = ledger_of(spark, folder).agg(F.max("file_modified")).first()[0] or clock
    path = f"{new_workspace(spark, f'current-{name}')}/current_{name}"
    exists = False
    for when in (as_timestamp(earlier), clock):
        snap = snapshots.snapshot(validated_table(stage, spec, when), spec.key, spec.column_names)
        current = snapshots.merge_snapshot(spark, path, snap, spec.key, exists=exists)
        exists = True
    return current


def current_orders_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _current_snapshot(spark, folder, "orders")


def current_customers_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _current_snapshot(spark, folder, "customers")


def raw_field_order(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Field names of a staged record table, in file order."""
    cols = spark.read.parquet(f"{folder}/raw_{name}.parquet").columns
    return [c for c in cols if c not in ("file_id", "line_no")]
