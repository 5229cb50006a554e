"""Reports over the stage: what is staged, what each load reads, what it rejects.

They aggregate file versions (small) with per-file record counts computed by a
grouped count over the staged records, so no record-level shuffle is needed
beyond partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_staging import specs
from retail_staging.operators.typed import bad_fields, check_records, file_report
from retail_staging.sources.stage import Stage, TableStage, current_versions, table_of_file
from retail_staging.session import sized_join
from retail_staging.specs import TABLES, TableSpec


def list_stage(stage: Stage, clock=None) -> DataFrame:
    """The stage at ``clock``: one row per file name with its current version."""
    return current_versions(stage.versions(), clock).select(
        "file_name", "file_id", "file_size", "modified_ts", "checksum"
    )


def record_counts(stage: Stage, tables=TABLES) -> DataFrame:
    """``file_id, table, records`` over every table's staged records."""
    parts = [stage.record_counts(s).withColumn("table", F.lit(s.name)) for s in tables]
    return reduce(DataFrame.unionByName, parts)


def total_record_counts(stage: Stage, tables=TABLES) -> DataFrame:
    """``file_id, records`` summed across all tables."""
    return record_counts(stage, tables).groupBy("file_id").agg(F.sum("records").cast("long").alias("records"))


def scan_stage_prefix(stage: Stage, clock=None) -> DataFrame:
    """Per current file that a table's prefix matches: table, compression and record count."""
    current = list_stage(stage, clock).withColumn("table", table_of_file(F.col("file_name")))
    matched = current.where(F.col("table").isNotNull())
    counts = record_counts(stage)
    return matched.join(counts, ["file_id", "table"], "left").select(
        F.concat(F.lit("stg_"), F.col("table")).alias("table_name"),
        "file_name", "file_id",
        F.col("file_name").endswith(".gz").alias("compressed"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
    )


def ignored_stage_files(stage: Stage, clock=None) -> DataFrame:
    """Current files whose names match no table prefix, with their records across all tables."""
    current = list_stage(stage, clock).where(table_of_file(F.col("file_name")).isNull())
    counts = total_record_counts(stage)
    return current.join(counts, "file_id", "left").select(
        "file_name", "file_id", "file_size", "modified_ts",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
    )


def daily_stage_volume(stage: Stage) -> DataFrame:
    """Per table (or ``none``) and arrival day: versions, bytes and records staged."""
    table = table_of_file(F.col("file_name"))
    versions = stage.versions().select(
        "file_id", "file_size",
        F.coalesce(F.concat(F.lit("stg_"), table), F.lit("none")).alias("table_name"),
        F.to_date("modified_ts").alias("day"),
    )
    counts = total_record_counts(stage)
    return versions.join(counts, "file_id", "left").groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("file_size").cast("long").alias("bytes"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
    )


def repeated_uploads(versions: DataFrame) -> DataFrame:
    """Checksums held by two or more versions: names, times and bytes."""
    return versions.groupBy("checksum").agg(
        F.count(F.lit(1)).alias("versions"),
        F.array_sort(F.collect_set("file_name")).alias("names"),
        F.min("modified_ts").alias("first_modified"),
        F.max("modified_ts").alias("last_modified"),
        F.sum("file_size").cast("long").alias("total_bytes"),
    ).where(F.col("versions") >= 2)


def changed_file_versions(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """File names written more than once: versions, distinct contents, contents loaded."""
    per_name = versions.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("checksum").alias("checksums"),
        F.min("modified_ts").alias("first_modified"),
        F.max("modified_ts").alias("last_modified"),
    ).where(F.col("versions") >= 2)
    loaded = ledger.where(F.col("status") == specs.LOADED).groupBy("file_name").agg(
        F.countDistinct("checksum").alias("loaded_checksums")
    )
    return per_name.join(loaded, "file_name", "left").select(
        "file_name", "versions", "checksums", "first_modified", "last_modified",
        F.coalesce("loaded_checksums", F.lit(0)).cast("long").alias("loaded_checksums"),
        (F.coalesce("loaded_checksums", F.lit(0)) > 1).alias("reloaded"),
    )


def ledger_versions(versions: DataFrame) -> DataFrame:
    """Per (file name, checksum): the version with the smallest file id (equal bytes)."""
    return versions.groupBy("file_name", "checksum").agg(F.min("file_id").alias("file_id"))


def reconcile_ledger_counts(stage: Stage, ledger: DataFrame) -> DataFrame:
    """Each successful ledger entry's row count against the staged file's records."""
    loaded = ledger.where(F.col("status") == specs.LOADED).withColumn(
        "table", F.lower(F.regexp_replace("table_name", "^(?i)STG_", ""))
    )
    versions = ledger_versions(stage.versions())
    counts = record_counts(stage)
    joined = loaded.join(versions, ["file_name", "checksum"], "left").join(counts, ["file_id", "table"], "left")
    staged = F.when(F.col("file_id").isNotNull(), F.coalesce("records", F.lit(0)))
    return joined.select(
        "table_name", "file_name", "checksum", "run_start_ts", "row_count",
        staged.cast("long").alias("staged_records"),
        F.coalesce(F.col("row_count") == staged, F.lit(False)).alias("matches"),
    )


def _prefixed_versions(stage: Stage, spec: TableSpec) -> DataFrame:
    return stage.versions().where(F.col("file_name").startswith(spec.prefix))


def load_error_report(stage: Stage, tables=TABLES) -> DataFrame:
    """Per staged version of each table: rows parsed, bad rows and the first bad field."""
    parts = []
    for spec in tables:
        files = _prefixed_versions(stage, spec)
        recs = stage.records(spec, files)
        checked = check_records(recs, spec, keep=["file_id", "stg_row_number"])
        report = file_report(checked)
        parts.append(
            files.join(report, "file_id", "left").select(
                "file_id",
                F.lit(spec.table).alias("table_name"),
                "file_name",
                F.coalesce("rows_parsed", F.lit(0)).cast("long").alias("rows_parsed"),
                F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"),
                F.col("first_bad_row").cast("long").alias("first_bad_row"),
                "first_bad_column",
                F.when(F.coalesce("bad_rows", F.lit(0)) == 0, F.lit(specs.LOADED))
                .otherwise(F.lit(specs.LOAD_FAILED)).alias("status"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def bad_value_report(stage: Stage, tables=TABLES) -> DataFrame:
    """Every field of every staged version that would fail its table's load, with the reason."""
    parts = []
    for spec in tables:
        files = _prefixed_versions(stage, spec)
        recs = stage.records(spec, files)
        bad = bad_fields(recs, spec, keep=["file_id", "stg_row_number"])
        parts.append(
            bad.join(files.select("file_id", "file_name"), "file_id").select(
                "file_id", "file_name", F.lit(spec.table).alias("table_name"),
                "stg_row_number", "column_name", "raw_value", "reason",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def bad_values_by_reason(stage: Stage, tables=TABLES) -> DataFrame:
    """Per table, month of arrival and reason: bad fields, the records and files that hold them, and all files.

    Fields are counted per record, then per file, then per month, so nothing is counted as distinct in one group.
    """
    month = F.trunc("modified_ts", "month").alias("month")
    versions = reduce(DataFrame.unionByName, [
        _prefixed_versions(stage, spec).select("file_id", F.lit(spec.table).alias("table_name"), month) for spec in tables])
    arrived = versions.groupBy("table_name", "month").agg(F.count("*").alias("files"))
    per_record = bad_value_report(stage, tables).groupBy("table_name", "file_id", "stg_row_number", "reason").agg(F.count("*").alias("fields"))
    per_file = per_record.groupBy("table_name", "file_id", "reason").agg(F.sum("fields").alias("fields"), F.count("*").alias("records"))
    per_month = per_file.join(versions, ["table_name", "file_id"]).groupBy("table_name", "month", "reason").agg(
        F.sum("fields").alias("bad_fields"), F.sum("records").alias("bad_records"), F.count("*").alias("bad_files"))
    return per_month.join(arrived, ["table_name", "month"]).select(
        "table_name", "month", "reason", "bad_fields", "bad_records", "bad_files", "files")


def late_order_arrivals(stage: TableStage, clock=None, threshold_days: int = 7) -> DataFrame:
    """Per current orders file: records, dated records, late and future-dated ones."""
    spec = specs.ORDERS
    files = current_versions(stage.versions(), clock).where(F.col("file_name").startswith(spec.prefix))
    raw = stage.raw(spec).select("file_id", "order_date")
    text = F.when(~F.col("order_date").isin(*specs.NULL_TOKENS), F.col("order_date"))
    date = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, specs.DATE_PATTERN))
    recs = raw.select("file_id", date.alias("_d"))
    joined = sized_join(recs, files.select("file_id", "modified_ts"), ["file_id"])
    lateness = F.datediff(F.to_date("modified_ts"), F.col("_d"))
    per = joined.withColumn("_late", lateness).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("_d").alias("dated"),
        F.count_if(F.col("_late") > threshold_days).alias("late"),
        F.max("_late").alias("max_lateness"),
        F.count_if(F.col("_late") < 0).alias("future"),
    )
    return files.join(per, "file_id", "left").select(
        "file_name",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("dated", F.lit(0)).cast("long").alias("dated"),
        F.coalesce("late", F.lit(0)).cast("long").alias("late"),
        F.col("max_lateness").cast("int").alias("max_lateness"),
        F.coalesce("future", F.lit(0)).cast("long").alias("future"),
    )


def stage_arrival_gaps(versions: DataFrame, clock) -> DataFrame:
    """Per staging table: its longest gap between arrivals up to ``clock``, and the silence since the last one."""
    clock = F.lit(clock).cast("timestamp_ntz")

    def micros(time: Column) -> Column:
        return F.unix_micros(time.cast("timestamp"))

    def gap(start: Column, end: Column) -> Column:
        """A gap that compares by its length, then the earlier one first."""
        return F.struct((micros(end) - micros(start)).alias("us"), (-micros(start)).alias("earlier"), start.alias("start"), end.alias("end"))

    # gaps within a day first, so that a table's days are sorted in one task, not its files
    seen = versions.where(F.col("modified_ts") <= clock).select(
        table_of_file(F.col("file_name")).alias("name"), F.to_date("modified_ts").alias("day"), "modified_ts").where("name is not null")
    following = F.lead("modified_ts").over(Window.partitionBy("name", "day").orderBy("modified_ts"))
    within = F.when(F.col("following").isNotNull(), gap(F.col("modified_ts"), F.col("following")))
    days = seen.withColumn("following", following).groupBy("name", "day").agg(
        F.count("*").alias("versions"), F.min("modified_ts").alias("first"), F.max("modified_ts").alias("last"), F.max(within).alias("within"))
    next_day = F.coalesce(F.lead("first").over(Window.partitionBy("name").orderBy("day")), clock)
    found = days.withColumn("after", gap(F.col("last"), next_day)).groupBy("name").agg(
        F.sum("versions").alias("versions"), F.max(F.greatest("within", "after")).alias("gap"),
        ((micros(clock) - micros(F.max("last"))) / 3.6e9).alias("silent_hours"))
    tables = versions.sparkSession.createDataFrame([(t.name, t.table) for t in specs.TABLES], "name string, table_name string")
    return tables.join(found, "name", "left").select(
        "table_name", F.coalesce("versions", F.lit(0)).cast("long").alias("versions"), F.col("gap.start").alias("gap_start"),
        F.col("gap.end").alias("gap_end"), (F.col("gap.us") / 3.6e9).alias("gap_hours"), "silent_hours")
