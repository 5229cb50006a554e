"""Which staged files a table still has to load.

A file version is loaded into table ``X`` when the ledger has a ``LOADED`` row
for ``STG_X`` with the same file name and checksum.  Pending for ``X`` at clock
``T`` are the current versions named ``X.csv*`` that are not loaded, so a rerun
adds nothing, identical bytes uploaded again are skipped, and a changed file
under a known name loads again in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_staging import specs
from retail_staging.sources.stage import current_versions, table_of_file


def ledger_state(ledger: DataFrame) -> DataFrame:
    """Per (table, file name, checksum): whether it was ever loaded, and ever failed."""
    return ledger.groupBy(F.upper("table_name").alias("_table"), "file_name", "checksum").agg(
        F.max(F.when(F.col("status") == specs.LOADED, True).otherwise(False)).alias("_loaded"),
        F.max(F.when(F.col("status") == specs.LOAD_FAILED, True).otherwise(False)).alias("_failed"),
    )


def pending_files(versions: DataFrame, ledger: DataFrame, clock, tables=specs.TABLES) -> DataFrame:
    """Pending file versions of ``tables`` at ``clock``, with the reason they are pending.

    Columns: ``table`` (short name), ``table_name`` (``stg_x``), file_id,
    file_name, file_size, modified_ts, checksum and ``reason``: ``retry`` when
    this name and checksum only failed before, ``changed`` when the table
    loaded this name with another checksum, else ``new``.
    """
    names = [s.name for s in tables]
    current = current_versions(versions, clock).withColumn("table", table_of_file(F.col("file_name")))
    current = current.where(F.col("table").isin(*names)).withColumn(
        "_table", F.concat(F.lit("STG_"), F.upper("table"))
    )
    state = ledger_state(ledger)
    loaded_names = (
        state.where("_loaded").select("_table", "file_name").distinct().withColumn("_name_loaded", F.lit(True))
    )
    joined = current.join(state, ["_table", "file_name", "checksum"], "left").join(
        loaded_names, ["_table", "file_name"], "left"
    )
    pending = joined.where(~F.coalesce(F.col("_loaded"), F.lit(False)))
    reason = (
        F.when(F.coalesce(F.col("_failed"), F.lit(False)), F.lit("retry"))
        .when(F.coalesce(F.col("_name_loaded"), F.lit(False)), F.lit("changed"))
        .otherwise(F.lit("new"))
    )
    return pending.select(
        "table",
        F.concat(F.lit("stg_"), F.col("table")).alias("table_name"),
        "file_id", "file_name", "file_size", "modified_ts", "checksum",
        reason.alias("reason"),
    )
