"""Load runs by the clock: every 30 minutes, whether or not a file arrived.

A stream of times drives the runs.  Live, the times come from a ticking clock (:func:`clock_ticks`); to replay a
stage, from the modification times of its files.  Each micro-batch says how far time has come, and every run
time up to there that has no run yet gets one.  A run takes what is pending in the stage as it stands then: new files,
files that earlier runs failed on, and files written anew under a known name.

Progress is one row per run in the store, written after the run's loads, ledger and log.  A stopped schedule therefore starts
again at the first run without a row; what that run had already loaded counts for it and is not loaded twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retail_staging import specs
from retail_staging.plans import monitoring
from retail_staging.plans.pipeline import scheduled_runs, slot_after, slot_not_before
from retail_staging.plans.store import StagingStore
from retail_staging.sources.stage import Stage
from retail_staging.streaming.stream import WINDOW_MINUTES, start_stream


def clock_ticks(spark: SparkSession) -> DataFrame:
    """A stream of the present time (``at``, UTC) that needs no input."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    return ticks.select(F.convert_timezone(None, F.lit("UTC"), F.col("timestamp").cast("timestamp_ntz")).alias("at"))


def run_rows(ledger: DataFrame, versions: DataFrame, first: dt.datetime, last: dt.datetime, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """One row per run time from ``first`` to ``last``: files that arrived since the one before, and what the run did."""
    start, end = (F.lit(t).cast("timestamp_ntz") for t in (first, last))
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    times = ledger.sparkSession.range(1).select(F.explode(F.sequence(start, end, step)).alias("run_ts"))
    # whole microseconds, so that a file written just after a run time belongs to the next one
    late = F.pmod(F.timestamp_diff("MICROSECOND", F.col("modified_ts"), start), F.lit(minutes * 60_000_000))
    belongs = F.timestamp_add("MICROSECOND", late, F.col("modified_ts"))
    arrived = versions.where((F.col("modified_ts") > start - step) & (F.col("modified_ts") <= end)).groupBy(belongs.alias("run_ts")).agg(
        F.count("*").alias("arrived"))
    loaded = F.col("status") == specs.LOADED
    did = ledger.where(F.col("run_start_ts").between(start, end)).groupBy(F.col("run_start_ts").alias("run_ts")).agg(
        F.count("*").alias("files_tried"), F.count_if(loaded).alias("files_loaded"), F.sum("row_count").alias("rows_loaded"),
        F.max(F.when(~loaded, F.upper("table_name"))).alias("failed_table"))
    return times.join(arrived, "run_ts", "left").join(did, "run_ts", "left").na.fill(0).select(*specs.LOAD_RUN_SCHEMA.fieldNames())


def run_due(store: StagingStore, stage: Stage, first: dt.datetime, reached: dt.datetime, minutes: int = WINDOW_MINUTES, timed: bool = False) -> None:
    """Do every run from ``first`` to ``reached`` that has no row yet; a failed run does not stop the later ones."""
    done = store.load_runs().agg(F.max("run_ts")).first()[0]
    start = max(first, slot_after(done, minutes)) if done else first
    last = slot_not_before(reached, minutes)
    last = last if last == reached else last - dt.timedelta(minutes=minutes)
    if start > last:
        return
    scheduled_runs(store, stage, start, last, minutes, timed=timed)
    monitoring.complete_load_log(store, start, last)
    store.append_runs(run_rows(store.ledger(), stage.versions(), start, last, minutes))


def scheduled_loads(spark: SparkSession, times: DataFrame, stage: Stage, store: StagingStore, checkpoint: str, first: dt.datetime,
                    trigger: str | None = "30 minutes", minutes: int = WINDOW_MINUTES, timed: bool = True) -> StreamingQuery:
    """Keep the staging tables loaded by runs at whole multiples of ``minutes``, from ``first`` on.

    ``times`` is a stream with a column ``at``.  ``trigger=None`` runs until it is caught up.  With ``timed`` the
    ledger and the log get real finish times, else the run times.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        reached = batch.agg(F.max("at")).first()[0]
        if reached:
            run_due(store, stage, first, reached, minutes, timed)

    return start_stream(times, handle, checkpoint, trigger, "scheduled_loads")
