"""Scheduled runs: with and without arrivals, after failures, restarts and overwritten files, and on the real clock."""

import datetime as dt
import time

import pytest
from retail_staging.plans.loader import now
from retail_staging.plans.store import StagingStore
from retail_staging.sources.stage import DirectoryStage
from stage_helpers import orders_csv, write_file

HALF_HOUR = dt.timedelta(minutes=30)
# Made-up order records.
GOOD = ["1,10,2025-01-02,Entregue,Website,100.50,5.00", "2,11,2025-01-03,Enviado,Marketplace,20,0"]


def new_store(spark, path):
    store = StagingStore(spark, path)
    store.create()
    return store


def tick(spark, folder, *times):
    """Say in the stream read from ``folder`` that these times have come."""
    spark.createDataFrame([(t,) for t in times], "at timestamp_ntz").coalesce(1).write.mode("append").parquet(folder)


def runs(store):
    return sorted(map(tuple, store.load_runs().collect()))


def test_times_do_not_depend_on_the_session_zone(spark, scratch):
    write_file(f"{scratch}/stage", "orders.csv", orders_csv(GOOD))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        modified = DirectoryStage(spark, f"{scratch}/stage").versions().first().modified_ts
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert abs(modified - now()) < dt.timedelta(minutes=5)
