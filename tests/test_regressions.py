"""Inputs that once lost rows: odd file names, equal run times, tables in many files, late fractions of a second."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retail_staging import session, specs
from retail_staging.functions import convert
from retail_staging.plans import monitoring, queries, snapshots, stage_reports
from retail_staging.plans.loader import copy_into
from retail_staging.plans.store import StagingStore
from retail_staging.sources.stage import DirectoryStage
from stage_helpers import orders_csv, write_file

# Made-up order records.
ROWS = ["1,10,2025-01-02,Entregue,Website,100.50,5.00", "2,11,2025-01-03,Enviado,Marketplace,20,0"]


def at(day, hour=0, minute=0):
    return dt.datetime(2025, 1, day, hour, minute)


def test_files_with_special_names_load_every_record(spark, scratch):
    names = ["orders.csv (1)", "orders.csv%20x", "orders.csv+a b", "orders.csv[1]", "orders.csv{é}"]
    for name in names:
        write_file(f"{scratch}/stage", name, orders_csv(ROWS))
    store = StagingStore(spark, f"{scratch}/warehouse")
    store.create()
    copy_into(store, DirectoryStage(spark, f"{scratch}/stage"), specs.ORDERS, "2030-03-01")
    loaded = {r.stg_file_name: r["count"] for r in store.read_table(specs.ORDERS).groupBy("stg_file_name").count().collect()}
    assert loaded == dict.fromkeys(names, 2)


@pytest.mark.parametrize("pattern, text", [(convert.NUMBER_PATTERN, "12"), (convert.DATE_SHAPE, "2025-01-02")])
def test_a_final_line_break_is_not_part_of_a_value(spark, pattern, text):
    rows = spark.createDataFrame([(text,), (text + "\n",)], "t string").select(F.col("t").rlike(pattern).alias("ok")).collect()
    assert [r.ok for r in rows] == [True, False]


def test_an_empty_snapshot_is_an_empty_table(spark, scratch):
    rows = spark.createDataFrame([], "order_id long, status string")
    assert snapshots.merge_snapshot(spark, f"{scratch}/current", rows, "order_id", exists=False).collect() == []


def test_load_throughput(spark):
    key = "table_name string, file_name string, checksum string, run_start_ts timestamp_ntz"
    ledger = spark.createDataFrame([
        ("A", "f", "1", at(1), at(1, 0, 2), "LOADED", 60, 600), ("A", "g", "2", at(1), at(1, 0, 1), "LOADED", 60, 600),
        ("A", "h", "3", at(1), at(1, 5), "LOAD_FAILED", 9, 9), ("B", "f", "1", at(1), at(1), "LOADED", 5, 5), ("C", "f", "1", at(1), at(1), "LOADED", 5, 5),
    ], f"{key}, load_time timestamp_ntz, status string, row_count long, file_size long")
    starts = spark.createDataFrame([("A", "f", "1", at(1), at(1)), ("A", "h", "3", at(1), at(1)), ("C", "f", "1", at(1), at(1))], f"{key}, started_ts timestamp_ntz")
    rows = monitoring.load_throughput(ledger, starts).orderBy("table_name").collect()
    assert [tuple(r) for r in rows] == [
        ("A", at(1), 2, 120, 1200, 120.0, 1.0, 10.0), ("B", at(1), 1, 5, 5, None, None, None), ("C", at(1), 1, 5, 5, 0.0, None, None)]


def test_stage_arrival_gaps(spark):
    files = [("orders.csv", at(1)), ("orders.csv.2", at(3)), ("orders.csv", at(5)), ("orders.csv", at(9)), ("regions.csv", at(2)), ("orders_1.csv", at(4))]
    versions = spark.createDataFrame(files, "file_name string, modified_ts timestamp_ntz")
    found = {r.table_name: tuple(r)[1:] for r in stage_reports.stage_arrival_gaps(versions, at(6)).collect()}
    assert len(found) == 7
    assert found["stg_orders"] == (3, at(1), at(3), 48.0, 24.0)
    assert found["stg_regions"] == (1, at(2), at(6), 96.0, 96.0)
    assert found["stg_products"] == (0, None, None, None, None)


def test_arrival_gaps_within_and_across_days(spark):
    day, hours = at(1), [0, 1, 12, 13, 24, 35, 36, 47, 60, 60]  # 11 hours lie within a day and 13 across two
    versions = spark.createDataFrame([("orders.csv", day + dt.timedelta(hours=h)) for h in hours], "file_name string, modified_ts timestamp_ntz")
    for end, start, until in ((47, 1, 12), (60, 47, 60), (73, 47, 60), (74, 60, 74)):
        found = stage_reports.stage_arrival_gaps(versions, day + dt.timedelta(hours=end)).where("table_name = 'stg_orders'").first()
        assert (found.gap_start, found.gap_end) == (day + dt.timedelta(hours=start), day + dt.timedelta(hours=until))
        assert found.versions == sum(h <= end for h in hours) and found.gap_hours == until - start


def test_broad_tables_are_not_broadcast(spark, monkeypatch):
    rows = spark.range(30).selectExpr("id", "repeat('x', 100) as text")
    monkeypatch.setattr(session, "BROADCAST_ALWAYS_ROWS", 10)
    for limit, broadcast in ((1 << 20, True), (1000, False)):
        monkeypatch.setattr(session, "BROADCAST_MAX_BYTES", limit)
        joined = session.sized_join(spark.range(50), rows, ["id"])
        assert joined.count() == 30
        assert ("strategy=broadcast" in joined._jdf.queryExecution().analyzed().toString()) == broadcast
