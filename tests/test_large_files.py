"""Large files: read by many tasks, digested without holding them, and exported in several files."""

from random import Random

import pytest
from pyspark.sql import functions as F

from retail_staging import specs
from retail_staging.plans.loader import copy_into
from retail_staging.plans.store import StagingStore
from retail_staging.sources import  stage as stages
from retail_staging.sources.stage import DirectoryStage
from retail_staging.specs import TEXT, Column, TableSpec
from stage_helpers import orders_csv, write_file

THREE = TableSpec("things", (Column("a", TEXT), Column("b", TEXT), Column("c", TEXT)))
# Made-up order records.
ROWS = [f"{n},10,2025-01-02,Entregue,Website,{n}.50,5" for n in range(1, 60)]


@pytest.fixture()
def small_splits(spark):
    """Files are read in pieces of 300 bytes."""
    kept = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0b")
    yield
    for name, value in kept.items():
        spark.conf.set(name, value)


def test_large_files_load_in_splits_and_only_once(spark, scratch, monkeypatch, small_splits):
    monkeypatch.setattr(stages, "MAX_DIGEST_BYTES", 500)
    monkeypatch.setattr(stages, "SPLIT_BYTES", 500)
    folder = f"{scratch}/stage"
    store = StagingStore(spark, f"{scratch}/warehouse")
    store.create()
    write_file(folder, "orders.csv", orders_csv(ROWS))
    write_file(folder, "orders.csv.2", orders_csv(ROWS[:2]))
    write_file(folder, "orders.csv.3.gz", orders_csv(ROWS), gz=True)
    stage = DirectoryStage(spark, folder)
    assert sorted(r.rows_loaded for r in copy_into(store, stage, specs.ORDERS, "2030-01-01").collect()) == [2, 59, 59]
    write_file(folder, "orders.csv", orders_csv(ROWS))  # the same bytes again
    assert copy_into(store, stage, specs.ORDERS, "2030-01-02").count() == 0
    write_file(folder, "orders.csv", orders_csv(ROWS[::-1]))  # the same lines in another order
    assert copy_into(store, stage, specs.ORDERS, "2030-01-03").count() == 1
    loaded = store.read_table(specs.ORDERS).where("stg_file_name = 'orders.csv'")
    assert loaded.where(F.col("stg_row_number") == F.col("order_id")).count() == 59 + 1
