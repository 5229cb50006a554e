"""Load state across runs on a real stage folder: reruns, new and changed files, failures."""

import pytest
from pyspark.sql import functions as F

from retail_staging import specs
from retail_staging.plans.loader import LoadFailed, copy_into
from retail_staging.plans.store import StagingStore
from retail_staging.sources.stage import DirectoryStage
from stage_helpers import lookup_files, orders_csv, write_file

# Made-up order records.
GOOD = ["1,10,2025-01-02,Entregue,Website,100.50,5.00", "2,11,2025-01-03,Enviado,Marketplace,20,0"]
MORE = ["3,12,2025-02-01,Entregue,Website,7.25,1.5"]
BAD = ["4,13,2024-02-30,Entregue,Website,1,1"]


def setup(spark, scratch):
    stage_dir = f"{scratch}/stage"
    store = StagingStore(spark, f"{scratch}/warehouse")
    store.create()
    return stage_dir, DirectoryStage(spark, stage_dir), store


def orders(store):
    return store.read_table(specs.ORDERS)


def test_rerun_and_identical_upload_add_nothing(spark, scratch):
    stage_dir, stage, store = setup(spark, scratch)
    write_file(stage_dir, "orders.csv", orders_csv(GOOD))
    first = copy_into(store, stage, specs.ORDERS, "2030-03-01")
    assert [r.status for r in first.collect()] == ["LOADED"]
    assert copy_into(store, stage, specs.ORDERS, "2030-03-02").count() == 0
    write_file(stage_dir, "orders.csv", orders_csv(GOOD))
    assert copy_into(store, stage, specs.ORDERS, "2030-03-03").count() == 0
    assert orders(store).count() == 2
    assert store.ledger().count() == 1


def test_new_file_loads_alone_and_other_names_are_ignored(spark, scratch):
    stage_dir, stage, store = setup(spark, scratch)
    write_file(stage_dir, "orders.csv", orders_csv(GOOD))
    copy_into(store, stage, specs.ORDERS, "2030-03-01")
    write_file(stage_dir, "orders.csv.2", orders_csv(MORE))
    write_file(stage_dir, "orders_2.csv", orders_csv(MORE))
    out = copy_into(store, stage, specs.ORDERS, "2030-03-02").collect()
    assert [(r.file_name, r.rows_loaded) for r in out] == [("orders.csv.2", 1)]
    new = orders(store).where(F.col("stg_file_name") == "orders.csv.2").collect()
    assert [(r.order_id, r.stg_row_number) for r in new] == [(3, 1)]


def test_changed_file_is_appended_in_full(spark, scratch):
    stage_dir, stage, store = setup(spark, scratch)
    write_file(stage_dir, "orders.csv", orders_csv(GOOD))
    copy_into(store, stage, specs.ORDERS, "2030-03-01")
    write_file(stage_dir, "orders.csv", orders_csv(GOOD + MORE))
    copy_into(store, stage, specs.ORDERS, "2030-03-02")
    assert orders(store).count() == 5
    assert orders(store).where("order_id = 1").count() == 2


def test_one_bad_row_fails_both_new_files_until_fixed(spark, scratch):
    stage_dir, stage, store = setup(spark, scratch)
    write_file(stage_dir, "orders.csv", orders_csv(GOOD))
    write_file(stage_dir, "orders.csv.2", orders_csv(MORE + BAD))
    with pytest.raises(LoadFailed):
        copy_into(store, stage, specs.ORDERS, "2030-03-01")
    assert orders(store).count() == 0
    ledger = {r.file_name: (r.status, r.row_count, r.row_parsed) for r in store.ledger().collect()}
    assert ledger == {"orders.csv": ("LOAD_FAILED", 0, 2), "orders.csv.2": ("LOAD_FAILED", 0, 2)}
    bad = [r for r in store.ledger().collect() if r.file_name == "orders.csv.2"][0]
    assert "2024-02-30" in bad.first_error_message and "row 2" in bad.first_error_message
    write_file(stage_dir, "orders.csv.2", orders_csv(MORE))
    out = copy_into(store, stage, specs.ORDERS, "2030-03-02").collect()
    assert sorted((r.file_name, r.status) for r in out) == [("orders.csv", "LOADED"), ("orders.csv.2", "LOADED")]
    assert orders(store).count() == 3


def test_header_only_file_gets_a_ledger_row(spark, scratch):
    stage_dir, stage, store = setup(spark, scratch)
    write_file(stage_dir, "orders.csv.h", orders_csv([]))
    out = copy_into(store, stage, specs.ORDERS, "2030-03-01").collect()
    assert [(r.status, r.rows_parsed, r.rows_loaded) for r in out] == [("LOADED", 0, 0)]
    assert store.ledger().count() == 1


def test_crash_between_publish_and_ledger_leaves_no_duplicates(spark, scratch):
    stage_dir, stage, store = setup(spark, scratch)
    write_file(stage_dir, "orders.csv", orders_csv(GOOD + MORE))

    class Stop(RuntimeError):
        pass

    def stop(spec):
        raise Stop()

    with pytest.raises(Stop):
        copy_into(store, stage, specs.ORDERS, "2030-03-01", on_published=stop)
    assert orders(store).count() == 3
    assert store.ledger().count() == 0
    copy_into(store, stage, specs.ORDERS, "2030-03-01")
    assert orders(store).count() == 3
    assert store.ledger().count() == 1


def test_reset_forgets_loaded_files(spark, scratch):
    stage_dir, stage, store = setup(spark, scratch)
    write_file(stage_dir, "orders.csv", orders_csv(GOOD))
    lookup_files(stage_dir)
    copy_into(store, stage, specs.ORDERS, "2030-03-01")
    copy_into(store, stage, specs.REGIONS, "2030-03-01")
    store.create([specs.ORDERS], replace=True)
    assert orders(store).count() == 0
    assert store.ledger().where("table_name = 'STG_ORDERS'").count() == 0
    assert store.ledger().where("table_name = 'STG_REGIONS'").count() == 1
    copy_into(store, stage, specs.ORDERS, "2030-03-02")
    assert orders(store).count() == 2
    assert store.read_table(specs.REGIONS).count() == 2
