"""Work that must not grow faster than the data: tasks, moved columns, repeated hashing and calls per file."""

import hashlib
from collections import Counter
from pathlib import Path

from retail_staging import specs
from retail_staging.plans import queries
from retail_staging.plans.loader import copy_into
from retail_staging.plans.store import StagingStore
from retail_staging.session import same_rows
from retail_staging.sources.stage import DirectoryStage
from stage_helpers import orders_csv, write_file


def test_the_warehouse_moves_no_lineage(spark, data_dir):
    latest = queries.latest_tables(spark, f"{data_dir}/sf0.001", ["products"])["products"]
    assert sorted(latest.columns) == sorted(specs.PRODUCTS.column_names) and latest.count() > 0


def test_same_rows_counts_repeats_and_nulls(spark):
    def rows(*values):
        return spark.createDataFrame([(v, "x") for v in values], "a long, b string")

    assert same_rows(rows(1, None, 1), rows(1, 1, None)) and same_rows(rows(), rows())
    assert not same_rows(rows(1, 1, 2), rows(1, 2, 2)) and not same_rows(rows(1), rows(None)) and not same_rows(rows(), rows(1))


def test_publishing_asks_once_for_all_files(spark, scratch):
    for n in range(3):
        write_file(f"{scratch}/stage", f"orders.csv.{n}", orders_csv([f"{n},10,2025-01-02,Entregue,Website,100.50,5.00"]))
    store = StagingStore(spark, f"{scratch}/warehouse")
    store.create()
    files, calls = store._fs, Counter()

    class Counted:
        def __getattr__(self, name):
            calls[name] += 1
            return getattr(files, name)

    store._fs = Counted()
    copy_into(store, DirectoryStage(spark, f"{scratch}/stage"), specs.ORDERS, "2030-03-01")
    assert calls["rename"] == 3 and calls["exists"] == 0
    assert store.read_table(specs.ORDERS).count() == 3
