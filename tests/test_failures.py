"""What a failing load leaves behind: no work on later tables, no rows, and snapshots without rows."""

import time

import pytest
from pyspark.sql import functions as F

from retail_staging import specs
from retail_staging.plans import queries, snapshots
from retail_staging.sources.stage import DirectoryStage

# Made-up order records.
ROWS = ["1,10,2025-01-02,Entregue,Website,100.50,5.00", "2,11,2025-01-03,Enviado,Marketplace,20,0"]


class SlowOrders(DirectoryStage):
    """A stage whose order records take minutes to read."""

    def records(self, spec, files, files_count=None):
        rows = super().records(spec, files, files_count)
        if spec.name != "orders":
            return rows
        wait = F.udf(lambda order: time.sleep(150) or order)
        return rows.withColumn("order_id", wait("order_id"))


def test_a_merge_updates_inserts_and_removes_keys(spark, scratch):
    def rows(*pairs):
        return spark.createDataFrame(pairs, "order_id long, status string")

    path = f"{scratch}/current"
    for n, snapshot in enumerate([[(1, "a"), (2, "b"), (3, None)], [(2, "c"), (3, None), (4, "d")], [], [(5, "e")], [(5, "e")]]):
        merged = snapshots.merge_snapshot(spark, path, rows(*snapshot), "order_id", exists=n > 0)
        assert sorted(map(tuple, merged.collect())) == snapshot


@pytest.mark.parametrize("bad_version", [1, 2])
def test_snapshots_have_no_rows_when_the_load_fails(spark, data_dir, scratch, bad_version):
    """A made-up stage: two versions of one orders file, of which one cannot load."""
    folder, at = f"{scratch}/in", ["2024-01-01", "2025-01-01"]
    files = [(n, "orders.csv", 9, at[n - 1], f"c{n}") for n in (1, 2)]
    spark.createDataFrame(files, "file_id long, file_name string, file_size long, modified_ts string, checksum string").withColumn(
        "modified_ts", F.col("modified_ts").cast("timestamp_ntz")).write.parquet(f"{folder}/stage_files.parquet")
    records = [(n, 2, "7", "1", "2023-13-01" if n == bad_version else "2023-12-01", "Entregue", "Website", "1", "1") for n in (1, 2)]
    for spec in specs.TABLES:
        schema = "file_id long, line_no long, " + ", ".join(f"{c} string" for c in spec.column_names)
        spark.createDataFrame(records if spec.name == "orders" else [], schema).write.parquet(f"{folder}/raw_{spec.name}.parquet")
    history = spark.createDataFrame([], specs.LEDGER_SCHEMA).unionByName(spark.createDataFrame(
        [("STG_ORDERS", "orders.csv", "c1")], "table_name string, file_name string, checksum string").withColumn(
        "file_modified", F.lit("2024-01-01").cast("timestamp_ntz")), allowMissingColumns=True)
    history.write.parquet(f"{folder}/load_ledger.parquet")
    assert queries.current_orders_snapshot(spark, folder).count() == (0 if bad_version == 2 else 1)
    assert queries.current_customers_snapshot(spark, folder).count() == 0
