"""Customer periods and revenue ranks against rows written out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from retail_staging.plans import warehouse
from retail_staging.sources.stage import DirectoryStage
from stage_helpers import write_file

HEADER = ("customer_id,first_name,last_name,email,phone,birth_date,gender,city,state,region_id,"
          "registration_date,customer_segment\n")


def customer(key, city, region="1"):
    """A staged customer, made up for the test."""
    return f"{key},Ana,Lima,a@x.example,1,1990-01-01,F,{city},SP,{region},2020-01-01,Ouro\n"


def test_customer_periods(spark, tmp_path):
    folder = str(tmp_path / "stage")
    write_file(folder, "customers.csv.1", HEADER + customer(1, "Old") + customer(1, "Rio") + customer(2, ""))
    write_file(folder, "customers.csv.2", HEADER + customer(1, "Rio") + customer(2, ""))
    write_file(folder, "customers.csv.3", HEADER + customer(1, "Bad", region="x") + customer(2, "Bad"))
    write_file(folder, "customers.csv.4", HEADER + customer(2, "Natal") + customer("", "Nobody"))
    write_file(folder, "customers.csv.5", HEADER + customer(1, "Rio") + customer(2, ""))
    history = warehouse.customer_history(DirectoryStage(spark, folder), dt.datetime(2100, 1, 1))
    rows = history.orderBy("customer_id", "period").collect()
    assert [(r.customer_id, r.period, r.city, r.is_current) for r in rows] == [
        (1, 1, "Rio", True), (2, 1, None, False), (2, 2, "Natal", False), (2, 3, None, True)]
    assert [r.valid_to for r in rows] == [None, rows[2].valid_from, rows[3].valid_from, None]
    stage = DirectoryStage(spark, folder)
    for version in stage.versions().collect():  # a later run goes on from the history as it was then
        earlier = warehouse.customer_history(stage, version.modified_ts)
        gone_on = warehouse.customer_history(stage, dt.datetime(2100, 1, 1), earlier, version.modified_ts)
        assert gone_on.orderBy("customer_id", "period").collect() == rows


def test_ranks_share_places(spark):
    values = spark.range(300).select((F.col("id") % 7).alias("v"))
    held = [r.v for r in values.collect()]
    assert {r.v: r["rank"] for r in warehouse.ranks(values, "v").collect()} == {
        v: 1 + sum(other > v for other in held) for v in set(held)}


def test_a_later_run_replaces_a_named_table(spark):
    for rows in (5, 3):
        assert warehouse.publish(spark.range(rows), "dw_test", "numbers").count() == rows
        assert spark.table("dw_test.numbers").count() == rows
    spark.sql("DROP SCHEMA dw_test CASCADE")
