"""The warehouse on top of the staging tables: dimensions, sales facts, customer history and marts.

Facts and marts read the latest copy of every key (see :func:`quality.latest_copies`), passed in as
``latest``: table name -> DataFrame.  ``publish`` writes a result as a named table; a later run replaces the
table's rows and never appends copies.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_staging import specs
from retail_staging.plans.loader import staged_rows, validated_table
from retail_staging.plans.quality import latest_copies
from retail_staging.session import materialize, new_workspace, sized_join, stored
from retail_staging.sources.stage import Stage

#: Schemas of the warehouse core and of the marts.
CORE, MARTS = "dw_core", "dw_marts"
#: Days of sales that the stock report looks back on.
SALES_DAYS = 90


def publish(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Write ``df`` to a new folder, point the table ``schema.name`` at it, and return what was written."""
    spark = df.sparkSession
    folder = new_workspace(spark, schema)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{folder}'")
    path = f"{folder}/{name}"
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"{schema}.{name}")
    return spark.read.schema(df.schema).parquet(path)


def latest_tables(stage: Stage, clock: dt.datetime, names: list[str]) -> dict[str, DataFrame]:
    """The latest copy of every key of the staging tables ``names`` at ``clock``, stored once for all who read it.

    Only source columns are kept, so that a row's lineage isn't sorted and moved with it.
    """

    def latest(name: str) -> DataFrame:
        spec = specs.spec_for(name)
        return stored(latest_copies(validated_table(stage, spec, clock), spec.key, columns=spec.column_names))

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(names, pool.map(latest, names)))


# -- core --------------------------------------------------------------------------------------
def dimensions(latest: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Customer, product, region and date dimensions, one row per key."""

    def columns(name: str) -> DataFrame:
        return latest[name].select(*specs.spec_for(name).column_names)

    products = columns("products").join(
        columns("categories").select("category_id", "category_name"), "category_id", "left").join(
        columns("suppliers").select("supplier_id", "supplier_name"), "supplier_id", "left")
    day = F.col("order_date")
    dates = latest["orders"].select("order_date").where(day.isNotNull()).distinct().select(
        "order_date", F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"), F.weekday(day).alias("weekday"))
    return {"dim_customer": columns("customers"), "dim_product": products, "dim_region": columns("regions"), "dim_date": dates}


def sales_facts(latest: dict[str, DataFrame]) -> DataFrame:
    """One row per order line with the keys of its dimensions and its margin; unknown parents leave nulls."""
    customers = latest["customers"].select("customer_id", "region_id", "customer_segment")
    orders = latest["orders"].select("order_id", "customer_id", "order_date", "channel").join(customers, "customer_id", "left")
    products = latest["products"].select("product_id", "category_id", "supplier_id", "cost")
    margin = F.col("total_price") - F.col("quantity").cast("decimal(19,0)") * F.col("cost")
    lines = latest["order_items"].join(orders, "order_id", "left").join(products, "product_id", "left")
    return lines.select(
        "item_id", "order_id", "product_id", "customer_id", "order_date", "channel", "region_id", "customer_segment",
        "category_id", "supplier_id", "quantity", "total_price", "cost", margin.cast("decimal(38,2)").alias("margin"))


def customer_history(stage: Stage, clock: dt.datetime, history: DataFrame | None = None, since: dt.datetime | None = None) -> DataFrame:
    """One row per customer and period in which the staged data stayed the same.

    Every version of the customers file up to ``clock`` that loads without a bad field states its customers,
    each by its last record.  A period starts where a statement differs from the one before.  With an earlier
    ``history``, which holds the versions up to ``since``, only later versions are read: they close open periods and begin new ones.
    """
    spec = specs.CUSTOMERS
    written = F.col("modified_ts")
    wanted = F.col("file_name").startswith(spec.prefix) & (written <= F.lit(clock).cast("timestamp_ntz"))
    if history is not None:
        wanted &= written > F.lit(since).cast("timestamp_ntz")
    files = materialize(stage.versions().where(wanted))
    rows = stored(staged_rows(stage, spec, files, files.count()).drop("_bad_column", "_bad_value", "_bad_reason"))
    bad = rows.where("_bad").select("file_id").distinct()
    values = [c for c in spec.column_names if c != spec.key]
    stated = rows.join(bad, "file_id", "left_anti").where(F.col(spec.key).isNotNull()).groupBy(spec.key, "file_id").agg(
        F.max_by(F.struct(*values), "stg_row_number").alias("said")).join(files.select("file_id", "modified_ts"), "file_id")
    order = ["modified_ts", "file_id"]
    stated = stated.select(spec.key, *order, "said", F.lit(1).cast("long").alias("_from"))
    if history is not None:
        # an open period goes on from its place in the order, before all later versions
        stated = stated.unionByName(history.where("is_current").select(
            spec.key, F.col("valid_from").alias("modified_ts"), F.lit(None).cast("long").alias("file_id"), F.struct(*values).alias("said"),
            F.col("period").alias("_from")))
    in_time = Window.partitionBy(spec.key).orderBy(*order)
    begins = stated.withColumns({
        "_nth": F.row_number().over(in_time), "_before": F.lag("said").over(in_time), "_from": F.first("_from").over(in_time)}).where(
        (F.col("_nth") == 1) | ~F.col("said").eqNullSafe(F.col("_before")))
    later = F.lead(F.struct("modified_ts")).over(in_time)
    periods = begins.select(
        spec.key, (F.col("_from") + F.row_number().over(in_time) - 1).cast("long").alias("period"), F.col("modified_ts").alias("valid_from"),
        later["modified_ts"].alias("valid_to"), later.isNull().alias("is_current"), "said.*")
    return periods if history is None else history.where("not is_current").unionByName(periods)


# -- marts -------------------------------------------------------------------------------------
def monthly_sales(facts: DataFrame, latest: dict[str, DataFrame]) -> DataFrame:
    """Orders, lines, units, revenue and margin per month, region, category and channel."""
    sums = facts.groupBy(F.trunc("order_date", "month").alias("month"), "region_id", "category_id", "channel").agg(
        F.countDistinct("order_id").alias("orders"), F.count("*").alias("lines"), F.sum("quantity").alias("units"),
        F.sum("total_price").cast("decimal(38,2)").alias("revenue"), F.sum("margin").cast("decimal(38,2)").alias("margin"))
    named = sums.join(latest["regions"].select("region_id", "region_name"), "region_id", "left").join(
        latest["categories"].select("category_id", "category_name"), "category_id", "left")
    return named.select("month", "region_id", "category_id", "channel", "region_name", "category_name",
                        "orders", "lines", "units", "revenue", "margin")


def ranks(rows: DataFrame, value: str) -> DataFrame:
    """Each distinct ``value`` with its ``rank``: 1 and the number of rows with a greater value.

    Values are counted, sorted in ranges and summed within each range; only one total per range is summed in one task.
    """
    counts = rows.groupBy(value).agg(F.count("*").alias("_n"))
    ranged = materialize(counts.repartitionByRange(F.desc(value)).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    above = ranged.groupBy("_range").agg(F.sum("_n").alias("_total")).select("_range", F.sum("_total").over(earlier).alias("_above"))
    greater = Window.partitionBy("_range").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    rank = 1 + F.coalesce("_above", F.lit(0)) + F.coalesce(F.sum("_n").over(greater), F.lit(0))
    return ranged.join(above, "_range").select(value, rank.cast("long").alias("rank"))


def customer_value(latest: dict[str, DataFrame]) -> DataFrame:
    """Per customer: orders, first and last order, revenue with its rank, and the category most was spent on."""
    orders = latest["orders"].where(F.col("customer_id").isNotNull())
    bought = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        F.sum(F.coalesce("total_amount", F.lit(0))).alias("revenue"))
    categories = latest["products"].select("product_id", "category_id").where(F.col("category_id").isNotNull())
    spent = latest["order_items"].select("order_id", "product_id", "total_price").join(
        orders.select("order_id", "customer_id"), "order_id").join(categories, "product_id").groupBy("customer_id", "category_id").agg(
        F.sum(F.coalesce("total_price", F.lit(0))).alias("spent"))
    favourite = spent.groupBy("customer_id").agg(F.min_by("category_id", F.struct(-F.col("spent"), "category_id")).alias("top_category_id"))
    customers = stored(latest["customers"].select("customer_id", "customer_segment").join(bought, "customer_id", "left").withColumns({
        "orders": F.coalesce("orders", F.lit(0)).cast("long"),
        "revenue": F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)")}))
    # many customers may share one revenue, such as 0
    return sized_join(customers, materialize(ranks(customers, "revenue")), ["revenue"]).join(favourite, "customer_id", "left").select(
        "customer_id", "customer_segment", "orders", "first_order", "last_order", "revenue",
        F.col("rank").alias("revenue_rank"), "top_category_id")


def bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often they do than by chance."""
    baskets = stored(items.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct())
    total = baskets.select("order_id").distinct().count()
    each = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    a, b = (baskets.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))
    for side in "ab":
        pairs = pairs.join(each.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                        (F.col("orders_both").cast("double") * total / chance).alias("lift"))


def stock_cover(latest: dict[str, DataFrame], clock: dt.datetime, days: int = SALES_DAYS) -> DataFrame:
    """Per product: stock, units sold in the last ``days`` days, and how many days the stock lasts at that rate."""
    today = F.lit(clock.date())
    recent = latest["orders"].where((F.col("order_date") > F.date_sub(today, days)) & (F.col("order_date") <= today))
    sold = latest["order_items"].join(recent.select("order_id"), "order_id").groupBy("product_id").agg(
        F.sum(F.coalesce("quantity", F.lit(0))).alias("units_sold"))
    left = F.when(F.col("units_sold") > 0, F.col("stock_quantity").cast("double") * days / F.col("units_sold"))
    return latest["products"].join(sold, "product_id", "left").select(
        "product_id", "product_name", "supplier_id", "stock_quantity",
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"), left.alias("days_left"))
