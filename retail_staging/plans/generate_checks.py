"""Invariants of a generated dataset, counted as violating rows (all zero when correct)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_staging.plans.generate import CATEGORIES, REGIONS, Dataset, GeneratorConfig, _band
from retail_staging.plans.quality import allowed_status, full_years


def _count(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(name).alias("invariant"), "violations"
    )


def _fixed(name: str, df: DataFrame, expected: DataFrame, key: str) -> DataFrame:
    """Rows not in the expected list plus expected rows missing."""
    extra = df.exceptAll(expected).select(F.lit(1).alias("x"))
    missing = expected.join(df, key, "left_anti").select(F.lit(1).alias("x"))
    return _count(name, extra.unionByName(missing))


def generator_invariants(data: Dataset, cfg: GeneratorConfig) -> DataFrame:
    spark = data.regions.sparkSession
    as_of = F.lit(cfg.as_of).cast("date")
    regions_expected = spark.createDataFrame(list(REGIONS), data.regions.schema)
    categories_expected = spark.createDataFrame(
        [(i,) for i, _, _ in CATEGORIES], "category_id long"
    )
    p = data.products
    lo, hi = _band(F.col("category_id"))
    c = data.customers
    o = data.orders
    items = data.order_items
    age = F.datediff(as_of, F.col("order_date"))
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("total_price").alias("_sum")
    )
    with_lines = o.join(per_order, "order_id", "left")
    dup_pairs = items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    n_items = items.count()
    dense = items.where(
        (F.col("item_id") < 1) | (F.col("item_id") > F.lit(n_items))
    ).select("item_id").unionByName(
        items.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("item_id")
    )
    checks = [
        _fixed("regions_fixed", data.regions, regions_expected, "region_id"),
        _fixed("categories_fixed", data.categories.select("category_id"), categories_expected, "category_id"),
        _count("price_band", p.where((F.col("price") < lo) | (F.col("price") > hi))),
        _count("cost_ratio", p.where(F.abs(F.col("cost") - F.col("price") * F.lit(0.6).cast("decimal(2,1)")) > 0.01)),
        _count("stock_range", p.where((F.col("stock_quantity") < 10) | (F.col("stock_quantity") > 500))),
        _count("customer_age", c.where(~full_years(F.col("birth_date"), as_of).between(18, 70))),
        _count("customer_region", c.join(data.regions.select("region_id"), "region_id", "left_anti")),
        _count("order_age", o.where(~age.between(1, 730))),
        _count("status_by_age", o.where(~allowed_status(age, F.col("status")))),
        _count("shipping_range", o.where((F.col("shipping_cost") < 0) | (F.col("shipping_cost") > 50))),
        _count("distinct_products", dup_pairs),
        _count("line_count", with_lines.where(~F.coalesce(F.col("_lines"), F.lit(0)).between(1, 5))),
        _count("quantity_range", items.where(~F.col("quantity").between(1, 3))),
        _count("line_total", items.where(
            F.abs(F.col("total_price") - F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")) > 0.02
        )),
        _count("order_total", with_lines.where(
            F.abs(F.col("total_amount") - (F.coalesce(F.col("_sum"), F.lit(0)) + F.col("shipping_cost"))) > 0.03
        )),
        _count("dense_item_ids", dense),
    ]
    return reduce(DataFrame.unionByName, checks)
