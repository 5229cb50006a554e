"""Data-quality checks over staging tables.

Each check takes staging tables as DataFrames (typed columns plus lineage, and
``modified_ts`` of the row's file where a rule needs the file's date) and
returns one row per violation or per summary group.  Checks that compare a
child table with a parent aggregate the child by key first, so a hot key
(one customer with many orders, one product in many lines) is combined
map-side before any shuffle and the join itself runs over distinct keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_staging import specs
from retail_staging.session import materialize, sized_join

# Price bands by category: (categories, lowest, highest); other categories use DEFAULT_BAND.
PRICE_BANDS = (((1, 2), 800, 5000), ((3, 5), 300, 2000), ((6, 7), 150, 1500))
DEFAULT_BAND = (20, 200)
COST_RATIO = "0.6"
COST_TOLERANCE = "0.01"
STOCK_RANGE = (10, 500)

GENDERS = ("M", "F")
SEGMENTS = ("Bronze", "Prata", "Ouro", "Platinum")
STATUSES_BY_AGE = ((7, ("Processando", "Enviado", "Entregue")), (30, ("Enviado", "Entregue")))
FINAL_STATUSES = ("Entregue",)
AGE_RANGE = (18, 70)

# Child column -> parent table key, over the staging tables.
RELATIONS = (
    ("products", "category_id", "categories", "category_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("customers", "region_id", "regions", "region_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)


def band_bounds(category: Column) -> tuple[Column, Column]:
    lo = F.lit(DEFAULT_BAND[0])
    hi = F.lit(DEFAULT_BAND[1])
    for cats, low, high in reversed(PRICE_BANDS):
        lo = F.when(category.isin(*cats), F.lit(low)).otherwise(lo)
        hi = F.when(category.isin(*cats), F.lit(high)).otherwise(hi)
    return lo, hi


def _rules(df: DataFrame, rules: list[tuple[str, Column]], keep: list[str]) -> DataFrame:
    """One row per row and violated rule; a rule is checked only when its expression is not NULL."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return df.select(*keep, F.explode(F.filter(names, lambda x: x.isNotNull())).alias("rule"))


def check_price_bands(products: DataFrame) -> DataFrame:
    """Products breaking the price band, the 60% cost ratio or the stock range."""
    lo, hi = band_bounds(F.col("category_id"))
    price = F.col("price")
    band = F.when(price.isNotNull() & F.col("category_id").isNotNull(), (price < lo) | (price > hi))
    ratio = F.abs(F.col("cost") - price * F.lit(COST_RATIO).cast("decimal(2,1)")) > F.lit(COST_TOLERANCE).cast(
        "decimal(3,2)"
    )
    stock = (F.col("stock_quantity") < STOCK_RANGE[0]) | (F.col("stock_quantity") > STOCK_RANGE[1])
    return _rules(
        products,
        [("price_band", band), ("cost_ratio", ratio), ("stock_range", stock)],
        ["stg_file_name", "stg_row_number", "product_id"],
    )


def check_line_totals(items: DataFrame, tolerance: str = "0.02") -> DataFrame:
    """Order lines whose total is not quantity times unit price within ``tolerance``."""
    expected = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,2)")
    diff = (F.col("total_price") - F.col("_expected")).cast("decimal(38,2)")
    return (
        items.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("total_price").isNotNull())
        .withColumn("_expected", expected)
        .withColumn("_diff", diff)
        .where(F.abs(F.col("_diff")) > F.lit(tolerance).cast("decimal(3,2)"))
        .select("stg_file_name", "stg_row_number", "item_id", "quantity", "unit_price", "total_price",
                F.col("_expected").alias("expected"), F.col("_diff").alias("diff"))
    )


def latest_copies(df: DataFrame, key: str, with_copies: bool = False, columns: list[str] | None = None) -> DataFrame:
    """The latest copy of each non-null key: newest file, then greatest file id, then row number.

    ``df`` must carry ``modified_ts`` and ``file_id`` of each row's file.  The
    pick is a grouped ``max_by``, which combines map-side, so a key with many
    copies never gathers them in one task.  ``columns`` are those to return, by default all.
    """
    cols = [c for c in columns or df.columns if c != key]
    order = F.struct("modified_ts", "file_id", "stg_row_number")
    aggs = [F.max_by(F.struct(*cols), order).alias("_v")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return out.select(key, "_v.*", *(["copies"] if with_copies else []))


def check_order_totals(orders: DataFrame, items: DataFrame, tolerance: str = "0.03") -> DataFrame:
    """Orders whose total differs from their latest lines' totals plus shipping."""
    latest_orders = latest_copies(orders, "order_id").where(F.col("total_amount").isNotNull())
    latest_items = latest_copies(items, "item_id")
    lines = latest_items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("_sum")
    )
    expected = (F.coalesce(F.col("_sum"), F.lit(0)) + F.coalesce(F.col("shipping_cost"), F.lit(0))).cast(
        "decimal(38,2)"
    )
    return (
        latest_orders.join(lines, "order_id", "left")
        .withColumn("expected", expected)
        .where(F.abs(F.col("total_amount") - F.col("expected")) > F.lit(tolerance).cast("decimal(3,2)"))
        .select("order_id", "total_amount", "expected",
                F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))
    )


def allowed_status(age: Column, status: Column) -> Column:
    expr = status.isin(*FINAL_STATUSES)
    for limit, allowed in reversed(STATUSES_BY_AGE):
        expr = F.when(age < limit, status.isin(*allowed)).otherwise(expr)
    return expr


def check_status_by_age(orders: DataFrame) -> DataFrame:
    """Latest order copies whose status is not allowed for the order's age at its file's date."""
    latest = latest_copies(orders, "order_id").where(
        F.col("order_date").isNotNull() & F.col("status").isNotNull()
    )
    age = F.datediff(F.to_date("modified_ts"), F.col("order_date"))
    return latest.withColumn("age_days", age.cast("int")).where(
        ~allowed_status(F.col("age_days"), F.col("status"))
    ).select("order_id", "status", "age_days", "stg_file_name")


def full_years(start: Column, end: Column) -> Column:
    """Whole years from ``start`` to ``end``: a year counts once its anniversary is reached."""
    before = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return F.year(end) - F.year(start) - F.when(before, 1).otherwise(0)


def check_customer_rules(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Customers breaking the gender, segment, region, age or registration rules."""
    region_keys = regions.where(F.col("region_id").isNotNull()).select("region_id").distinct().withColumn(
        "_known", F.lit(True)
    )
    joined = sized_join(customers, materialize(region_keys), ["region_id"], "left")
    age = full_years(F.col("birth_date"), F.col("registration_date"))
    rules = [
        ("gender", ~F.col("gender").isin(*GENDERS)),
        ("segment", ~F.col("customer_segment").isin(*SEGMENTS)),
        ("region", F.when(F.col("region_id").isNotNull(), F.col("_known").isNull())),
        ("age", (age < AGE_RANGE[0]) | (age > AGE_RANGE[1])),
        ("registration", F.col("registration_date") > F.to_date("modified_ts")),
    ]
    return _rules(joined, rules, ["stg_file_name", "stg_row_number", "customer_id"])


def check_orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relation: child rows with a value, those matching no parent, and distinct such values.

    Child values are counted per key first; only distinct keys meet the
    parent keys in the anti-join.
    """
    parts = []
    for child, column, parent, key in RELATIONS:
        child_keys = tables[child].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(
            F.count(F.lit(1)).alias("_n")
        )
        parent_keys = (
            tables[parent].where(F.col(key).isNotNull()).select(F.col(key).alias("_k")).distinct()
            .withColumn("_parent", F.lit(True))
        )
        orphan = F.col("_parent").isNull()
        parts.append(
            child_keys.join(parent_keys, "_k", "left").agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count_if(orphan).cast("long").alias("orphan_keys"),
            ).select(F.lit(f"{child}.{column}").alias("relation"), "child_rows", "orphan_rows", "orphan_keys")
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_staged_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Business keys held by two or more rows of a staging table, and whether the copies differ.

    Copies differ when the least and greatest tuple of source columns differ,
    which compares NULLs as equal; both are map-side combinable aggregates.
    """
    parts = []
    for name, df in tables.items():
        spec = specs.spec_for(name)
        row = F.struct(*[F.col(c) for c in spec.column_names])
        grouped = df.where(F.col(spec.key).isNotNull()).groupBy(F.col(spec.key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("stg_file_name").alias("files"),
            (F.min(row) != F.max(row)).alias("conflicting"),
        )
        parts.append(
            grouped.where(F.col("copies") >= 2).select(
                F.lit(spec.table).alias("table_name"), F.col("key_value").cast("long"),
                F.col("copies").cast("long"), F.col("files").cast("long"), "conflicting",
            )
        )
    return reduce(DataFrame.unionByName, parts)
