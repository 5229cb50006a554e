"""How the revenue of a month changed after the month was over."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_staging import specs
from retail_staging.plans.loader import staged_rows
from retail_staging.session import materialize, sized_join
from retail_staging.sources.stage import Stage


def revenue_restatements(stage: Stage, clock: dt.datetime) -> DataFrame:
    """Orders and revenue of every order month, as known at the end of each calendar month up to ``clock``.

    All versions of the orders file without a bad field count, and an order stands as its newest record states it.  Only
    differences are added up: a record adds its amount to its month when it arrives and takes it away when the next one replaces
    it, so orders are never repeated for the months in which they stay the same.
    """
    spec = specs.ORDERS
    files = materialize(stage.versions().where(
        F.col("file_name").startswith(spec.prefix) & (F.col("modified_ts") <= F.lit(clock).cast("timestamp_ntz"))))
    count = files.count()
    checked = staged_rows(stage, spec, files, count).select("file_id", "stg_row_number", "_bad", "order_id", "order_date", "total_amount")
    rows = materialize(checked)
    sound = rows.join(rows.where("_bad").select("file_id").distinct(), "file_id", "left_anti").where("order_id is not null")
    dated = sized_join(sound, files.select("file_id", "modified_ts"), ["file_id"], small_rows=count)

    # the last record of each order in each month stands when that month ends
    said = F.struct(F.trunc("order_date", "month").alias("order_month"), F.coalesce("total_amount", F.lit(0)).alias("amount"))
    stood = dated.groupBy("order_id", F.trunc("modified_ts", "month").alias("known_month")).agg(
        F.max_by(said, F.struct("modified_ts", "file_id", "stg_row_number")).alias("said"))
    replaced = F.lead("known_month").over(Window.partitionBy("order_id").orderBy("known_month"))
    steps = stood.withColumn("until", replaced).select("said.*", F.explode(F.array(
        F.struct("known_month", F.lit(1).alias("sign")), F.struct(F.col("until").alias("known_month"), F.lit(-1).alias("sign")))).alias("step"))
    changes = steps.where("step.known_month is not null").groupBy("order_month", "step.known_month").agg(
        F.sum("step.sign").alias("orders"), F.sum(F.col("amount") * F.col("step.sign")).alias("change"))

    # one row for each month up to the next change; at most one row a month is in a window
    so_far = Window.partitionBy("order_month").orderBy("known_month")
    last = F.coalesce(F.add_months(F.lead("known_month").over(so_far), -1), F.trunc(F.lit(clock.date()), "month"))
    known = changes.select("order_month", F.col("known_month").alias("_since"), F.sum("orders").over(so_far).alias("orders"),
                           F.sum("change").over(so_far).alias("revenue"), "change", last.alias("_last"))
    monthly = known.withColumn("known_month", F.explode(F.expr("sequence(_since, _last, interval 1 month)")))
    change = F.when(F.col("known_month") == F.col("_since"), F.col("change")).otherwise(0)
    return monthly.select("order_month", "known_month", "orders", F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                          change.cast("decimal(38,2)").alias("change"))
