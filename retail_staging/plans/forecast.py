"""How many units of each product will sell in the next weeks.

Sales are summed in periods of equal length.  A prediction is the mean of a product's last periods; how many
of them are averaged is chosen by how well each number would have predicted the periods before, over all products.  The
same procedure predicts the last period, which is known, from earlier orders only, and so shows how far to trust the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days of a period, numbers of periods to average, and periods that the choice among them is judged by.
DAYS = 28
AVERAGED = (1, 2, 3, 6, 12)
JUDGED = 3


def _mean(first: int, count: int) -> Column:
    """The mean of ``count`` periods from ``first`` periods back, or 0 when more came back than were sold."""
    return F.greatest(sum(F.col("units")[first + n] for n in range(count)).cast("double") / count, F.lit(0.0))


def product_demand(latest: dict[str, DataFrame], clock: dt.datetime, days: int = DAYS) -> DataFrame:
    """Per product: units sold in the last two periods, the last one as predicted before it, and the next one.

    ``latest`` holds the latest copies of products, orders and order_items.  Periods end with the date of ``clock``; later
    orders and those without a date don't count.  A product without sales has 0 everywhere.
    """
    back = F.floor(F.datediff(F.lit(clock.date()), "order_date") / days).cast("int")
    periods = 1 + JUDGED + max(AVERAGED)
    orders = latest["orders"].select("order_id", back.alias("back")).where(F.col("back").between(0, periods - 1) & F.col("order_id").isNotNull())
    sold = latest["order_items"].select("order_id", "product_id", "quantity").where("product_id is not null").join(orders, "order_id")
    # one sum for each period, so a product's lines are added up before they are shuffled
    units = F.array(*[F.sum(F.when(F.col("back") == n, F.col("quantity")).otherwise(0)) for n in range(periods)])
    none = F.array(*[F.lit(0).cast("long")] * periods)
    sums = sold.groupBy("product_id").agg(F.transform(units, lambda u: F.coalesce(u, F.lit(0).cast("long"))).alias("units"))
    products = latest["products"].select("product_id").join(sums, "product_id", "left").withColumn("units", F.coalesce("units", none))

    def error(now: int, count: int) -> Column:
        """How far means of ``count`` periods were off in the periods before the one ``now`` periods back."""
        return sum(F.sum(F.abs(_mean(n + 1, count) - F.col("units")[n])) for n in range(now, now + JUDGED))

    errors = products.agg(*[error(now, count).alias(f"{now}_{count}") for now in (0, 1) for count in AVERAGED]).first()
    # widest first, so that it wins a tie
    chosen = [min(reversed(AVERAGED), key=lambda count: errors[f"{now}_{count}"] or 0.0) for now in (0, 1)]
    return products.select("product_id", F.col("units")[1].alias("units_before"), F.col("units")[0].alias("units_tested"),
                           _mean(1, chosen[1]).alias("backtest"), _mean(0, chosen[0]).alias("forecast"))
