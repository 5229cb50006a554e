"""Who the customers are and whether they come back: one person behind several accounts, and retention by cohort.

Both read the latest copy of every staged row (see :func:`quality.latest_copies`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_staging.operators.components import least_connected
from retail_staging.session import materialize

#: Country code that some phone numbers carry, and the digits a number has at least with and without it.
COUNTRY_CODE, WITH_COUNTRY, WITHOUT_COUNTRY = "55", 12, 10


def plain_text(text: Column) -> Column:
    """Text in lower case, with single spaces and none at its ends; null when nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), " +", " ")), F.lit(""))


def plain_phone(phone: Column) -> Column:
    """The digits of a phone number without leading zeros and country code; null when too few are left."""
    digits = F.regexp_replace(F.regexp_replace(phone, "[^0-9]", ""), "^0+", "")
    abroad = (F.length(digits) >= WITH_COUNTRY) & digits.startswith(COUNTRY_CODE)
    digits = F.when(abroad, F.substring(digits, len(COUNTRY_CODE) + 1, 2**31 - 1)).otherwise(digits)
    return F.when(F.length(digits) >= WITHOUT_COUNTRY, digits)


def match_customers(customers: DataFrame) -> DataFrame:
    """Every customer with the person behind it: ``customer_id``, ``person_id`` and the person's ``accounts``.

    Two customers match when they share the email, or the birth date and also the phone or the full name.
    Chains of matches make one person, named by the smallest id.  Everyone who shares a value is linked to the smallest
    of them, so a value shared by many gives as many links, not all pairs.
    """
    born = F.col("birth_date").cast("string")
    shared = {"email": [plain_text(F.col("email"))], "phone": [born, plain_phone(F.col("phone"))],
              "name": [born, plain_text(F.col("first_name")), plain_text(F.col("last_name"))]}
    signs = F.array(*[F.array(F.lit(kind), *values) for kind, values in shared.items()])
    signs = customers.select("customer_id", F.explode(signs).alias("sign")).where(~F.exists("sign", lambda value: value.isNull()))
    signs = materialize(signs)
    first = signs.groupBy("sign").agg(F.min("customer_id").alias("v"), F.count("*").alias("n")).where("n > 1").drop("n")
    persons = materialize(least_connected(signs.join(first, "sign").select(F.col("customer_id").alias("u"), "v")))
    sizes = persons.groupBy("least").agg(F.count("*").alias("accounts"))
    known = persons.join(sizes, "least").select(F.col("u").alias("customer_id"), "least", "accounts")
    return customers.select("customer_id").join(known, "customer_id", "left").select(
        "customer_id", F.coalesce("least", "customer_id").alias("person_id"), F.coalesce("accounts", F.lit(1)).cast("long").alias("accounts"))


def months(date: Column) -> Column:
    """Calendar months since the year 0."""
    return F.year(date) * 12 + F.month(date)


def retention(orders: DataFrame, clock: dt.datetime) -> DataFrame:
    """Per cohort, the customers who first ordered in that month, and per month since: how many ordered, and for how much.

    Orders without a customer or date, or dated after ``clock``, don't count.  Months without orders have a row, too.
    """
    today = F.lit(clock.date())
    counted = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= today))
    monthly = counted.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count("*").alias("orders"), F.sum(F.coalesce("total_amount", F.lit(0))).alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    cells = materialize(monthly.withColumn("cohort", cohort).groupBy(
        "cohort", (months(F.col("month")) - months(F.col("cohort"))).alias("months_after")).agg(
        F.count("*").alias("active"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    cohorts = cells.where("months_after = 0").select(
        "cohort", F.col("active").alias("customers"), F.explode(F.sequence(F.lit(0), months(today) - months(F.col("cohort")))).alias("months_after"))
    none = F.lit(0).cast("long")
    return cohorts.join(cells, ["cohort", "months_after"], "left").select(
        "cohort", "months_after", "customers", F.coalesce("active", none).alias("active"), F.coalesce("orders", none).alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        (F.coalesce("active", none) / F.col("customers")).alias("retention"))
