"""The warehouse as a whole: four tables that always show one state of the staged data.

A refresh writes all tables to a new version folder, ``<root>/<version>/<schema>/<table>``, and then names the version
in ``<root>/_versions``.  That one step makes it current, so readers get all tables of the old version or all of the new one, and
a refresh that stops halfway changes nothing they see.  Run again, it gives the same rows.

Customer history goes on from the version before: only files written since then are read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_staging import specs
from retail_staging.plans import warehouse
from retail_staging.session import row_digest
from retail_staging.sources.stage import Stage

#: Schema and key of every table.
TABLES = {
    "fact_sales": (warehouse.CORE, ["item_id"]),
    "customer_history": (warehouse.CORE, ["customer_id", "period"]),
    "monthly_sales": (warehouse.MARTS, ["month", "region_id", "category_id", "channel"]),
    "customer_value": (warehouse.MARTS, ["customer_id"]),
}
CLOCK_FORMAT = "%Y%m%dT%H%M%S.%f"


class Warehouse:
    """Versions of the warehouse under ``root``, a folder on a shared file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> str | None:
        """The current version: its number, clock and folder name, joined by underscores."""
        names = self._path(f"{self.root}/_versions")
        return max((str(s.getPath().getName()) for s in self._fs.listStatus(names)), default=None) if self._fs.exists(names) else None

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """A table of the current version, or of ``version``."""
        version = version or self.version()
        if version is None:
            raise LookupError("the warehouse has not been built")
        return self.spark.read.parquet(f"{self.root}/{version}/{TABLES[name][0]}/{name}")

    def register_views(self) -> None:
        """Give the session a view of every table, all of the version that is current now."""
        version = self.version()
        for name in TABLES:
            self.read(name, version).createOrReplaceTempView(name)

    def refresh(self, stage: Stage, clock: dt.datetime) -> DataFrame:
        """Bring all tables to ``clock``; one row per table says what changed."""
        before = self.version()
        number = int(before.split("_")[0]) + 1 if before else 1
        version = f"{number:08d}_{clock.strftime(CLOCK_FORMAT)}_{uuid.uuid4().hex[:8]}"
        since = dt.datetime.strptime(before.split("_")[1], CLOCK_FORMAT) if before else None
        history = self.read("customer_history", before) if before and since <= clock else None
        latest = warehouse.latest_tables(stage, clock, [s.name for s in specs.TABLES])

        def write(name: str, rows: DataFrame) -> DataFrame:
            rows.write.parquet(f"{self.root}/{version}/{TABLES[name][0]}/{name}")
            return self.read(name, version)

        facts = write("fact_sales", warehouse.sales_facts(latest))
        write("customer_history", warehouse.customer_history(stage, clock, history, since))
        write("monthly_sales", warehouse.monthly_sales(facts, latest))
        write("customer_value", warehouse.customer_value(latest))
        self._fs.create(self._path(f"{self.root}/_versions/{version}"), False).close()
        return self.changes(before, version)

    def changes(self, before: str | None, after: str) -> DataFrame:
        """Per table: rows in both versions, and rows inserted, updated and deleted between them."""

        def compare(name: str) -> DataFrame:
            key, new = TABLES[name][1], self.read(name, after)
            old = self.read(name, before) if before else new.limit(0)
            said = row_digest([c for c in new.columns if c not in key])
            sides = old.select(*key, said.alias("_old"), F.lit(None).cast("long").alias("_new")).unionByName(
                new.select(*key, F.lit(None).cast("long").alias("_old"), said.alias("_new")))
            # grouping takes null keys as equal
            rows = sides.groupBy(*key).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
            was, now = F.col("_old").isNotNull(), F.col("_new").isNotNull()
            return rows.agg(F.count_if(was).alias("rows_before"), F.count_if(now).alias("rows_after"), F.count_if(~was).alias("inserted"),
                            F.count_if(was & now & (F.col("_old") != F.col("_new"))).alias("updated"), F.count_if(~now).alias("deleted")).select(
                F.lit(name).alias("table_name"), "*")

        return reduce(DataFrame.unionByName, [compare(name) for name in TABLES])
