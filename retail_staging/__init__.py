"""Retail staging on Spark.

Loads staged CSV files into typed staging tables with file lineage, all or
nothing per table, picks up only files not loaded before, keeps a load ledger
and a load log, reports on loads and data quality, and generates a
reproducible synthetic shop at any scale.
"""

from retail_staging.specs import TABLES, TableSpec, spec_for

__all__ = ["TABLES", "TableSpec", "spec_for"]
