"""The warehouse brought up to date: equal to one built afresh, unseen until complete, and repeatable."""

import datetime as dt

import pytest

from retail_staging.plans import queries, warehouse
from retail_staging.plans.refresh import TABLES, Warehouse

FIRST, LATER = dt.datetime(2024, 9, 1), dt.datetime(2025, 8, 1)


def test_refresh_equals_building_afresh(spark, data_dir, scratch, monkeypatch):
    stage = queries.stage_of(spark, f"{data_dir}/sf0.001")
    kept, fresh = Warehouse(spark, f"{scratch}/kept"), Warehouse(spark, f"{scratch}/fresh")
    with pytest.raises(LookupError):
        kept.read("fact_sales")
    first = {r.table_name: r for r in kept.refresh(stage, FIRST).collect()}
    assert all(r.rows_before == r.updated == r.deleted == 0 and r.rows_after == r.inserted for r in first.values())
    old = kept.version()

    def stop(latest):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "customer_value", stop)
        with pytest.raises(RuntimeError):
            kept.refresh(stage, LATER)
    assert kept.version() == old and kept.read("fact_sales").count() == first["fact_sales"].rows_after

    report = {r.table_name: r for r in kept.refresh(stage, LATER).collect()}
    fresh.refresh(stage, LATER)
    for name, (_, key) in TABLES.items():
        before, after, again = ({tuple(r[k] for k in key): tuple(r) for r in rows.collect()}
                                for rows in (kept.read(name, old), kept.read(name), fresh.read(name)))
        assert after == again and len(after) == kept.read(name).count() > 0
        assert tuple(report[name])[1:] == (
            len(before), len(after), len(after.keys() - before.keys()), sum(before[k] != after[k] for k in before.keys() & after.keys()),
            len(before.keys() - after.keys()))
    assert report["customer_history"].inserted > 0 and report["customer_history"].deleted == 0
    assert all(r.inserted == r.updated == r.deleted == 0 for r in kept.refresh(stage, LATER).collect())
