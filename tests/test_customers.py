"""Customer matching, pseudonymous copies and demand forecasts on rows made up for the tests."""

import datetime as dt
import random

import pytest
from retail_staging.operators.components import least_connected
from retail_staging.plans import customers, forecast

KEY = b"made up for the tests"


def merged(links):
    """The least value connected with each, by merging sets."""
    groups = {v: {v} for link in links for v in link}
    for u, v in links:
        if groups[u] is not groups[v]:
            groups[u] |= groups[v]
            for w in groups[v]:
                groups[w] = groups[u]
    return {v: min(group) for v, group in groups.items()}


def test_connected_values(spark):
    draw = random.Random(5)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(n, n + 1) for n in range(1000, 1040)]
    links += [(2000, n) for n in range(1900, 2100)] + [(7, 7)]
    found = least_connected(spark.createDataFrame(links, "u long, v long")).collect()
    expected = {v: low for v, low in merged(links).items() if any(v in link and link[0] != link[1] for link in links)}
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected
    assert least_connected(spark.createDataFrame([], "u long, v long")).count() == 0


def test_matching_ignores_spelling(spark):
    born, other = dt.date(1990, 5, 1), dt.date(1991, 5, 1)
    rows = [
        (9, "Ana", "Lima", "ANA@x.example ", None, born), (4, "Rui", "Reis", "ana@X.example", "+55 (11) 98765-4321", born),
        (7, " ANA ", "lima", "b@x.example", None, born), (2, "Eva", "Melo", None, "011 98765 4321", born),
        (1, "Ana", "Lima", " ", "11987654321", other), (3, None, "Lima", "", "123", born), (5, None, "Lima", " ", "123", born),
        (6, "Ana  Maria", "Lima", None, None, None), (8, "Ana Maria", "Lima", None, None, None)]
    table = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, email string, phone string, birth_date date")
    found = {r.customer_id: (r.person_id, r.accounts) for r in customers.match_customers(table).collect()}
    assert found == {n: (2, 4) if n in (2, 4, 7, 9) else (n, 1) for n in range(1, 10)}


def test_forecast_uses_earlier_orders_only(spark):
    clock = dt.datetime(2025, 6, 30, 12)
    draw = random.Random(3)
    orders = [(n, clock.date() - dt.timedelta(days=draw.randrange(-20, 600))) for n in range(4000)] + [(-1, None)]
    items = [(draw.randrange(40), n, draw.choice([1, 2, 3, None])) for n, _ in orders]

    def predicted(kept):
        latest = {"products": spark.range(45).toDF("product_id"),
                  "orders": spark.createDataFrame([o for o in orders if kept(o[1])], "order_id long, order_date date"),
                  "order_items": spark.createDataFrame(items, "product_id long, order_id long, quantity long")}
        return {r.product_id: r for r in forecast.product_demand(latest, clock).collect()}

    whole = predicted(lambda day: True)
    start = clock.date() - dt.timedelta(days=27)
    dates = dict(orders)
    for product, row in whole.items():
        mine = [(dates[n], q or 0) for p, n, q in items if p == product and dates[n]]
        assert row.units_tested == sum(q for day, q in mine if start <= day <= clock.date())
        assert row.units_before == sum(q for day, q in mine if start - dt.timedelta(days=28) <= day < start)
    early = predicted(lambda day: day and day < start)
    assert all(whole[p].backtest == early[p].backtest for p in whole)
    assert sum(abs(r.backtest - r.units_tested) for r in whole.values()) < sum(abs(r.units_before - r.units_tested) for r in whole.values())
    assert whole[44].forecast == 0 and all(r.forecast >= 0 for r in whole.values())
    assert {r.forecast for r in predicted(lambda day: False).values()} == {0.0}
