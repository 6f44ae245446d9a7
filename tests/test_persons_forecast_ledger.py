"""Persons, sales forecasts and the revenue ledger, against plain Python."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from ledgerlake.operators import identity, persons
from ledgerlake.operators.change_ledger import revenue_change_ledger
from ledgerlake.operators.demand import product_demand_forecast
from ledgerlake.plans import jobs
from test_catalog_and_deliveries import ORDER, line
from test_upserts_identity import SCHEMA


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_long_chain_of_contacts_closes_in_few_rounds(spark):
    # Made-up records: each id shares an e-mail with the one before it.
    ids = [f"C{(i * 37) % 101:03d}" for i in range(101)]
    rows = [(c, None, f"m{i + step}@x.test", None, None, None, "{}", "f", dt.datetime(2024, 1, 1))
            for i, c in enumerate(ids) for step in (0, 1)]
    got = identity.customer_identity_clusters(spark.createDataFrame(rows, SCHEMA), max_rounds=12).collect()
    assert {(r.cluster_id, r.cluster_size) for r in got} == {("C000", 101)} and len(got) == 101


def test_person_lifetime_value_equals_plain_python(spark, folder):
    (orders,) = jobs._silver(spark, folder, "orders")
    (customers,) = jobs._silver(spark, folder, "customers", keep=["landed_at"])
    person = {r.customer_id: r.cluster_id for r in jobs.customer_identity_clusters(spark, folder).collect()}
    ids, found, values = defaultdict(list), defaultdict(set), defaultdict(lambda: [0, None])
    for customer, cluster in person.items():
        ids[cluster].append(customer)
    for r in orders.collect():
        cluster = person.get(r.customer_id)
        if cluster is None or r.customer_id == "UNKNOWN":
            continue
        found[cluster] |= {r.order_id} - {None}
        values[cluster][0] += round(r.net_revenue * 100)
        values[cluster][1] = max(filter(None, (values[cluster][1], r.order_date)), default=None)
    last = {}
    for r in customers.collect():
        for c in persons.PROFILE:
            if r[c] is not None:
                at = person[r.customer_id], c
                last[at] = max(last.get(at, (dt.datetime.min, "")), (r.landed_at or dt.datetime.min, r[c]))
    want = {k: (sorted(v), *[last.get((k, c), (None, None))[1] for c in persons.PROFILE],
                len(found[k]), values[k][0] / 100, values[k][1]) for k, v in ids.items()}
    rows = jobs.person_lifetime_value(spark, folder).collect()
    assert len(rows) == len(want) and {r[0]: tuple(r)[1:] for r in rows} == want


def test_order_shared_by_ids_of_a_person_counts_once(spark):
    orders = spark.createDataFrame([("1", "A", 1.5, None), ("1", "B", 2.0, None), ("2", "B", 1.0, None), (None, "B", 1.0, None),
                                    ("1", "C", 4.0, None), ("3", "UNKNOWN", 9.0, None)],
                                   "order_id string, customer_id string, net_revenue double, order_date timestamp_ntz")
    clusters = spark.createDataFrame([("A", "A", 2), ("B", "A", 2), ("C", "C", 1), ("D", "D", 1)],
                                     "customer_id string, cluster_id string, cluster_size long")
    customers = spark.createDataFrame([("A", "Ann", None, "Oslo", None, dt.datetime(2024, 1, 2)),
                                       ("B", "Bea", "b@x.test", None, None, dt.datetime(2024, 1, 3))],
                                      "customer_id string, full_name string, email string, city string, tier string, landed_at timestamp_ntz")
    got = {r.cluster_id: tuple(r)[1:8] for r in persons.person_lifetime_value(customers, orders, clusters).collect()}
    assert got == {"A": (["A", "B"], "Bea", "b@x.test", "Oslo", None, 2, 5.5),
                   "C": (["C"], None, None, None, None, 1, 4.0), "D": (["D"], None, None, None, None, 0, 0.0)}


def test_ledger_books_each_delivery_against_the_one_it_replaces(spark):
    lines = [line("1", "P1", 1, "5", "2024-01-01"), line("1", "P1", 1, "5", "2024-01-01"), line("2", "P1", 1, "3", "2024-02-01"),
             line("1", "P1", 3, "5", "2024-01-01", landed=5), line("3", "P1", 1, "4", "", landed=5),
             line("1", "P1", 3, "n/a", "2024-01-01", landed=7), line("1", "P1", 1, "2", "2024-01-01", landed=9)]
    got = {(r.landed_at.day, r.month and r.month.month): (r.replaces and r.replaces.day, *tuple(r)[4:])
           for r in revenue_change_ledger(spark.createDataFrame(lines, ORDER)).collect()}
    assert got == {(1, 1): (None, 0, 2, 10.0), (1, 2): (None, 0, 1, 3.0),
                   (5, 1): (1, 2, 1, 5.0), (5, 2): (1, 1, 0, -3.0), (5, None): (1, 0, 1, 4.0),
                   (7, 1): (5, 1, 0, -15.0), (7, None): (5, 1, 0, -4.0), (9, 1): (7, 0, 1, 2.0)}


def test_ledger_adds_up_to_the_current_revenue(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    booked, current = defaultdict(int), defaultdict(int)
    for r in jobs.revenue_change_ledger(spark, folder).collect():
        booked[r.month] += round(r.revenue_change * 100)
    for r in jobs.redelivered_silver_orders(spark, folder).collect():
        current[r.order_date and r.order_date.date().replace(day=1)] += round(r.net_revenue * 100)
    assert {k: v for k, v in booked.items() if v} == {k: v for k, v in current.items() if v}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_repeating_the_last_weeks(spark, data_root, scale):
    folder, days = os.path.join(data_root, scale), 28
    (orders,) = jobs._silver(spark, folder, "orders")
    sales = [(r.product_id, r.order_date.date(), r.quantity) for r in orders.collect() if r.order_date]
    end = max(day for _, day, _ in sales)
    actual, before, lines = defaultdict(int), defaultdict(int), defaultdict(int)
    for product, day, quantity in sales:
        ago = (end - day).days // days
        if ago == 0:
            actual[product] += quantity
        else:
            lines[product] += 1
            before[product] += quantity * (ago == 1)
    rows = jobs.product_demand_forecast(spark, folder).collect()
    assert rows and all(r.actual_units == actual[r.product_id] and r.forecast_units >= 0 for r in rows)
    miss = lambda guess: sum((guess(r) - r.actual_units) ** 2 / (1 + lines[r.product_id]) for r in rows)
    ours, repeated = miss(lambda r: r.backtest_units), miss(lambda r: before[r.product_id])
    print(f"forecast {ours:.1f}, repeated {repeated:.1f}")
    assert ours <= repeated


def test_lines_of_the_tested_days_do_not_move_their_forecast(spark):
    schema = "product_id string, quantity long, order_date timestamp_ntz"
    old = [("A", 5, dt.datetime(2024, 1, 1)), ("A", 7, dt.datetime(2024, 2, 20)), ("B", -9, dt.datetime(2024, 2, 1))]
    latest = spark.createDataFrame([("A",), ("B",), ("C",)], "product_id string")
    got = []
    for quantity in (1, 1000):
        sales = spark.createDataFrame([*old, ("A", quantity, dt.datetime(2024, 3, 31)), ("B", 2, None)], schema)
        got.append({r.product_id: r for r in product_demand_forecast(sales, latest).collect()})
    assert [g["A"].actual_units for g in got] == [1, 1000]
    assert all(got[0][p].backtest_units == got[1][p].backtest_units >= 0 for p in "ABC")
    empty = product_demand_forecast(spark.createDataFrame([], schema), latest).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0.0, 0.0)}
