"""Gold tables built from common totals equal those built from the order lines."""

import datetime as dt

import pytest

from ledgerlake.operators import gold
from ledgerlake.plans import layers
from ledgerlake.plans.store import Store

RUN = dt.datetime(2024, 3, 1)
DAY, NEXT = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 2, 9)
LINES = [
    ("1", "C1", "P1", 1, DAY, "completed", 10.0),
    ("1", "C1", "P1", 2, DAY, "cancelled", 5.0),
    # The same order number again, another customer of the same city and another day.
    ("1", "C2", "P2", 1, NEXT, "pending", 3.0),
    ("1", "C3", "P1", 1, None, "completed", 2.5),
    ("2", "C2", "P2", 4, NEXT, "completed", 8.0),
    (None, "C1", "P2", 1, DAY, "completed", 1.0),
    (None, "C2", None, 1, DAY, None, 1.0),
    ("3", "UNKNOWN", "P1", 1, DAY, "completed", None),
]
CUSTOMERS = [("C1", "A", "Oslo", "Gold"), ("C1", "A", "Oslo", "Gold"), ("C2", "B", "Oslo", None), ("C3", "C", "Ulm", None),
             ("C1", "A", "Ulm", None), ("C4", "D", "Rome", None), ("C3", "C", None, None), (None, "E", "Rome", None)]


@pytest.fixture
def silver(spark):
    return {
        "orders": spark.createDataFrame(LINES, "order_id string, customer_id string, product_id string, quantity long, "
                                               "order_date timestamp_ntz, status string, net_revenue double"),
        "customers": spark.createDataFrame(CUSTOMERS, "customer_id string, full_name string, city string, tier string"),
        "products": spark.createDataFrame(
            [("P1", "Reed", "Wind", 1.5, 3), ("P1", "Reed", "Wind", 1.5, 3), ("P2", "Bow", None, None, 0), ("P3", "Drum", "Skin", 2.0, 1)],
            "product_id string, product_name string, category string, margin_pct double, stock_qty long"),
        "returns": spark.createDataFrame([("1", "a", "b", 1.0), ("1", "a", "b", 1.0), ("9", "a", "b", 2.0)],
                                         "order_id string, reason string, status string, refund_amount double"),
    }


def test_tables_from_totals_equal_tables_from_lines(silver):
    totals = gold.order_totals(silver["orders"], silver["returns"]).cache()
    for name in gold.GOLD_TABLES[:4]:
        want = gold.build_gold(name, silver).drop("gold_created_at")
        got = gold.from_totals(name, totals, silver).drop("gold_created_at")
        assert got.dtypes == want.dtypes, name
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), name


def test_gold_run_reads_the_lines_once(spark, silver, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    for table, df in silver.items():
        store.write(df, "silver", table)
    monkeypatch.setattr(gold, "daily_revenue", None)
    monkeypatch.setattr(gold, "customer_order_metrics", None)
    result = layers.load_gold(store, RUN)
    assert result.ok and result.built == gold.GOLD_TABLES


def test_order_lines_are_sorted_once(silver):
    plan = gold.order_totals(silver["orders"], silver["returns"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1
