"""The small sample end to end, against results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import gold, silver
from sample import landed_tables


@pytest.fixture(scope="module")
def sample(spark):
    landed, files = landed_tables(spark)
    s = {t: silver.SILVER_BUILDERS[t](df) for t, df in landed.items()}
    return landed, files, s


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_silver_counts_and_revenue(sample):
    _, _, s = sample
    assert {t: df.count() for t, df in s.items()} == {"orders": 7, "products": 4, "customers": 5, "returns": 3}
    # 120 + 15 + half of 6 + 9 + 27 + twice 80 less an eighth
    assert s["orders"].agg(F.sum("net_revenue")).first()[0] == pytest.approx(314.0)
    assert rows(s["orders"].where("order_id = 'C-2'"), "customer_id", "quantity", "discount_pct") == [("UNKNOWN", 1, 0.0)]
    assert s["orders"].where("order_date is null").first().order_id == "E-9"
    names = {r.customer_id: (r.full_name, r.email, r.city, r.tier) for r in s["customers"].collect()}
    assert names["m1"] == ("Ana Liu", "ana@example.org", "New York", "Gold")
    assert names["m3"] == (None, "cy@example.org", None, "Gold") and names["m4"][0] == "Dee"


def test_daily_revenue(sample):
    _, _, s = sample
    got = {r.order_date: (r.total_orders, r.gross_revenue, r.completed_revenue, r.cancelled_orders)
           for r in gold.daily_revenue(s["orders"]).collect()}
    assert got == {dt.date(2022, 11, 5): (2, 138.0, 138.0, 0), dt.date(2022, 12, 24): (2, 149.0, 0.0, 2)}


def test_product_performance_keeps_unsold(sample):
    _, _, s = sample
    got = {r.product_id: (r.margin_pct, r.stock_qty, r.times_ordered, r.units_sold, r.total_revenue)
           for r in gold.product_performance(s["products"], s["orders"]).collect()}
    assert got == {"flute": (25.0, 3, 1, 1, 120.0), "reed": (66.67, 0, 2, 14, 18.0),
                   "strap": (-10.0, 12, 2, 4, 36.0), "bow": (None, 5, 0, 0, 0.0)}


def test_customer_lifetime_value(sample):
    _, _, s = sample
    got = {r.customer_id: (r.total_orders, r.lifetime_value, r.avg_order_value, r.last_order_date, r.total_returns)
           for r in gold.customer_lifetime_value(s["customers"], s["orders"], s["returns"]).collect()}
    # Each of the two lines of A-1 counts both returns of the order.
    assert got == {"m1": (4, 275.0, 68.75, dt.datetime(2022, 12, 24), 4), "m2": (1, 3.0, 3.0, dt.datetime(2022, 11, 5), 0),
                   "m3": (1, 27.0, 27.0, None, 0), "m4": (0, 0.0, 0.0, None, 0), "m5": (0, 0.0, 0.0, None, 0)}


def test_city_revenue(sample):
    _, _, s = sample
    got = {r.city: (r.total_customers, r.total_orders, r.total_revenue, r.avg_order_value)
           for r in gold.city_revenue(s["customers"], s["orders"]).collect()}
    assert got == {"New York": (3, 3, 278.0, 55.6), "Ulm": (1, 0, 0.0, None)}


def test_return_analysis(sample):
    _, _, s = sample
    got = rows(gold.return_analysis(s["returns"]), "reason", "return_status", "return_count",
               "total_refunded", "avg_refund")
    assert got == [("Loud", "pending", 1, 3.0, 3.0), ("Too soft", "approved", 2, 15.0, 7.5)]


def test_city_without_buyers_and_null_groups(spark):
    customers = spark.createDataFrame(
        [("C1", "A", "Oslo", "Gold"), ("C2", "B", None, "Gold")],
        "customer_id string, full_name string, city string, tier string")
    orders = spark.createDataFrame([], "customer_id string, order_id string, net_revenue double, "
                                       "order_date timestamp_ntz")
    returns = spark.createDataFrame([], "order_id string")
    city = gold.city_revenue(customers, orders).collect()
    assert [(r.city, r.total_customers, r.total_revenue, r.avg_order_value) for r in city] == [
        ("Oslo", 1, 0.0, None)]
    clv = {r.customer_id: (r.total_orders, r.avg_order_value, r.last_order_date)
           for r in gold.customer_lifetime_value(customers, orders, returns).collect()}
    assert clv == {"C1": (0, 0.0, None), "C2": (0, 0.0, None)}


def test_two_line_order_with_one_return(spark):
    orders = spark.createDataFrame(
        [("9", "C1", "P1", 1, 10.0, dt.datetime(2024, 1, 1), "completed", 0.0, 10.0),
         ("9", "C1", "P2", 1, 5.0, dt.datetime(2024, 1, 1), "completed", 0.0, 5.0)],
        "order_id string, customer_id string, product_id string, quantity long, unit_price double, "
        "order_date timestamp_ntz, status string, discount_pct double, net_revenue double")
    customers = spark.createDataFrame([("C1", "A", "Oslo", "Gold")],
                                      "customer_id string, full_name string, city string, tier string")
    returns = spark.createDataFrame([("9",)], "order_id string")
    day = gold.daily_revenue(orders).first()
    assert day.total_orders == 1
    clv = gold.customer_lifetime_value(customers, orders, returns).first()
    assert (clv.total_orders, clv.total_returns) == (2, 2)
