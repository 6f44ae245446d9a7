"""Profit at the price of the day, and orders files delivered again."""

import datetime as dt

from ledgerlake.operators.catalog_history import gross_profit_by_month
from ledgerlake.operators.silver import silver_orders
from ledgerlake.plans import redelivery
from ledgerlake.plans.jobs import new_store

ORDER = ("order_id string, customer_id string, product_id string, quantity string, unit_price string, "
         "order_date string, status string, discount_pct string, src_path string, landed_at timestamp_ntz")


def line(order, product, quantity, price, day, path="a", landed=1):
    return (order, "C1", product, str(quantity), price, day, "completed", "0", path, dt.datetime(2024, 1, landed))


def test_profit_takes_the_price_of_the_order_day(spark):
    lines = spark.createDataFrame([line("1", "P1", 2, "10", "2024-03-04"), line("2", "P1", 1, "10", "2024-03-05"),
                                   line("3", "P1", 1, "10", "2024-03-01"), line("4", "P2", 1, "7", "2024-03-09")], ORDER)
    entry = lambda cost, day, hour: ("P1", "Lamp", "Home", cost, "10", "5", "S", "Yes", f"w{day}{hour}", dt.datetime(2024, 3, day, hour))
    catalog = spark.createDataFrame([entry("3", 2, 8), entry("4", 5, 8), entry("6", 5, 20), entry("TBD", 9, 8)],
                                    "product_id string, product_name string, category string, cost_price string, "
                                    "sell_price string, stock_qty string, supplier string, is_active string, "
                                    "src_path string, landed_at timestamp_ntz")
    got = {r.category: tuple(r)[2:] for r in gross_profit_by_month(silver_orders(lines), catalog).collect()}
    # 2 lamps at cost 3 and one at cost 6; one lamp was sold before any entry.
    assert got == {"Home": (2, 0, 30.0, 12.0, 18.0), None: (2, 2, 17.0, 0.0, 0.0)}


def test_newest_delivery_replaces_the_file(spark):
    first = [line("1", "P1", 1, "5", "2024-01-01"), line("2", "P1", 1, "5", "2024-01-01"), line("9", "P1", 1, "5", "2024-01-01", "b")]
    second = [line("1", "P1", 3, "5", "2024-01-01", landed=5)] * 2
    rejected = [line("9", "P1", 1, "n/a", "2024-01-01", "b", 7)]
    frames = [spark.createDataFrame(x, ORDER) for x in (first, second, rejected)]
    for order in ([0, 1, 2], [2, 1, 0, 1], [1, 0, 2, 2, 0]):
        store = new_store(spark, "deliveries")
        for i in order:
            redelivery.apply_deliveries(store, frames[i])
        assert sorted((r.order_id, r.quantity, r.src_path) for r in redelivery.current_orders(store).collect()) == [("1", 3, "a")] * 2
