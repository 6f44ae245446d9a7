"""The revenue calendar counts an order once in every period it has lines in."""

import datetime as dt

from ledgerlake.operators import analytics


def test_orders_over_several_days_and_the_plan(spark):
    # Made-up lines: order A spans two days, two months and two years; one line has no order id.
    days = [("A", (2023, 12, 30)), ("A", (2023, 12, 31)), ("A", (2024, 1, 1)), ("A", (2024, 1, 1)), ("B", (2024, 1, 1)),
            ("B", (2024, 2, 1)), (None, (2024, 2, 1))]
    orders = spark.createDataFrame([(o, dt.datetime(*d), 1.5) for o, d in days],
                                   "order_id string, order_date timestamp_ntz, net_revenue double")
    made = analytics.revenue_rollup_calendar(orders)
    got = {(r.level, r.year, r.month, r.day and r.day.isoformat()): (r.orders, r.lines, r.revenue) for r in made.collect()}
    assert got == {
        ("day", 2023, 12, "2023-12-30"): (1, 1, 1.5), ("day", 2023, 12, "2023-12-31"): (1, 1, 1.5),
        ("day", 2024, 1, "2024-01-01"): (2, 3, 4.5), ("day", 2024, 2, "2024-02-01"): (1, 2, 3.0),
        ("month", 2023, 12, None): (1, 2, 3.0), ("month", 2024, 1, None): (2, 3, 4.5), ("month", 2024, 2, None): (1, 2, 3.0),
        ("year", 2023, None, None): (1, 2, 3.0), ("year", 2024, None, None): (2, 5, 7.5), ("all", None, None, None): (2, 7, 10.5)}
    # Only days are multiplied by the levels, never orders.
    plan = made._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand" in line]
    assert expanded and not any("order_id" in line for line in expanded)
