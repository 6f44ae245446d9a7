"""Lifetime values brought up to date file by file."""

import datetime as dt

import pytest

from ledgerlake.plans import customer_value, jobs
from ledgerlake.plans.store import path_exists
from test_upserts_identity import SCHEMA

DAY = [dt.datetime(2024, 3, d) for d in range(1, 9)]


@pytest.fixture
def landed(spark):
    # Made-up files: the order lands before its customer, and one return before its order.
    orders = [("O1", "A", "P", "1", "10", "2024-02-01", "completed", "0", "orders-1", DAY[0]),
              ("O1", "A", "P", "2", "10", "2024-02-03", "completed", "0", "orders-1", DAY[0]),
              ("O2", "A", "P", "1", "5", "", "completed", "0", "orders-2", DAY[4]),
              ("O2", " B ", "P", "1", "free", "2024-02-05", "completed", "0", "orders-2", DAY[4]),
              ("O3", "NULL", "P", "1", "7", "2024-02-05", "completed", "0", "orders-2", DAY[4])]
    customers = [("A", "ann", None, "oslo", None, "gold", '{"v":1}', "customers-1", DAY[1]),
                 ("A", "ann lee", None, "oslo", None, "gold", '{"v":2}', "customers-2", DAY[3]),
                 ("B", "bo", None, None, None, None, "{}", "customers-2", DAY[3]),
                 (None, "nobody", None, None, None, None, "{}", "customers-2", DAY[3])]
    returns = [("R1", "O2", "P", "2024-02-20", "Torn", "5", "approved", "returns-1", DAY[2]),
               ("R2", "O1", "P", "2024-02-21", "Torn", "5", "pending", "returns-2", DAY[6]),
               ("R3", "O1", "P", "never", "Torn", "5", "pending", "returns-3", DAY[7])]
    return {"orders": spark.createDataFrame(orders, (
                "order_id string, customer_id string, product_id string, quantity string, unit_price string, order_date string, "
                "status string, discount_pct string, src_path string, landed_at timestamp_ntz")),
            "customers": spark.createDataFrame(customers, SCHEMA),
            "returns": spark.createDataFrame(returns, (
                "return_id string, order_id string, product_id string, return_date string, reason string, refund_amount string, "
                "status string, src_path string, landed_at timestamp_ntz"))}


EXPECTED = {("A", "Ann Lee", "Oslo", "Gold", 3, 35.0, 11.67, dt.datetime(2024, 2, 3), 3, DAY[6]),
            ("B", "Bo", None, None, 0, 0.0, 0.0, None, 0, DAY[3])}


def _rows(store):
    return {tuple(r) for r in customer_value.customer_value(store).collect()}


@pytest.mark.parametrize("ends", [[], DAY, DAY[2:5:2]])
def test_grouping_of_files_into_runs_changes_no_row(spark, landed, ends):
    store = jobs.new_store(spark, "value-runs")
    applied = [customer_value.apply_new_files(store, landed, until=t) for t in [*ends, None]]
    assert sum(applied) == 7 and _rows(store) == EXPECTED
    assert customer_value.apply_new_files(store, landed) == 0 and _rows(store) == EXPECTED


def test_a_run_that_stopped_is_done_again(spark, landed, monkeypatch):
    store = jobs.new_store(spark, "value-restart")
    customer_value.apply_new_files(store, landed, until=DAY[3])
    before, written = _rows(store), customer_value._written

    def stops_before_the_values(store, df, table, step):
        if table == customer_value.VALUE:
            raise OSError("executor lost")
        return written(store, df, table, step)

    monkeypatch.setattr(customer_value, "_written", stops_before_the_values)
    with pytest.raises(OSError, match="executor lost"):
        customer_value.apply_new_files(store, landed)
    assert _rows(store) == before
    monkeypatch.undo()
    assert customer_value.apply_new_files(store, landed) == 3
    assert _rows(store) == EXPECTED
