"""A full refresh and a load straight from an inbox folder of files."""

import contextlib
import datetime as dt
import hashlib
import io
import json

from ledgerlake.plans import jobs
from ledgerlake.plans.store import Store, fresh_folder
from ledgerlake.sources.inbox import read_inbox
from sample import CUSTOMER_RECORDS, ORDER_ROWS, PRODUCT_ROWS, RETURN_ROWS
from test_file_rows import workbook

ORDER_HEADER = "order_id,customer_id,product_id,quantity,unit_price,order_date,status,discount_pct"
RETURN_HEADER = "return_id|order_id|product_id|return_date|reason|refund_amount|status"
PRODUCT_HEADER = ["product_id", "product_name", "category", "cost_price", "sell_price", "stock_qty",
                  "supplier", "is_active"]


def _inbox(tmp_path):
    # Made-up inbox files for the test, built from the small sample.
    a = tmp_path / "inbox" / "2024-02-01" / "batch-00-00000"
    b = tmp_path / "inbox" / "2024-02-02" / "batch-00-00001"
    a.mkdir(parents=True)
    b.mkdir(parents=True)
    (a / "orders.csv").write_text(ORDER_HEADER + "\n" + "".join(",".join(r) + "\n" for r in ORDER_ROWS[:5]))
    (b / "orders.csv").write_text(ORDER_HEADER + "\n" + "".join(",".join(r) + "\n" for r in ORDER_ROWS[5:]))
    (b / "ORDERS.CSV").write_text(ORDER_HEADER + "\n1,C1,P1,1,1,2024-01-01,completed,0\n")
    (a / "returns.txt").write_text(RETURN_HEADER + "\n" + "".join("|".join(r) + "\n" for r in RETURN_ROWS))
    (a / "customers.json").write_text(json.dumps(CUSTOMER_RECORDS, indent=2))
    (a / "products.xlsx").write_bytes(workbook([PRODUCT_HEADER, *map(list, PRODUCT_ROWS)]))
    (a / "notes.md").write_text("not data")
    return tmp_path / "inbox"


def test_full_refresh_from_inbox(spark, tmp_path):
    inbox = _inbox(tmp_path)
    (inbox / "Shelf count.csv").write_text("shelf,count\n1,20\n2,\n")
    result = jobs.full_refresh_from_inbox(spark, str(inbox), run_ts=dt.datetime(2025, 1, 1))
    assert result.ok, result.failed
    counts = {(r.layer, r.table_name): (r.rows_in, r.rows_out, r.bad_rows) for r in result.audit.collect()}
    # The second batch's orders collide with ORDERS.CSV, so only the first five lines land.
    assert counts[("bronze", "orders")] == (5, 5, 0)
    assert counts[("bronze", "products")] == (5, 5, 0)
    assert counts[("bronze", "customers")] == (6, 6, 0)
    assert counts[("bronze", "shelf_count")] == (2, 2, 0)
    assert counts[("silver", "returns")] == (4, 3, 1)
    assert counts[("gold", "product_performance")] == (4, 4, 0)
    assert len(counts) == 14


def test_damaged_files_are_named_and_cost_only_themselves(spark, tmp_path):
    inbox = _inbox(tmp_path)
    (inbox / "2024-02-02" / "customers.json").write_text('[{"customer_id": "m9"}, {"customer_id": ')
    (inbox / "2024-02-01" / "batch-00-00000" / "products.xlsx").unlink()
    (inbox / "2024-02-01" / "products.xls").write_bytes(b"\xd0\xcf")
    result = jobs.full_refresh_from_inbox(spark, str(inbox))
    assert set(result.failed) == {"files.customers", "files.products", "bronze.products", "silver.products",
                                  "gold.product_performance"}
    assert "2024-02-02/customers.json" in result.failed["files.customers"]
    counts = {r.table_name: r.rows_out for r in result.audit.where("layer = 'bronze'").collect()}
    assert counts == {"orders": 5, "customers": 6, "returns": 4}


def test_report_per_file(spark, tmp_path):
    inbox = _inbox(tmp_path)
    (inbox / "Price list.csv").write_text("sku,price\nA,5\nB,\n")
    (inbox / "empty.csv").write_text("sku,price\n")
    (inbox / "broken.txt").write_text("a|b\n1|2\n1|2|3\n")
    (inbox / "clash.json").write_text('[{"a": 1, "A": null}]')
    root = fresh_folder(spark, "test-report")
    found = {r.src_path: tuple(r)[1:6] for r in jobs.load_inbox_files(spark, str(inbox), root).collect()}
    first, second = "2024-02-01/batch-00-00000/", "2024-02-02/batch-00-00001/"
    assert found == {
        "Price list.csv": ("structured", "price_list", "loaded", 2, 3),
        "empty.csv": ("structured", "empty", "loaded", 0, 0),
        "broken.txt": ("semi_structured", "broken", "failed", None, None),
        "clash.json": ("semi_structured", "clash", "loaded", 1, 1),
        first + "notes.md": (None, None, "ignored", None, None),
        # Five lines of eight values, two of them blank.
        first + "orders.csv": ("structured", "orders", "loaded", 5, 38),
        second + "orders.csv": ("structured", "orders", "rejected", None, None),
        second + "ORDERS.CSV": ("structured", "orders", "rejected", None, None),
        # Null values of records are none.
        first + "customers.json": ("semi_structured", "customers", "loaded", 6, 31),
        first + "returns.txt": ("semi_structured", "returns", "loaded", 4, 27),
        first + "products.xlsx": ("structured", "products", "loaded", 5, 39)}
    store = Store(spark, root)
    assert sorted(map(tuple, store.read("bronze", "structured/price_list").select("sku", "price").collect())) == [("A", "5"), ("B", "")]


def test_rows_are_not_shuffled_to_their_files(spark, tmp_path):
    # Order numbers made up for the test, more text than may be broadcast.
    lines = [f"{hashlib.sha256(str(n).encode()).hexdigest()},C1" for n in range(5000)]
    (tmp_path / "orders.csv").write_text("\n".join(["order_id,customer_id", *lines]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        orders = read_inbox(spark, str(tmp_path)).standard_tables()["orders"]
        assert orders.count() == 5000
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            orders.explain()
        assert "Exchange hashpartitioning" not in plan.getvalue()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
