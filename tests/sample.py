"""A music shop's made-up landed tables. Each row is there for a cleaning or
counting rule, named beside it; the rest of its values are plain."""

import datetime as dt
import json

LANDED = dt.datetime(2024, 2, 1, 8, 0, 0)
ORDERS_PATH = "inbox/2024-02-01/batch-00-00000/orders.csv"

ORDER_ROWS = [
    # One order of two lines.
    ("A-1", "m1", "flute", "1", "120", "2022-11-05", "completed", "0"),
    ("A-1", "m1", "reed", "10", "1.5", "2022-11-05", "completed", "0"),
    # Day before month, padded status.
    ("B-7", "m2", "reed", "4", "1.5", "05/11/2022", " Completed ", "50"),
    # No customer, no quantity, no discount.
    ("C-2", "NULL", "strap", "", "9", "2022-12-24", "pending", ""),
    # Rejected: the price is no number.
    ("D-4", "m2", "flute", "2", "free", "2022-12-24", "completed", "0"),
    # A day that does not exist.
    ("E-9", "m3", "strap", "3", "9", "2022-02-30", "cancelled", "0"),
    # A line given twice, of a product that no workbook holds.
    ("F-5", "m1", "drum", "1", "80", "24-12-2022", "CANCELLED", "12.5"),
    ("F-5", "m1", "drum", "1", "80", "24-12-2022", "CANCELLED", "12.5"),
]
PRODUCT_ROWS = [
    ("flute", "Flute", "Wind", "90", "120", "3", "Aulos", "Yes"),
    # No stock figure.
    ("reed", "Reed No. 2", "Wind", "0.5", "1.5", "", "Aulos", "yes"),
    # Costs more than it sells for.
    ("strap", " Guitar strap ", "Strings", "9.9", "9", "12.0", "Loop", "No"),
    # Never sold, and without a price.
    ("bow", "Violin bow", "Strings", "30", "TBD", "5", "Loop", "Y"),
    # Rejected: no name.
    ("case", "NULL", "Strings", "1", "2", "3", "Loop", "No"),
]
# Customer records made up for the tests.
CUSTOMER_FIELDS = ("customer_id", "full_name", "email", "city", "signup_date", "tier")
CUSTOMER_RECORDS = [dict(zip(CUSTOMER_FIELDS, row, strict=True)) for row in [
    ("m1", "ana LIU", "Ana@Example.org", "new york", "11/03/2021", "gold"),
    ("m2", "bo o'hara", None, "New York", "2021-12-01", "SILVER"),
    # No city.
    ("m3", "", "cy@example.org", None, "later", "gold"),
    # Neither of the next two has bought anything.
    ("m4", " Dee ", "dee@example.org", " NEW YORK ", "2022-01-09", None),
    ("m5", "Eli", "eli@example.org", "Ulm", "2022-03-17", "silver"),
    # Rejected: no id.
    (None, "Flo", "flo@example.org", "Ulm", "2022-03-18", "gold"),
]]
RETURN_ROWS = [
    # Two returns for one order, the second without a refund.
    ("R1", "A-1", "reed", "11/20/2022", "Too soft", "15", "approved"),
    ("R2", "A-1", "flute", "2022-11-21", " Too soft ", "", "Approved"),
    # Rejected: no valid date.
    ("R3", "F-5", "drum", "soon", "Loud", "70", "pending"),
    # An order that no file holds.
    ("R4", "Z-0", "bow", "01/15/2023", "Loud", "3", "pending"),
]


def landed_tables(spark):
    """The sample as the four landed row tables plus landing_files."""
    orders = spark.createDataFrame(
        [r + (ORDERS_PATH, LANDED) for r in ORDER_ROWS],
        "order_id string, customer_id string, product_id string, quantity string, unit_price string, "
        "order_date string, status string, discount_pct string, src_path string, landed_at timestamp_ntz")
    products = spark.createDataFrame(
        [r + ("inbox/2024-02-01/batch-00-00000/products.xlsx", LANDED) for r in PRODUCT_ROWS],
        "product_id string, product_name string, category string, cost_price string, sell_price string, "
        "stock_qty string, supplier string, is_active string, src_path string, landed_at timestamp_ntz")
    customers = spark.createDataFrame(
        [(c["customer_id"], c["full_name"], c["email"], c["city"], c["signup_date"], c["tier"],
          json.dumps(c), "inbox/2024-02-01/batch-00-00000/customers.json", LANDED)
         for c in CUSTOMER_RECORDS],
        "customer_id string, full_name string, email string, city string, signup_date string, "
        "tier string, raw_record string, src_path string, landed_at timestamp_ntz")
    returns = spark.createDataFrame(
        [r + ("inbox/2024-02-01/batch-00-00000/returns.txt", LANDED) for r in RETURN_ROWS],
        "return_id string, order_id string, product_id string, return_date string, reason string, "
        "refund_amount string, status string, src_path string, landed_at timestamp_ntz")
    files = spark.createDataFrame(
        [(1, "inbox/2024-02-01/batch-00-00000/orders.csv", 100, LANDED),
         (2, "inbox/2024-02-01/batch-00-00000/products.xlsx", 100, LANDED),
         (3, "inbox/2024-02-01/batch-00-00000/customers.json", 100, LANDED),
         (4, "inbox/2024-02-01/batch-00-00000/returns.txt", 100, LANDED)],
        "file_id long, path string, file_size long, modified_at timestamp_ntz")
    return {"orders": orders, "products": products, "customers": customers,
            "returns": returns}, files
