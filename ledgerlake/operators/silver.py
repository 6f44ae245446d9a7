"""Silver layer: clean and type the bronze tables and reject unusable rows.

Each table has a ``clean_*`` transform that types every row without dropping
any (so quality reports and the reject quarantine can see what happened) and
a ``silver_*`` transform that keeps only valid rows and stamps ``_silver_at``.
All work is narrow (no shuffle): a silver table is scan, project, filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import dates, numbers, text

ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "unit_price",
                 "order_date", "status", "discount_pct", "net_revenue"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "cost_price", "sell_price",
                   "stock_qty", "supplier", "is_active", "margin_pct"]
CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "city", "signup_date", "tier"]
RETURN_COLUMNS = ["return_id", "order_id", "product_id", "return_date", "reason",
                  "refund_amount", "status"]

# The column whose null value rejects a row, per silver table.
REQUIRED_COLUMN = {
    "orders": "unit_price",
    "products": "product_name",
    "customers": "customer_id",
    "returns": "return_date",
}

UNKNOWN_CUSTOMER = "UNKNOWN"


def _stamp(df: DataFrame, run_ts: Column | None) -> DataFrame:
    """Add ``_silver_at`` when a run time is given; without one the rows stay
    unstamped, as downstream transforms do not need it."""
    return df if run_ts is None else df.withColumn("_silver_at", run_ts.cast("timestamp"))


def clean_orders(bronze: DataFrame, keep: Sequence[str] = (),
                 date_rule=dates.parse_dmy) -> DataFrame:
    """Typed order lines, one per input row, nothing rejected yet. Order
    dates are read day first unless another ``date_rule`` is given."""
    qty = numbers.integer("quantity", 1)
    price = numbers.number("unit_price")
    discount = F.coalesce(numbers.number("discount_pct"), F.lit(0.0))
    typed = bronze.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.coalesce(text.clean("customer_id"), F.lit(UNKNOWN_CUSTOMER)).alias("customer_id"),
        F.col("product_id").cast("string").alias("product_id"),
        qty.alias("quantity"),
        price.alias("unit_price"),
        date_rule("order_date").alias("order_date"),
        text.clean_lower("status").alias("status"),
        discount.alias("discount_pct"),
        *[F.col(k) for k in keep],
    )
    return typed.withColumn(
        "net_revenue",
        numbers.net_revenue(F.col("unit_price"), F.col("quantity"), F.col("discount_pct")),
    ).select(*ORDER_COLUMNS, *keep)


def silver_orders(bronze: DataFrame, run_ts: Column | None = None,
                  keep: Sequence[str] = (), date_rule=dates.parse_dmy) -> DataFrame:
    """Silver orders: lines with a usable unit price, plus net revenue."""
    kept = clean_orders(bronze, keep, date_rule).where(F.col("unit_price").isNotNull())
    return _stamp(kept, run_ts)


def clean_products(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed product rows, one per input row."""
    cost = numbers.number("cost_price")
    sell = numbers.number("sell_price")
    typed = bronze.select(
        F.col("product_id").cast("string").alias("product_id"),
        text.clean("product_name").alias("product_name"),
        text.clean("category").alias("category"),
        cost.alias("cost_price"),
        sell.alias("sell_price"),
        numbers.integer("stock_qty", 0).alias("stock_qty"),
        F.col("supplier").cast("string").alias("supplier"),
        text.yes_no("is_active").alias("is_active"),
        *[F.col(k) for k in keep],
    )
    return typed.withColumn(
        "margin_pct", numbers.margin_pct(F.col("sell_price"), F.col("cost_price"))
    ).select(*PRODUCT_COLUMNS, *keep)


def silver_products(bronze: DataFrame, run_ts: Column | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Silver products: rows with a product name after cleaning."""
    kept = clean_products(bronze, keep).where(F.col("product_name").isNotNull())
    return _stamp(kept, run_ts)


def clean_customers(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed, title-cased customer rows, one per input row."""
    return bronze.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        text.clean_title("full_name").alias("full_name"),
        text.clean_lower("email").alias("email"),
        text.clean_title("city").alias("city"),
        dates.parse_mdy(text.clean("signup_date")).alias("signup_date"),
        text.clean_title("tier").alias("tier"),
        *[F.col(k) for k in keep],
    )


def silver_customers(bronze: DataFrame, run_ts: Column | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Silver customers: every record that has a customer id."""
    kept = clean_customers(bronze, keep).where(F.col("customer_id").isNotNull())
    return _stamp(kept, run_ts)


def clean_returns(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed return lines, one per input row."""
    return bronze.select(
        F.col("return_id").cast("string").alias("return_id"),
        F.col("order_id").cast("string").alias("order_id"),
        F.col("product_id").cast("string").alias("product_id"),
        dates.parse_mdy(text.clean("return_date")).alias("return_date"),
        text.clean("reason").alias("reason"),
        F.coalesce(numbers.number("refund_amount"), F.lit(0.0)).alias("refund_amount"),
        text.clean_lower("status").alias("status"),
        *[F.col(k) for k in keep],
    )


def silver_returns(bronze: DataFrame, run_ts: Column | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Silver returns: lines with a valid return date."""
    kept = clean_returns(bronze, keep).where(F.col("return_date").isNotNull())
    return _stamp(kept, run_ts)


CLEANERS = {
    "orders": clean_orders,
    "products": clean_products,
    "customers": clean_customers,
    "returns": clean_returns,
}
SILVER_BUILDERS = {
    "orders": silver_orders,
    "products": silver_products,
    "customers": silver_customers,
    "returns": silver_returns,
}
