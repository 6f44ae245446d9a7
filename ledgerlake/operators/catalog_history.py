"""Reports that set order lines against catalog prices and stock.

Lines are reduced to one row per product and day before they meet the catalog,
so a product with a large share of all lines costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import cents, decimal_sum, from_cents
from ledgerlake.operators.silver import clean_products
from ledgerlake.operators.upserts import product_winner, usable_products


def daily_entries(catalog: DataFrame) -> DataFrame:
    """The last cleaned catalog entry of each product and landing day."""
    winners = usable_products(catalog).groupBy("product_id", F.to_date("landed_at").alias("day")).agg(product_winner())
    return clean_products(winners.select("product_id", "day", "winner.*"), keep=["day"]).select(
        "product_id", "day", F.struct("category", "cost_price").alias("entry"))


def gross_profit_by_month(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines, revenue, cost and profit per month and category. A line takes the
    last entry of its product that landed on or before its order day, so later
    entries never change it; without entry or cost price it counts as uncosted."""
    sold = (orders.where("order_date is not null").groupBy("product_id", F.to_date("order_date").alias("day"))
            .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum(cents("net_revenue")).alias("cents")))
    both = sold.unionByName(daily_entries(catalog), allowMissingColumns=True)
    # A product has at most two rows a day here; its entry sorts by day with its sales.
    known = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    costed = (both.withColumn("entry", F.last("entry", ignorenulls=True).over(known)).where("lines is not null")
              .select(F.trunc("day", "month").alias("month"), F.col("entry.category").alias("category"),
                      "lines", "units", "cents", F.col("entry.cost_price").alias("price")))
    priced = F.col("price").isNotNull()
    sums = costed.groupBy("month", "category").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(~priced, F.col("lines"))), F.lit(0)).alias("uncosted_lines"),
        from_cents(F.coalesce(F.sum("cents"), F.lit(0))).alias("revenue"),
        decimal_sum(F.col("units") * F.col("price")).alias("cost"),
        from_cents(F.coalesce(F.sum(F.when(priced, F.col("cents"))), F.lit(0))).alias("costed_revenue"))
    return sums.select("month", "category", "lines", "uncosted_lines", "revenue", "cost",
                       (F.col("costed_revenue") - F.col("cost")).alias("profit"))


def stock_cover(orders: DataFrame, latest: DataFrame, days: int = 28) -> DataFrame:
    """Units sold in the last ``days`` days up to the latest order day, and the
    days that the stock lasts at that rate (null without sales)."""
    last = orders.agg(F.max(F.to_date("order_date"))).first()[0]
    recent = (orders.where(F.to_date("order_date") > F.date_sub(F.lit(last).cast("date"), days))
              .groupBy("product_id").agg(F.sum("quantity").alias("sold")))
    units = F.coalesce("sold", F.lit(0))
    return latest.join(recent, "product_id", "left").select(
        "product_id", "product_name", "is_active", "stock_qty", units.alias("units_sold"),
        F.when(units > 0, F.col("stock_qty").cast("double") * days / units).alias("days_left"))
