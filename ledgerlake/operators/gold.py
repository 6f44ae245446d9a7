"""Gold layer: the five KPI tables built from silver tables.

Plans aggregate before they join wherever the result allows it, so a hot key
(such as the shared guest customer or the 'UNKNOWN' placeholder) is reduced
by map-side partial aggregation before any shuffle join sees it. Money is
summed as exact long cents (net revenue is cent-rounded by construction) so
results never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import cents, decimal_sum, from_cents, ratio2, round2

GOLD_TABLES = [
    "daily_revenue_summary",
    "product_performance",
    "customer_lifetime_value",
    "city_revenue_summary",
    "return_analysis",
]

# The silver tables each gold table reads.
GOLD_INPUTS = {
    "daily_revenue_summary": ["orders"],
    "product_performance": ["products", "orders"],
    "customer_lifetime_value": ["customers", "orders", "returns"],
    "city_revenue_summary": ["customers", "orders"],
    "return_analysis": ["returns"],
}


def _created(df: DataFrame, run_ts: Column | None) -> DataFrame:
    ts = run_ts if run_ts is not None else F.current_timestamp()
    return df.withColumn("gold_created_at", ts.cast("timestamp"))


def order_totals(orders: DataFrame, returns: DataFrame | None = None) -> DataFrame:
    """The order lines summed per day, per product and per customer, for all the
    gold tables that need them. ``level`` names the key of a row: 'day',
    'product' or 'customer'.

    The lines are shuffled once, to their order, and sorted there once, by product.
    The first line of an order, and of each of its products, is marked, so distinct
    orders are sums of marks. An order of several customers stays apart in
    ``shared_order``, as customers of one city must count it once; one of several
    days in ``spread_order``, as each day counts it. Each line carries the returns
    of its order.
    """
    status = F.col("status")
    lines = orders.select(
        "order_id", "customer_id", "product_id", "quantity", "order_date", cents("net_revenue").alias("cents"),
        F.when(status == "completed", 1).when(status == "cancelled", 2).cast("byte").alias("state")).repartition("order_id")
    counts = F.lit(0).cast("long").alias("return_count")
    lines = lines.select("*", counts) if returns is None else lines.join(return_counts(returns), "order_id", "left")
    by_product = Window.partitionBy("order_id").orderBy("product_id")
    whole = by_product.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def several(key: str) -> Column:
        return F.min(key).over(whole) != F.max(key).over(whole)
    placed = lines.withColumn("day", F.col("order_date").cast("date")).withColumns({
        "first_line": (F.row_number().over(by_product) == 1) & F.col("order_id").isNotNull(),
        "same_product": F.lag("product_id").over(by_product).eqNullSafe(F.col("product_id")),
        "shared_order": F.when(several("customer_id"), F.col("order_id")),
        # The first line may be one without a day.
        "spread_order": F.when(several("day") | (F.count("day").over(whole) < F.count(F.lit(1)).over(whole)), F.col("order_id")),
    })
    new_product = F.col("first_line") | (~F.col("same_product") & F.col("order_id").isNotNull())
    keys = ["day", "spread_order", "product_id", "customer_id", "shared_order"]
    level = F.when(F.grouping("day") == 0, "day").when(F.grouping("product_id") == 0, "product").otherwise("customer")
    return placed.groupingSets([["day", "spread_order"], ["product_id"], ["customer_id", "shared_order"]], *keys).agg(
        level.alias("level"),
        F.count_if(new_product).alias("product_orders"),
        F.count_if("first_line").alias("own_orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("cents").alias("cents"),
        F.sum(F.when(F.col("state") == 1, F.col("cents"))).alias("completed_cents"),
        F.count_if(F.col("state") == 2).alias("cancelled"),
        F.max("order_date").alias("last_order_date"),
        F.sum(F.coalesce("return_count", F.lit(0))).alias("returned"),
    )


def daily_revenue(orders: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """One row per order day: distinct orders, gross and completed revenue and
    cancelled lines. Lines without a date are left out."""
    lines = (orders.where(F.col("order_date").isNotNull())
             .select(F.col("order_date").cast("date").alias("order_date"), "order_id",
                     "status", cents("net_revenue").alias("cents")))
    out = lines.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        from_cents(F.coalesce(F.sum("cents"), F.lit(0))).alias("gross_revenue"),
        from_cents(F.coalesce(F.sum(F.when(F.col("status") == "completed", F.col("cents"))
                                    .otherwise(F.lit(0))), F.lit(0))).alias("completed_revenue"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_orders"),
    )
    return _created(out, run_ts)


def product_performance(products: DataFrame, orders: DataFrame, run_ts: Column | None = None,
                        per_product: DataFrame | None = None) -> DataFrame:
    """Every product row group with its distinct orders, units and revenue;
    unsold products get zeros and orders for unknown products vanish.

    Lines are first reduced to one row per product id, then joined to the
    product groups. A product row occurring n times pairs with each line n
    times, so its sums are scaled by n while its distinct orders are not.
    ``per_product`` holds the reduced lines where they are known already.
    """
    keys = ["product_id", "product_name", "category", "margin_pct", "stock_qty"]
    groups = products.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    if per_product is None:
        per_product = orders.groupBy("product_id").agg(
            F.count_distinct("order_id").alias("times_ordered"),
            F.sum("quantity").alias("_units"),
            F.sum(cents("net_revenue")).alias("_cents"),
        )
    joined = groups.join(per_product, "product_id", "left")
    out = joined.select(
        *keys,
        F.coalesce(F.col("times_ordered"), F.lit(0)).cast("long").alias("times_ordered"),
        F.coalesce(F.col("_units") * F.col("_copies"), F.lit(0)).cast("long").alias("units_sold"),
        from_cents(F.coalesce(F.col("_cents") * F.col("_copies"), F.lit(0))).alias("total_revenue"),
    )
    return _created(out, run_ts)


def return_counts(returns: DataFrame) -> DataFrame:
    """Silver return rows per order id, any status."""
    return returns.groupBy("order_id").agg(F.count(F.lit(1)).alias("return_count"))


def customer_order_metrics(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per order customer_id: lines, exact cents, last order date and returns,
    where each line carries the return count of its order.

    Only the ids of lines are shuffled to the returns of their order; the sums
    are taken per customer at once.
    """
    sums = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(cents("net_revenue")).alias("_cents"),
        F.max("order_date").alias("last_order_date"),
    )
    returned = orders.select("customer_id", "order_id").join(return_counts(returns), "order_id").groupBy(
        "customer_id").agg(F.sum("return_count").alias("total_returns"))
    return sums.join(returned, "customer_id", "left")


def customer_lifetime_value(customers: DataFrame, orders: DataFrame, returns: DataFrame,
                            run_ts: Column | None = None, metrics: DataFrame | None = None) -> DataFrame:
    """One row per silver customer row with its lines, value, average line
    value, last order date and returns; customers without lines get zeros.
    ``metrics`` holds the customers' order metrics where they are known already."""
    metrics = customer_order_metrics(orders, returns) if metrics is None else metrics
    joined = customers.select("customer_id", "full_name", "city", "tier").join(
        metrics, "customer_id", "left")
    value = from_cents(F.col("_cents"))
    out = joined.select(
        "customer_id", "full_name", "city", "tier",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(round2(value), F.lit(0.0)).alias("lifetime_value"),
        F.coalesce(ratio2(value, F.col("total_orders")), F.lit(0.0)).alias("avg_order_value"),
        F.col("last_order_date"),
        F.coalesce(F.col("total_returns"), F.lit(0)).cast("long").alias("total_returns"),
    )
    return _created(out, run_ts)


def _city_customers(customers: DataFrame) -> DataFrame:
    return (customers.where(F.col("city").isNotNull())
            .groupBy("city", "customer_id").agg(F.count(F.lit(1)).alias("_copies")))


def _city_sums(city_customers: DataFrame, per_customer: DataFrame) -> DataFrame:
    """Per city: customers, and the sums of their lines, cents and own orders."""
    return (city_customers.join(per_customer, "customer_id", "left")
            .groupBy("city").agg(
                F.count(F.lit(1)).alias("total_customers"),
                F.sum(F.col("_copies") * F.col("_cents")).alias("_cents"),
                F.sum(F.col("_copies") * F.col("_lines")).alias("_pairs"),
                F.sum("_own_orders").alias("_own_orders"),
            ))


def _city_summary(sums: DataFrame, city_orders: DataFrame, run_ts: Column | None) -> DataFrame:
    """``city_orders`` holds the distinct orders of a city beside its own ones."""
    joined = sums.join(city_orders, "city", "left")
    revenue = from_cents(F.coalesce(F.col("_cents"), F.lit(0)))
    total_orders = F.coalesce("total_orders", F.lit(0)) + F.coalesce("_own_orders", F.lit(0))
    out = joined.select(
        "city",
        F.col("total_customers").cast("long").alias("total_customers"),
        total_orders.cast("long").alias("total_orders"),
        revenue.alias("total_revenue"),
        F.when(F.col("_pairs") > 0, ratio2(revenue, F.col("_pairs"))).alias("avg_order_value"),
    )
    return _created(out, run_ts)


def city_revenue(customers: DataFrame, orders: DataFrame,
                 run_ts: Column | None = None) -> DataFrame:
    """One row per non-null city: customers (buyers or not), distinct orders,
    revenue and average line value over customer-line pairs."""
    city_customers = _city_customers(customers)
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(cents("net_revenue")).alias("_cents"), F.lit(0).alias("_own_orders"))
    customer_orders = orders.where(F.col("order_id").isNotNull()).select(
        "customer_id", "order_id").distinct()
    distinct_orders = (city_customers.select("city", "customer_id")
                       .join(customer_orders, "customer_id")
                       .groupBy("city").agg(F.count_distinct("order_id").alias("total_orders")))
    return _city_summary(_city_sums(city_customers, per_customer), distinct_orders, run_ts)


def return_analysis(returns: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """One row per (reason, return_status): returns, total and average refund."""
    rows = returns.where(F.col("reason").isNotNull() & F.col("status").isNotNull())
    agg = rows.groupBy("reason", F.col("status").alias("return_status")).agg(
        F.count(F.lit(1)).alias("return_count"),
        decimal_sum("refund_amount").alias("total_refunded"),
    )
    out = agg.withColumn("avg_refund", ratio2(F.col("total_refunded"), F.col("return_count")))
    return _created(out.select("reason", "return_status", "return_count", "total_refunded",
                               "avg_refund"), run_ts)


def from_totals(name: str, totals: DataFrame, silver: dict[str, DataFrame], run_ts: Column | None = None) -> DataFrame:
    """A gold table that reads orders, built from their ``order_totals``."""
    if name == "daily_revenue_summary":
        own_orders = F.sum(F.when(F.col("spread_order").isNull(), F.col("own_orders")))
        days = totals.where((F.col("level") == "day") & F.col("day").isNotNull()).groupBy(F.col("day").alias("order_date"))
        return _created(days.agg(
            (F.coalesce(own_orders, F.lit(0)) + F.count("spread_order")).alias("total_orders"),
            from_cents(F.coalesce(F.sum("cents"), F.lit(0))).alias("gross_revenue"),
            from_cents(F.coalesce(F.sum("completed_cents"), F.lit(0))).alias("completed_revenue"),
            F.sum("cancelled").alias("cancelled_orders")), run_ts)
    if name == "product_performance":
        per_product = totals.where("level = 'product'").select(
            "product_id", F.col("product_orders").alias("times_ordered"), F.col("units").alias("_units"),
            F.col("cents").alias("_cents"))
        return product_performance(silver["products"], silver["orders"], run_ts, per_product)
    buyers = totals.where("level = 'customer'")
    if name == "customer_lifetime_value":
        metrics = buyers.groupBy("customer_id").agg(
            F.sum("lines").alias("total_orders"), F.sum("cents").alias("_cents"),
            F.max("last_order_date").alias("last_order_date"), F.sum("returned").alias("total_returns"))
        return customer_lifetime_value(silver["customers"], silver["orders"], silver["returns"], run_ts, metrics)
    if name == "city_revenue_summary":
        city_customers = _city_customers(silver["customers"])
        per_customer = buyers.groupBy("customer_id").agg(
            F.sum("lines").alias("_lines"), F.sum("cents").alias("_cents"),
            F.sum(F.when(F.col("shared_order").isNull(), F.col("own_orders"))).alias("_own_orders"))
        shared = (city_customers.join(buyers.where(F.col("shared_order").isNotNull()), "customer_id")
                  .groupBy("city").agg(F.count_distinct("shared_order").alias("total_orders")))
        return _city_summary(_city_sums(city_customers, per_customer), shared, run_ts)
    raise ValueError(f"{name} does not read orders")


def build_gold(name: str, silver: dict[str, DataFrame], run_ts: Column | None = None) -> DataFrame:
    """Build one gold table by name from a dict of silver tables."""
    if name == "daily_revenue_summary":
        return daily_revenue(silver["orders"], run_ts)
    if name == "product_performance":
        return product_performance(silver["products"], silver["orders"], run_ts)
    if name == "customer_lifetime_value":
        return customer_lifetime_value(silver["customers"], silver["orders"], silver["returns"], run_ts)
    if name == "city_revenue_summary":
        return city_revenue(silver["customers"], silver["orders"], run_ts)
    if name == "return_analysis":
        return return_analysis(silver["returns"], run_ts)
    raise ValueError(f"unknown gold table: {name}")

