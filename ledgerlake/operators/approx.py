"""Cheap estimates for full-scale monitoring: distinct counts, quantiles and
heavy hitters, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import cents, from_cents
from ledgerlake.functions.text import strip

QUANTILES = [0.5, 0.9, 0.99]


def approx_daily_distinct_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per order day (HyperLogLog++, relative
    standard deviation ``rsd``; 0.01 keeps every day well within 5%)."""
    dated = orders.where(F.col("order_date").isNotNull())
    return dated.groupBy(F.col("order_date").cast("date").alias("order_date")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("estimated_customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def order_values(orders: DataFrame) -> DataFrame:
    """Exact value of every order with a non-blank id."""
    return (orders.where(strip("order_id") != "").groupBy("order_id")
            .agg(F.sum(cents("net_revenue")).alias("_cents"))
            .select("order_id", from_cents(F.col("_cents")).alias("value")))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order value; the rank error is at
    most 1 / ``accuracy`` of the order count, and each value is a real order's."""
    values = order_values(orders)
    agg = values.agg(F.percentile_approx("value", QUANTILES, accuracy).alias("vals"),
                     F.count(F.lit(1)).alias("orders"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return agg.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("vals").alias("value"))).alias("z"),
                      "orders").select(F.col("z.q").alias("q"), F.col("z.value").alias("value"),
                                       "orders")


def approx_top_customers(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer ids carrying at least ``share`` of all order lines. Counts come
    from a partial-aggregated group-by, so they are exact (well within the
    allowed 0.001 of all lines) and a hot id costs one row per partition."""
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return (counts.where(F.col("_n") >= F.lit(share * total))
            .select("customer_id", F.col("_n").cast("double").alias("estimated_lines"),
                    (F.col("_n") / F.lit(float(max(total, 1)))).alias("estimated_share")))
