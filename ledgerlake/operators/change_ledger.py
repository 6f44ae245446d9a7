"""What every delivery of an orders file changed in the revenue of each month.

The changes of all deliveries landed up to any moment add up to the revenue as
it was known then, so past figures can be rebuilt and later ones explained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import cents, from_cents
from ledgerlake.operators.silver import silver_orders

DELIVERY = ["src_path", "landed_at"]


def revenue_change_ledger(lines: DataFrame) -> DataFrame:
    """One row per delivery and month in which it, or the delivery of the same
    file that it replaces, has valid lines. Lines without a date form the month
    null. ``lines`` are landed order lines of all deliveries.

    Each delivery's months are summed once and booked twice: for the delivery
    itself and, taken back, for the one that replaces it.
    """
    deliveries = lines.select(*DELIVERY).distinct()
    of_file = Window.partitionBy("src_path").orderBy("landed_at")
    order = deliveries.select(*DELIVERY, F.lag("landed_at").over(of_file).alias("replaces"),
                              F.lead("landed_at").over(of_file).alias("replaced_by"))
    months = (silver_orders(lines, keep=DELIVERY)
              .groupBy(*DELIVERY, F.trunc("order_date", "month").alias("month"))
              .agg(F.count("*").alias("lines"), F.sum(cents("net_revenue")).alias("cents"))
              .join(order, DELIVERY))
    none = F.lit(0).cast("long")
    entries = F.array(
        F.struct(F.col("landed_at").alias("at"), F.col("replaces").alias("replaces"),
                 none.alias("before"), F.col("lines").alias("after"), F.col("cents").alias("change")),
        F.struct(F.col("replaced_by").alias("at"), F.col("landed_at").alias("replaces"),
                 F.col("lines").alias("before"), none.alias("after"), (-F.col("cents")).alias("change")))
    booked = months.select("src_path", "month", F.inline(entries)).where(F.col("at").isNotNull())
    return (booked.groupBy("src_path", F.col("at").alias("landed_at"), "month", "replaces")
            .agg(F.sum("before").alias("lines_before"), F.sum("after").alias("lines_after"), F.sum("change").alias("cents"))
            .select(*DELIVERY, "month", "replaces", "lines_before", "lines_after", from_cents(F.col("cents")).alias("revenue_change")))
