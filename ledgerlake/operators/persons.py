"""Real persons behind customer ids: one profile and lifetime value for all the
ids that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import cents, from_cents
from ledgerlake.operators.silver import UNKNOWN_CUSTOMER

PROFILE = ["full_name", "email", "city", "tier"]


def _profiles(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """Per person each profile value that landed last, of its own; of values
    that landed together the greatest."""
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct("landed_at", c)))[c].alias(c) for c in PROFILE]
    return customers.join(ids, "customer_id").groupBy("cluster_id").agg(*last)


def _purchases(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """Per person distinct orders, cents and the last order date.

    Lines shrink to one row per customer id before they meet the persons, so a
    shared account is no hot key. An order spread over several ids of a person
    then counts too often, which only persons with several ids need to mend.
    """
    per_order = (orders.where(F.col("customer_id") != UNKNOWN_CUSTOMER).groupBy("customer_id", "order_id")
                 .agg(F.sum(cents("net_revenue")).alias("cents"), F.max("order_date").alias("last")))
    per_id = per_order.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"), F.sum("cents").alias("cents"), F.max("last").alias("last"))
    sums = per_id.join(ids, "customer_id").groupBy("cluster_id").agg(
        F.sum("orders").alias("orders"), F.sum("cents").alias("cents"), F.max("last").alias("last_order_date"))
    again = (per_order.where(F.col("order_id").isNotNull()).join(ids.where("cluster_size > 1"), "customer_id")
             .groupBy("cluster_id", "order_id").agg((F.count("*") - 1).alias("again")).where("again > 0")
             .groupBy("cluster_id").agg(F.sum("again").alias("again")))
    return sums.join(again, "cluster_id", "left").withColumn("orders", F.col("orders") - F.coalesce("again", F.lit(0)))


def person_lifetime_value(customers: DataFrame, orders: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per person of ``clusters`` (customer_id, cluster_id, cluster_size).
    customers are silver customers with landed_at. Persons without order lines
    get zeros; lines without a known customer id count for nobody."""
    persons = clusters.groupBy("cluster_id").agg(F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
    return (persons.join(_profiles(customers, clusters), "cluster_id", "left")
            .join(_purchases(orders, clusters), "cluster_id", "left")
            .select("cluster_id", "customer_ids", *PROFILE, F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    from_cents(F.coalesce("cents", F.lit(0))).alias("lifetime_value"), "last_order_date"))
