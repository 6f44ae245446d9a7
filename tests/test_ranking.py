"""Distributed ranking helpers against plain single-window ranking."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators.analytics import global_rank, ntile_of_rank, top_k_per_group


def _data(spark):
    # Made-up values: one hot group holding most rows, heavy ties.
    rng = random.Random(3)
    rows = [("hot" if i % 10 else f"g{i % 7}", f"id{i:05d}", rng.randint(0, 20)) for i in range(3000)]
    return spark.createDataFrame(rows, "grp string, id string, v int")


def test_salted_top_k_with_ties_equals_plain_rank(spark):
    df = _data(spark)
    order = [F.col("v").desc()]
    got = sorted(tuple(r) for r in top_k_per_group(df, "grp", order, 5, rank_fn=F.rank, salt_key="id")
                 .select("grp", "id", "_rank").collect())
    w = Window.partitionBy("grp").orderBy(*order)
    want = sorted(tuple(r) for r in df.withColumn("_rank", F.rank().over(w)).where("_rank <= 5")
                  .select("grp", "id", "_rank").collect())
    assert got == want


def test_salted_top_k_row_number_equals_plain(spark):
    df = _data(spark)
    order = [F.col("v").desc(), F.col("id")]
    got = sorted(tuple(r) for r in top_k_per_group(df, "grp", order, 10, salt_key="id")
                 .select("grp", "id", "_rank").collect())
    w = Window.partitionBy("grp").orderBy(*order)
    want = sorted(tuple(r) for r in df.withColumn("_rank", F.row_number().over(w)).where("_rank <= 10")
                  .select("grp", "id", "_rank").collect())
    assert got == want


def test_global_rank_and_ntile_equal_single_window(spark):
    df = _data(spark).repartition(7)
    order = [F.col("v").asc(), F.col("id")]
    n = df.count()
    got = {r.id: (r._rank, r.tile) for r in global_rank(df, order)
           .withColumn("tile", ntile_of_rank(F.col("_rank"), F.lit(n), 5)).collect()}
    w = Window.orderBy(*order)
    want = {r.id: (r.rn, r.tile) for r in df.select(
        "id", F.row_number().over(w).alias("rn"), F.ntile(5).over(w).alias("tile")).collect()}
    assert got == want


def test_city_rank_with_massive_ties(spark):
    import datetime as dt
    from ledgerlake.operators.analytics import customer_city_rank
    # Made-up customers: Oslo has two buyers and 500 customers who never bought
    # (all tied at value 0); Rome has 40 buyers with repeated values.
    people = [(f"O{i}", "Oslo") for i in range(502)] + [(f"R{i}", "Rome") for i in range(40)]
    latest = spark.createDataFrame(people, "customer_id string, city string")
    lines = [("x1", "O0", 50.0), ("x2", "O1", 20.0)] + \
        [(f"y{i}", f"R{i}", float(10 * (i % 4))) for i in range(40)]
    orders = spark.createDataFrame(
        [(o, c, v, dt.datetime(2024, 1, 1)) for o, c, v in lines],
        "order_id string, customer_id string, net_revenue double, order_date timestamp_ntz")
    got = {(r.city, r.customer_id): r.rank for r in customer_city_rank(orders, latest).collect()}
    w = Window.partitionBy("city").orderBy(F.col("value").desc())
    values = orders.groupBy("customer_id").agg(F.sum("net_revenue").alias("v"))
    brute = (latest.join(values, "customer_id", "left")
             .select("city", "customer_id", F.coalesce("v", F.lit(0.0)).alias("value"))
             .withColumn("rank", F.rank().over(w)).where("rank <= 5"))
    want = {(r.city, r.customer_id): r.rank for r in brute.collect()}
    assert got == want
    assert sum(1 for (city, _), rank in got.items() if city == "Oslo" and rank == 3) == 500
