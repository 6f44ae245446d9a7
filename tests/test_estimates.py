"""Estimates and raw records against brute-force answers on whole tables."""

import json

from pyspark.sql import functions as F

from ledgerlake.functions.numbers import cents
from ledgerlake.plans import jobs
from ledgerlake.sources.landing import read_landed


def _silver_orders(spark, d):
    return jobs._silver(spark, d, "orders")[0]


def test_daily_distinct_customers_within_five_percent(spark, sf001):
    got = {r.order_date: (r.estimated_customers, r.lines)
           for r in jobs.approx_daily_distinct_customers(spark, sf001).collect()}
    exact = {r.d: (r.n, r.lines) for r in _silver_orders(spark, sf001).where(F.col("order_date").isNotNull())
             .groupBy(F.col("order_date").cast("date").alias("d"))
             .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("lines")).collect()}
    assert set(got) == set(exact)
    for day, (est, lines) in got.items():
        n, exact_lines = exact[day]
        assert abs(est - n) <= 0.05 * n and lines == exact_lines


def test_order_value_quantiles_within_rank_error(spark, sf001):
    values = sorted(r.v for r in _silver_orders(spark, sf001).where(F.btrim("order_id") != "")
                    .groupBy("order_id").agg((F.sum(cents("net_revenue")) / 100.0).alias("v")).collect())
    n = len(values)
    for r in jobs.approx_order_value_quantiles(spark, sf001).collect():
        assert r.orders == n and r.value in set(values)
        at_most = sum(1 for v in values if v <= r.value)
        assert (r.q - 0.01) * n <= at_most <= (r.q + 0.01) * n


def test_top_customers_bounds(spark, sf001):
    counts = {r.customer_id: r.n for r in _silver_orders(spark, sf001).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.customer_id: r.estimated_lines for r in jobs.approx_top_customers(spark, sf001).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[c] >= 0.009 * total and abs(e - counts[c]) <= 0.001 * total for c, e in got.items())


def test_bronze_customer_raw_data_brute_force(spark, sf0001):
    out = jobs.bronze_customers(spark, sf0001).collect()
    src = read_landed(spark, sf0001, "customer_profiles").collect()
    file_keys = {}
    for r in src:
        file_keys.setdefault(r.src_path, set()).update(json.loads(r.raw_record))
    want = sorted(json.dumps({**{k: None for k in file_keys[r.src_path]}, **json.loads(r.raw_record)}, sort_keys=True)
                  for r in src)
    got = sorted(json.dumps(json.loads(r.raw_data), sort_keys=True) for r in out)
    assert got == want
