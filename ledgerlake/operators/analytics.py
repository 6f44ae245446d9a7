"""Analytic reports over silver orders, returns, customers and the catalog.

Joins against per-product or per-customer tables happen after the order
lines are reduced to one row per join key where the result allows it, so
hot keys shrink before any shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import cents, decimal_sum, from_cents
from ledgerlake.operators import gold as gold_ops
from ledgerlake.operators.silver import UNKNOWN_CUSTOMER


def _revenue(col: str = "net_revenue") -> Column:
    return from_cents(F.coalesce(F.sum(cents(col)), F.lit(0)))


# Salt buckets that spread one large group over several tasks in top-k.
TOP_K_SALT = 16


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                    rank_fn=F.row_number, salt_key: str | None = None) -> DataFrame:
    """Rows whose rank within ``group`` is at most ``k``, plus a ``_rank``
    column. A rank never falls when rows are removed, so each group is first
    cut to its top ``k`` within salt buckets (spreading a huge group over
    many tasks) and then ranked again among those candidates, which gives the
    exact ranks."""
    salt = F.abs(F.xxhash64(F.col(salt_key or group))) % TOP_K_SALT
    local = Window.partitionBy(group, "_salt").orderBy(*order)
    candidates = (df.withColumn("_salt", salt).withColumn("_local", rank_fn().over(local))
                  .where(F.col("_local") <= k).drop("_salt", "_local"))
    w = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn("_rank", rank_fn().over(w)).where(F.col("_rank") <= k)


def global_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``_rank`` (1, 2, ...) in a strict total ``order`` without moving all
    rows into one task: a range-partitioned sort numbers rows within each
    partition, and per-partition row counts (one small row per partition)
    give the offsets."""
    # Persisted so the sort runs once for both the per-partition counts and
    # the numbering. The order is strict and the range bounds are fixed once
    # per plan, so a partition recomputed after a lost executor gets the
    # same ids.
    ids = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).persist()
    ids = ids.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (ids.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn("_rank", F.col("_offset") + F.col("_pos") + 1)
            .drop("_mid", "_pid", "_pos", "_offset"))


def ntile_of_rank(rank: Column, total: Column, n: int) -> Column:
    """The ntile (1..n) of a 1-based rank among ``total`` rows: groups as equal
    as possible, earlier groups larger by at most one."""
    q = F.floor(total / n)
    rem = total - q * n
    big = rem * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((rank - big - 1) / q) + 1).cast("int")


def revenue_by_category_month(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly lines, orders, units and revenue per current catalog category."""
    dated = orders.where(F.col("order_date").isNotNull())
    cats = catalog.select("product_id", "category")
    lines = dated.join(cats, "product_id", "left")
    return lines.groupBy(F.trunc("order_date", "month").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        _revenue().alias("revenue"),
    )


def revenue_rollup_calendar(orders: DataFrame) -> DataFrame:
    """Revenue, lines and distinct orders per day, month, year and in total."""
    # An order counts in each period on its first day there. So every level is a
    # sum over days, and only days, not orders, are rolled up.
    per_order = (orders.where(F.col("order_date").isNotNull())
                 .groupBy(F.col("order_date").cast("date").alias("day"), "order_id")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.sum(cents("net_revenue")).alias("_cents")))
    before = F.lag("day").over(Window.partitionBy("order_id").orderBy("day"))
    known, first = F.col("order_id").isNotNull(), F.col("_before").isNull()
    days = per_order.withColumn("_before", before).groupBy("day").agg(
        F.count_if(known).alias("_in_day"),
        F.count_if(known & (first | (F.trunc("_before", "month") < F.trunc("day", "month")))).alias("_in_month"),
        F.count_if(known & (first | (F.year("_before") < F.year("day")))).alias("_in_year"),
        F.count_if(known & first).alias("_in_all"),
        F.sum("_lines").alias("_lines"), F.sum("_cents").alias("_cents"))
    agg = days.select(F.year("day").alias("year"), F.month("day").alias("month"), "*").rollup("year", "month", "day").agg(
        *[F.sum(c).alias(c) for c in ("_in_day", "_in_month", "_in_year", "_in_all")],
        F.sum("_lines").cast("long").alias("lines"),
        from_cents(F.coalesce(F.sum("_cents"), F.lit(0))).alias("revenue"),
        F.grouping_id().alias("_gid"),
    )

    def by_level(day, month, year, total):
        return (F.when(F.col("_gid") == 0, day).when(F.col("_gid") == 1, month)
                .when(F.col("_gid") == 3, year).otherwise(total))
    return agg.select(by_level("day", "month", "year", "all").alias("level"), "year", "month", "day",
                      by_level(*[F.col(c) for c in ("_in_day", "_in_month", "_in_year", "_in_all")]).alias("orders"),
                      "lines", "revenue")


def city_tier_revenue_cube(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Buyers, orders and revenue by city and tier with every subtotal."""
    profiles = latest.select("customer_id", "city", "tier")
    # Lines are first reduced to one row per (customer, order): the cube then
    # expands and shuffles orders, not lines.
    per_order = orders.groupBy("customer_id", "order_id").agg(F.sum(cents("net_revenue")).alias("_cents"))
    lines = per_order.join(profiles, "customer_id")
    agg = lines.cube("city", "tier").agg(
        F.count_distinct("customer_id").alias("buyers"),
        F.count_distinct("order_id").alias("orders"),
        from_cents(F.coalesce(F.sum("_cents"), F.lit(0))).alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    grouping = (F.when(F.col("_gid") == 0, "city_tier").when(F.col("_gid") == 1, "city")
                .when(F.col("_gid") == 2, "tier").otherwise("all"))
    return agg.select(grouping.alias("grouping"), "city", "tier", "buyers", "orders", "revenue")


def product_sales(orders: DataFrame) -> DataFrame:
    """Units and exact revenue cents per product id."""
    return orders.groupBy("product_id").agg(F.sum("quantity").alias("_units"),
                                            F.sum(cents("net_revenue")).alias("_cents"))


def top_products_per_category(orders: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling catalog products by revenue in each category.
    The ranking window runs over one row per product, not per line."""
    sales = catalog.select("product_id", "product_name", "category").join(
        product_sales(orders), "product_id", "left")
    ranked = sales.select(
        "category", "product_id", "product_name",
        from_cents(F.coalesce(F.col("_cents"), F.lit(0))).alias("revenue"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.col("_cents"), F.lit(0)).alias("_c"),
    )
    order = [F.col("_c").desc(), F.col("product_id").asc()]
    top = top_k_per_group(ranked, "category", order, k, salt_key="product_id")
    return top.select("category", F.col("_rank").cast("int").alias("position"), "product_id",
                      "product_name", "revenue", "units")


def daily_revenue_moving_average(orders: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order day with its
    revenue, trailing seven-day revenue and daily average. Days are few
    (one row per calendar day), so the calendar and window are small."""
    daily = gold_ops.daily_revenue(orders).select(
        F.col("order_date").alias("day"),
        cents("gross_revenue").alias("_c"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    days = calendar.join(daily, "day", "left").withColumn("_c", F.coalesce(F.col("_c"), F.lit(0)))
    w = Window.orderBy("day").rowsBetween(-6, 0)
    total = F.sum("_c").over(w)
    return days.select(
        "day",
        (F.col("_c").cast("double") / 100).alias("day_revenue"),
        (total.cast("double") / 100).alias("revenue_7d"),
        (total.cast("double") / 100 / 7).alias("avg_7d"),
    )


def product_return_rates(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per ordered product: lines, units, matching returns, refunds and rate."""
    per_product = orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    line_keys = orders.select("order_id", "product_id").distinct()
    matched = returns.join(line_keys, ["order_id", "product_id"], "left_semi")
    per_return = matched.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("returns"), decimal_sum("refund_amount").alias("refunded"))
    out = per_product.join(per_return, "product_id", "left")
    return out.select(
        "product_id", F.col("lines").cast("long"), F.col("units").cast("long"),
        F.coalesce(F.col("returns"), F.lit(0)).cast("long").alias("returns"),
        F.coalesce(F.col("refunded"), F.lit(0.0)).alias("refunded"),
        (F.coalesce(F.col("returns"), F.lit(0)) / F.col("lines").cast("double")).alias("return_rate"),
    )


def return_reason_monthly(returns: DataFrame) -> DataFrame:
    """Monthly returns, approved returns and refunds per case-folded reason."""
    rows = returns.where(F.col("reason").isNotNull())
    return rows.groupBy(F.trunc("return_date", "month").alias("month"),
                        F.lower("reason").alias("reason_key")).agg(
        F.count(F.lit(1)).alias("returns"),
        F.count_if(F.col("status") == "approved").alias("approved"),
        decimal_sum("refund_amount").alias("refunded"),
    )


def supplier_stock_value(catalog: DataFrame) -> DataFrame:
    """Stock units and their value at cost and list price per supplier."""
    from ledgerlake.functions.text import clean
    rows = catalog.select(
        clean("supplier").alias("supplier_key"), "is_active", "stock_qty",
        (F.col("stock_qty").cast("decimal(20,0)") * F.col("cost_price").cast("decimal(20,6)")).alias("_cost"),
        (F.col("stock_qty").cast("decimal(20,0)") * F.col("sell_price").cast("decimal(20,6)")).alias("_retail"),
    )
    return rows.groupBy("supplier_key").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("is_active")).alias("active_products"),
        F.coalesce(F.sum("stock_qty"), F.lit(0)).cast("long").alias("stock_units"),
        F.coalesce(F.sum("_cost").cast("double"), F.lit(0.0)).alias("stock_cost"),
        F.coalesce(F.sum("_retail").cast("double"), F.lit(0.0)).alias("stock_retail"),
    )


def customer_rfm_scores(orders: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary quintile scores per identified buyer."""
    identified = orders.where(F.col("customer_id") != UNKNOWN_CUSTOMER)
    per_customer = identified.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum(cents("net_revenue")).alias("_cents"),
    ).where(F.col("_last").isNotNull())
    base = per_customer.select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), F.col("_last").cast("date")).alias("recency_days"),
        F.col("frequency").cast("long"),
        from_cents(F.col("_cents")).alias("monetary"), "_cents")
    # One row per customer, kept once; each score ranks it on its own.
    base = base.persist()
    total = base.count()
    scored = base
    for name, order in (("r_score", [F.col("recency_days").desc(), F.col("customer_id")]),
                        ("f_score", [F.col("frequency").asc(), F.col("customer_id")]),
                        ("m_score", [F.col("_cents").asc(), F.col("customer_id")])):
        keys = base.select("customer_id", "recency_days", "frequency", "_cents")
        ranked = global_rank(keys, order).select(
            "customer_id", ntile_of_rank(F.col("_rank"), F.lit(total), 5).alias(name))
        scored = scored.join(ranked, "customer_id")
    return scored.select(
        "customer_id", F.col("recency_days").cast("int"), "frequency", "monetary",
        F.col("r_score").cast("int"), F.col("f_score").cast("int"), F.col("m_score").cast("int"),
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm"))


def customer_city_rank(orders: DataFrame, latest: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-value customers of each city; ties share a rank and
    the next rank is skipped.

    A customer's rank is 1 + the number of customers of its city with a
    strictly greater value, so only a city's top ``k`` distinct values can
    qualify. Those are found with a salted top-k over distinct (city, value)
    rows, ranked from their customer counts, and joined back to the
    customers; no task ever sorts a whole city, however many customers tie."""
    values = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_lines"),
                                               F.sum(cents("net_revenue")).alias("_cents"))
    people = (latest.where(F.col("city").isNotNull()).select("customer_id", "city")
              .join(values, "customer_id", "left")
              .withColumn("_c", F.coalesce(F.col("_cents"), F.lit(0))))
    per_value = people.groupBy("city", "_c").agg(F.count(F.lit(1)).alias("_n"))
    top_values = top_k_per_group(per_value, "city", [F.col("_c").desc()], k, salt_key="_c")
    w = Window.partitionBy("city").orderBy(F.col("_c").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked_values = (top_values.withColumn("rank", F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1)
                     .where(F.col("rank") <= k).select("city", "_c", "rank"))
    ranked = people.join(ranked_values, ["city", "_c"])
    return ranked.select(
        "city", "customer_id", F.col("rank").cast("int"),
        from_cents(F.col("_c")).alias("value"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("lines"))


def repeat_purchase_gaps(orders: DataFrame) -> DataFrame:
    """Distinct order days and gaps between them per returning customer."""
    days = (orders.where(F.col("order_date").isNotNull()
                         & (F.col("customer_id") != UNKNOWN_CUSTOMER))
            .select("customer_id", F.col("order_date").cast("date").alias("day")).distinct())
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("_gap", F.datediff("day", F.lag("day").over(w)))
    agg = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.max("_gap").cast("int").alias("max_gap_days"))
    return agg.where(F.col("order_days") >= 2).select(
        "customer_id", "order_days", "first_day", "last_day",
        (F.datediff("last_day", "first_day") / (F.col("order_days") - 1).cast("double")).alias("mean_gap_days"),
        "max_gap_days")


def signup_cohort_retention(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Share of each monthly signup cohort buying in each later month."""
    people = latest.where(F.col("signup_date").isNotNull()).select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month"))
    sizes = people.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (orders.where(F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("order_month")).distinct())
    joined = people.join(active, "customer_id")
    months = (F.year("order_month") - F.year("cohort_month")) * 12 + \
        (F.month("order_month") - F.month("cohort_month"))
    per_month = (joined.select("cohort_month", "customer_id", months.alias("months_since"))
                 .where(F.col("months_since") >= 0)
                 .groupBy("cohort_month", "months_since")
                 .agg(F.count_distinct("customer_id").alias("active_customers")))
    out = per_month.join(sizes, "cohort_month")
    return out.select("cohort_month", F.col("months_since").cast("int"), "cohort_size",
                      "active_customers",
                      (F.col("active_customers") / F.col("cohort_size").cast("double")).alias("retention"))
