"""Data-quality reports over landed and silver tables.

Exists / not-exists checks are anti and semi joins on exact keys; every
count is an aggregation, so hot keys are reduced map-side before shuffling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import dates, numbers, text
from ledgerlake.functions.numbers import cents, from_cents
from ledgerlake.operators import silver as silver_ops
from ledgerlake.operators.bronze import ORDER_FIELDS, PRODUCT_FIELDS, RETURN_FIELDS

KEY_COLUMNS = {
    "order_lines": "order_id",
    "product_catalog": "product_id",
    "customer_profiles": "customer_id",
    "return_requests": "return_id",
}


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per landed table: rows, distinct rows, repeated rows and keys carried by
    more than one distinct row."""
    parts = []
    for name, df in tables.items():
        key = KEY_COLUMNS[name]
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"),
                                                 F.sum("_n").alias("_rows"))
        totals = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.count_if(F.col(key).isNotNull() & (F.col("_versions") > 1)).alias("keys_repeated"))
        parts.append(totals.select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            F.lit(key).alias("key_column"),
            F.col("keys_repeated").cast("long"),
        ))
    return reduce(DataFrame.unionByName, parts)


PROFILE_COLUMNS = {
    "order_lines": ORDER_FIELDS,
    "product_catalog": PRODUCT_FIELDS,
    "customer_profiles": ["customer_id", "full_name", "email", "city", "signup_date", "tier"],
    "return_requests": RETURN_FIELDS,
}


def column_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per business column: rows, nulls, blanks, values CLEAN nulls, distinct
    values and the longest value. Columns are unpivoted to (column, value)
    and counted per distinct value, so the rule runs once per value."""
    parts = []
    for name, df in tables.items():
        cols = PROFILE_COLUMNS[name]
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols]))
        counted = (df.select(cells.alias("c")).select("c.*")
                   .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
        v = F.col("value")
        n = F.col("n")
        parts.append(counted.groupBy("column_name").agg(
            F.sum(n).alias("rows"),
            F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).alias("nulls"),
            F.coalesce(F.sum(F.when(v.isNotNull() & (text.strip(v) == ""), n)), F.lit(0)).alias("blanks"),
            F.coalesce(F.sum(F.when(v.isNotNull() & text.clean(v).isNull(), n)), F.lit(0)).alias("clean_nulls"),
            F.count(v).alias("distinct_values"),
            F.max(F.char_length(v)).cast("long").alias("max_length"),
        ).select(F.lit(name).alias("table_name"), "*"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column_name", *[F.col(c).cast("long") for c in
                      ["rows", "nulls", "blanks", "clean_nulls", "distinct_values", "max_length"]])


def file_quality_report(order_lines: DataFrame) -> DataFrame:
    """Per landed orders file: lines rejected, dates lost, quantities and
    customers defaulted, under the silver order rules."""
    typed = order_lines.select(
        "src_path",
        numbers.number("unit_price").isNotNull().alias("kept"),
        dates.parse_dmy("order_date").isNull().alias("no_date"),
        numbers.number("quantity").isNull().alias("no_qty"),
        text.clean("customer_id").isNull().alias("no_customer"),
    )
    agg = typed.groupBy("src_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("kept")).alias("rejected"),
        F.count_if(F.col("kept") & F.col("no_date")).alias("null_dates"),
        F.count_if(F.col("kept") & F.col("no_qty")).alias("default_quantity"),
        F.count_if(F.col("kept") & F.col("no_customer")).alias("unknown_customer"),
    )
    return agg.withColumn("reject_share", F.col("rejected") / F.col("lines").cast("double"))


def late_arrival_report(order_lines: DataFrame) -> DataFrame:
    """Per landed orders file: lines, dated lines, lines landing more than a
    day after their order date, and the longest delay."""
    day = dates.parse_dmy("order_date").cast("date")
    delay = F.datediff(F.col("landed_at").cast("date"), day)
    typed = order_lines.select("src_path", "landed_at", delay.alias("delay"))
    return typed.groupBy("src_path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count("delay").alias("dated_lines"),
        F.count_if(F.col("delay") > 1).alias("late_lines"),
        F.max("delay").cast("long").alias("max_delay_days"),
    )


def _raw_json(cols: list[str]):
    return F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in cols]),
                     {"ignoreNullFields": "false"})


def silver_rejects(landed: dict[str, DataFrame]) -> DataFrame:
    """Every row a silver job rejects, with the failed rule and its raw values."""
    fields = {"orders": ORDER_FIELDS, "products": PRODUCT_FIELDS, "returns": RETURN_FIELDS}
    parts = []
    for table, df in landed.items():
        required = silver_ops.REQUIRED_COLUMN[table]
        if table == "customers":
            rejected = df.where(F.col("customer_id").isNull())
            raw = F.col("raw_record")
        else:
            rule = {"unit_price": numbers.number("unit_price"),
                    "product_name": text.clean("product_name"),
                    "return_date": dates.parse_mdy(text.clean("return_date"))}[required]
            rejected = df.where(rule.isNull())
            raw = _raw_json(fields[table])
        parts.append(rejected.select(F.lit(table).alias("table_name"),
                                     F.lit(required).alias("failed_column"),
                                     raw.alias("raw_json")))
    return reduce(DataFrame.unionByName, parts)


def orphan_returns(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Silver returns whose order id no silver order line carries."""
    known = orders.select("order_id").distinct()
    return returns.join(known, "order_id", "left_anti").select(
        "return_id", "order_id", "product_id", "return_date", "refund_amount", "status")


def _line_summary(lines: DataFrame, key: str, with_last: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            from_cents(F.sum(cents("net_revenue"))).alias("revenue")]
    if with_last:
        aggs.append(F.max("order_date").alias("last_order_date"))
    return lines.groupBy(key).agg(*aggs)


def unknown_product_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id missing from the silver catalog: lines, orders, revenue."""
    return _line_summary(orders, "product_id").join(
        products.select("product_id").distinct(), "product_id", "left_anti")


def unknown_customer_lines(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer id without a silver customer record (the UNKNOWN
    placeholder aside): lines, orders, revenue and last order date."""
    identified = orders.where(F.col("customer_id") != silver_ops.UNKNOWN_CUSTOMER)
    return _line_summary(identified, "customer_id", with_last=True).join(
        customers.select("customer_id").distinct(), "customer_id", "left_anti")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Silver customers who never placed an order line; ``customers`` must
    carry the landed_at of each record."""
    never = customers.join(orders.select("customer_id").distinct(), "customer_id", "left_anti")
    return never.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"),
                                            F.min("landed_at").alias("first_landed_at"))


def refund_over_line_value(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Returns refunding more than the value of the lines they refund."""
    values = orders.groupBy("order_id", "product_id").agg(
        from_cents(F.sum(cents("net_revenue"))).alias("line_value"))
    joined = returns.join(values, ["order_id", "product_id"])
    return joined.where(F.col("refund_amount") > F.col("line_value")).select(
        "return_id", "order_id", "product_id", "refund_amount", "line_value",
        (F.col("refund_amount") - F.col("line_value")).alias("excess"))


def conflicting_customer_records(customers: DataFrame) -> DataFrame:
    """Customer ids whose cleaned records disagree."""
    fields = ["full_name", "email", "city", "signup_date", "tier"]
    tuples = customers.groupBy("customer_id", *fields).agg(F.count(F.lit(1)).alias("_n"))
    per_id = tuples.groupBy("customer_id").agg(
        F.sum("_n").cast("long").alias("records"),
        F.count(F.lit(1)).alias("tuples"),
        F.count_distinct("email").alias("emails"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct("tier").alias("tiers"),
    )
    return per_id.where(F.col("tuples") > 1).select(
        "customer_id", "records", "tuples", "emails", "cities", "tiers")
