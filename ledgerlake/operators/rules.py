"""Rule audits: how every distinct raw text parses under each cleaning rule.

Each report groups the landed rows by raw value first (map-side partial
aggregation keeps the shuffle to one row per value and partition) and only
then applies the rule, so the rule runs once per distinct value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import dates, numbers, text


def _value_counts(df: DataFrame, fields: list[tuple[str, str]], label: str) -> DataFrame:
    """Rows per (label, raw_value) over the given (label value, column) pairs,
    from one scan of ``df``."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias(label), F.col(col).cast("string").alias("raw_value"))
        for name, col in fields]))
    return (df.select(pairs.alias("p")).select("p.*")
            .groupBy(label, "raw_value").agg(F.count(F.lit(1)).alias("rows")))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def status_value_map(order_lines: DataFrame, return_requests: DataFrame) -> DataFrame:
    """Every raw order and return status with its cleaned lower-case form."""
    counts = _union([
        _value_counts(order_lines, [("orders", "status")], "source"),
        _value_counts(return_requests, [("returns", "status")], "source"),
    ])
    return counts.select("source", "raw_value", text.clean_lower("raw_value").alias("clean_value"),
                         "rows")


NUMBER_FIELDS = {
    "order_lines": ["quantity", "unit_price", "discount_pct"],
    "product_catalog": ["cost_price", "sell_price", "stock_qty"],
    "return_requests": ["refund_amount"],
}


def number_parse_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw numeric text with its NUMBER and integer readings."""
    counts = _union([
        _value_counts(tables[t], [(f"{t}.{c}", c) for c in cols], "field")
        for t, cols in NUMBER_FIELDS.items()])
    num = numbers.number("raw_value")
    return counts.select("field", "raw_value", num.alias("number"),
                         numbers.as_integer(num).alias("as_integer"), "rows")


def date_parse_audit(order_lines: DataFrame, return_requests: DataFrame,
                     customer_profiles: DataFrame) -> DataFrame:
    """Every distinct raw date text with its parsed timestamp: day first for
    order dates, month first for return and signup dates."""
    counts = _union([
        _value_counts(order_lines, [("order_lines.order_date", "order_date")], "field"),
        _value_counts(return_requests, [("return_requests.return_date", "return_date")], "field"),
        _value_counts(customer_profiles, [("customer_profiles.signup_date", "signup_date")], "field"),
    ])
    parsed = (F.when(F.col("field") == "order_lines.order_date", dates.parse_dmy("raw_value"))
              .otherwise(dates.parse_mdy("raw_value")))
    return counts.select("field", "raw_value", parsed.alias("parsed"), "rows")


def name_title_case(customer_profiles: DataFrame) -> DataFrame:
    """Every distinct raw customer name, city and tier with its TITLE form."""
    counts = _value_counts(customer_profiles,
                           [("full_name", "full_name"), ("city", "city"), ("tier", "tier")], "field")
    return counts.select("field", "raw_value", text.clean_title("raw_value").alias("title_value"),
                         "rows")


def active_flag_map(product_catalog: DataFrame) -> DataFrame:
    """Every distinct raw active flag mapped to true, false or null."""
    counts = product_catalog.groupBy(F.col("is_active").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_value", text.yes_no("raw_value").alias("is_active"), "rows")
