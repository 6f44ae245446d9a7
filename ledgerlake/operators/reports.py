"""Operator-facing reports over stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sort keys of the repeatable gold previews.
PREVIEW_KEYS = {
    "daily_revenue_summary": ["order_date"],
    "product_performance": ["product_id", "product_name", "category", "margin_pct", "stock_qty"],
    "customer_lifetime_value": ["customer_id", "full_name", "city", "tier", "total_orders"],
    "city_revenue_summary": ["city"],
}
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss",
                "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "dateFormat": "yyyy-MM-dd"}


def preview(df: DataFrame, keys: list[str], n: int = 3) -> DataFrame:
    """The first ``n`` rows in ascending key order (nulls first), numbered from
    1, each as a JSON object with nulls kept. A top-k: each partition keeps only
    its first ``n`` rows before the final merge."""
    order = [F.col(k).asc_nulls_first() for k in keys]
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("long").alias("position"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("row_json"),
    )


def preview_tables(tables: dict[str, DataFrame], n: int = 3) -> DataFrame:
    """Three-row previews of several tables in one result."""
    parts = [preview(df, PREVIEW_KEYS[name], n).select(F.lit(name).alias("table_name"), "*")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
