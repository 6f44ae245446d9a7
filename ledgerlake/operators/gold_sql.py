"""Reference SQL (DuckDB dialect) for the silver and gold tables, stated
directly over the landed tables as brute-force joins and groupings. Tests
compare the Spark jobs with these queries."""

from __future__ import annotations

from ledgerlake.functions.sql_rules import (RUN_TS, SILVER_CUSTOMERS, SILVER_ORDERS,
                                            SILVER_PRODUCTS, SILVER_RETURNS, cents,
                                            decimal_sum, ratio2, round2, with_silver)

SILVER_ORDERS_SQL = f"SELECT *, {RUN_TS} AS _silver_at FROM ({SILVER_ORDERS})"
SILVER_PRODUCTS_SQL = f"SELECT *, {RUN_TS} AS _silver_at FROM ({SILVER_PRODUCTS})"
SILVER_CUSTOMERS_SQL = f"SELECT *, {RUN_TS} AS _silver_at FROM ({SILVER_CUSTOMERS})"
SILVER_RETURNS_SQL = f"SELECT *, {RUN_TS} AS _silver_at FROM ({SILVER_RETURNS})"

DAILY_REVENUE_SUMMARY_SQL = with_silver(f"""
SELECT CAST(order_date AS DATE) AS order_date,
       count(DISTINCT order_id) AS total_orders,
       coalesce(sum({cents('net_revenue')}), 0) / 100.0 AS gross_revenue,
       coalesce(sum(CASE WHEN status = 'completed' THEN {cents('net_revenue')} ELSE 0 END), 0) / 100.0
         AS completed_revenue,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       {RUN_TS} AS gold_created_at
FROM s_orders WHERE order_date IS NOT NULL
GROUP BY CAST(order_date AS DATE)
""")

PRODUCT_PERFORMANCE_SQL = with_silver(f"""
SELECT p.product_id, p.product_name, p.category, p.margin_pct, p.stock_qty,
       count(DISTINCT o.order_id) AS times_ordered,
       coalesce(sum(o.quantity), 0) AS units_sold,
       coalesce(sum({cents('o.net_revenue')}), 0) / 100.0 AS total_revenue,
       {RUN_TS} AS gold_created_at
FROM s_products p LEFT JOIN s_orders o ON p.product_id = o.product_id
GROUP BY p.product_id, p.product_name, p.category, p.margin_pct, p.stock_qty
""")

CUSTOMER_LIFETIME_VALUE_SQL = with_silver(f"""
, rc AS (SELECT order_id, count(*) AS return_count FROM s_returns GROUP BY order_id)
, agg AS (
  SELECT o.customer_id, count(*) AS n, sum({cents('o.net_revenue')}) AS c,
         max(o.order_date) AS last_order_date, sum(coalesce(rc.return_count, 0)) AS r
  FROM s_orders o LEFT JOIN rc ON o.order_id = rc.order_id
  GROUP BY o.customer_id)
SELECT c.customer_id, c.full_name, c.city, c.tier,
       coalesce(agg.n, 0) AS total_orders,
       coalesce({round2('agg.c / 100.0')}, 0.0) AS lifetime_value,
       coalesce({ratio2('agg.c / 100.0', 'agg.n')}, 0.0) AS avg_order_value,
       agg.last_order_date,
       coalesce(agg.r, 0) AS total_returns,
       {RUN_TS} AS gold_created_at
FROM s_customers c LEFT JOIN agg ON c.customer_id = agg.customer_id
"""
)

CITY_REVENUE_SUMMARY_SQL = with_silver(f"""
, pairs AS (
  SELECT c.city, c.customer_id, o.order_id, o.net_revenue
  FROM s_customers c LEFT JOIN s_orders o ON c.customer_id = o.customer_id
  WHERE c.city IS NOT NULL)
SELECT city,
       count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT order_id) AS total_orders,
       coalesce(sum({cents('net_revenue')}), 0) / 100.0 AS total_revenue,
       CASE WHEN count(net_revenue) > 0
            THEN {ratio2(f"coalesce(sum({cents('net_revenue')}), 0) / 100.0", 'count(net_revenue)')} END
         AS avg_order_value,
       {RUN_TS} AS gold_created_at
FROM pairs GROUP BY city
"""
)

RETURN_ANALYSIS_SQL = with_silver(f"""
SELECT reason, status AS return_status, count(*) AS return_count,
       {decimal_sum('refund_amount')} AS total_refunded,
       {ratio2(decimal_sum('refund_amount'), 'count(*)')} AS avg_refund,
       {RUN_TS} AS gold_created_at
FROM s_returns WHERE reason IS NOT NULL AND status IS NOT NULL
GROUP BY reason, status
""")


def _preview(table: str, sql: str, keys: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST(position AS BIGINT) AS position, row_json FROM ("
            f"SELECT row_number() OVER (ORDER BY {keys}) AS position, to_json(g) AS row_json "
            f"FROM ({sql}) g) WHERE position <= 3")


def _nulls_first(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in cols.split(","))


PREVIEW_GOLD_TABLES_SQL = " UNION ALL ".join([
    _preview("daily_revenue_summary", DAILY_REVENUE_SUMMARY_SQL, _nulls_first("order_date")),
    _preview("product_performance", PRODUCT_PERFORMANCE_SQL,
             _nulls_first("product_id, product_name, category, margin_pct, stock_qty")),
    _preview("customer_lifetime_value", CUSTOMER_LIFETIME_VALUE_SQL,
             _nulls_first("customer_id, full_name, city, tier, total_orders")),
    _preview("city_revenue_summary", CITY_REVENUE_SUMMARY_SQL, _nulls_first("city")),
])
