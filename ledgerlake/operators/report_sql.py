"""Reference SQL (DuckDB dialect) for the rule audits, quality reports and
analytic reports, stated over the landed tables. Tests compare the Spark
jobs with these queries."""

from __future__ import annotations

from ledgerlake.functions import sql_rules as R
from ledgerlake.functions.sql_rules import with_silver
from ledgerlake.operators import gold_sql

_NAME = "regexp_extract(path, '([^/]*)$', 1)"
_EXT = f"lower(regexp_extract({_NAME}, '^.+\\.([^.]*)$', 1))"
_STEM = f"(CASE WHEN regexp_matches({_NAME}, '^.+\\.[^.]*$') THEN regexp_extract({_NAME}, '^(.+)\\.[^.]*$', 1) ELSE {_NAME} END)"
_ROUTE = (f"(CASE WHEN {_EXT} IN ('csv', 'xlsx', 'xls') THEN 'structured' "
          f"WHEN {_EXT} IN ('json', 'txt') THEN 'semi_structured' END)")

DISCOVER_INPUTS_SQL = f"""
SELECT file_id, regexp_extract(path, '^(.*/)', 1) AS batch, {_NAME} AS file_name, {_EXT} AS extension,
       {_ROUTE} AS route,
       CASE WHEN {_ROUTE} IS NOT NULL THEN translate(lower({_STEM}), '- ', '__') END AS table_name,
       {_ROUTE} IS NOT NULL AS supported
FROM landing_files
"""

TABLE_NAME_COLLISIONS_SQL = f"""
SELECT batch, route, table_name, list_sort(list(file_name)) AS files, count(*) AS file_count
FROM ({DISCOVER_INPUTS_SQL}) WHERE supported
GROUP BY batch, route, table_name HAVING count(*) > 1
"""

STATUS_VALUE_MAP_SQL = f"""
SELECT source, raw_value, {R.clean_lower('raw_value')} AS clean_value, count(*) AS rows FROM (
  SELECT 'orders' AS source, status AS raw_value FROM order_lines
  UNION ALL SELECT 'returns', status FROM return_requests)
GROUP BY source, raw_value
"""

NUMBER_PARSE_AUDIT_SQL = f"""
SELECT field, raw_value, {R.number('raw_value')} AS number, {R.as_integer(R.number('raw_value'))} AS as_integer,
       count(*) AS rows FROM (
  SELECT 'order_lines.quantity' AS field, quantity AS raw_value FROM order_lines
  UNION ALL SELECT 'order_lines.unit_price', unit_price FROM order_lines
  UNION ALL SELECT 'order_lines.discount_pct', discount_pct FROM order_lines
  UNION ALL SELECT 'product_catalog.cost_price', cost_price FROM product_catalog
  UNION ALL SELECT 'product_catalog.sell_price', sell_price FROM product_catalog
  UNION ALL SELECT 'product_catalog.stock_qty', stock_qty FROM product_catalog
  UNION ALL SELECT 'return_requests.refund_amount', refund_amount FROM return_requests)
GROUP BY field, raw_value
"""

DATE_PARSE_AUDIT_SQL = f"""
SELECT field, raw_value,
       CASE WHEN field = 'order_lines.order_date' THEN {R.parse_dmy('raw_value')}
            ELSE {R.parse_mdy('raw_value')} END AS parsed,
       count(*) AS rows FROM (
  SELECT 'order_lines.order_date' AS field, order_date AS raw_value FROM order_lines
  UNION ALL SELECT 'return_requests.return_date', return_date FROM return_requests
  UNION ALL SELECT 'customer_profiles.signup_date', signup_date FROM customer_profiles)
GROUP BY field, raw_value
"""

NAME_TITLE_CASE_SQL = f"""
SELECT field, raw_value, {R.clean_title('raw_value')} AS title_value, count(*) AS rows FROM (
  SELECT 'full_name' AS field, full_name AS raw_value FROM customer_profiles
  UNION ALL SELECT 'city', city FROM customer_profiles
  UNION ALL SELECT 'tier', tier FROM customer_profiles)
GROUP BY field, raw_value
"""

ACTIVE_FLAG_MAP_SQL = f"""
SELECT is_active AS raw_value, {R.yes_no('is_active')} AS is_active, count(*) AS rows
FROM product_catalog GROUP BY 1
"""


def _dup(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       '{key}' AS key_column,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING count(*) > 1)) AS keys_repeated"""


DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join([
    _dup("order_lines", "order_id"), _dup("product_catalog", "product_id"),
    _dup("customer_profiles", "customer_id"), _dup("return_requests", "return_id")])


def _profile(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        parts.append(f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {R.strip(c)} = '') AS blanks,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {R.clean(c)} IS NULL) AS clean_nulls,
       count(DISTINCT {c}) AS distinct_values,
       max(length({c})) AS max_length
FROM {table}""")
    return " UNION ALL ".join(parts)


COLUMN_QUALITY_PROFILE_SQL = " UNION ALL ".join([
    _profile("order_lines", ["order_id", "customer_id", "product_id", "quantity", "unit_price",
                             "order_date", "status", "discount_pct"]),
    _profile("product_catalog", ["product_id", "product_name", "category", "cost_price",
                                 "sell_price", "stock_qty", "supplier", "is_active"]),
    _profile("customer_profiles", ["customer_id", "full_name", "email", "city", "signup_date", "tier"]),
    _profile("return_requests", ["return_id", "order_id", "product_id", "return_date", "reason",
                                 "refund_amount", "status"]),
])

FILE_QUALITY_REPORT_SQL = f"""
SELECT src_path, count(*) AS lines,
       count(*) FILTER (WHERE NOT kept) AS rejected,
       count(*) FILTER (WHERE kept AND no_date) AS null_dates,
       count(*) FILTER (WHERE kept AND no_qty) AS default_quantity,
       count(*) FILTER (WHERE kept AND no_customer) AS unknown_customer,
       count(*) FILTER (WHERE NOT kept) / CAST(count(*) AS DOUBLE) AS reject_share
FROM (SELECT src_path, {R.number('unit_price')} IS NOT NULL AS kept,
             {R.parse_dmy('order_date')} IS NULL AS no_date,
             {R.number('quantity')} IS NULL AS no_qty,
             {R.clean('customer_id')} IS NULL AS no_customer FROM order_lines)
GROUP BY src_path
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT src_path, max(landed_at) AS landed_at, count(*) AS lines, count(delay) AS dated_lines,
       count(*) FILTER (WHERE delay > 1) AS late_lines, max(delay) AS max_delay_days
FROM (SELECT src_path, landed_at,
             date_diff('day', CAST({R.parse_dmy('order_date')} AS DATE), CAST(landed_at AS DATE)) AS delay
      FROM order_lines)
GROUP BY src_path
"""

ORPHAN_RETURNS_SQL = with_silver("""
SELECT return_id, order_id, product_id, return_date, refund_amount, status FROM s_returns r
WHERE NOT EXISTS (SELECT 1 FROM s_orders o WHERE o.order_id = r.order_id)
""")

UNKNOWN_PRODUCT_LINES_SQL = with_silver(f"""
SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum({R.cents('net_revenue')}) / 100.0 AS revenue
FROM s_orders o WHERE NOT EXISTS (SELECT 1 FROM s_products p WHERE p.product_id = o.product_id)
GROUP BY product_id
""")

UNKNOWN_CUSTOMER_LINES_SQL = with_silver(f"""
SELECT customer_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum({R.cents('net_revenue')}) / 100.0 AS revenue, max(order_date) AS last_order_date
FROM s_orders o WHERE customer_id <> 'UNKNOWN'
  AND NOT EXISTS (SELECT 1 FROM s_customers c WHERE c.customer_id = o.customer_id)
GROUP BY customer_id
""")

CUSTOMERS_WITHOUT_ORDERS_SQL = with_silver("""
SELECT c.customer_id, count(*) AS records, min(p.landed_at) AS first_landed_at
FROM customer_profiles p JOIN (SELECT DISTINCT customer_id FROM s_customers) c ON p.customer_id = c.customer_id
WHERE NOT EXISTS (SELECT 1 FROM s_orders o WHERE o.customer_id = c.customer_id)
GROUP BY c.customer_id
""")

REFUND_OVER_LINE_VALUE_SQL = with_silver(f"""
, v AS (SELECT order_id, product_id, sum({R.cents('net_revenue')}) / 100.0 AS line_value
        FROM s_orders GROUP BY order_id, product_id)
SELECT r.return_id, r.order_id, r.product_id, r.refund_amount, v.line_value,
       r.refund_amount - v.line_value AS excess
FROM s_returns r JOIN v ON r.order_id = v.order_id AND r.product_id = v.product_id
WHERE r.refund_amount > v.line_value
""")

CONFLICTING_CUSTOMER_RECORDS_SQL = with_silver("""
SELECT customer_id, count(*) AS records,
       count(DISTINCT (full_name, email, city, signup_date, tier)) AS tuples,
       count(DISTINCT email) AS emails, count(DISTINCT city) AS cities, count(DISTINCT tier) AS tiers
FROM s_customers GROUP BY customer_id
HAVING count(DISTINCT (full_name, email, city, signup_date, tier)) > 1
""")

_ISO_ORDERS = R.SILVER_ORDERS.replace(R.parse_dmy('order_date'), R.parse_iso('order_date'))
ORDERS_ISO_DATE_REVENUE_SQL = f"""
WITH s_orders AS ({_ISO_ORDERS})
SELECT CAST(order_date AS DATE) AS order_date, count(DISTINCT order_id) AS total_orders,
       coalesce(sum({R.cents('net_revenue')}), 0) / 100.0 AS gross_revenue,
       coalesce(sum(CASE WHEN status = 'completed' THEN {R.cents('net_revenue')} ELSE 0 END), 0) / 100.0
         AS completed_revenue,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders
FROM s_orders WHERE order_date IS NOT NULL GROUP BY 1
"""

_LATEST_CUSTOMERS = f"""
  SELECT customer_id, {R.clean_title('full_name')} AS full_name, {R.clean_lower('email')} AS email,
         {R.clean_title('city')} AS city, {R.parse_mdy(R.clean('signup_date'))} AS signup_date,
         {R.clean_title('tier')} AS tier, versions, first_landed_at, last_landed_at, raw_record
  FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, raw_record DESC) AS rn,
           count(DISTINCT raw_record) OVER (PARTITION BY customer_id) AS versions,
           min(landed_at) OVER (PARTITION BY customer_id) AS first_landed_at,
           max(landed_at) OVER (PARTITION BY customer_id) AS last_landed_at
    FROM customer_profiles WHERE customer_id IS NOT NULL)
  WHERE rn = 1
"""

CUSTOMER_LATEST_PROFILE_SQL = f"""
SELECT customer_id, full_name, email, city, signup_date, tier, versions, first_landed_at, last_landed_at
FROM ({_LATEST_CUSTOMERS})
"""

_LATEST_CATALOG = f"""
  SELECT product_id, product_name, category, cost_price, sell_price, stock_qty, supplier, is_active,
         CASE WHEN sell_price <> 0 AND cost_price IS NOT NULL
              THEN {R.round2('(sell_price - cost_price) / sell_price * 100.0')} END AS margin_pct,
         rows_seen, landed_at
  FROM (
    SELECT CAST(product_id AS VARCHAR) AS product_id, {R.clean('product_name')} AS product_name,
           {R.clean('category')} AS category, {R.number('cost_price')} AS cost_price,
           {R.number('sell_price')} AS sell_price, {R.integer('stock_qty', 0)} AS stock_qty,
           supplier, {R.yes_no('is_active')} AS is_active, rows_seen, landed_at
    FROM (
      SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, product_name DESC,
               category DESC, cost_price DESC, sell_price DESC, stock_qty DESC, supplier DESC,
               is_active DESC) AS rn,
             count(*) OVER (PARTITION BY product_id) AS rows_seen
      FROM product_catalog
      WHERE {R.strip('product_id')} <> '' AND {R.clean('product_name')} IS NOT NULL)
    WHERE rn = 1)
"""

PRODUCT_LATEST_CATALOG_SQL = _LATEST_CATALOG


def with_latest(body: str) -> str:
    """Silver tables plus latest_profiles and latest_catalog as CTEs."""
    return with_silver(f", latest_profiles AS ({_LATEST_CUSTOMERS}), "
                       f"latest_catalog AS ({_LATEST_CATALOG})\n{body}")


REVENUE_BY_CATEGORY_MONTH_SQL = with_latest(f"""
SELECT date_trunc('month', o.order_date)::DATE AS month, c.category, count(*) AS lines,
       count(DISTINCT o.order_id) AS orders, coalesce(sum(o.quantity), 0) AS units,
       coalesce(sum({R.cents('o.net_revenue')}), 0) / 100.0 AS revenue
FROM s_orders o LEFT JOIN latest_catalog c ON o.product_id = c.product_id
WHERE o.order_date IS NOT NULL GROUP BY 1, 2
""")

STOCK_COVER_SQL = with_latest("""
SELECT c.product_id, c.product_name, c.is_active, c.stock_qty, coalesce(s.sold, 0)::BIGINT AS units_sold,
       CASE WHEN s.sold > 0 THEN c.stock_qty * 28.0::DOUBLE / s.sold END AS days_left
FROM latest_catalog c LEFT JOIN (
  SELECT product_id, sum(quantity) AS sold FROM s_orders
  WHERE order_date::DATE > (SELECT max(order_date)::DATE - 28 FROM s_orders) GROUP BY 1) s USING (product_id)
""")

REVENUE_ROLLUP_CALENDAR_SQL = with_silver(f"""
SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
            ELSE 'all' END AS level,
       year, month, day, count(DISTINCT order_id) AS orders, count(*) AS lines,
       coalesce(sum({R.cents('net_revenue')}), 0) / 100.0 AS revenue
FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             CAST(order_date AS DATE) AS day, order_id, net_revenue
      FROM s_orders WHERE order_date IS NOT NULL)
GROUP BY ROLLUP (year, month, day)
""")

CITY_TIER_REVENUE_CUBE_SQL = with_latest(f"""
SELECT CASE grouping(city, tier) WHEN 0 THEN 'city_tier' WHEN 1 THEN 'city' WHEN 2 THEN 'tier'
            ELSE 'all' END AS "grouping",
       city, tier, count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS orders,
       coalesce(sum({R.cents('net_revenue')}), 0) / 100.0 AS revenue
FROM (SELECT o.customer_id, o.order_id, o.net_revenue, p.city, p.tier
      FROM s_orders o JOIN latest_profiles p ON o.customer_id = p.customer_id)
GROUP BY CUBE (city, tier)
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_latest(f"""
, sales AS (SELECT product_id, sum(quantity) AS units, sum({R.cents('net_revenue')}) AS c
            FROM s_orders GROUP BY product_id)
SELECT category, CAST(position AS INTEGER) AS position, product_id, product_name, revenue, units FROM (
  SELECT k.category, k.product_id, k.product_name, coalesce(s.c, 0) / 100.0 AS revenue,
         coalesce(s.units, 0) AS units,
         row_number() OVER (PARTITION BY k.category ORDER BY coalesce(s.c, 0) DESC, k.product_id) AS position
  FROM latest_catalog k LEFT JOIN sales s ON k.product_id = s.product_id)
WHERE position <= 10
""")

DAILY_REVENUE_MOVING_AVERAGE_SQL = with_silver(f"""
, d AS (SELECT CAST(order_date AS DATE) AS day, sum({R.cents('net_revenue')}) AS c
        FROM s_orders WHERE order_date IS NOT NULL GROUP BY 1)
, cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT cal.day, coalesce(d.c, 0) / 100.0 AS day_revenue,
       sum(coalesce(d.c, 0)) OVER w / 100.0 AS revenue_7d,
       sum(coalesce(d.c, 0)) OVER w / 100.0 / 7 AS avg_7d
FROM cal LEFT JOIN d ON cal.day = d.day
WINDOW w AS (ORDER BY cal.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
""")

PRODUCT_RETURN_RATES_SQL = with_silver(f"""
, p AS (SELECT product_id, count(*) AS lines, sum(quantity) AS units FROM s_orders GROUP BY product_id)
, r AS (SELECT product_id, count(*) AS returns, {R.decimal_sum('refund_amount')} AS refunded
        FROM s_returns s WHERE EXISTS (SELECT 1 FROM s_orders o WHERE o.order_id = s.order_id
                                       AND o.product_id = s.product_id)
        GROUP BY product_id)
SELECT p.product_id, p.lines, p.units, coalesce(r.returns, 0) AS returns,
       coalesce(r.refunded, 0.0) AS refunded, coalesce(r.returns, 0) / CAST(p.lines AS DOUBLE) AS return_rate
FROM p LEFT JOIN r ON p.product_id = r.product_id
""")

RETURN_REASON_MONTHLY_SQL = with_silver(f"""
SELECT date_trunc('month', return_date)::DATE AS month, lower(reason) AS reason_key, count(*) AS returns,
       count(*) FILTER (WHERE status = 'approved') AS approved,
       {R.decimal_sum('refund_amount')} AS refunded
FROM s_returns WHERE reason IS NOT NULL GROUP BY 1, 2
""")

SUPPLIER_STOCK_VALUE_SQL = with_latest(f"""
SELECT {R.clean('supplier')} AS supplier_key, count(*) AS products,
       count(*) FILTER (WHERE is_active) AS active_products, coalesce(sum(stock_qty), 0) AS stock_units,
       coalesce(CAST(sum(CAST(stock_qty AS DECIMAL(20,0)) * CAST(cost_price AS DECIMAL(20,6))) AS DOUBLE), 0.0)
         AS stock_cost,
       coalesce(CAST(sum(CAST(stock_qty AS DECIMAL(20,0)) * CAST(sell_price AS DECIMAL(20,6))) AS DOUBLE), 0.0)
         AS stock_retail
FROM latest_catalog GROUP BY 1
""")

CUSTOMER_RFM_SCORES_SQL = with_silver(f"""
, b AS (SELECT customer_id, date_diff('day', CAST(max(order_date) AS DATE), DATE '2025-01-01') AS recency_days,
               count(DISTINCT order_id) AS frequency, sum({R.cents('net_revenue')}) AS c
        FROM s_orders WHERE customer_id <> 'UNKNOWN' GROUP BY customer_id HAVING max(order_date) IS NOT NULL)
SELECT customer_id, CAST(recency_days AS INTEGER) AS recency_days, frequency, c / 100.0 AS monetary,
       CAST(r AS INTEGER) AS r_score, CAST(f AS INTEGER) AS f_score, CAST(m AS INTEGER) AS m_score,
       CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm
FROM (SELECT *, ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS r,
             ntile(5) OVER (ORDER BY frequency, customer_id) AS f,
             ntile(5) OVER (ORDER BY c, customer_id) AS m FROM b)
""")

CUSTOMER_CITY_RANK_SQL = with_latest(f"""
, v AS (SELECT customer_id, count(*) AS lines, sum({R.cents('net_revenue')}) AS c FROM s_orders GROUP BY 1)
SELECT city, customer_id, CAST(rk AS INTEGER) AS rank, value, lines FROM (
  SELECT p.city, p.customer_id, coalesce(v.c, 0) / 100.0 AS value, coalesce(v.lines, 0) AS lines,
         rank() OVER (PARTITION BY p.city ORDER BY coalesce(v.c, 0) DESC) AS rk
  FROM latest_profiles p LEFT JOIN v ON p.customer_id = v.customer_id WHERE p.city IS NOT NULL)
WHERE rk <= 5
""")

REPEAT_PURCHASE_GAPS_SQL = with_silver("""
, d AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM s_orders
        WHERE order_date IS NOT NULL AND customer_id <> 'UNKNOWN')
, g AS (SELECT *, date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap FROM d)
SELECT customer_id, count(*) AS order_days, min(day) AS first_day, max(day) AS last_day,
       date_diff('day', min(day), max(day)) / CAST(count(*) - 1 AS DOUBLE) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
""")

SIGNUP_COHORT_RETENTION_SQL = with_latest("""
, people AS (SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month
             FROM latest_profiles WHERE signup_date IS NOT NULL)
, sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM people GROUP BY 1)
, act AS (SELECT p.cohort_month, p.customer_id,
                 (year(o.order_date) - year(p.cohort_month)) * 12 + (month(o.order_date) - month(p.cohort_month))
                   AS months_since
          FROM people p JOIN s_orders o ON p.customer_id = o.customer_id WHERE o.order_date IS NOT NULL)
SELECT a.cohort_month, CAST(a.months_since AS INTEGER) AS months_since, s.cohort_size,
       count(DISTINCT a.customer_id) AS active_customers,
       count(DISTINCT a.customer_id) / CAST(s.cohort_size AS DOUBLE) AS retention
FROM act a JOIN sizes s ON a.cohort_month = s.cohort_month WHERE a.months_since >= 0
GROUP BY a.cohort_month, a.months_since, s.cohort_size
""")

RAW_TIER_FILTER_SQL = """
SELECT customer_id, json_extract_string(raw_record, '$.tier') AS raw_tier, src_path, landed_at
FROM customer_profiles
WHERE json_type(raw_record, '$.tier') = 'VARCHAR' AND json_extract_string(raw_record, '$.tier') = 'Gold'
"""


_LOADABLE = f"""
  SELECT d.file_id, l.path, d.table_name FROM ({DISCOVER_INPUTS_SQL}) d JOIN landing_files l USING (file_id)
  WHERE d.supported AND NOT EXISTS (
    SELECT 1 FROM ({TABLE_NAME_COLLISIONS_SQL}) c
    WHERE c.batch = d.batch AND c.route = d.route AND c.table_name = d.table_name)
"""


def _audit_row(layer: str, table: str, rows_in: str, rows_out: str) -> str:
    return (f"SELECT {R.RUN_TS} AS run_timestamp, '{layer}' AS layer, '{table}' AS table_name, "
            f"CAST(({rows_in}) AS BIGINT) AS rows_in, CAST(({rows_out}) AS BIGINT) AS rows_out, "
            f"CAST(({rows_in}) - ({rows_out}) AS BIGINT) AS bad_rows")


_STANDARD_BRONZE = " UNION ALL ".join(
    _audit_row("bronze", table, q, q) for table, q in [
        (t, f"SELECT count(*) FROM {src} WHERE src_path IN (SELECT path FROM ({_LOADABLE}) "
            f"WHERE table_name = '{t}')")
        for t, src in [("orders", "order_lines"), ("products", "product_catalog"),
                       ("customers", "customer_profiles"), ("returns", "return_requests")]])

_OTHER_FILES = "(SELECT DISTINCT src_path AS path, src_path AS file_id FROM other_file_rows)"
_OTHER_ROWS = f"""
  SELECT d.*, r.cells FROM other_file_rows r
  JOIN ({DISCOVER_INPUTS_SQL.replace("landing_files", _OTHER_FILES)}) d ON d.file_id = r.src_path
  WHERE d.supported AND NOT EXISTS (
    SELECT 1 FROM ({TABLE_NAME_COLLISIONS_SQL.replace("landing_files", _OTHER_FILES)}) c
    WHERE c.batch = d.batch AND c.route = d.route AND c.table_name = d.table_name)
"""

BRONZE_ROUTED_TABLE_NAMES_SQL = f"""
SELECT route, table_name, CAST(to_json(map(list_transform(c, lambda x: x.name), list_transform(c, lambda x:
         CASE WHEN x.kind = 'date' AND x.value <> '' THEN strftime(TIMESTAMP '1899-12-30'
           + to_seconds(CAST(round(CAST(x.value AS DOUBLE) * 86400) AS BIGINT)), '%Y-%m-%d %H:%M:%S')
         ELSE x.value END))) AS VARCHAR) AS record,
       file_name AS _source_file, extension AS _file_extension, {R.RUN_TS} AS _ingested_at
FROM (SELECT *, list_filter(cells, lambda x: x.value IS NOT NULL) AS c FROM ({_OTHER_ROWS}))
"""

LOAD_BRONZE_SQL = f"""{_STANDARD_BRONZE} UNION ALL
SELECT {R.RUN_TS}, 'bronze', table_name, count(*), count(*), 0 FROM ({_OTHER_ROWS}) GROUP BY route, table_name
"""

LOAD_SILVER_SQL = " UNION ALL ".join(
    _audit_row("silver", t, f"SELECT count(*) FROM {src}", f"SELECT count(*) FROM ({sql})")
    for t, src, sql in [("orders", "order_lines", R.SILVER_ORDERS),
                        ("products", "product_catalog", R.SILVER_PRODUCTS),
                        ("customers", "customer_profiles", R.SILVER_CUSTOMERS),
                        ("returns", "return_requests", R.SILVER_RETURNS)])


def _load_gold_sql() -> str:
    from ledgerlake.operators import gold_sql as G
    parts = [("daily_revenue_summary", G.DAILY_REVENUE_SUMMARY_SQL),
             ("product_performance", G.PRODUCT_PERFORMANCE_SQL),
             ("customer_lifetime_value", G.CUSTOMER_LIFETIME_VALUE_SQL),
             ("city_revenue_summary", G.CITY_REVENUE_SUMMARY_SQL),
             ("return_analysis", G.RETURN_ANALYSIS_SQL)]
    return " UNION ALL ".join(
        _audit_row("gold", t, f"SELECT count(*) FROM ({q})", f"SELECT count(*) FROM ({q})")
        for t, q in parts)


LOAD_GOLD_SQL = _load_gold_sql()


_ORDER_FIELDS = "order_id, customer_id, product_id, quantity, unit_price, order_date, status, discount_pct"
_PRODUCT_FIELDS = "product_id, product_name, category, cost_price, sell_price, stock_qty, supplier, is_active"
_RETURN_FIELDS = "return_id, order_id, product_id, return_date, reason, refund_amount, status"


def _json_object(fields: str) -> str:
    cols = [c.strip() for c in fields.split(",")]
    return "to_json({" + ", ".join(f"'{c}': {c}" for c in cols) + "})"


BRONZE_ORDERS_SQL = f"""
SELECT {_ORDER_FIELDS}, {R.file_name('src_path')} AS _source_file, 'csv' AS _file_extension,
       {R.RUN_TS} AS _ingested_at FROM order_lines
"""

BRONZE_PRODUCTS_SQL = f"""
SELECT {_PRODUCT_FIELDS}, {R.file_name('src_path')} AS _source_file, 'xlsx' AS _file_extension,
       {R.RUN_TS} AS _ingested_at FROM product_catalog
"""

BRONZE_RETURNS_SQL = f"""
SELECT {_RETURN_FIELDS}, {_json_object(_RETURN_FIELDS)} AS raw_data,
       {R.file_name('src_path')} AS _source_file, 'txt' AS _file_extension, {R.RUN_TS} AS _ingested_at
FROM return_requests
"""

SILVER_REJECTS_SQL = f"""
SELECT 'orders' AS table_name, 'unit_price' AS failed_column, {_json_object(_ORDER_FIELDS)} AS raw_json
FROM order_lines WHERE {R.number('unit_price')} IS NULL
UNION ALL
SELECT 'products', 'product_name', {_json_object(_PRODUCT_FIELDS)} FROM product_catalog
WHERE {R.clean('product_name')} IS NULL
UNION ALL
SELECT 'customers', 'customer_id', raw_record FROM customer_profiles WHERE customer_id IS NULL
UNION ALL
SELECT 'returns', 'return_date', {_json_object(_RETURN_FIELDS)} FROM return_requests
WHERE {R.parse_mdy(R.clean('return_date'))} IS NULL
"""

# Silver orders carrying src_path and landed_at.
SILVER_ORDERS_WITH_LINEAGE = R.SILVER_ORDERS.replace(
    "coalesce({0}, 0.0) AS discount_pct\n    FROM order_lines".format(R.number('discount_pct')),
    "coalesce({0}, 0.0) AS discount_pct, src_path, landed_at\n    FROM order_lines".format(
        R.number('discount_pct'))).replace(
    "order_date, status, discount_pct,\n", "order_date, status, discount_pct, src_path, landed_at,\n", 1)

INCREMENTAL_SILVER_ORDERS_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, unit_price, order_date, status, discount_pct,
       net_revenue, src_path FROM ({SILVER_ORDERS_WITH_LINEAGE})
"""

CUSTOMER_PROFILE_HISTORY_SQL = f"""
WITH per_landing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY raw_record DESC) AS rn
    FROM customer_profiles WHERE customer_id IS NOT NULL) WHERE rn = 1),
cleaned AS (
  SELECT customer_id, landed_at, {R.clean_title('full_name')} AS full_name,
         {R.clean_lower('email')} AS email, {R.clean_title('city')} AS city,
         {R.parse_mdy(R.clean('signup_date'))} AS signup_date, {R.clean_title('tier')} AS tier
  FROM per_landing),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                 WHEN (lag(full_name) OVER w IS NOT DISTINCT FROM full_name)
                  AND (lag(email) OVER w IS NOT DISTINCT FROM email)
                  AND (lag(city) OVER w IS NOT DISTINCT FROM city)
                  AND (lag(signup_date) OVER w IS NOT DISTINCT FROM signup_date)
                  AND (lag(tier) OVER w IS NOT DISTINCT FROM tier) THEN 0 ELSE 1 END AS starts
  FROM cleaned WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at))
SELECT customer_id, row_number() OVER w AS version_no, full_name, email, city, signup_date, tier,
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to,
       lead(landed_at) OVER w IS NULL AS is_current
FROM marked WHERE starts = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at)
"""

_KIND = """CASE json_type(v) WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
  WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END"""


def _points(raw: str) -> str:
    t = f"json_type({raw}, '$.loyalty_points')"
    s = f"json_extract_string({raw}, '$.loyalty_points')"
    return (f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({s} AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST({s} AS DOUBLE) END)")


RAW_FIELD_EXTRACT_SQL = f"""
SELECT customer_id,
       CASE WHEN json_type(raw_record, '$.email') NOT IN ('NULL') THEN json_extract_string(raw_record, '$.email') END
         AS email,
       CASE WHEN json_type(raw_record, '$.address.postcode') = 'VARCHAR'
            THEN json_extract_string(raw_record, '$.address.postcode') END AS postcode,
       {_points('raw_record')} AS loyalty_points,
       CASE WHEN json_type(raw_record, '$.tags') = 'ARRAY' THEN CAST(json_array_length(raw_record, '$.tags') AS BIGINT) END
         AS tag_count,
       CASE WHEN json_type(raw_record, '$.marketing_opt_in') = 'BOOLEAN'
            THEN CAST(json_extract_string(raw_record, '$.marketing_opt_in') AS BOOLEAN) END AS opt_in,
       src_path
FROM customer_profiles
"""

RAW_KEY_PROFILE_SQL = f"""
WITH entries AS (
  SELECT k AS key_name, json_extract(raw_record, '$."' || k || '"') AS v
  FROM customer_profiles, unnest(json_keys(raw_record)) AS t(k))
SELECT key_name, count(*) AS records, count(*) FILTER (WHERE json_type(v) = 'NULL') AS null_records,
       list_sort(list(DISTINCT {_KIND})) AS kinds,
       count(*) / CAST((SELECT count(*) FROM customer_profiles) AS DOUBLE) AS share
FROM entries GROUP BY key_name
"""

LOYALTY_POINTS_BY_TIER_SQL = with_latest(f"""
SELECT tier, count(*) AS customers, count(p) AS with_points,
       coalesce(CAST(sum(CAST(p AS DECIMAL(38,6))) AS DOUBLE), 0.0) AS total_points,
       CASE WHEN count(p) > 0 THEN coalesce(CAST(sum(CAST(p AS DECIMAL(38,6))) AS DOUBLE), 0.0) / count(p) END
         AS avg_points
FROM (SELECT tier, {_points('raw_record')} AS p FROM latest_profiles) GROUP BY tier
""")

CUSTOMER_TAG_COUNTS_SQL = with_latest("""
, tags AS (
  SELECT DISTINCT customer_id, json_extract_string(t, '$') AS tag
  FROM latest_profiles, unnest(CASE WHEN json_type(raw_record, '$.tags') = 'ARRAY'
                                    THEN json_extract(raw_record, '$.tags[*]') END) AS u(t)
  WHERE json_type(t) = 'VARCHAR')
SELECT tag, count(*) AS customers, count(*) / CAST((SELECT count(*) FROM latest_profiles) AS DOUBLE) AS share
FROM tags GROUP BY tag
""")


def _routed(sql: str) -> str:
    """``sql`` with each landed row table limited to rows of loadable files."""
    for table, target in [("order_lines", "orders"), ("product_catalog", "products"),
                          ("customer_profiles", "customers"), ("return_requests", "returns")]:
        sql = sql.replace(
            f"FROM {table}",
            f"FROM (SELECT * FROM {table} WHERE src_path IN (SELECT path FROM ({_LOADABLE}) "
            f"WHERE table_name = '{target}')) AS {table}")
    return sql


def _full_refresh_sql() -> str:
    from ledgerlake.operators import gold_sql as G
    silver = " UNION ALL ".join(
        _audit_row("silver", t, _routed(f"SELECT count(*) FROM {src}"), _routed(f"SELECT count(*) FROM ({sql})"))
        for t, src, sql in [("orders", "order_lines", R.SILVER_ORDERS),
                            ("products", "product_catalog", R.SILVER_PRODUCTS),
                            ("customers", "customer_profiles", R.SILVER_CUSTOMERS),
                            ("returns", "return_requests", R.SILVER_RETURNS)])
    gold = " UNION ALL ".join(
        _audit_row("gold", t, f"SELECT count(*) FROM ({_routed(q)})", f"SELECT count(*) FROM ({_routed(q)})")
        for t, q in [("daily_revenue_summary", G.DAILY_REVENUE_SUMMARY_SQL),
                     ("product_performance", G.PRODUCT_PERFORMANCE_SQL),
                     ("customer_lifetime_value", G.CUSTOMER_LIFETIME_VALUE_SQL),
                     ("city_revenue_summary", G.CITY_REVENUE_SUMMARY_SQL),
                     ("return_analysis", G.RETURN_ANALYSIS_SQL)])
    return f"{_STANDARD_BRONZE} UNION ALL {silver} UNION ALL {gold}"


FULL_REFRESH_SQL = _full_refresh_sql()


def _audit_report_sql() -> str:
    from ledgerlake.operators import gold_sql as G
    bronze_src = [("orders", "order_lines", "structured route"),
                  ("products", "product_catalog", "structured route"),
                  ("customers", "customer_profiles", "semi-structured route"),
                  ("returns", "return_requests", "semi-structured route")]
    silver_src = [("orders", "order_lines", R.SILVER_ORDERS, "unit_price"),
                  ("products", "product_catalog", R.SILVER_PRODUCTS, "product_name"),
                  ("customers", "customer_profiles", R.SILVER_CUSTOMERS, "customer_id"),
                  ("returns", "return_requests", R.SILVER_RETURNS, "return_date")]
    gold_src = [("daily_revenue_summary", G.DAILY_REVENUE_SUMMARY_SQL, "orders"),
                ("product_performance", G.PRODUCT_PERFORMANCE_SQL, "products, orders"),
                ("customer_lifetime_value", G.CUSTOMER_LIFETIME_VALUE_SQL, "customers, orders, returns"),
                ("city_revenue_summary", G.CITY_REVENUE_SUMMARY_SQL, "customers, orders"),
                ("return_analysis", G.RETURN_ANALYSIS_SQL, "returns")]
    rows = []
    for t, src, note in bronze_src:
        n = _routed(f"SELECT count(*) FROM {src}")
        rows.append(("bronze", t, n, n, note))
    for t, src, sql, req in silver_src:
        rows.append(("silver", t, _routed(f"SELECT count(*) FROM {src}"),
                     _routed(f"SELECT count(*) FROM ({sql})"), f"required {req}"))
    for t, sql, needs in gold_src:
        n = f"SELECT count(*) FROM ({_routed(sql)})"
        rows.append(("gold", t, n, n, f"from silver {needs}"))
    parts = []
    for run, ts in ((0, R.RUN_TS), (1, "TIMESTAMP '2025-07-02 08:00:00'")):
        for i, (layer, t, rows_in, rows_out, note) in enumerate(rows, start=1):
            parts.append(
                f"SELECT CAST({run * len(rows) + i} AS BIGINT) AS log_id, {ts} AS run_timestamp, "
                f"'{layer}' AS layer, '{t}' AS table_name, CAST(({rows_in}) AS BIGINT) AS rows_in, "
                f"CAST(({rows_out}) AS BIGINT) AS rows_out, "
                f"CAST(({rows_in}) - ({rows_out}) AS BIGINT) AS bad_rows, '{note}' AS notes")
    return " UNION ALL ".join(parts)


AUDIT_REPORT_SQL = _audit_report_sql()

INCREMENTAL_CUSTOMER_VALUE_SQL = f"""
WITH lines AS (
  SELECT coalesce({R.clean('customer_id')}, 'UNKNOWN') AS customer_id, order_id, landed_at
  FROM order_lines WHERE {R.number('unit_price')} IS NOT NULL),
sent_back AS (
  SELECT order_id, landed_at FROM return_requests WHERE {R.parse_mdy(R.clean('return_date'))} IS NOT NULL),
changes AS (
  SELECT customer_id, landed_at FROM customer_profiles
  UNION ALL SELECT customer_id, landed_at FROM lines
  UNION ALL SELECT l.customer_id, b.landed_at FROM lines l JOIN sent_back b ON l.order_id = b.order_id)
SELECT p.customer_id, p.full_name, p.city, p.tier, v.total_orders, v.lifetime_value, v.avg_order_value,
       v.last_order_date, v.total_returns, c.changed_at
FROM ({_LATEST_CUSTOMERS}) p
JOIN (SELECT DISTINCT customer_id, total_orders, lifetime_value, avg_order_value, last_order_date, total_returns
      FROM ({gold_sql.CUSTOMER_LIFETIME_VALUE_SQL})) v ON p.customer_id = v.customer_id
JOIN (SELECT customer_id, max(landed_at) AS changed_at FROM changes GROUP BY customer_id) c
  ON p.customer_id = c.customer_id
"""

# A merge patch removes the keys that it sets to null.
EXPIRE_CUSTOMER_DETAILS_SQL = f"""
WITH seen AS (
  SELECT customer_id, landed_at FROM customer_profiles
  UNION ALL SELECT {R.clean('customer_id')}, landed_at FROM order_lines),
active AS (SELECT customer_id, max(landed_at) AS last_at FROM seen GROUP BY customer_id),
marked AS (
  SELECT p.*, coalesce(a.last_at, p.landed_at) < (SELECT max(landed_at) FROM seen) - INTERVAL 8760 HOUR AS expired
  FROM customer_profiles p LEFT JOIN active a ON p.customer_id = a.customer_id)
SELECT customer_id, src_path, landed_at, expired,
       CASE WHEN expired THEN CAST(json_merge_patch(raw_record,
         '{{"full_name": null, "email": null, "phone": null, "address": null, "notes": null}}') AS VARCHAR)
       ELSE raw_record END AS record
FROM marked
"""
