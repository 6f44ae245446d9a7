"""The cleaning rules written as SQL text for DuckDB.

These are independent statements of the same rules as the Column builders,
used by the reference queries that test the Spark jobs. Each helper takes a
SQL expression and returns a SQL expression.
"""

from __future__ import annotations

WS = (r"[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def strip(x: str) -> str:
    return f"regexp_replace(CAST({x} AS VARCHAR), '^{WS}+|{WS}+$', '', 'g')"


def clean(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN {s} IN ('', 'None', 'nan', 'NaN', 'NULL', '<NA>') THEN NULL ELSE {s} END)"


def clean_lower(x: str) -> str:
    return f"lower({clean(x)})"


def title(x: str) -> str:
    return (f"(CASE WHEN ({x}) IS NOT NULL THEN array_to_string(list_transform("
            f"regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), lambda r: CASE WHEN "
            f"regexp_matches(r, '^\\p{{L}}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) "
            f"ELSE r END), '') END)")


def clean_title(x: str) -> str:
    return title(clean(x))


def number(x: str) -> str:
    s = strip(x)
    v = (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         f"THEN TRY_CAST({s} AS DOUBLE) END)")
    return f"(CASE WHEN NOT isinf({v}) THEN {v} END)"


def as_integer(num: str) -> str:
    return f"TRY_CAST(trunc({num}) AS BIGINT)"


def integer(x: str, default: int) -> str:
    return f"coalesce({as_integer(number(x))}, {default})"


def yes_no(x: str) -> str:
    u = f"upper({clean(x)})"
    return f"(CASE WHEN {u} = 'YES' THEN true WHEN {u} = 'NO' THEN false END)"


def round2(x: str) -> str:
    return f"(round_even(100.0 * ({x}), 0) / 100.0)"


def ratio2(total: str, count: str) -> str:
    return f"(round_even(100.0 * ({total}) / CAST({count} AS DOUBLE), 0) / 100.0)"


def cents(x: str) -> str:
    return f"CAST(round_even(({x}) * 100.0, 0) AS BIGINT)"


def money_sum(x: str) -> str:
    return f"(coalesce(sum({cents(x)}), 0) / 100.0)"


def decimal_sum(x: str) -> str:
    return f"coalesce(CAST(sum(CAST({x} AS DECIMAL(38,6))) AS DOUBLE), 0.0)"


_ISO = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?"
_DASH = r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})"
_SLASH = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def _form(s: str, pattern: str, y: int, mo: int, d: int, h: int, mi: int, sec: int) -> str:
    def part(g: int) -> str:
        if g == 0:
            return "0"
        return f"coalesce(TRY_CAST(regexp_extract({s}, '^{pattern}$', {g}) AS INTEGER), 0)"
    ts = (f"TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', {part(y)}, {part(mo)}, {part(d)}, "
          f"{part(h)}, {part(mi)}, {part(sec)}) AS TIMESTAMP)")
    ok = f"regexp_full_match({s}, '{pattern}') AND {part(h)} < 24 AND {part(mi)} < 60 AND {part(sec)} < 60"
    return f"(CASE WHEN {ok} THEN {ts} END)"


def parse_iso(x: str) -> str:
    s = strip(x)
    return _form(s, _ISO, 1, 2, 3, 4, 5, 6)


def parse_dmy(x: str) -> str:
    s = strip(x)
    return (f"coalesce({_form(s, _ISO, 1, 2, 3, 4, 5, 6)}, {_form(s, _DASH, 3, 2, 1, 0, 0, 0)}, "
            f"{_form(s, _SLASH, 3, 2, 1, 0, 0, 0)})")


def parse_mdy(x: str) -> str:
    s = strip(x)
    return (f"coalesce({_form(s, _ISO, 1, 2, 3, 4, 5, 6)}, {_form(s, _SLASH, 3, 1, 2, 0, 0, 0)}, "
            f"{_form(s, _DASH, 3, 1, 2, 0, 0, 0)})")


def file_name(path: str) -> str:
    return f"regexp_extract({path}, '([^/]*)$', 1)"


RUN_TS = "TIMESTAMP '2025-07-01 08:00:00'"

# Silver tables as SQL over the landed tables, one select per table.
SILVER_ORDERS = f"""
  SELECT order_id, customer_id, product_id, quantity, unit_price, order_date, status, discount_pct,
         {round2('unit_price * CAST(quantity AS DOUBLE) * (1.0 - discount_pct / 100.0)')} AS net_revenue
  FROM (
    SELECT CAST(order_id AS VARCHAR) AS order_id,
           coalesce({clean('customer_id')}, 'UNKNOWN') AS customer_id,
           CAST(product_id AS VARCHAR) AS product_id,
           {integer('quantity', 1)} AS quantity,
           {number('unit_price')} AS unit_price,
           {parse_dmy('order_date')} AS order_date,
           {clean_lower('status')} AS status,
           coalesce({number('discount_pct')}, 0.0) AS discount_pct
    FROM order_lines
  ) WHERE unit_price IS NOT NULL
"""

SILVER_PRODUCTS = f"""
  SELECT product_id, product_name, category, cost_price, sell_price, stock_qty, supplier, is_active,
         CASE WHEN sell_price <> 0 AND cost_price IS NOT NULL
              THEN {round2('(sell_price - cost_price) / sell_price * 100.0')} END AS margin_pct
  FROM (
    SELECT CAST(product_id AS VARCHAR) AS product_id,
           {clean('product_name')} AS product_name,
           {clean('category')} AS category,
           {number('cost_price')} AS cost_price,
           {number('sell_price')} AS sell_price,
           {integer('stock_qty', 0)} AS stock_qty,
           CAST(supplier AS VARCHAR) AS supplier,
           {yes_no('is_active')} AS is_active
    FROM product_catalog
  ) WHERE product_name IS NOT NULL
"""

SILVER_CUSTOMERS = f"""
  SELECT * FROM (
    SELECT CAST(customer_id AS VARCHAR) AS customer_id,
           {clean_title('full_name')} AS full_name,
           {clean_lower('email')} AS email,
           {clean_title('city')} AS city,
           {parse_mdy(clean('signup_date'))} AS signup_date,
           {clean_title('tier')} AS tier
    FROM customer_profiles
  ) WHERE customer_id IS NOT NULL
"""

SILVER_RETURNS = f"""
  SELECT * FROM (
    SELECT CAST(return_id AS VARCHAR) AS return_id,
           CAST(order_id AS VARCHAR) AS order_id,
           CAST(product_id AS VARCHAR) AS product_id,
           {parse_mdy(clean('return_date'))} AS return_date,
           {clean('reason')} AS reason,
           coalesce({number('refund_amount')}, 0.0) AS refund_amount,
           {clean_lower('status')} AS status
    FROM return_requests
  ) WHERE return_date IS NOT NULL
"""


def with_silver(body: str) -> str:
    """Prefix a query with the four silver tables as common table expressions
    named s_orders, s_products, s_customers and s_returns."""
    return (f"WITH s_orders AS ({SILVER_ORDERS}), s_products AS ({SILVER_PRODUCTS}), "
            f"s_customers AS ({SILVER_CUSTOMERS}), s_returns AS ({SILVER_RETURNS})\n{body}")
