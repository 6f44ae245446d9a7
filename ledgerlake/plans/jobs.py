"""Job entry points: each takes a Spark session and the folder holding the
landed tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that store tables write them to a fresh folder under the cluster's
shared folder (``spark.checkpoint.dir``), so reruns never collide and a job
never reads another run's output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import silver as silver_ops
from ledgerlake.operators.bronze import with_raw_text
from ledgerlake.plans import layers
from ledgerlake.plans.audit import REPORT_COLUMNS, AuditLog
from ledgerlake.plans.store import Store, fresh_folder, path_exists
from ledgerlake.sources.landing import landed_inputs, read_landed

# The run time stamped on every table when the caller gives none, so that
# repeated runs give identical rows.
DEFAULT_RUN_TS = dt.datetime(2025, 7, 1, 8, 0, 0)
SECOND_RUN_TS = dt.datetime(2025, 7, 2, 8, 0, 0)


def new_store(spark: SparkSession, purpose: str) -> Store:
    """A fresh, bootstrapped store under the shared folder."""
    store = Store(spark, fresh_folder(spark, purpose))
    layers.bootstrap(store)
    return store


def _require(result: layers.LayerResult) -> None:
    if result.failed:
        raise RuntimeError(f"{result.layer} tables failed: {result.failed}")


class TablesFailed(RuntimeError):
    """Some tables of a run failed; the others were built. ``failed`` maps each
    failed table to its reason and ``audit`` holds the run's audit rows."""

    def __init__(self, failed: dict[str, str], audit: DataFrame):
        super().__init__(f"tables failed: {failed}")
        self.failed, self.audit = failed, audit


def _reported(audit: DataFrame, failed: dict[str, str]) -> DataFrame:
    if failed:
        raise TablesFailed(failed, audit)
    return audit


def _layer_audit(store: Store, result: layers.LayerResult) -> DataFrame:
    """Audit rows of a layer run; raises once all is built if a table failed."""
    first, last = (result.first_log_id, result.last_log_id) if result.entries else (0, -1)
    return _reported(AuditLog(store).rows_between(first, last).select(*REPORT_COLUMNS), result.failed)


# ---------------------------------------------------------------- bronze

def _bronze_job(spark: SparkSession, landing_dir: str, table: str,
                run_ts: dt.datetime) -> DataFrame:
    store = new_store(spark, f"bronze-{table}")
    _require(layers.load_bronze(store, landed_inputs(spark, landing_dir), run_ts, tables=[table]))
    return with_raw_text(store.read("bronze", table))


def bronze_orders(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land all order lines as bronze.orders with lineage and an audit row."""
    return _bronze_job(spark, landing_dir, "orders", run_ts)


def bronze_products(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land all product workbook rows as bronze.products."""
    return _bronze_job(spark, landing_dir, "products", run_ts)


def bronze_customers(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land all customer records as bronze.customers with raw JSON."""
    return _bronze_job(spark, landing_dir, "customers", run_ts)


def bronze_returns(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land all return lines as bronze.returns with raw JSON."""
    return _bronze_job(spark, landing_dir, "returns", run_ts)


def load_bronze(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land every supported, non-colliding input, files of other names too
    where the folder holds their rows; return the audit rows."""
    store = new_store(spark, "load-bronze")
    others = path_exists(spark, f"{landing_dir.rstrip('/')}/other_file_rows.parquet")
    result = layers.load_bronze(store, landed_inputs(spark, landing_dir), run_ts,
                                landing_files=read_landed(spark, landing_dir, "landing_files"),
                                other_rows=read_landed(spark, landing_dir, "other_file_rows") if others else None)
    return _layer_audit(store, result)


def bronze_routed_table_names(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land files of any name as bronze tables named after them; return the
    stored records of all these tables. Colliding files are logged and left out."""
    from ledgerlake.operators.bronze import table_name_collisions as collisions
    rows = read_landed(spark, landing_dir, "other_file_rows")
    paths = rows.select(F.col("src_path").alias("path")).distinct().withColumn("file_id", F.col("path"))
    rejected = collisions(paths).agg(F.count("*").alias("groups"), F.sum("file_count").alias("files")).first()
    if rejected.groups:
        layers.log.warning("rejected %d files that share a table name in %d folders", rejected.files, rejected.groups)
    store = new_store(spark, "routed-tables")
    result = layers.load_bronze(store, {}, run_ts, tables=[], other_rows=rows)
    _require(result)
    tables = store.complete_parts("bronze", "structured"), store.complete_parts("bronze", "semi_structured")
    record = "route string, table_name string, record string, _source_file string, _file_extension string, _ingested_at timestamp"
    stored = spark.createDataFrame([], record)
    for route, names in zip(("structured", "semi_structured"), tables, strict=True):
        for name in names:
            stored = stored.unionByName(store.read("bronze", f"{route}/{name}").select(
                F.lit(route).alias("route"), F.lit(name).alias("table_name"), F.col("raw_data").alias("record"),
                "_source_file", "_file_extension", "_ingested_at"))
    return stored


# ---------------------------------------------------------------- silver

def _silver_store(spark: SparkSession, landing_dir: str, tables: list[str],
                  run_ts: dt.datetime, purpose: str) -> tuple[Store, layers.LayerResult]:
    store = new_store(spark, purpose)
    bronze = layers.load_bronze(store, landed_inputs(spark, landing_dir), run_ts, tables=tables)
    return store, layers.load_silver(store, run_ts, available=bronze.built, tables=tables)


def _silver_job(spark: SparkSession, landing_dir: str, table: str, run_ts: dt.datetime) -> DataFrame:
    store, result = _silver_store(spark, landing_dir, [table], run_ts, f"silver-{table}")
    _require(result)
    return store.read("silver", table)


def silver_orders(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Clean and type order lines, reject lines without a price, add net revenue."""
    return _silver_job(spark, landing_dir, "orders", run_ts)


def silver_products(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Clean product rows, derive the margin, reject rows without a name."""
    return _silver_job(spark, landing_dir, "products", run_ts)


def silver_customers(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Clean customer records into title-cased profiles, reject those without an id."""
    return _silver_job(spark, landing_dir, "customers", run_ts)


def silver_returns(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Clean return lines, reject lines without a valid return date."""
    return _silver_job(spark, landing_dir, "returns", run_ts)


def load_silver(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build the four silver tables from freshly landed bronze; return audit rows."""
    store, result = _silver_store(spark, landing_dir, layers.SILVER_TABLES, run_ts, "load-silver")
    return _layer_audit(store, result)


# ---------------------------------------------------------------- gold

def _gold_store(spark: SparkSession, landing_dir: str, gold_tables: list[str],
                run_ts: dt.datetime, purpose: str) -> tuple[Store, layers.LayerResult]:
    from ledgerlake.operators.gold import GOLD_INPUTS
    needs = sorted({t for g in gold_tables for t in GOLD_INPUTS[g]})
    store, silver = _silver_store(spark, landing_dir, needs, run_ts, purpose)
    return store, layers.load_gold(store, run_ts, available=silver.built, tables=gold_tables)


def _gold_job(spark: SparkSession, landing_dir: str, table: str, run_ts: dt.datetime) -> DataFrame:
    store, result = _gold_store(spark, landing_dir, [table], run_ts, f"gold-{table}")
    _require(result)
    return store.read("gold", table)


def gold_daily_revenue(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Daily revenue summary per order day."""
    return _gold_job(spark, landing_dir, "daily_revenue_summary", run_ts)


def gold_product_performance(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Product performance, keeping unsold products."""
    return _gold_job(spark, landing_dir, "product_performance", run_ts)


def gold_customer_lifetime_value(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Customer lifetime value per silver customer row."""
    return _gold_job(spark, landing_dir, "customer_lifetime_value", run_ts)


def gold_city_revenue(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """City revenue summary, counting customers who never ordered."""
    return _gold_job(spark, landing_dir, "city_revenue_summary", run_ts)


def gold_return_analysis(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Return analysis per reason and status."""
    return _gold_job(spark, landing_dir, "return_analysis", run_ts)


def load_gold(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build the five gold tables from fresh silver tables; return audit rows."""
    from ledgerlake.operators.gold import GOLD_TABLES
    store, result = _gold_store(spark, landing_dir, GOLD_TABLES, run_ts, "load-gold")
    return _layer_audit(store, result)


# ---------------------------------------------------------------- whole runs

def full_refresh(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The daily full refresh on a fresh store; returns this run's audit rows."""
    store = new_store(spark, "full-refresh")
    result = layers.full_refresh(store, landed_inputs(spark, landing_dir), run_ts,
                                 landing_files=read_landed(spark, landing_dir, "landing_files"))
    return _reported(result.audit, result.failed)


def audit_report(spark: SparkSession, landing_dir: str, run_ts_1: dt.datetime = DEFAULT_RUN_TS,
                 run_ts_2: dt.datetime = SECOND_RUN_TS) -> DataFrame:
    """Two full refreshes on one fresh store, then every audit row in order."""
    store = new_store(spark, "audit-report")
    inputs = landed_inputs(spark, landing_dir)
    files = read_landed(spark, landing_dir, "landing_files")
    layers.full_refresh(store, inputs, run_ts_1, landing_files=files)
    layers.full_refresh(store, inputs, run_ts_2, landing_files=files)
    return AuditLog(store).report()


def preview_gold_tables(spark: SparkSession, landing_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """A repeatable three-row preview of four gold tables."""
    from ledgerlake.operators.gold import GOLD_TABLES
    from ledgerlake.operators.reports import preview_tables
    store, result = _gold_store(spark, landing_dir, GOLD_TABLES[:4], run_ts, "preview-gold")
    _require(result)
    return preview_tables({t: store.read("gold", t) for t in GOLD_TABLES[:4]})


# ---------------------------------------------------------------- reports
# These read silver data computed on the fly from the landed rows; the silver
# transforms are narrow, so Catalyst fuses them into each report's scan.

def _silver(spark: SparkSession, landing_dir: str, *tables: str, keep=()) -> list[DataFrame]:
    from ledgerlake.operators.bronze import BRONZE_SOURCES
    out = []
    for t in tables:
        src = read_landed(spark, landing_dir, BRONZE_SOURCES[t][0])
        out.append(silver_ops.SILVER_BUILDERS[t](src, keep=list(keep)))
    return out


def _latest(spark: SparkSession, landing_dir: str) -> DataFrame:
    from ledgerlake.operators.upserts import customer_latest_profile as latest
    return latest(read_landed(spark, landing_dir, "customer_profiles"))


def _catalog(spark: SparkSession, landing_dir: str) -> DataFrame:
    from ledgerlake.operators.upserts import product_latest_catalog as latest
    return latest(read_landed(spark, landing_dir, "product_catalog"))


def _landed_by_name(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    from ledgerlake.sources.landing import LANDED_TABLES
    return {name: read_landed(spark, landing_dir, name) for name in LANDED_TABLES.values()}


def discover_inputs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed file with extension, route, target table and support flag."""
    from ledgerlake.operators.bronze import discover_inputs as discover
    return discover(read_landed(spark, landing_dir, "landing_files"))


def table_name_collisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Supported files of one batch that would land in the same table."""
    from ledgerlake.operators.bronze import table_name_collisions as collisions
    return collisions(read_landed(spark, landing_dir, "landing_files"))


def status_value_map(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every raw order and return status with its cleaned form and row count."""
    from ledgerlake.operators import rules
    return rules.status_value_map(read_landed(spark, landing_dir, "order_lines"),
                                  read_landed(spark, landing_dir, "return_requests"))


def number_parse_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How every distinct raw numeric text parses as a number and an integer."""
    from ledgerlake.operators import rules
    return rules.number_parse_audit(_landed_by_name(spark, landing_dir))


def date_parse_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How every distinct raw order, return and signup date parses."""
    from ledgerlake.operators import rules
    return rules.date_parse_audit(read_landed(spark, landing_dir, "order_lines"),
                                  read_landed(spark, landing_dir, "return_requests"),
                                  read_landed(spark, landing_dir, "customer_profiles"))


def name_title_case(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every distinct raw name, city and tier with its title-cased form."""
    from ledgerlake.operators import rules
    return rules.name_title_case(read_landed(spark, landing_dir, "customer_profiles"))


def active_flag_map(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every distinct raw product active flag mapped to true, false or null."""
    from ledgerlake.operators import rules
    return rules.active_flag_map(read_landed(spark, landing_dir, "product_catalog"))


def duplicate_row_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact repeated rows and repeated keys per landed table."""
    from ledgerlake.operators import quality
    return quality.duplicate_row_report(_landed_by_name(spark, landing_dir))


def column_quality_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Nulls, blanks, cleaned-away values, distinct values and lengths per column."""
    from ledgerlake.operators import quality
    return quality.column_quality_profile(_landed_by_name(spark, landing_dir))


def file_quality_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per orders file: rejected lines, lost dates, defaulted quantities and customers."""
    from ledgerlake.operators import quality
    return quality.file_quality_report(read_landed(spark, landing_dir, "order_lines"))


def late_arrival_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per orders file: lines landing more than a day after their order date."""
    from ledgerlake.operators import quality
    return quality.late_arrival_report(read_landed(spark, landing_dir, "order_lines"))


def silver_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quarantine of every row the silver jobs reject, written to a table."""
    from ledgerlake.operators import quality
    store = new_store(spark, "silver-rejects")
    store.write(quality.silver_rejects(landed_inputs(spark, landing_dir)), "silver", "rejects")
    return store.read("silver", "rejects")


def orphan_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver returns whose order id no silver order line carries."""
    from ledgerlake.operators import quality
    returns, orders = _silver(spark, landing_dir, "returns", "orders")
    return quality.orphan_returns(returns, orders)


def unknown_product_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order lines per product id missing from the silver catalog."""
    from ledgerlake.operators import quality
    orders, products = _silver(spark, landing_dir, "orders", "products")
    return quality.unknown_product_lines(orders, products)


def unknown_customer_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order lines per customer id without a silver customer record."""
    from ledgerlake.operators import quality
    orders, customers = _silver(spark, landing_dir, "orders", "customers")
    return quality.unknown_customer_lines(orders, customers)


def customers_without_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers on file who never placed an order line."""
    from ledgerlake.operators import quality
    (customers,) = _silver(spark, landing_dir, "customers", keep=["landed_at"])
    (orders,) = _silver(spark, landing_dir, "orders")
    return quality.customers_without_orders(customers, orders)


def refund_over_line_value(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Returns refunding more than the value of the lines they refund."""
    from ledgerlake.operators import quality
    returns, orders = _silver(spark, landing_dir, "returns", "orders")
    return quality.refund_over_line_value(returns, orders)


def conflicting_customer_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer ids whose cleaned records disagree."""
    from ledgerlake.operators import quality
    (customers,) = _silver(spark, landing_dir, "customers")
    return quality.conflicting_customer_records(customers)


def orders_iso_date_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily revenue with order dates read in ISO form only."""
    from ledgerlake.functions.dates import parse_iso
    from ledgerlake.operators.gold import daily_revenue
    lines = read_landed(spark, landing_dir, "order_lines")
    iso = silver_ops.silver_orders(lines, date_rule=parse_iso)
    return daily_revenue(iso).drop("gold_created_at")


def customer_latest_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge the landed customer records into a stored current-profile table
    (one profile per customer id, latest landed record winning)."""
    from ledgerlake.plans.upsert_store import upsert_customer_profiles
    store = new_store(spark, "customer-latest")
    return upsert_customer_profiles(store, read_landed(spark, landing_dir, "customer_profiles"))


def product_latest_catalog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge the landed workbook rows into a stored current-catalog table
    (one entry per product id, latest landed row winning)."""
    from ledgerlake.plans.upsert_store import upsert_product_catalog
    store = new_store(spark, "product-latest")
    return upsert_product_catalog(store, read_landed(spark, landing_dir, "product_catalog"))


def customer_profile_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge the landed customer records into a stored history of validity
    intervals, one row per version of each cleaned profile."""
    from ledgerlake.plans.upsert_store import append_profile_history
    store = new_store(spark, "customer-history")
    return append_profile_history(store, read_landed(spark, landing_dir, "customer_profiles"))


def revenue_by_category_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly lines, orders, units and revenue per current catalog category."""
    from ledgerlake.operators import analytics
    (orders,) = _silver(spark, landing_dir, "orders")
    return analytics.revenue_by_category_month(orders, _catalog(spark, landing_dir))


def gross_profit_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly revenue, cost and profit per category, each line costed at the
    catalog entry in force on its order day."""
    from ledgerlake.operators import catalog_history
    (orders,) = _silver(spark, landing_dir, "orders")
    return catalog_history.gross_profit_by_month(orders, read_landed(spark, landing_dir, "product_catalog"))


def stock_cover(spark: SparkSession, landing_dir: str, days: int = 28) -> DataFrame:
    """Days that each product's stock lasts at the sales rate of the last days."""
    from ledgerlake.operators import catalog_history
    (orders,) = _silver(spark, landing_dir, "orders")
    return catalog_history.stock_cover(orders, _catalog(spark, landing_dir), days)


def revenue_rollup_calendar(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue, lines and distinct orders per day, month, year and in total."""
    from ledgerlake.operators import analytics
    (orders,) = _silver(spark, landing_dir, "orders")
    return analytics.revenue_rollup_calendar(orders)


def city_tier_revenue_cube(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Buyers, orders and revenue by city and tier with every subtotal."""
    from ledgerlake.operators import analytics
    (orders,) = _silver(spark, landing_dir, "orders")
    return analytics.city_tier_revenue_cube(orders, _latest(spark, landing_dir))


def top_products_per_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten best-selling products by revenue in each category."""
    from ledgerlake.operators import analytics
    (orders,) = _silver(spark, landing_dir, "orders")
    return analytics.top_products_per_category(orders, _catalog(spark, landing_dir))


def daily_revenue_moving_average(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily revenue with its trailing seven-day sum and average."""
    from ledgerlake.operators import analytics
    (orders,) = _silver(spark, landing_dir, "orders")
    return analytics.daily_revenue_moving_average(orders)


def product_return_rates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines, units, matching returns, refunds and return rate per product."""
    from ledgerlake.operators import analytics
    orders, returns = _silver(spark, landing_dir, "orders", "returns")
    return analytics.product_return_rates(orders, returns)


def return_reason_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly returns, approved returns and refunds per case-folded reason."""
    from ledgerlake.operators import analytics
    (returns,) = _silver(spark, landing_dir, "returns")
    return analytics.return_reason_monthly(returns)


def supplier_stock_value(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stock units and their cost and list value per supplier."""
    from ledgerlake.operators import analytics
    return analytics.supplier_stock_value(_catalog(spark, landing_dir))


def customer_rfm_scores(spark: SparkSession, landing_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary quintile scores per identified buyer."""
    from ledgerlake.operators import analytics
    (orders,) = _silver(spark, landing_dir, "orders")
    return analytics.customer_rfm_scores(orders, as_of)


def customer_city_rank(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The five highest-value customers of each city, ties sharing a rank."""
    from ledgerlake.operators import analytics
    (orders,) = _silver(spark, landing_dir, "orders")
    return analytics.customer_city_rank(orders, _latest(spark, landing_dir))


def repeat_purchase_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct order days and the gaps between them per returning customer."""
    from ledgerlake.operators import analytics
    (orders,) = _silver(spark, landing_dir, "orders")
    return analytics.repeat_purchase_gaps(orders)


def signup_cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of each monthly signup cohort buying in each later month."""
    from ledgerlake.operators import analytics
    (orders,) = _silver(spark, landing_dir, "orders")
    return analytics.signup_cohort_retention(orders, _latest(spark, landing_dir))


def raw_field_extract(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed top-level and nested fields of every raw customer record."""
    from ledgerlake.operators import raw
    return raw.raw_field_extract(read_landed(spark, landing_dir, "customer_profiles"))


def raw_tier_filter(spark: SparkSession, landing_dir: str, tier_value: str = "Gold") -> DataFrame:
    """Customer records whose raw tier is exactly the given text."""
    from ledgerlake.operators import raw
    return raw.raw_tier_filter(read_landed(spark, landing_dir, "customer_profiles"), tier_value)


def raw_key_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How often each top-level key of the raw records occurs, is null, and its JSON kinds."""
    from ledgerlake.operators import raw
    return raw.raw_key_profile(read_landed(spark, landing_dir, "customer_profiles"))


def loyalty_points_by_tier(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loyalty points of each customer's latest record per cleaned tier."""
    from ledgerlake.operators import raw
    return raw.loyalty_points_by_tier(_latest(spark, landing_dir))


def customer_tag_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers per marketing tag of their latest raw record."""
    from ledgerlake.operators import raw
    return raw.customer_tag_counts(_latest(spark, landing_dir))


def approx_daily_distinct_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order day."""
    from ledgerlake.operators import approx
    (orders,) = _silver(spark, landing_dir, "orders")
    return approx.approx_daily_distinct_customers(orders)


def approx_order_value_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order value."""
    from ledgerlake.operators import approx
    (orders,) = _silver(spark, landing_dir, "orders")
    return approx.approx_order_value_quantiles(orders)


def approx_top_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer ids carrying at least one percent of all order lines."""
    from ledgerlake.operators import approx
    (orders,) = _silver(spark, landing_dir, "orders")
    return approx.approx_top_customers(orders)


def customer_identity_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer ids linked into one person through shared e-mails or phones."""
    from ledgerlake.operators.identity import customer_identity_clusters as clusters
    return clusters(read_landed(spark, landing_dir, "customer_profiles"))


def incremental_silver_orders(spark: SparkSession, landing_dir: str, days_per_step: int = 7) -> DataFrame:
    """Silver orders built one landed file at a time in landing order."""
    from ledgerlake.plans import incremental
    store = new_store(spark, "incremental-orders")
    incremental.build_incremental(store, read_landed(spark, landing_dir, "order_lines"), days_per_step)
    return incremental.incremental_table(spark, store)


def incremental_customer_value(spark: SparkSession, landing_dir: str, days_per_run: int = 180) -> DataFrame:
    """Lifetime value per customer, brought up to date run by run from the files
    that landed in the meantime, with the time of each row's last change."""
    from ledgerlake.plans import customer_value
    store = new_store(spark, "customer-value")
    landed = landed_inputs(spark, landing_dir)
    first, last = landed["orders"].agg(F.min("landed_at"), F.max("landed_at")).first()
    while first is not None and first < last:
        customer_value.apply_new_files(store, landed, until=first)
        first += dt.timedelta(days=days_per_run)
    customer_value.apply_new_files(store, landed)
    return customer_value.customer_value(store)


def expire_customer_details(spark: SparkSession, landing_dir: str, keep_days: int = 365,
                            run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Erase personal details of long inactive customers from the raw records
    and the stored customer tables; returns every record as it is kept."""
    from ledgerlake.plans import erasure
    store, gold = _gold_store(spark, landing_dir, ["customer_lifetime_value"], run_ts, "expire-details")
    _require(gold)
    records = erasure.expire_customer_details(store, landed_inputs(spark, landing_dir), run_ts, keep_days)
    return records.select("customer_id", "src_path", "landed_at", "expired", F.col("raw_record").alias("record"))


def redelivered_silver_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver orders in which the newest delivery of a file replaces the
    file's earlier lines."""
    from ledgerlake.plans import redelivery
    store = new_store(spark, "redelivered-orders")
    lines = read_landed(spark, landing_dir, "order_lines")
    redelivery.apply_deliveries(store, lines.unionByName(read_landed(spark, landing_dir, "order_redeliveries")))
    return redelivery.current_orders(store)


def revenue_change_ledger(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What each delivery of an orders file changed in each month's revenue."""
    from ledgerlake.operators import change_ledger
    lines = read_landed(spark, landing_dir, "order_lines")
    return change_ledger.revenue_change_ledger(lines.unionByName(read_landed(spark, landing_dir, "order_redeliveries")))


def person_lifetime_value(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One profile and lifetime value per person, all their customer ids merged."""
    from ledgerlake.operators import persons
    (orders,) = _silver(spark, landing_dir, "orders")
    (customers,) = _silver(spark, landing_dir, "customers", keep=["landed_at"])
    return persons.person_lifetime_value(customers, orders, customer_identity_clusters(spark, landing_dir))


def product_demand_forecast(spark: SparkSession, landing_dir: str, days: int = 28) -> DataFrame:
    """Units that each product will sell in the next days, with a test on the last."""
    from ledgerlake.operators import demand
    (orders,) = _silver(spark, landing_dir, "orders")
    return demand.product_demand_forecast(orders, _catalog(spark, landing_dir), days)


def customer_value_segments(spark: SparkSession, landing_dir: str, k: int = 4) -> DataFrame:
    """Buying customers in k-means behaviour segments of recency, frequency and value."""
    from ledgerlake.operators import models
    (orders,) = _silver(spark, landing_dir, "orders")
    return models.customer_value_segments(orders, k)


def return_risk_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return probability of every open (pending) order line from a logistic
    model trained on closed lines; the held-out AUC is in ``held_out_auc``."""
    from ledgerlake.operators import models
    orders, returns = _silver(spark, landing_dir, "orders", "returns")
    scored, auc = models.return_risk_model(orders, returns, _catalog(spark, landing_dir),
                                           _latest(spark, landing_dir))
    return scored.withColumn("held_out_auc", F.lit(float(auc)))


def full_refresh_from_inbox(spark: SparkSession, inbox: str, store_root: str | None = None,
                            run_ts: dt.datetime = DEFAULT_RUN_TS) -> layers.RefreshResult:
    """The daily full refresh straight from an inbox folder of files (CSV,
    pipe-delimited text, JSON arrays, .xlsx workbooks) into a store. Files of
    other names land as bronze tables of their own. A damaged file costs only
    itself, and the result's ``failed`` names its table."""
    from ledgerlake.sources.inbox import read_inbox
    store = Store(spark, store_root) if store_root else new_store(spark, "inbox-refresh")
    found = read_inbox(spark, inbox)
    result = layers.full_refresh(store, found.standard_tables(), run_ts, other_rows=found.other_rows())
    result.files = found.failures()
    return result


def load_inbox_files(spark: SparkSession, inbox: str, store_root: str | None = None,
                     run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land an inbox folder of files of any name as bronze tables named after
    them. Returns what became of each file: src_path, route, table_name, status
    ('ignored', 'rejected' for sharing a table name within a folder, 'failed' or
    'loaded'), its rows and filled values once loaded, and the error."""
    from ledgerlake.sources.inbox import read_inbox
    store = Store(spark, store_root) if store_root else new_store(spark, "inbox-files")
    layers.bootstrap(store)
    found = read_inbox(spark, inbox)
    result = layers.load_bronze(store, {}, run_ts, tables=[], other_rows=found.rows)
    if not result.failed:
        return found.files
    # One short text per table that could not be written.
    why = F.create_map(*[F.lit(text) for item in result.failed.items() for text in item])[F.concat("route", F.lit("/"), "table_name")]
    lost = (F.col("status") == "loaded") & why.isNotNull()
    return found.files.select(
        "src_path", "route", "table_name", F.when(lost, "failed").otherwise(F.col("status")).alias("status"),
        *[F.when(~lost, F.col(c)).alias(c) for c in ("rows", "filled_values")], F.when(lost, why).otherwise(F.col("error")).alias("error"))
