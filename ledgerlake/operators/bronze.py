"""Bronze layer: land input rows unchanged, with lineage and raw JSON records.

Landed rows arrive as tables with one row per line or record of a file and
the file's path in ``src_path``. Bronze keeps every business value as text,
adds ``_source_file``, ``_file_extension`` and ``_ingested_at``, and for the
semi-structured route the record as ``raw_data``, a VARIANT object whose fields
are read by path (``try_variant_get(raw_data, '$.tier', 'string')``) without
parsing text again. ``with_raw_text`` turns it into JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import files
from ledgerlake.plans.store import stored

ORDER_FIELDS = ["order_id", "customer_id", "product_id", "quantity", "unit_price",
                "order_date", "status", "discount_pct"]
PRODUCT_FIELDS = ["product_id", "product_name", "category", "cost_price", "sell_price",
                  "stock_qty", "supplier", "is_active"]
CUSTOMER_FIELDS = ["customer_id", "full_name", "email", "city", "signup_date", "tier"]
RETURN_FIELDS = ["return_id", "order_id", "product_id", "return_date", "reason",
                 "refund_amount", "status"]

# Landed table, bronze table and the file extension its rows come from.
BRONZE_SOURCES = {
    "orders": ("order_lines", "csv"),
    "products": ("product_catalog", "xlsx"),
    "customers": ("customer_profiles", "json"),
    "returns": ("return_requests", "txt"),
}


def _lineage(df: DataFrame, ext: str, run_ts: Column | None) -> DataFrame:
    ts = run_ts if run_ts is not None else F.current_timestamp()
    return df.withColumns({
        "_source_file": files.file_name("src_path"),
        "_file_extension": F.lit(ext),
        "_ingested_at": ts.cast("timestamp"),
    })


def bronze_orders(order_lines: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Order lines as landed, with lineage."""
    return _lineage(order_lines, "csv", run_ts).select(
        *ORDER_FIELDS, "_source_file", "_file_extension", "_ingested_at")


def bronze_products(product_catalog: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Product workbook rows as landed, with lineage."""
    return _lineage(product_catalog, "xlsx", run_ts).select(
        *PRODUCT_FIELDS, "_source_file", "_file_extension", "_ingested_at")


def file_keys(records: DataFrame, record_col: str = "raw_record") -> DataFrame:
    """Per source file, the sorted set of top-level keys found in any of its
    records. One small row per file: keys are few, files are many. Records of one
    file mostly have the same keys, so only its distinct key lists are taken apart."""
    lists = records.select("src_path", F.json_object_keys(record_col).alias("keys")).distinct()
    keys = lists.select("src_path", F.explode("keys").alias("key"))
    return keys.groupBy("src_path").agg(F.array_sort(F.collect_set("key")).alias("_file_keys"))


def raw_with_file_columns(record: Column, file_keys_col: Column) -> Column:
    """The record as a variant object holding every key of its file: the record's
    own values with their JSON types, and JSON null for keys it lacks."""
    values = F.from_json(record, "map<string,variant>")
    missing = F.array_except(file_keys_col, F.map_keys(values))
    nulls = F.map_from_arrays(missing, F.array_repeat(F.lit(None).cast("variant"), F.size(missing)))
    return F.to_variant_object(F.map_concat(values, nulls))


def with_raw_text(bronze: DataFrame) -> DataFrame:
    """A bronze table with its ``raw_data``, if it has any, as JSON text."""
    return bronze.withColumns({"raw_data": F.to_json("raw_data")} if "raw_data" in bronze.columns else {})


def bronze_customers(customer_profiles: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Customer JSON records: flat top-level text fields, the record as
    ``raw_data`` with all of its file's keys, and lineage. The keys are stored
    first: with their true size known, the records need not be shuffled to them."""
    keyed = customer_profiles.join(stored(file_keys(customer_profiles), "file-keys"), "src_path", "left")
    with_raw = keyed.withColumn(
        "raw_data",
        raw_with_file_columns(F.col("raw_record"),
                              F.coalesce(F.col("_file_keys"), F.array().cast("array<string>"))))
    return _lineage(with_raw, "json", run_ts).select(
        *CUSTOMER_FIELDS, "raw_data", "_source_file", "_file_extension", "_ingested_at")


def bronze_returns(return_requests: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Return lines as landed, with a record of their seven text fields."""
    raw = F.to_variant_object(F.struct(*[F.col(c) for c in RETURN_FIELDS]))
    return _lineage(return_requests.withColumn("raw_data", raw), "txt", run_ts).select(
        *RETURN_FIELDS, "raw_data", "_source_file", "_file_extension", "_ingested_at")


BRONZE_BUILDERS = {
    "orders": bronze_orders,
    "products": bronze_products,
    "customers": bronze_customers,
    "returns": bronze_returns,
}


def discover_inputs(landing_files: DataFrame) -> DataFrame:
    """Every landed file with its batch folder, name, extension, route, target
    table and whether the refresh supports it."""
    name = files.file_name("path")
    ext = files.extension(name)
    rt = files.route(ext)
    return landing_files.select(
        "file_id",
        files.batch_folder("path").alias("batch"),
        name.alias("file_name"),
        ext.alias("extension"),
        rt.alias("route"),
        F.when(rt.isNotNull(), files.table_name(name)).alias("table_name"),
        rt.isNotNull().alias("supported"),
    )


def table_name_collisions(landing_files: DataFrame) -> DataFrame:
    """Supported files of one batch folder that would land in the same table of
    the same route. Such groups are rejected whole instead of overwriting."""
    found = discover_inputs(landing_files).where("supported")
    return (found.groupBy("batch", "route", "table_name")
            .agg(F.array_sort(F.collect_list("file_name")).alias("files"),
                 F.count(F.lit(1)).alias("file_count"))
            .where(F.col("file_count") > 1))


def loadable_files(landing_files: DataFrame) -> DataFrame:
    """Paths the refresh loads: supported files outside any colliding group,
    with the table and route they land in."""
    found = discover_inputs(landing_files).where("supported")
    clashes = table_name_collisions(landing_files).select("batch", "route", "table_name")
    ok = found.join(clashes, ["batch", "route", "table_name"], "left_anti")
    return ok.join(landing_files.select("file_id", "path"), "file_id").select(
        "path", "route", "table_name", "extension")
