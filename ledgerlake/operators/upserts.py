"""Current-state and history tables built from repeated landed versions.

The latest version of a key is chosen with a ``max`` over a struct whose
first fields are the ordering (landed time, then raw text), which Spark
computes as a partial aggregate: no key's versions are ever collected into
one task. Merging is associative and idempotent, so file-by-file upserts
equal one pass over all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators import silver as silver_ops

CUSTOMER_FIELDS = ["full_name", "email", "city", "signup_date", "tier"]
PRODUCT_RAW_FIELDS = ["product_name", "category", "cost_price", "sell_price", "stock_qty",
                      "supplier", "is_active"]


def customer_state(profiles: DataFrame) -> DataFrame:
    """Mergeable per-id state of customer records: the winning raw row, the
    landing range and the distinct record hashes seen so far."""
    rows = profiles.where(F.col("customer_id").isNotNull())
    winner = F.struct("landed_at", "raw_record", *CUSTOMER_FIELDS)
    return rows.groupBy("customer_id").agg(
        F.max(winner).alias("winner"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def customer_versions(profiles: DataFrame) -> DataFrame:
    """Distinct (customer_id, record hash) pairs: the version set of each id."""
    return (profiles.where(F.col("customer_id").isNotNull())
            .select("customer_id", F.sha2("raw_record", 256).alias("record_hash")).distinct())


def merge_customer_state(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming state into the current state: new ids are inserted,
    ids seen again keep the later winner. Merging the same rows twice
    changes nothing."""
    both = current.unionByName(incoming)
    return both.groupBy("customer_id").agg(
        F.max("winner").alias("winner"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def latest_profiles(state: DataFrame, versions: DataFrame) -> DataFrame:
    """The current cleaned profile per customer id from merged state."""
    counts = versions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions"))
    flat = state.select("customer_id", "winner.*", "first_landed_at", "last_landed_at")
    cleaned = silver_ops.clean_customers(flat, keep=["raw_record", "first_landed_at",
                                                     "last_landed_at", "landed_at"])
    return cleaned.join(counts, "customer_id", "left").select(
        "customer_id", *CUSTOMER_FIELDS, F.col("versions").cast("long"), "first_landed_at",
        "last_landed_at", "raw_record")


def customer_latest_profile(profiles: DataFrame) -> DataFrame:
    """One current cleaned profile per customer id, the latest landed record
    winning (ties to the greatest raw record). Carries ``raw_record`` for
    jobs that read the raw fields of the latest profile."""
    return latest_profiles(customer_state(profiles), customer_versions(profiles))


def usable_products(catalog: DataFrame) -> DataFrame:
    """Catalog rows with a product id and a name."""
    return catalog.where((silver_ops.text.strip("product_id") != "")
                         & silver_ops.text.clean("product_name").isNotNull())


def product_winner():
    """The raw row of a group that landed last, ties to the greatest texts."""
    return F.max(F.struct("landed_at", *PRODUCT_RAW_FIELDS)).alias("winner")


def product_file_state(catalog: DataFrame) -> DataFrame:
    """Mergeable per (product id, workbook) state: the workbook's winning raw
    row and its row count. Keyed by workbook, so merging a workbook twice
    changes nothing."""
    return usable_products(catalog).groupBy("product_id", "src_path").agg(
        product_winner(), F.count(F.lit(1)).alias("rows_seen"))


def merge_product_state(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert workbook states: new products are inserted, later rows win,
    and a workbook merged again replaces its own (identical) state."""
    both = current.unionByName(incoming)
    return both.groupBy("product_id", "src_path").agg(F.max("winner").alias("winner"),
                                                      F.max("rows_seen").alias("rows_seen"))


def latest_catalog(state: DataFrame) -> DataFrame:
    """The current cleaned catalog entry per product id from merged state."""
    per_product = state.groupBy("product_id").agg(F.max("winner").alias("winner"),
                                                  F.sum("rows_seen").alias("rows_seen"))
    flat = per_product.select("product_id", "winner.*", "rows_seen")
    cleaned = silver_ops.clean_products(flat, keep=["rows_seen", "landed_at"])
    return cleaned.select(*silver_ops.PRODUCT_COLUMNS, F.col("rows_seen").cast("long"), "landed_at")


def product_latest_catalog(catalog: DataFrame) -> DataFrame:
    """One current cleaned catalog entry per product id, the latest landed row
    winning (ties to the greatest raw texts). Rows without a product id or
    name are ignored."""
    return latest_catalog(product_file_state(catalog))


def customer_landings(profiles: DataFrame) -> DataFrame:
    """The winning raw record of each customer id at each landing time."""
    rows = profiles.where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id", "landed_at").agg(
        F.max(F.struct("raw_record", *CUSTOMER_FIELDS)).alias("winner"))


def merge_landings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add landings to the stored ones. Files may come late or again: the
    result is that of one pass over all of them."""
    return stored.unionByName(incoming).groupBy("customer_id", "landed_at").agg(
        F.max("winner").alias("winner"))


def customer_profile_history(profiles: DataFrame) -> DataFrame:
    """Validity intervals of each customer's cleaned profile: one row per
    version, a version starting when the cleaned values change."""
    return history_of(customer_landings(profiles))


def history_of(landings: DataFrame) -> DataFrame:
    """The validity intervals that follow from ``customer_landings``."""
    flat = landings.select("customer_id", "landed_at", "winner.*")
    cleaned = silver_ops.clean_customers(flat, keep=["landed_at"])
    w = Window.partitionBy("customer_id").orderBy("landed_at")
    same = F.lit(True)
    for c in CUSTOMER_FIELDS:
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    marked = cleaned.withColumn(
        "_starts", F.when(F.row_number().over(w) == 1, F.lit(1))
        .when(same, F.lit(0)).otherwise(F.lit(1)))
    starts = marked.where(F.col("_starts") == 1)
    numbered = starts.withColumn("version_no", F.row_number().over(w).cast("long"))
    valid_to = F.lead("landed_at").over(w)
    return numbered.select(
        "customer_id", "version_no", *CUSTOMER_FIELDS,
        F.col("landed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
