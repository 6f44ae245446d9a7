"""Queries over the raw JSON records of the semi-structured route.

Records are parsed into Spark's VARIANT type, so fields keep their JSON
types and are read with ``try_variant_get`` / ``schema_of_variant`` inside
the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def json_kind(v: Column) -> Column:
    """The JSON kind of a variant: array, boolean, null, number, object or string."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull() | (s == "VOID"), F.lit("null"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def field(record: Column, path: str) -> Column:
    """A field of a JSON text record as a variant (null when absent)."""
    return F.try_variant_get(F.try_parse_json(record), path, "variant")


def text_field(record: Column, path: str) -> Column:
    """A string field as text, null when absent, JSON null or not a string."""
    v = field(record, path)
    return F.when(json_kind(v) == "string", F.try_variant_get(v, "$", "string"))


def loyalty_points(record: Column) -> Column:
    """Top-level loyalty_points as a double: a JSON number, or a string that
    is a plain decimal number; otherwise null."""
    v = field(record, "$.loyalty_points")
    kind = json_kind(v)
    as_text = F.try_variant_get(v, "$", "string")
    return (F.when(kind == "number", F.try_variant_get(v, "$", "double"))
            .when((kind == "string") & as_text.rlike(PLAIN_DECIMAL), as_text.try_cast("double")))


def raw_field_extract(profiles: DataFrame) -> DataFrame:
    """Typed top-level and nested fields of each raw customer record."""
    rec = F.col("raw_record")
    email = field(rec, "$.email")
    tags = field(rec, "$.tags")
    opt = field(rec, "$.marketing_opt_in")
    return profiles.select(
        "customer_id",
        F.when(~json_kind(email).isin("null"), F.try_variant_get(email, "$", "string")).alias("email"),
        text_field(rec, "$.address.postcode").alias("postcode"),
        loyalty_points(rec).alias("loyalty_points"),
        F.when(json_kind(tags) == "array",
               F.size(F.try_variant_get(tags, "$", "array<variant>"))).cast("long").alias("tag_count"),
        F.when(json_kind(opt) == "boolean", F.try_variant_get(opt, "$", "boolean")).alias("opt_in"),
        "src_path",
    )


def raw_tier_filter(profiles: DataFrame, tier_value: str = "Gold") -> DataFrame:
    """Records whose raw top-level tier is a JSON string exactly equal to
    ``tier_value`` (case and white space matter)."""
    tier = text_field(F.col("raw_record"), "$.tier")
    return (profiles.select("customer_id", tier.alias("raw_tier"), "src_path", "landed_at")
            .where(F.col("raw_tier") == F.lit(tier_value)))


def raw_key_profile(profiles: DataFrame) -> DataFrame:
    """Per top-level key: records holding it, records where it is null, the
    JSON kinds it takes and its share of all records."""
    total = profiles.count()
    entries = profiles.select(F.explode(F.from_json("raw_record", "map<string,variant>"))
                              .alias("key_name", "value"))
    kinds = entries.select("key_name", json_kind(F.col("value")).alias("kind"))
    agg = kinds.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") == "null").alias("null_records"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
    )
    return agg.withColumn("share", F.col("records") / F.lit(float(total)) if total else F.lit(None).cast("double"))


def loyalty_points_by_tier(latest: DataFrame) -> DataFrame:
    """Loyalty points of each customer's latest raw record per cleaned tier."""
    pts = latest.select("tier", loyalty_points(F.col("raw_record")).alias("points"))
    agg = pts.groupBy("tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("points").alias("with_points"),
        F.coalesce(F.sum(F.col("points").cast("decimal(38,6)")).cast("double"), F.lit(0.0)).alias("total_points"),
    )
    return agg.withColumn("avg_points", F.when(F.col("with_points") > 0,
                                               F.col("total_points") / F.col("with_points")))


def customer_tag_counts(latest: DataFrame) -> DataFrame:
    """Customers per marketing tag of their latest raw record."""
    total = latest.count()
    tags = field(F.col("raw_record"), "$.tags")
    elems = F.when(json_kind(tags) == "array", F.try_variant_get(tags, "$", "array<variant>"))
    exploded = latest.select("customer_id", F.explode(elems).alias("t"))
    strings = exploded.where(json_kind(F.col("t")) == "string").select(
        "customer_id", F.try_variant_get(F.col("t"), "$", "string").alias("tag")).distinct()
    agg = strings.groupBy("tag").agg(F.count(F.lit(1)).alias("customers"))
    return agg.withColumn("share", F.col("customers") / F.lit(float(max(total, 1))))
