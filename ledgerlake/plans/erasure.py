"""Erase the personal details of customers who have been inactive for long.

The details go from the raw records first. The stored customer tables are then
built again from those records, each replaced whole, so no table keeps a copy
and a run that stopped part-way is finished by running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import text
from ledgerlake.operators.upserts import CUSTOMER_FIELDS
from ledgerlake.plans import layers
from ledgerlake.plans.store import Store, stored

PERSONAL = ("full_name", "email", "phone", "address", "notes")


def without_expired_details(profiles: DataFrame, lines: DataFrame, keep_days: int = 365,
                            personal: Sequence[str] = PERSONAL) -> DataFrame:
    """The customer records with a flag ``expired``; expired ones lack the
    top-level keys named in ``personal``, and their text columns of those names
    are null. A customer's last activity is the latest landing of a record or an
    order line of theirs; a record without an id has only its own. It expires
    ``keep_days`` before the latest landing of all. An expired record that is no
    JSON object cannot be searched for details and becomes null."""
    seen = profiles.select("customer_id", "landed_at").unionByName(
        lines.select(text.clean("customer_id").alias("customer_id"), "landed_at"))
    latest = seen.agg(F.max("landed_at")).first()[0]
    deadline = F.lit(latest - dt.timedelta(days=keep_days) if latest else None).cast("timestamp_ntz")
    active = seen.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("landed_at").alias("_last"))
    marked = profiles.join(active, "customer_id", "left").withColumn(
        "expired", F.coalesce(F.coalesce("_last", "landed_at") < deadline, F.lit(False)))
    kept = F.map_filter(F.from_json("raw_record", "map<string,variant>"), lambda key, _: ~key.isin(*personal))
    erased = {c: F.when(~F.col("expired"), F.col(c)) for c in CUSTOMER_FIELDS if c in personal}
    return marked.drop("_last").withColumns(
        erased | {"raw_record": F.when(F.col("expired"), F.to_json(kept)).otherwise(F.col("raw_record"))})


def expire_customer_details(store: Store, landed: Mapping[str, DataFrame], run_ts: dt.datetime, keep_days: int = 365,
                            personal: Sequence[str] = PERSONAL, landing_files: DataFrame | None = None) -> DataFrame:
    """Erase expired details from the store's bronze, silver and gold customer
    tables, with an audit row for each. Returns the records without them, which
    are to replace the landed ones: those stay the caller's to delete, as do
    tables kept by upserts or by ``customer_value``, which hold records of their own."""
    records = stored(without_expired_details(landed["customers"], landed["orders"], keep_days, personal), "kept-records")
    gold_tables = ["customer_lifetime_value"] + ["city_revenue_summary"] * ("city" in personal)
    bronze = layers.load_bronze(store, {"customers": records}, run_ts, landing_files, tables=["customers"])
    silver = layers.load_silver(store, run_ts, available=bronze.built, tables=["customers"])
    gold = layers.load_gold(store, run_ts, available=[*silver.built, "orders", "returns"], tables=gold_tables)
    failed = {f"{r.layer}.{t}": why for r in (bronze, silver, gold) for t, why in r.failed.items()}
    if failed:
        raise RuntimeError(f"details may remain in tables that could not be replaced: {failed}")
    return records
