"""Silver orders that stay right when an orders file is delivered again.

A delivery is the lines of one file with one landing time. Each step stores
the list of its deliveries and then the cleaned lines of the newest one of
every file; the success marker of the lines finishes the step. Readers take a
file's lines from its newest delivery in any finished step, so a file is
always replaced whole, and late, repeated or stopped steps change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import silver as silver_ops
from ledgerlake.plans.store import Store

LINES = "orders_redelivered"
DELIVERIES = "orders_deliveries"
KEY = ["src_path", "landed_at"]


def _finished(store: Store, table: str) -> DataFrame | None:
    steps = store.complete_parts("silver", LINES)
    return store.spark.read.parquet(*[f"{store.path('silver', table)}/{s}" for s in steps]) if steps else None


def _newest(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("src_path").agg(F.max("landed_at").alias("landed_at"))


def apply_deliveries(store: Store, lines: DataFrame) -> None:
    """Apply all deliveries in ``lines`` that are not applied yet, as one step.
    ``lines`` must hold whole deliveries."""
    new = lines.select(*KEY).distinct()
    done = _finished(store, DELIVERIES)
    if done is not None:
        new = new.join(done, KEY, "left_anti")
    step = f"step-{uuid.uuid4().hex}"
    listed = f"{store.path('silver', DELIVERIES)}/{step}"
    new.write.parquet(listed)
    new = store.spark.read.parquet(listed)
    if new.isEmpty():
        return
    # One row per file, so the lines themselves need no shuffle in most runs.
    newest = lines.join(_newest(new), KEY, "left_semi")
    silver_ops.silver_orders(newest, keep=KEY).write.parquet(f"{store.path('silver', LINES)}/{step}")


def current_orders(store: Store) -> DataFrame:
    """Lines of every file's newest delivery; none for a file whose newest
    delivery had all its lines rejected."""
    stored = _finished(store, LINES)
    if stored is None:
        raise ValueError("no delivery has been applied")
    return stored.join(_newest(_finished(store, DELIVERIES)), KEY, "left_semi").select(*silver_ops.ORDER_COLUMNS, *KEY)
