"""Customer lifetime value kept up to date from newly landed files alone.

A step takes the files not applied before. It reduces their lines to one row
per customer and order and their returns to one row per order, and stores
both. What the files change then follows from joining the new lines with all
stored returns, and the new returns with the lines stored earlier; no older
file is read again. The step ends by writing the value table anew, as Parquet
rows cannot be updated in place. That table's success marker finishes the
step: a run that stopped part-way leaves nothing that is read, and its files
are taken again. A store has one writer at a time. The tables of earlier steps
stay until the owner of the store removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import cents, from_cents, ratio2, round2
from ledgerlake.operators import silver as silver_ops
from ledgerlake.operators.upserts import customer_state
from ledgerlake.plans.store import Store

VALUE = "customer_value"
FILES, LINES, RETURNS = "customer_value_files", "customer_value_lines", "customer_value_returns"
INPUTS = ("customers", "orders", "returns")


def _finished(store: Store, table: str) -> list[DataFrame]:
    """What all finished steps wrote to ``table``, as no or one DataFrame."""
    steps = store.complete_parts("gold", VALUE)
    return [store.spark.read.parquet(*[f"{store.path('gold', table)}/{s}" for s in steps])] if steps else []


def _written(store: Store, df: DataFrame, table: str, step: str) -> DataFrame:
    path = f"{store.path('gold', table)}/{step}"
    df.write.parquet(path)
    return store.spark.read.schema(df.schema).parquet(path)


def _union(parts: list[DataFrame]) -> DataFrame:
    first, *rest = parts
    for part in rest:
        first = first.unionByName(part, allowMissingColumns=True)
    return first


def _new_files(store: Store, landed: Mapping[str, DataFrame], until: dt.datetime | None) -> DataFrame:
    files = _union([landed[name].groupBy("src_path").agg(
        F.min("landed_at").alias("first_at"), F.max("landed_at").alias("last_at")).withColumn("input", F.lit(name))
        for name in INPUTS])
    if until is not None:
        files = files.where(F.col("first_at") <= F.lit(until).cast("timestamp_ntz"))
    for done in _finished(store, FILES):
        files = files.join(done, ["input", "src_path"], "left_anti")
    return files


def _returned(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns of each customer's lines: one counts once per line of its order."""
    return lines.select("customer_id", "order_id", "total_orders").join(returns, "order_id").select(
        "customer_id", (F.col("total_orders") * F.col("total_returns")).alias("total_returns"), "changed_at")


def apply_new_files(store: Store, landed: Mapping[str, DataFrame], until: dt.datetime | None = None) -> int:
    """Bring the stored values up to date from all files not applied yet, or
    from those that landed by ``until``. ``landed`` holds the landed customers,
    orders and returns. Returns the number of files applied."""
    step = f"step-{len(store.complete_parts('gold', VALUE)) + 1:06d}-{uuid.uuid4().hex}"
    files = _written(store, _new_files(store, landed, until), FILES, step)
    spans = {r.input: r for r in files.groupBy("input").agg(
        F.count(F.lit(1)).alias("n"), F.min("first_at").alias("lo"), F.max("last_at").alias("hi")).collect()}
    if not spans:
        return 0

    def rows(name: str) -> DataFrame:
        if name not in spans:
            return landed[name].where(F.lit(False))
        # The span limits the scan to row groups of these days; the join picks the files.
        lo, hi = (F.lit(t).cast("timestamp_ntz") for t in (spans[name].lo, spans[name].hi))
        return landed[name].where(F.col("landed_at").between(lo, hi)).join(
            files.where(F.col("input") == name), "src_path", "left_semi")

    earlier_lines, earlier_returns = _finished(store, LINES), _finished(store, RETURNS)
    new_lines = _written(store, silver_ops.silver_orders(rows("orders"), keep=["landed_at"])
                         .groupBy("customer_id", "order_id").agg(
                             F.count(F.lit(1)).alias("total_orders"), F.sum(cents("net_revenue")).alias("cents"),
                             F.max("order_date").alias("last_order_date"), F.max("landed_at").alias("changed_at")),
                         LINES, step)
    new_returns = _written(store, silver_ops.silver_returns(rows("returns"), keep=["landed_at"])
                           .groupBy("order_id").agg(F.count(F.lit(1)).alias("total_returns"),
                                                    F.max("landed_at").alias("changed_at")),
                           RETURNS, step)
    all_returns = _union([new_returns, *earlier_returns]).groupBy("order_id").agg(
        F.sum("total_returns").alias("total_returns"), F.max("changed_at").alias("changed_at"))
    profiles = customer_state(rows("customers")).select("customer_id", "winner", F.col("last_landed_at").alias("changed_at"))
    changes = [profiles, new_lines.drop("order_id"), _returned(new_lines, all_returns),
               *[_returned(lines, new_returns) for lines in earlier_lines], *_current(store)]
    values = _union(changes).groupBy("customer_id").agg(
        F.max("winner").alias("winner"), *[F.sum(c).alias(c) for c in ("total_orders", "cents", "total_returns")],
        *[F.max(c).alias(c) for c in ("last_order_date", "changed_at")])
    _written(store, values, VALUE, step)
    return sum(r.n for r in spans.values())


def _current(store: Store) -> list[DataFrame]:
    """The value table of the last finished step, as no or one DataFrame. It also
    holds ids that have lines but no profile yet."""
    return [store.spark.read.parquet(f"{store.path('gold', VALUE)}/{s}")
            for s in store.complete_parts("gold", VALUE)[-1:]]


def customer_value(store: Store) -> DataFrame:
    """One row per customer on file with name, city and tier of the latest
    record, its lifetime value, and ``changed_at``: the landing time of the last
    row behind it. Filter on that to fetch only what changed since a given time."""
    stored = _current(store)
    if not stored:
        raise ValueError("no files have been applied")
    counts = ["total_orders", "cents", "total_returns", "last_order_date", "changed_at"]
    known = stored[0].where(F.col("winner").isNotNull()).select("customer_id", "winner.*", *counts)
    value = from_cents(F.col("cents"))
    zero = F.lit(0).cast("long")
    return silver_ops.clean_customers(known, keep=counts).select(
        "customer_id", "full_name", "city", "tier",
        F.coalesce("total_orders", zero).alias("total_orders"),
        F.coalesce(round2(value), F.lit(0.0)).alias("lifetime_value"),
        F.coalesce(ratio2(value, F.col("total_orders")), F.lit(0.0)).alias("avg_order_value"),
        "last_order_date", F.coalesce("total_returns", zero).alias("total_returns"), "changed_at")
