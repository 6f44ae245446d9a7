"""Incremental silver orders: landed files processed in landing order, each
exactly once across stops and restarts.

A step takes the pending files of a few whole landing days. It first stores
the list of its files and then writes their cleaned rows to a folder of its
own. That folder's success marker finishes the step: rows and files of a step
that stopped part-way are never read, and the next run takes its files again.
Files that land later, on an earlier day too, are pending in the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import silver as silver_ops
from ledgerlake.plans.store import Store, fresh_folder

OUTPUT = "orders_incremental"
FILES = "orders_incremental_files"


def _finished(store: Store, table: str) -> DataFrame | None:
    """What all finished steps wrote to ``table``; None before the first."""
    steps = store.complete_parts("silver", OUTPUT)
    return store.spark.read.parquet(*[f"{store.path('silver', table)}/{s}" for s in steps]) if steps else None


def pending_files(store: Store, lines: DataFrame) -> DataFrame:
    """One row per file not yet processed: src_path, its first and last
    landing time and its landing day (empty without a landing time)."""
    files = lines.groupBy("src_path").agg(F.min("landed_at").alias("first_at"), F.max("landed_at").alias("last_at"))
    done = _finished(store, FILES)
    if done is not None:
        done = done.select(F.col("src_path").alias("_done"))
        files = files.join(done, F.col("src_path").eqNullSafe(F.col("_done")), "left_anti")
    return files.withColumn("day", F.coalesce(F.col("first_at").cast("date").cast("string"), F.lit("")))


def process_files(store: Store, lines: DataFrame, files: DataFrame) -> None:
    """Clean and store ``lines``, the rows of ``files``, as one step."""
    step = f"step-{uuid.uuid4().hex}"
    files.write.parquet(f"{store.path('silver', FILES)}/{step}")
    silver_ops.silver_orders(lines, keep=["src_path"]).write.parquet(f"{store.path('silver', OUTPUT)}/{step}")


def build_incremental(store: Store, lines: DataFrame, days_per_step: int = 7,
                      max_steps: int | None = None) -> int:
    """Process pending files in landing order; return the files processed.
    ``max_steps`` stops early (as an interrupted run would)."""
    spark = store.spark
    pending = pending_files(store, lines).persist()
    try:
        # One short row per landing day, not per file.
        days = pending.groupBy("day").agg(F.count(F.lit(1)).alias("n")).orderBy("day").collect()
        steps = [days[i:i + days_per_step] for i in range(0, len(days), days_per_step)][:max_steps]
        if not steps:
            return 0
        step_of = spark.createDataFrame([(d.day, i) for i, step in enumerate(steps) for d in step], "day string, _step int")
        files = pending.join(F.broadcast(step_of), "day")
        # The rows are dealt into one folder per step first, so each step reads only its own.
        dealt = fresh_folder(spark, "pending-lines")
        (lines.join(files.select(F.col("src_path").alias("_file"), "_step"), F.col("src_path").eqNullSafe(F.col("_file")))
         .drop("_file").write.partitionBy("_step").parquet(dealt))
        for i in range(len(steps)):
            process_files(store, spark.read.schema(lines.schema).parquet(f"{dealt}/_step={i}"),
                          files.where(F.col("_step") == i).drop("_step"))
        return sum(d.n for step in steps for d in step)
    finally:
        pending.unpersist()


def incremental_table(spark: SparkSession, store: Store) -> DataFrame:
    """The stored incremental silver orders."""
    cols = silver_ops.ORDER_COLUMNS + ["src_path"]
    stored = _finished(store, OUTPUT)
    if stored is None:
        raise ValueError("no step of the incremental orders has finished")
    return stored.select(*cols)
