"""Structured Streaming jobs over landed order files.

Landed order files are read as a file stream, oldest first. Every query
keeps its progress in a checkpoint folder, so a stopped query restarted from
the same checkpoint neither drops nor repeats input:

* silver rows go to Spark's file sink, which commits each micro-batch
  exactly once through its metadata log;
* stateful results (daily revenue, copy counts) keep their running
  aggregates in the checkpointed state store and write every updated key to
  a changelog folder per batch id. A replayed batch rewrites its own folder,
  so the changelog is idempotent; the current table is the latest changelog
  row of each key.

No watermark is set: lines may land months after their order date and are
never dropped as late, so aggregation state is kept for every key. It lies on
the executors' disks (RocksDB), as it outgrows their memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlake.functions.numbers import cents, from_cents
from ledgerlake.operators import silver as silver_ops

ORDER_LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ["order_id", "customer_id", "product_id", "quantity", "unit_price", "order_date", "status",
      "discount_pct", "src_path"]]
    + [T.StructField("landed_at", T.TimestampNTZType())])
LINE_COLUMNS = [f.name for f in ORDER_LINE_SCHEMA.fields]

# A batch checkpoints what it changed, not the whole state.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def order_line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Order lines as a stream of landed Parquet files, oldest file first.

    A micro-batch takes a number of files or, with ``max_bytes_per_trigger``,
    as many as that size holds. Each batch has a fixed cost, so a
    backlog of many small files is best read by size.
    """
    limit = (("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger
             else ("maxFilesPerTrigger", max_files_per_trigger))
    return (spark.readStream.schema(ORDER_LINE_SCHEMA)
            .option(*limit)
            .option("latestFirst", "false")
            .parquet(source_dir))


def start_silver_orders(lines: DataFrame, sink_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Clean each arriving line as in silver orders and append kept rows
    (with landed_at) to a Parquet file sink, exactly once."""
    silver = silver_ops.silver_orders(lines, keep=["landed_at"])
    writer = (silver.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _changelog_writer(changelog_dir: str):
    """Write a micro-batch's changed keys to its own ``batch_id=<n>`` folder;
    a replayed batch overwrites only its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changelog_dir}/batch_id={batch_id}")
    return write


def _start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stateful query with STATE_STORE, where the session does not set
    these itself. A query keeps the settings it started with."""
    ours = [key for key in STATE_STORE if spark.conf.get(key, None) is None]
    for key in ours:
        spark.conf.set(key, STATE_STORE[key])
    try:
        return writer.start()
    finally:
        for key in ours:
            spark.conf.unset(key)


def start_daily_revenue(lines: DataFrame, changelog_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep per (order day, order id) revenue state up to date; each batch
    writes the keys it changed, including earlier days hit by late lines."""
    silver = silver_ops.silver_orders(lines).where(F.col("order_date").isNotNull())
    per_order = silver.groupBy(F.col("order_date").cast("date").alias("order_date"), "order_id").agg(
        F.sum(cents("net_revenue")).alias("cents"),
        F.sum(F.when(F.col("status") == "completed", cents("net_revenue")).otherwise(F.lit(0)))
        .alias("completed_cents"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_lines"),
    )
    writer = (per_order.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_changelog_writer(changelog_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start_with_state(lines.sparkSession, writer)


def daily_revenue_from_changelog(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The current daily revenue summary from the changelog."""
    log = spark.read.parquet(changelog_dir).withColumn("batch_id", F.col("batch_id").cast("long"))
    latest = log.groupBy("order_date", "order_id").agg(
        F.max(F.struct("batch_id", "cents", "completed_cents", "cancelled_lines")).alias("v"))
    return latest.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        from_cents(F.sum("v.cents")).alias("gross_revenue"),
        from_cents(F.sum("v.completed_cents")).alias("completed_revenue"),
        F.sum("v.cancelled_lines").cast("long").alias("cancelled_orders"),
    )


def start_dedup_lines(lines: DataFrame, changelog_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Count copies of every distinct line in checkpointed state; each batch
    writes the lines whose count changed."""
    counts = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_changelog_writer(changelog_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start_with_state(lines.sparkSession, writer)


def dedup_lines_from_changelog(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """One row per distinct line with its current copy count: the highest, as
    counts never fall."""
    return spark.read.parquet(changelog_dir).groupBy(*LINE_COLUMNS).agg(F.max("copies").alias("copies"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
