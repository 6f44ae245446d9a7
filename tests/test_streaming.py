"""Streams and incremental loads survive a stop and restart."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import gold, silver
from ledgerlake.plans import incremental
from ledgerlake.plans.store import Store, fresh_folder, shared_folder
from ledgerlake.streaming import orders as stream
from sample import landed_tables


def _split_files(spark):
    landed, _ = landed_tables(spark)
    lines = landed["orders"]
    first = lines.where(F.col("order_id") <= "C-2").withColumn(
        "src_path", F.lit("inbox/2024-02-01/batch-00-00000/orders.csv"))
    second = lines.where(F.col("order_id") > "C-2").withColumn(
        "src_path", F.lit("inbox/2024-02-02/batch-00-00000/orders.csv"))
    return lines, first, second


def test_stream_restart_neither_drops_nor_repeats(spark):
    lines, first, second = _split_files(spark)
    root = f"{shared_folder(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    first.write.parquet(f"{root}/landing/f1")
    q = stream.start_silver_orders(stream.order_line_stream(spark, f"{root}/landing/*"),
                                   f"{root}/sink", f"{root}/cp")
    stream.run_to_end(q)
    d = stream.start_daily_revenue(stream.order_line_stream(spark, f"{root}/landing/*"),
                                   f"{root}/log", f"{root}/cp2")
    stream.run_to_end(d)
    second.write.parquet(f"{root}/landing/f2")
    for q in (stream.start_silver_orders(stream.order_line_stream(spark, f"{root}/landing/*"),
                                         f"{root}/sink", f"{root}/cp"),
              stream.start_daily_revenue(stream.order_line_stream(spark, f"{root}/landing/*"),
                                         f"{root}/log", f"{root}/cp2")):
        stream.run_to_end(q)
    got = spark.read.parquet(f"{root}/sink").drop("landed_at")
    want = silver.silver_orders(lines)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    daily = stream.daily_revenue_from_changelog(spark, f"{root}/log")
    batch = gold.daily_revenue(silver.silver_orders(lines)).drop("gold_created_at")
    assert daily.exceptAll(batch).count() == 0 and batch.exceptAll(daily).count() == 0


def test_incremental_stop_late_file_and_restart(spark, monkeypatch):
    lines, first, second = _split_files(spark)
    both = first.unionByName(second)
    store = Store(spark, fresh_folder(spark, "test-incremental"))
    # The second file lands after the first run, on the same day.
    assert incremental.build_incremental(store, first) == 1

    def stop(*args, **kwargs):
        raise RuntimeError("stopped part-way")
    with monkeypatch.context() as m:
        m.setattr(silver, "silver_orders", stop)
        with pytest.raises(RuntimeError, match="part-way"):
            incremental.build_incremental(store, both)
    assert incremental.build_incremental(store, both) == 1
    assert incremental.build_incremental(store, both) == 0
    got = incremental.incremental_table(spark, store).drop("src_path")
    want = silver.silver_orders(lines)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_line_updates_an_earlier_day(spark):
    # Made-up lines: the second file lands a month later with a line for the first file's day.
    schema = ("order_id string, customer_id string, product_id string, quantity string, unit_price string, "
              "order_date string, status string, discount_pct string, src_path string, landed_at timestamp_ntz")
    f1 = [("A1", "C1", "P1", "1", "10", "2024-01-05", "completed", "", "in/1/orders.csv", dt.datetime(2024, 1, 6)),
          ("A2", "C2", "P1", "2", "5", "2024-01-06", "cancelled", "", "in/1/orders.csv", dt.datetime(2024, 1, 6))]
    f2 = [("A3", "C3", "P2", "1", "7.5", "05-01-2024", "completed", "", "in/2/orders.csv", dt.datetime(2024, 2, 9)),
          ("A1", "C1", "P1", "1", "10", "2024-01-05", "completed", "", "in/2/orders.csv", dt.datetime(2024, 2, 9))]
    root = f"{shared_folder(spark)}/test-late-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame(f1, schema).write.parquet(f"{root}/landing/f1")
    stream.run_to_end(stream.start_daily_revenue(stream.order_line_stream(spark, f"{root}/landing/*"),
                                                 f"{root}/log", f"{root}/cp"))
    before = {r.order_date: r.gross_revenue for r in stream.daily_revenue_from_changelog(spark, f"{root}/log").collect()}
    spark.createDataFrame(f2, schema).write.parquet(f"{root}/landing/f2")
    stream.run_to_end(stream.start_daily_revenue(stream.order_line_stream(spark, f"{root}/landing/*"),
                                                 f"{root}/log", f"{root}/cp"))
    after = {r.order_date: (r.total_orders, r.gross_revenue, r.completed_revenue, r.cancelled_orders)
             for r in stream.daily_revenue_from_changelog(spark, f"{root}/log").collect()}
    assert before[dt.date(2024, 1, 5)] == 10.0
    assert after[dt.date(2024, 1, 5)] == (2, 27.5, 27.5, 0)
    assert after[dt.date(2024, 1, 6)] == (1, 10.0, 0.0, 1)
    dedup = stream.start_dedup_lines(stream.order_line_stream(spark, f"{root}/landing/*"),
                                     f"{root}/dlog", f"{root}/dcp")
    stream.run_to_end(dedup)
    copies = stream.dedup_lines_from_changelog(spark, f"{root}/dlog")
    assert copies.count() == 4 and copies.agg(F.sum("copies")).first()[0] == 4


def _backlog(spark, files=3):
    """Made-up landed files, one line each; the first two lines are copies."""
    root = f"{shared_folder(spark)}/test-backlog-{uuid.uuid4().hex[:8]}"
    for i in range(files):
        line = ("A1", "C1", "P1", "1", "10", "2024-01-05", "completed", str(max(i, 1)), "in/orders.csv", dt.datetime(2024, 1, 6))
        spark.createDataFrame([line], stream.ORDER_LINE_SCHEMA).write.parquet(f"{root}/landing/f{i}")
    return root, stream.order_line_stream(spark, f"{root}/landing/*", max_bytes_per_trigger=1_000_000)


def _lines_of(spark, pattern):
    return [r.value for r in spark.read.text(pattern).collect()]


def test_backlog_of_small_files_is_one_batch(spark):
    root, lines = _backlog(spark)
    stream.run_to_end(stream.start_silver_orders(lines, f"{root}/sink", f"{root}/cp"))
    assert spark.read.parquet(f"{root}/sink").count() == 3
    assert spark.read.format("binaryFile").load(f"{root}/cp/commits").count() == 1


def test_daily_revenue_state_lies_on_disk(spark):
    root, lines = _backlog(spark)
    stream.run_to_end(stream.start_daily_revenue(lines, f"{root}/log", f"{root}/cp"))
    assert any("RocksDBStateStoreProvider" in line for line in _lines_of(spark, f"{root}/cp/offsets/0"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_copy_count_state_lies_on_disk(spark):
    root, lines = _backlog(spark)
    stream.run_to_end(stream.start_dedup_lines(lines, f"{root}/log", f"{root}/cp"))
    assert any("RocksDBStateStoreProvider" in line for line in _lines_of(spark, f"{root}/cp/offsets/0"))
    copies = stream.dedup_lines_from_changelog(spark, f"{root}/log")
    assert sorted((r.discount_pct, r.copies) for r in copies.collect()) == [("1", 2), ("2", 1)]


def test_incremental_step_reads_only_its_own_lines(spark, monkeypatch):
    lines, first, second = _split_files(spark)
    # Made-up landing times a month apart, so that each file is a step.
    landed = first.withColumn("landed_at", F.lit(dt.datetime(2024, 2, 1))).unionByName(
        second.withColumn("landed_at", F.lit(dt.datetime(2024, 3, 1))))
    root = fresh_folder(spark, "test-steps")
    landed.coalesce(1).write.parquet(root)
    clean, read = silver.silver_orders, []

    def watched(batch, **kwargs):
        read.append(set(batch.inputFiles()))
        return clean(batch, **kwargs)
    monkeypatch.setattr(silver, "silver_orders", watched)
    store = Store(spark, fresh_folder(spark, "test-incremental"))
    assert incremental.build_incremental(store, spark.read.parquet(root), days_per_step=1) == 2
    assert len(read) == 2 and not read[0] & read[1]
