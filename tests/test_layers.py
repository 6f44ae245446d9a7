"""Layer runs: audit laws, reruns, failure isolation and routing."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.operators import bronze
from ledgerlake.plans import layers
from ledgerlake.plans.audit import AuditLog
from ledgerlake.plans.store import Store, fresh_folder
from sample import landed_tables

T1 = dt.datetime(2025, 1, 1, 8)
T2 = dt.datetime(2025, 1, 2, 8)
GOLD_ROWS = {"daily_revenue_summary": 2, "product_performance": 4, "customer_lifetime_value": 5,
             "city_revenue_summary": 2, "return_analysis": 2}


def test_full_refresh_on_sample(spark):
    landed, files = landed_tables(spark)
    store = Store(spark, fresh_folder(spark, "test-refresh"))
    first = layers.full_refresh(store, landed, T1, files)
    assert first.ok
    audit = first.audit.collect()
    assert len(audit) == 13
    assert [r.layer for r in audit] == ["bronze"] * 4 + ["silver"] * 4 + ["gold"] * 5
    for r in audit:
        assert r.rows_in == r.rows_out + r.bad_rows
    silver = {r.table_name: (r.rows_in, r.rows_out, r.bad_rows) for r in audit if r.layer == "silver"}
    assert silver == {"orders": (8, 7, 1), "products": (5, 4, 1), "customers": (6, 5, 1),
                      "returns": (4, 3, 1)}
    gold_rows = {r.table_name: r.rows_out for r in audit if r.layer == "gold"}
    assert gold_rows == GOLD_ROWS
    before = store.read("gold", "product_performance").drop("gold_created_at").collect()
    second = layers.full_refresh(store, landed, T2, files)
    assert second.ok
    after = store.read("gold", "product_performance").drop("gold_created_at").collect()
    assert sorted(before) == sorted(after)
    report = AuditLog(store).report().collect()
    assert [r.log_id for r in report] == list(range(1, 27))
    assert [(r.layer, r.table_name, r.rows_in) for r in report[:13]] == \
        [(r.layer, r.table_name, r.rows_in) for r in report[13:]]


def test_huge_amounts_leave_every_table_built(spark):
    # Made-up amounts: valid numbers far beyond any price, one per input.
    landed, files = landed_tables(spark)
    huge = {"orders": ("unit_price", "1e20"), "products": ("sell_price", "1e300"), "returns": ("refund_amount", "1e40")}
    for table, (column, value) in huge.items():
        key = landed[table].columns[0]
        first = landed[table].agg(F.min(key)).first()[0]
        landed[table] = landed[table].withColumn(column, F.when(F.col(key) == first, value).otherwise(F.col(column)))
    store = Store(spark, fresh_folder(spark, "test-huge"))
    run = layers.full_refresh(store, landed, T1, files)
    assert run.ok, run.failed
    assert {r.table_name: r.rows_out for r in run.audit.where("layer = 'gold'").collect()} == GOLD_ROWS
    assert store.read("gold", "daily_revenue_summary").agg(F.max("gross_revenue")).first()[0] >= 5e19
    assert store.read("gold", "return_analysis").agg(F.max("total_refunded")).first()[0] >= 1e40


def test_missing_input_skips_dependants(spark):
    landed, files = landed_tables(spark)
    del landed["products"]
    store = Store(spark, fresh_folder(spark, "test-missing"))
    result = layers.full_refresh(store, landed, T1, files)
    assert not result.ok
    assert set(result.failed) == {"bronze.products", "silver.products", "gold.product_performance"}
    assert result.audit.count() == 3 + 3 + 4


def test_colliding_files_are_not_loaded(spark):
    landed, files = landed_tables(spark)
    extra = spark.createDataFrame(
        [(5, "inbox/2024-02-01/batch-00-00000/ORDERS.CSV", 1, T1)],
        "file_id long, path string, file_size long, modified_at timestamp_ntz")
    both = files.unionByName(extra.withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz")))
    clashes = bronze.table_name_collisions(both).collect()
    assert [(c.table_name, c.files, c.file_count) for c in clashes] == [
        ("orders", ["ORDERS.CSV", "orders.csv"], 2)]
    store = Store(spark, fresh_folder(spark, "test-collide"))
    result = layers.load_bronze(store, landed, T1, both)
    counts = {e.table_name: e.rows_out for e in result.entries}
    assert counts["orders"] == 0 and counts["returns"] == 4


def test_empty_inputs_land_empty_tables(spark):
    landed, files = landed_tables(spark)
    empty = {k: spark.createDataFrame([], v.schema) for k, v in landed.items()}
    store = Store(spark, fresh_folder(spark, "test-empty"))
    result = layers.full_refresh(store, empty, T1)
    assert result.ok
    rows = result.audit.collect()
    assert len(rows) == 13 and all(r.rows_in == r.rows_out == r.bad_rows == 0 for r in rows)
    assert store.read("gold", "daily_revenue_summary").count() == 0


def test_register_tables_in_catalog(spark):
    landed, files = landed_tables(spark)
    store = Store(spark, fresh_folder(spark, "test-catalog"))
    layers.full_refresh(store, landed, T1, files)
    name = store.register("gold", "return_analysis", schema_prefix="t_")
    assert name == "t_gold.return_analysis"
    assert spark.table(name).count() == 2
    store.register("gold", "return_analysis", schema_prefix="t_")
    assert spark.sql("SELECT sum(return_count) FROM t_gold.return_analysis").first()[0] == 3


def test_repeated_column_names_stop_no_other_table(spark):
    # Made-up rows: one file names a column twice; in another the number that tells them apart is taken.
    def row(file, *names):
        return f"in/1/{file}", [(name, "text", str(i)) for i, name in enumerate(names)]
    rows = spark.createDataFrame([row("plain.csv", "a"), row("twice.csv", "a", "b", "a"), row("taken.csv", "a", "a", "a.1")],
                                 "src_path string, cells array<struct<name:string,kind:string,value:string>>")
    landed, files = landed_tables(spark)
    store = Store(spark, fresh_folder(spark, "test-repeated"))
    result = layers.load_bronze(store, landed, T1, files, other_rows=rows)
    assert set(result.failed) == {"structured/taken"}
    assert {e.table_name: e.rows_out for e in result.entries} == {
        "orders": 8, "products": 5, "customers": 6, "returns": 4, "plain": 1, "twice": 1}
    twice = store.read("bronze", "structured/twice").first()
    assert (twice["a"], twice["b"], twice["a.1"]) == ("0", "1", "2")
