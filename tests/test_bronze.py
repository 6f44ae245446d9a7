"""Bronze landing: lineage columns and raw JSON records."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerlake.operators import bronze
from ledgerlake.plans import jobs, layers
from sample import landed_tables

TS = dt.datetime(2025, 1, 1, 8)
SCHEMA = ("customer_id string, full_name string, email string, city string, signup_date string, "
          "tier string, raw_record string, src_path string, landed_at timestamp_ntz")


def test_customer_raw_data_holds_every_key_of_its_file(spark):
    # Made-up records for the test.
    r1 = {"customer_id": "C1", "n": 1.5, "o": {"k": [1, 2]}, "t": None}
    r2 = {"flag": True, "customer_id": "C2"}
    r3 = {"customer_id": "C3", "other": "x"}
    rows = [("C1", None, None, None, None, None, json.dumps(r1), "in/a/b/customers.json", TS),
            ("C2", None, None, None, None, None, json.dumps(r2), "in/a/b/customers.json", TS),
            ("C3", None, None, None, None, None, json.dumps(r3), "in/a/c/Customers été.json", TS)]
    out = bronze.bronze_customers(spark.createDataFrame(rows, SCHEMA), F.lit(TS))
    got = {r.customer_id: (json.loads(r.raw_data), r._source_file, r._file_extension)
           for r in bronze.with_raw_text(out).collect()}
    assert got["C1"] == ({"customer_id": "C1", "n": 1.5, "o": {"k": [1, 2]}, "t": None, "flag": None},
                         "customers.json", "json")
    assert got["C2"][0] == {"customer_id": "C2", "flag": True, "n": None, "o": None, "t": None}
    assert got["C3"] == ({"customer_id": "C3", "other": "x"}, "Customers été.json", "json")


def test_return_raw_data_is_text_fields(spark):
    rows = [("R1", "", "P1", "bad-date", " Faulty ", "", "approved", "in/x/returns.txt", TS)]
    df = spark.createDataFrame(rows, "return_id string, order_id string, product_id string, "
                                     "return_date string, reason string, refund_amount string, "
                                     "status string, src_path string, landed_at timestamp_ntz")
    r = bronze.with_raw_text(bronze.bronze_returns(df, F.lit(TS))).first()
    assert json.loads(r.raw_data) == {"return_id": "R1", "order_id": "", "product_id": "P1",
                                      "return_date": "bad-date", "reason": " Faulty ",
                                      "refund_amount": "", "status": "approved"}
    assert (r._source_file, r._file_extension, r._ingested_at) == ("returns.txt", "txt", TS)


def test_fields_of_the_stored_record_are_queried_by_path(spark):
    inputs, _ = landed_tables(spark)
    store = jobs.new_store(spark, "bronze-fields")
    layers.load_bronze(store, inputs, TS, tables=["customers", "returns"])
    customers = store.read("bronze", "customers")
    assert customers.schema["raw_data"].dataType.typeName() == "variant"
    gold = customers.where("try_variant_get(raw_data, '$.tier', 'string') = 'gold'")
    assert {r[0] for r in gold.selectExpr("try_variant_get(raw_data, '$.email', 'string')").collect()} == {
        "Ana@Example.org", "cy@example.org", "flo@example.org"}
    refunds = store.read("bronze", "returns").selectExpr("sum(try_variant_get(raw_data, '$.refund_amount', 'double'))")
    assert refunds.first()[0] == 88.0
