"""Joins with one row per file leave the many rows of the files in place."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import bronze
from ledgerlake.plans import layers


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture
def records(spark, tmp_path):
    """Customer records made up for the test: 20,000 in four files, more than may be broadcast."""
    number = F.col("id").cast("string")
    fields = [F.sha2(F.concat(F.lit(c), number), 256).alias(c) for c in bronze.CUSTOMER_FIELDS]
    rows = spark.range(20_000).select(*fields, F.concat(F.lit("inbox/"), (F.col("id") % 4).cast("string"),
                                                        F.lit("/customers.json")).alias("src_path"))
    rows.withColumn("raw_record", F.to_json(F.struct(*bronze.CUSTOMER_FIELDS))).write.parquet(f"{tmp_path}/records")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    yield spark.read.parquet(f"{tmp_path}/records")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_records_are_not_shuffled_to_their_files_keys(records):
    out = bronze.bronze_customers(records)
    assert "Exchange hashpartitioning" not in plan(out)
    assert out.count() == 20_000


def test_rows_are_not_shuffled_to_the_list_of_files(spark, records):
    paths = records.where("src_path <> 'inbox/3/customers.json'").select(F.col("src_path").alias("path")).distinct()
    out = layers.rows_of_files(records, paths)
    assert "Exchange hashpartitioning" not in plan(out)
    assert out.count() == 15_000
