"""Landed tables: the refresh's inputs as Parquet tables.

A landing folder holds one table per kind of input file: ``landing_files``
(one row per file found in the inbox) and one row table per file type,
``order_lines``, ``product_catalog``, ``customer_profiles`` and
``return_requests``, each row carrying its file's path in ``src_path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = {
    "orders": "order_lines",
    "products": "product_catalog",
    "customers": "customer_profiles",
    "returns": "return_requests",
}


def read_landed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """One landed table, read lazily so filters and projections reach the scan."""
    return spark.read.parquet(f"{landing_dir.rstrip('/')}/{name}.parquet")


def landed_inputs(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """The four landed row tables keyed by their bronze table name."""
    return {table: read_landed(spark, landing_dir, name) for table, name in LANDED_TABLES.items()}
