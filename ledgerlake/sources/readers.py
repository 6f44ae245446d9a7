"""Readers for landed files: order CSV, pipe-delimited return text, customer
JSON arrays, product workbooks, and files of any supported kind as one table.

Columns are found in each file by name, never by position, so files may order
them differently. Every value is text. A damaged file ends the read; an inbox
(``inbox.py``) loads the others instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import files
from ledgerlake.operators.bronze import CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS, RETURN_FIELDS
from ledgerlake.sources.file_rows import checked, list_files, read_rows, texts

KINDS = ["csv", "txt", "json", "xlsx"]


def _rows(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    own = files.extension(files.file_name("path")) == kind
    return checked(read_rows(list_files(spark, folder).where(own))).select(
        texts("cells").alias("texts"), "record", files.file_name("src_path").alias("source_file"))


def _fields(rows: DataFrame, fields: list[str], absent: str | None = "") -> DataFrame:
    return rows.select(*[F.coalesce(F.col("texts")[f], F.lit(absent)).alias(f) for f in fields], "record", "source_file")


def read_orders_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Order CSV files: the eight order fields as text plus ``source_file``."""
    return _fields(_rows(spark, folder, "csv"), ORDER_FIELDS).drop("record")


def read_returns_text(spark: SparkSession, folder: str) -> DataFrame:
    """Pipe-delimited return files: the seven return fields plus ``source_file``."""
    return _fields(_rows(spark, folder, "txt"), RETURN_FIELDS).drop("record")


def read_customers_json(spark: SparkSession, folder: str) -> DataFrame:
    """Customer JSON arrays: six top-level fields as text (null when absent or
    JSON null), the record as JSON text and ``source_file``."""
    return _fields(_rows(spark, folder, "json"), CUSTOMER_FIELDS, None)


def read_products_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """The first sheet of product workbooks: eight fields plus ``source_file``."""
    return _fields(_rows(spark, folder, "xlsx"), PRODUCT_FIELDS).drop("record")


def read_by_extension(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """All files of a supported extension as one table: a text column for every
    name that any of their headers holds, null where a file lacks it, and
    ``source_file``. The files are read once for the names and once for the rows."""
    kind = extension.lower().lstrip(".")
    if kind not in KINDS:
        raise ValueError(f"unsupported extension: {extension!r}")
    rows = _rows(spark, folder, kind)
    # One short text per column.
    names = sorted(r.name for r in rows.select(F.explode(F.map_keys("texts")).alias("name")).distinct().collect())
    return rows.select(*[F.col("texts")[name].alias(name) for name in names], "source_file")
