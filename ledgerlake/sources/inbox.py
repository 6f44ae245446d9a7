"""An inbox folder of files of any name, as rows and a report per file.

Supported files outside colliding groups are read by their own headers. A
damaged file costs only itself: none of its rows are kept, and its report says
why. Lists of files stay on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.bronze import (CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS, RETURN_FIELDS, discover_inputs,
                                         table_name_collisions)
from ledgerlake.plans.store import stored
from ledgerlake.sources.file_rows import list_files, read_rows, texts

TABLE_FIELDS = {
    "orders": ORDER_FIELDS,
    "products": PRODUCT_FIELDS,
    "customers": CUSTOMER_FIELDS,
    "returns": RETURN_FIELDS,
}


@dataclass
class Inbox:
    """``files`` has one row per file: src_path, route, table_name, status
    ('ignored', 'rejected', 'failed' or 'loaded'), rows and filled_values of
    loaded ones, and error. ``rows`` holds the loaded files' rows, each with its
    file's table_name."""
    files: DataFrame
    rows: DataFrame

    def failures(self) -> dict[str, str]:
        """How many files of each table failed, with one of the reasons."""
        bad = self.files.where("status = 'failed'").groupBy("table_name").agg(
            F.count("*").alias("n"), F.min(F.concat("src_path", F.lit(": "), "error")).alias("first")).collect()
        return {r.table_name: f"{r.n} files failed, such as {r.first}" for r in bad}

    def standard_tables(self) -> dict[str, DataFrame]:
        """The rows of orders, products, customers and returns with their fields
        as text columns; a table without a loaded file is left out."""
        known = self.files.where(F.col("table_name").isin(list(TABLE_FIELDS)) & (F.col("status") == "loaded"))
        tables = {}
        for name in sorted(r.table_name for r in known.select("table_name").distinct().collect()):
            rows = self.rows.where(F.col("table_name") == name).withColumn("texts", texts("cells"))
            # A JSON record may lack a value; a blank cell is an empty text.
            absent = F.when(F.col("record").isNull(), "")
            columns = [F.coalesce(F.col("texts")[f], absent).alias(f) for f in TABLE_FIELDS[name]]
            if name == "customers":
                columns.append(F.coalesce("record", F.to_json("texts")).alias("raw_record"))
            tables[name] = rows.select(*columns, "src_path", "landed_at")
        return tables

    def other_rows(self) -> DataFrame:
        """The rows of all other tables."""
        return self.rows.where(~F.col("table_name").isin(list(TABLE_FIELDS)))


def read_inbox(spark: SparkSession, folder: str) -> Inbox:
    """Read all files below a folder once and keep their rows in the shared folder."""
    listed = stored(list_files(spark, folder), "inbox-files")
    clashes = table_name_collisions(listed).select("batch", "route", "table_name", F.lit(True).alias("clash"))
    found = (discover_inputs(listed).join(clashes, ["batch", "route", "table_name"], "left")
             .select(F.concat("batch", "file_name").alias("src_path"), "route", "table_name",
                     F.when(~F.col("supported"), "ignored").when(F.col("clash"), "rejected").otherwise("loaded").alias("status")))
    loadable = found.where("status = 'loaded'").select(F.col("src_path").alias("path"))
    rows = stored(read_rows(listed.join(loadable, "path", "left_semi")), "inbox-rows")
    filled = F.size(F.filter("cells", lambda c: c["value"] != ""))
    counts = rows.groupBy("src_path").agg(F.count("*").alias("n"), F.sum(filled).alias("filled"), F.min("error").alias("error"))
    status = F.when(F.col("error").isNotNull(), "failed").otherwise(F.col("status"))
    # Once stored, a short report is known to be short, and the rows of a table are not shuffled to their files.
    files = stored(found.join(counts, "src_path", "left").withColumn("status", status)
                   .select("src_path", "route", "table_name", "status", *[
                       F.when(F.col("status") == "loaded", F.coalesce(F.col(c), F.lit(0))).cast("long").alias(name)
                       for c, name in (("n", "rows"), ("filled", "filled_values"))], "error"), "inbox-report")
    loaded = files.where("status = 'loaded'").select("src_path", "table_name")
    return Inbox(files, rows.drop("error").join(loaded, "src_path"))
