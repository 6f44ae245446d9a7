"""Bronze tables for files of any name: each lands in the table named after it.

Rows arrive as lists of cells (name, kind, value), since such files share no
columns. A row's record maps column names to text, so reordered, missing and
extra columns never move a value into another column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import files
from ledgerlake.operators.bronze import loadable_files

LINEAGE = ["_source_file", "_file_extension", "_ingested_at"]


def day_number_text(value: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a workbook day number (44927 is 2023-01-01, .5
    is noon); text that is no number stays as it is."""
    number = value.try_cast("double")
    day = F.floor(number)
    midnight = F.timestamp_add("DAY", day.cast("int"), F.lit("1899-12-30 00:00:00").cast("timestamp_ntz"))
    moment = F.timestamp_add("SECOND", F.round((number - day) * 86400).cast("int"), midnight)
    return F.coalesce(moment.cast("string"), value)


def cell_texts(cells: Column) -> Column:
    """Column name to text, without the columns that are null. A name that a row
    repeats is numbered (a, a.1); a numbered name that is taken raises."""
    filled = F.filter(cells, lambda c: c["name"].isNotNull() & c["value"].isNotNull())

    def entry(cell: Column, at: Column) -> Column:
        earlier = F.size(F.filter(F.slice(filled, F.lit(1), at), lambda c: c["name"] == cell["name"]))
        text = F.when(cell["kind"] == "date", day_number_text(cell["value"])).otherwise(cell["value"])
        return F.struct(F.when(earlier > 0, F.concat(cell["name"], F.lit("."), earlier)).otherwise(cell["name"]), text)
    return F.map_from_entries(F.transform(filled, entry))


def routed_rows(rows: DataFrame, run_ts: Column) -> DataFrame:
    """Rows of supported files outside colliding groups, each with its route,
    table name, cells, record text where the file has one, and lineage. Nothing
    is computed from values here, so no file can stop the others."""
    found = loadable_files(rows.select(F.col("src_path").alias("path")).distinct().withColumn("file_id", F.col("path")))
    record = "record" if "record" in rows.columns else F.lit(None).cast("string").alias("record")
    return rows.select("src_path", "cells", record).join(found.withColumnRenamed("path", "src_path"), "src_path").select(
        "route", "table_name", "cells", "record",
        files.file_name("src_path").alias("_source_file"), F.col("extension").alias("_file_extension"),
        run_ts.cast("timestamp").alias("_ingested_at"))


def column_names(names: list[str]) -> dict[str, str]:
    """Stored column name of each cell name. Names that differ only by case, or
    that the table uses itself, get a number."""
    taken, stored = {"raw_data", *LINEAGE}, {}
    for name in sorted(names):
        free, n = name or "_", 1
        while free.lower() in taken:
            n += 1
            free = f"{name}_{n}"
        taken.add(free.lower())
        stored[name] = free
    return stored


def named_table(rows: DataFrame) -> DataFrame:
    """One table of ``routed_rows``: a column per cell name, the whole record
    as ``raw_data`` and lineage."""
    rows = rows.withColumn("texts", cell_texts(F.col("cells")))
    # One short text per column of the table.
    names = [r.name for r in rows.select(F.explode(F.map_keys("texts")).alias("name")).distinct().collect()]
    return rows.select(*[F.col("texts")[name].alias(stored) for name, stored in column_names(names).items()],
                       F.coalesce("record", F.to_json("texts")).alias("raw_data"), *LINEAGE)
