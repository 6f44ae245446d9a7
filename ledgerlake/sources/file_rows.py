"""Rows of landed files of any name, read by each file's own header.

Files are listed and opened by the tasks themselves, so the list of files never
reaches Spark's driver, and names that Spark's own sources hide (``_late.csv``)
are read as well. Text files are streamed, whatever their size. Every row is a
list of cells (name, kind, value), so files may share no columns. A file that
can't be read to its end gives one row that tells why; ``sound_rows`` leaves out
all that was read of it before.
"""

from __future__ import annotations

import csv
import io
import json
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.files import extension
from ledgerlake.sources.workbook import sheet_rows

LISTED = "root string, src_path string, is_folder boolean, file_size long, modified_at timestamp"
ROWS = ("src_path string, row_no long, cells array<struct<name:string,kind:string,value:string>>, record string, "
        "landed_at timestamp, error string")
CELLS = pa.list_(pa.struct([("name", pa.string()), ("kind", pa.string()), ("value", pa.string())]))
# What a damaged file raises. Other errors, such as a lost connection, end the
# task, and Spark tries it again.
DAMAGED = (ValueError, LookupError, EOFError, csv.Error, zipfile.BadZipFile, zlib.error, ParseError, NotImplementedError,
           FileNotFoundError)
BATCH_CELLS = 20_000
CHUNK = 1 << 20
BLANK = re.compile(r"[ \t\r\n]*")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + ":" + rest)


def _spread(spark: SparkSession) -> int:
    return 4 * spark.sparkContext.defaultParallelism


def _expand(batches: Iterator[pa.RecordBatch], deep: bool) -> Iterator[pa.RecordBatch]:
    """Replaces folders by what they hold, ``deep`` with all folders below."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if not row["is_folder"]:
                rows.append(row)
                continue
            system, top = open_folder(row["root"])
            top = top.rstrip("/")
            for info in system.get_file_info(fs.FileSelector(f"{top}/{row['src_path']}".rstrip("/"), recursive=deep)):
                folder = info.type == fs.FileType.Directory
                if not (folder and deep):
                    rows.append({"root": row["root"], "src_path": info.path[len(top):].lstrip("/"), "is_folder": folder,
                                 "file_size": info.size or 0, "modified_at": info.mtime})
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below a folder: file_id, path (below the folder), file_size
    and modified_at, like the landed listing, and the folder as ``root``."""
    rows = spark.createDataFrame([(folder.rstrip("/"), "", True, 0, None)], LISTED)
    for deep in (False, False, True):
        rows = rows.repartition(_spread(spark), "src_path").mapInArrow(partial(_expand, deep=deep), LISTED)
    return rows.select(F.xxhash64("src_path").alias("file_id"), F.col("src_path").alias("path"), "file_size",
                       F.col("modified_at").cast("timestamp_ntz").alias("modified_at"), "root")


def unique_names(header: list[str]) -> list[str]:
    """The header with repeated names numbered: a, a.1, a.2."""
    taken, names = set(header), []
    for at, name in enumerate(header):
        free, n = name, 0
        while free in names or (n and free in taken):
            n += 1
            free = f"{name}.{n}"
        names.append(free)
    return names


def delimited_rows(stream, sep: str) -> Iterator[tuple[list[tuple], None]]:
    """Rows of a delimited file with standard quoting. A missing last field has
    no cell; one field too many makes the file damaged. Empty lines are no rows."""
    csv.field_size_limit(sys.maxsize)
    lines = csv.reader(io.TextIOWrapper(stream, "utf-8-sig", newline=""), delimiter=sep, strict=True)
    header = next(lines, None)
    if not header:
        raise ValueError("no header row")
    names = unique_names(header)
    for line in lines:
        if len(line) > len(names):
            raise ValueError(f"line {lines.line_num} has {len(line)} fields, the header {len(names)}")
        if line:
            yield [(name, "text", value) for name, value in zip(names, line, strict=False)], None


def workbook_rows(stream) -> Iterator[tuple[list[tuple], None]]:
    """Rows of a workbook's first sheet; cells to the right of the header are
    named by their place."""
    rows = sheet_rows(stream)
    header = next(rows, None)
    if not header:
        raise ValueError("no header row")
    names = unique_names([value or f"column {at}" for at, (_, value) in enumerate(header, 1)])
    for row in rows:
        row += [("text", "")] * (len(names) - len(row))
        extra = [(f"column {at}", *cell) for at, cell in enumerate(row[len(names):], len(names) + 1) if cell[1]]
        yield [(name, *cell) for name, cell in zip(names, row, strict=False)] + extra, None


class _Number(str):
    """A JSON number as its text."""


def _cell(name: str, value, plain: dict) -> tuple[str, str, str | None]:
    if value is None:
        return name, "null", None
    if isinstance(value, bool):
        return name, "boolean", "true" if value else "false"
    if isinstance(value, _Number):
        return name, "number", str(value)
    if isinstance(value, str):
        return name, "text", value
    return name, "json", json.dumps(plain[name], ensure_ascii=False)


def json_rows(stream) -> Iterator[tuple[list[tuple], str]]:
    """Records of a JSON array, each also as its own text. The array is read in
    pieces, so only some records are in memory at a time."""
    text = io.TextIOWrapper(stream, "utf-8-sig")
    decode = json.JSONDecoder(parse_int=_Number, parse_float=_Number).raw_decode
    held, at, count = "", 0, 0

    def more() -> bool:
        """Reads on, twice as much as a record that has not ended yet."""
        nonlocal held, at
        held, at = held[at:], 0
        part = text.read(max(CHUNK, len(held)))
        held += part
        return bool(part)

    def mark() -> str:
        """The next character that is no white space, '' at the end."""
        nonlocal at
        while (at := BLANK.match(held, at).end()) == len(held):
            if not more():
                return ""
        return held[at]

    if mark() != "[":
        raise ValueError("no array of records")
    at += 1
    following = "]" if mark() == "]" else ","
    while following == ",":
        if mark() != "{":
            raise ValueError(f"record {count + 1} is no object")
        try:
            record, end = decode(held, at)
        except json.JSONDecodeError:
            if not more():
                raise
            continue
        own, at, count = held[at:end], end, count + 1
        plain = json.loads(own) if any(isinstance(v, (dict, list)) for v in record.values()) else {}
        yield [_cell(name, value, plain) for name, value in record.items()], own
        following = mark()
        at += following == ","
    if following != "]":
        raise ValueError(f"no comma or bracket after {count} records")
    at += 1
    if mark():
        raise ValueError("text after the array")


def rows_of(stream, kind: str) -> Iterator[tuple[list[tuple], str | None]]:
    """(cells, record text) of every data row of an open file, by its extension."""
    if kind == "csv":
        return delimited_rows(stream, ",")
    if kind == "txt":
        return delimited_rows(stream, "|")
    if kind == "json":
        return json_rows(stream)
    if kind == "xlsx":
        return workbook_rows(stream)
    raise NotImplementedError(f"no reader for .{kind} files")


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["src_path", "row_no", "cells", "record", "landed_at", "error"]

    def made(rows: list[tuple], landed: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        types = [pa.string(), pa.int64(), CELLS, pa.string(), landed, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
    for batch in batches:
        landed = batch.schema.field("landed_at").type
        rows, held = [], 0
        for file in batch.to_pylist():
            system, top = open_folder(file["root"])
            try:
                with system.open_input_file(f"{top.rstrip('/')}/{file['path']}") as stream:
                    for number, (cells, record) in enumerate(rows_of(stream, file["extension"]), 1):
                        rows.append((file["path"], number, [dict(zip(("name", "kind", "value"), c, strict=True)) for c in cells],
                                     record, file["landed_at"], None))
                        held += len(cells) + 1
                        if held > BATCH_CELLS:
                            yield made(rows, landed)
                            rows, held = [], 0
            except DAMAGED as broken:
                rows.append((file["path"], None, None, None, file["landed_at"], f"{type(broken).__name__}: {broken}"))
        yield made(rows, landed)


def read_rows(files: DataFrame) -> DataFrame:
    """All rows of the files of ``list_files``: src_path, row_no, cells, record
    (of JSON files), landed_at, and error for a file that could not be read."""
    chosen = files.select("root", "path", extension(F.substring_index("path", "/", -1)).alias("extension"),
                          F.col("modified_at").cast("timestamp").alias("landed_at"))
    rows = chosen.repartition(_spread(files.sparkSession), "path").mapInArrow(_decode, ROWS)
    return rows.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def sound_rows(rows: DataFrame) -> DataFrame:
    """The rows without any of a damaged file."""
    damaged = rows.where("error is not null").select("src_path").distinct()
    return rows.join(damaged, "src_path", "left_anti").drop("error")


def texts(cells: Column | str) -> Column:
    """Cells as a map from name to text, without null ones."""
    known = F.filter(F.col(cells) if isinstance(cells, str) else cells, lambda c: c["value"].isNotNull())
    return F.map_from_entries(F.transform(known, lambda c: F.struct(c["name"], c["value"])))


def read_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all delimited files and workbooks below a folder, without knowing
    their columns: src_path and record, a JSON object from header name to text.
    A damaged file fails the read once its task reaches it."""
    kind = extension(F.substring_index("path", "/", -1))
    rows = read_rows(list_files(spark, folder).where(kind.isin("csv", "txt", "xlsx")))
    return checked(rows).select("src_path", F.to_json(texts("cells")).alias("record"))


def checked(rows: DataFrame) -> DataFrame:
    """The rows; a damaged file raises, with its path and reason."""
    failed = F.raise_error(F.concat(F.col("src_path"), F.lit(": "), F.col("error")))
    return rows.where(F.when(F.col("error").isNotNull(), failed.cast("boolean")).otherwise(True))
