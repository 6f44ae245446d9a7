"""Rules that turn landed file paths into names, extensions, routes and tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import _col

# Supported extensions by storage route.
STRUCTURED_EXTENSIONS = ["csv", "xlsx", "xls"]
SEMI_STRUCTURED_EXTENSIONS = ["json", "txt"]


def batch_folder(path: Column | str) -> Column:
    """The path up to and including its last '/'."""
    return F.regexp_extract(_col(path), r"^(.*/)", 1)


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/', kept literally."""
    return F.substring_index(_col(path), "/", -1)


def extension(name: Column | str) -> Column:
    """Lower-cased text after the last '.', '' when the only '.' is a leading one."""
    return F.lower(F.regexp_extract(_col(name), r"^.+\.([^.]*)$", 1))


def stem(name: Column | str) -> Column:
    """The file name without its last '.' suffix."""
    n = _col(name)
    return F.when(n.rlike(r"^.+\.[^.]*$"), F.regexp_extract(n, r"^(.+)\.[^.]*$", 1)).otherwise(n)


def route(ext: Column | str) -> Column:
    """'structured' for csv/xlsx/xls, 'semi_structured' for json/txt, else null."""
    e = _col(ext)
    return (F.when(e.isin(STRUCTURED_EXTENSIONS), F.lit("structured"))
            .when(e.isin(SEMI_STRUCTURED_EXTENSIONS), F.lit("semi_structured")))


def table_name(name: Column | str) -> Column:
    """Lower-cased stem with every '-' and space turned into '_'."""
    return F.translate(F.lower(stem(name)), "- ", "__")
