"""Workbooks (.xlsx): the first sheet's rows as kinds and texts.

Spark has no Excel reader, so tasks open workbooks with ``zipfile`` and stream
the sheet's XML with ``iterparse``. Whether a number is a date follows from the
number format of its cell's style. Skipped cells and rows are blank.
"""

from __future__ import annotations

import datetime as dt
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree.ElementTree import iterparse

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show dates or times.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a format code that print as they are, or are colours and conditions.
LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h|m|s)[^\]]*\]', re.I)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, el in iterparse(fh):
            if el.tag == f"{NS}si":
                out.append("".join(t.text or "" for t in el.iter(f"{NS}t")))
                el.clear()
    return out


def _first_sheet(zf: zipfile.ZipFile) -> str:
    with zf.open("xl/workbook.xml") as fh:
        root = next(el for _, el in iterparse(fh) if el.tag == f"{NS}sheet")
        rid = root.get(f"{REL_NS}id")
    with zf.open("xl/_rels/workbook.xml.rels") as fh:
        for _, el in iterparse(fh):
            if el.tag == f"{PKG_REL_NS}Relationship" and el.get("Id") == rid:
                target = el.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _date_styles(zf: zipfile.ZipFile) -> list[bool]:
    """For each cell style, whether its numbers are dates."""
    if "xl/styles.xml" not in zf.namelist():
        return []
    own, styles, inside = {}, [], False
    with zf.open("xl/styles.xml") as fh:
        for event, el in iterparse(fh, ("start", "end")):
            if el.tag == f"{NS}cellXfs":
                inside = event == "start"
            elif event == "start" and el.tag == f"{NS}numFmt":
                code = LITERAL.sub("", el.get("formatCode", "")).split(";")[0]
                own[int(el.get("numFmtId"))] = re.search("[dmyhs]", code, re.I) is not None and "general" not in code.lower()
            elif event == "start" and inside and el.tag == f"{NS}xf":
                number = int(el.get("numFmtId", 0))
                styles.append(own.get(number, number in DATE_FORMATS))
    return styles


def _first_day(zf: zipfile.ZipFile) -> dt.datetime:
    """Day 0 of the workbook's calendar."""
    with zf.open("xl/workbook.xml") as fh:
        old = any(el.tag == f"{NS}workbookPr" and el.get("date1904") in ("1", "true") for _, el in iterparse(fh))
    return dt.datetime(1904, 1, 1) if old else dt.datetime(1899, 12, 30)


def date_text(number: str, first_day: dt.datetime) -> str:
    """'yyyy-MM-dd HH:mm:ss' of a day number; one out of range stays a number."""
    try:
        return str(first_day + dt.timedelta(seconds=round(float(number) * 86400)))
    except OverflowError:
        return number


def number_text(number: str) -> str:
    """A stored number as a plain decimal."""
    text = format(Decimal(number if number.lstrip("-").isdigit() else repr(float(number))), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def _cell(cell, strings: list[str], dates: list[bool], first_day: dt.datetime) -> tuple[str, str]:
    """(kind, text) of a cell."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "text", "".join(t.text or "" for t in cell.iter(f"{NS}t"))
    v = cell.find(f"{NS}v")
    if v is None or v.text is None:
        return "text", ""
    if kind == "s":
        return "text", strings[int(v.text)]
    if kind == "b":
        return "boolean", "TRUE" if v.text == "1" else "FALSE"
    if kind != "n":
        return "text", v.text
    style = int(cell.get("s", 0))
    if style < len(dates) and dates[style]:
        return "text", date_text(v.text, first_day)
    return "number", number_text(v.text)


def sheet_rows(file) -> Iterator[list[tuple[str, str]]]:
    """The rows of a workbook's first sheet as lists of (kind, text). Rows that
    the file skips are blank."""
    with zipfile.ZipFile(file) as zf:
        strings, dates, first_day = _shared_strings(zf), _date_styles(zf), _first_day(zf)
        last = 0
        with zf.open(_first_sheet(zf)) as fh:
            for _, el in iterparse(fh):
                if el.tag != f"{NS}row":
                    continue
                number = int(el.get("r", last + 1))
                yield from ([] for _ in range(last + 1, number))
                last = number
                cells: dict[int, tuple[str, str]] = {}
                for pos, cell in enumerate(el.iter(f"{NS}c")):
                    ref = cell.get("r")
                    cells[_column_index(ref) if ref else pos] = _cell(cell, strings, dates, first_day)
                yield [cells.get(i, ("text", "")) for i in range(max(cells, default=-1) + 1)]
                el.clear()
