"""Files read by their own header: columns in any order, blank rows, dates, damage."""

import io
import json
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.errors import PySparkException

from ledgerlake.sources import file_rows
from ledgerlake.sources.file_rows import (delimited_rows, json_rows, list_files, read_by_header, read_rows, sound_rows,
                                          unique_names, workbook_rows)

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows, formats=(), calendar=""):
    """A small workbook. A row is a list of texts, numbers or (number, style); None leaves a row out."""
    def cell(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>' if value else "<c/>"
        number, style = value if isinstance(value, tuple) else (value, 0)
        return f'<c s="{style}"><v>{number}</v></c>'
    sheet = "".join(f'<row r="{n}">{"".join(map(cell, r))}</row>' for n, r in enumerate(rows, 1) if r is not None)
    own = "".join(f'<numFmt numFmtId="{200 + i}" formatCode="{escape(f, {chr(34): "&quot;"})}"/>' for i, f in enumerate(formats))
    styles = "".join(f'<xf numFmtId="{i}"/>' for i in (0, 14, *range(200, 200 + len(formats))))
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><workbookPr {calendar}/><sheets><sheet r:id="a"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                  '<Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts>{own}</numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
                                     f'<cellXfs>{styles}</cellXfs></styleSheet>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>')
    return data.getvalue()


def values(rows):
    return [{name: value for name, _, value in cells} for cells, _ in rows]


def test_repeated_names_are_numbered():
    assert unique_names(["a", "b", "a", "a.1", "a"]) == ["a", "b", "a.2", "a.1", "a.3"]


def test_delimited_text():
    text = '﻿b,a,b\r\n"x, ""y""\nz", NULL ,\r\n\r\n,,\r\nshort\r\n'
    assert values(delimited_rows(io.BytesIO(text.encode()), ",")) == [
        {"b": 'x, "y"\nz', "a": " NULL ", "b.1": ""}, {"b": "", "a": "", "b.1": ""}, {"b": "short"}]
    for broken in ("", "a,b\n1,2,3\n", 'a\n"open\n', "a\n\xff\n"):
        with pytest.raises(file_rows.DAMAGED):
            list(delimited_rows(io.BytesIO(broken.encode("latin-1")), ","))


def test_workbook_dates_numbers_and_blank_rows():
    rows = [["day", "n"], [(44927, 1), 468.5], None, ["", ""], [(44927.5, 2), 43.0], [(3, 3), "1e-7"], [7, 1, "", "more"]]
    rows[5][1] = (1e-7, 0)
    found = values(workbook_rows(io.BytesIO(workbook(rows, ['yyyy"-"mm', '0.0" days"']))))
    blank = {"day": "", "n": ""}
    assert found == [{"day": "2023-01-01 00:00:00", "n": "468.5"}, blank, blank, {"day": "2023-01-01 12:00:00", "n": "43"},
                     {"day": "3", "n": "0.0000001"}, {"day": "7", "n": "1", "column 4": "more"}]
    old = workbook([["day"], [(0, 1)]], calendar='date1904="1"')
    assert values(workbook_rows(io.BytesIO(old))) == [{"day": "1904-01-01 00:00:00"}]


def test_json_arrays_in_pieces(monkeypatch):
    records = [{"a": "[x]", "n": 1}, {"n": None, "deep": {"é": [1, 2.50]}, "ok": True}, {}]
    text = json.dumps(records, indent=1).replace('"n": 1', '"n": 1.50')
    for size in (1, 3, 1 << 20):
        monkeypatch.setattr(file_rows, "CHUNK", size)
        found = list(json_rows(io.BytesIO(text.encode())))
        assert values(found) == [{"a": "[x]", "n": "1.50"}, {"n": None, "deep": '{"é": [1, 2.5]}', "ok": "true"}, {}]
        assert [json.loads(own) for _, own in found] == [records[0] | {"n": 1.5}, *records[1:]]
        assert list(json_rows(io.BytesIO(b" [ ] "))) == []
        for broken in ("", "[", '[{"a": 1}', '[{"a": 1},]', '[{"a": 1} {}]', "[3]", '{"a": 1}', '[{"a": }]', "[] x"):
            with pytest.raises(file_rows.DAMAGED):
                list(json_rows(io.BytesIO(broken.encode())))


@pytest.fixture
def folder(tmp_path):
    # Made-up landed files for the test, some of them damaged.
    batch = tmp_path / "inbox" / "2024-02-01" / "batch 1+%41"
    batch.mkdir(parents=True)
    (batch / "_late prices.csv").write_text("price,sku\n5,A\n")
    (batch / "été.txt").write_text("sku|price\nA|5\n||\n".replace("||", "|"))
    (batch / "count.XLSX").write_bytes(workbook([["sku", "day"], ["A", (44927, 1)]]))
    (tmp_path / "inbox" / "notes.md").write_text("no data")
    return tmp_path / "inbox"


def test_files_of_any_name(spark, folder):
    listed = {r.path: r.file_size for r in list_files(spark, str(folder)).collect()}
    top = "2024-02-01/batch 1+%41/"
    assert set(listed) == {"notes.md", top + "_late prices.csv", top + "été.txt", top + "count.XLSX"} and listed["notes.md"] == 7
    found = sorted((r.src_path, json.dumps(json.loads(r.record), sort_keys=True)) for r in read_by_header(spark, str(folder)).collect())
    assert found == [(top + "_late prices.csv", '{"price": "5", "sku": "A"}'),
                     (top + "count.XLSX", '{"day": "2023-01-01 00:00:00", "sku": "A"}'),
                     (top + "été.txt", '{"price": "", "sku": ""}'), (top + "été.txt", '{"price": "5", "sku": "A"}')]


def test_damage_costs_one_file(spark, folder, monkeypatch):
    (folder / "long.csv").write_text("a\n" + "1\n" * 30_000 + "1,2\n")
    (folder / "cut.xlsx").write_bytes(workbook([["a"], ["1"]] * 50)[:300])
    (folder / "old.xls").write_bytes(b"x")
    rows = read_rows(list_files(spark, str(folder)).where("path not like '%.md'"))
    errors = {r.src_path: r.error for r in rows.where("error is not null").collect()}
    assert set(errors) == {"long.csv", "cut.xlsx", "old.xls"}
    assert "line 30002 has 2 fields" in errors["long.csv"]
    assert sound_rows(rows).count() == 4
    with pytest.raises(PySparkException, match="long.csv|cut.xlsx"):
        read_by_header(spark, str(folder)).collect()
