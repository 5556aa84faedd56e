"""Timetable workbooks: every way to store a cell, damaged files, and the way back into a workbook.

The workbooks, stops and times are made up for these tests; some files are damaged on purpose."""

from __future__ import annotations

import io
import zipfile

from farebox.operators.timetable import repair_workbook_cells
from farebox.plans import timetables
from farebox.sources.workbooks import Workbook, cells_to_workbooks, workbook_cells, write_workbook

SHARED = """<sst xmlns="urn:x"><si><t xml:space="preserve"> Mill &amp; Côte </t></si>
<si><r><t>Old </t></r><r><rPr><b/></rPr><t>Mill</t></r><rPh sb="0" eb="1"><t>hint</t></rPh></si><si><t/></si><si><t>a_x000D_b</t></si></sst>"""
SHEET = """<worksheet xmlns="urn:x"><sheetData><row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AA2" t="s"><v>3</v></c></row>
<row><c t="s"><v>2</v></c><c r="C3" s="1"><f>A1</f><v>0.25347222222222221</v></c><c r="D3"><v>0.5</v></c><c r="E3" s="1"/></row>
<row r="9"><c r="A9" t="inlineStr"><is><r><t>6</t></r><r><t>:05</t></r></is></c><c r="B9" t="str"><f>B1</f><v>7:00</v></c><c r="C9" s="1"><v>0.999999</v></c></row>
</sheetData></worksheet>"""
CELLS = [(1, 1, " Mill & Côte "), (1, 2, "Old Mill"), (1, 26, "a\rb"), (2, 2, "06:05:00"), (2, 3, "0.5"), (8, 0, "6:05"), (8, 1, "7:00"), (8, 2, "00:00:00")]


def stored_workbook() -> bytes:
    """A workbook whose first tab is the second part, with shared, formatted and inline text, formulas and gaps."""
    target = io.BytesIO(write_workbook({"first": [(0, 0, "x", None)], "second": []}))
    parts = {n: zipfile.ZipFile(target).read(n) for n in zipfile.ZipFile(target).namelist()}
    parts["xl/worksheets/sheet2.xml"], parts["xl/sharedStrings.xml"] = SHEET.encode(), SHARED.encode()
    links = parts["xl/_rels/workbook.xml.rels"].decode().replace("sheet1.xml", "sheet0.xml").replace("sheet2.xml", "sheet1.xml").replace("sheet0.xml", "sheet2.xml")
    shared = '<Relationship Id="s" Type="urn:y/sharedStrings" Target="/xl/sharedStrings.xml"/></Relationships>'
    parts["xl/_rels/workbook.xml.rels"] = links.replace("</Relationships>", shared).encode()
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w") as archive:
        for name, data in parts.items():
            archive.writestr(name, data)
    return target.getvalue()


def test_every_kind_of_cell():
    assert list(Workbook(stored_workbook()).cells()) == [(0, "first", *c) for c in CELLS] + [(1, "second", 0, 0, "x")]


def test_damaged_files_are_listed_and_stop_nothing(spark):
    whole = stored_workbook()
    files = [(1, "a", whole), (2, "b", whole[: len(whole) // 2]), (3, "c", b""), (4, "d", None), (5, "~$e", b"\x05user"), (6, "f", whole)]
    files.append((7, "g", whole.replace(b"<sheetData>", b"<sheetDatb>")))
    found = workbook_cells(spark.createDataFrame(files, "file_id long, path string, content binary")).collect()
    assert {r.file_id for r in found if r.problem} == {2, 3, 4, 5, 7} and sum(r.problem is not None for r in found) == 5
    for whole_file in (1, 6):
        assert sorted((r.row_num, r.col_num, r.cell) for r in found if r.file_id == whole_file and r.sheet == "first") == CELLS


def test_afternoon_times_go_back_into_workbooks(spark):
    column = ["title", " Mill_x0041_\x0b<", "11:30", "12:00", "NS", "1:00"]
    rows = [(1, "a.xlsx", tab, name, k, 30, text) for tab, name in enumerate(["z & 'é'", "b"]) for k, text in enumerate(column)]
    rows += [(1, "a.xlsx", 0, "z & 'é'", 2, 0, "6:00"), (2, "b.xlsx", 0, "b", 1, 0, "Stop"), (2, "b.xlsx", 0, "b", 2, 0, "1:00")]
    cells = spark.createDataFrame(rows, "file_id long, path string, tab int, sheet string, row_num int, col_num int, cell string")
    books = {r.file_id: r for r in cells_to_workbooks(repair_workbook_cells(cells)).collect()}
    want = [(0, 30, column[1]), (1, 30, "11:30:00"), (2, 30, "12:00:00"), (4, 30, "13:00:00")]
    assert list(Workbook(bytes(books[1].content)).cells()) == [(t, n, *c) for t, n in enumerate(["z & 'é'", "b"]) for c in want]
    assert list(Workbook(bytes(books[2].content)).cells()) == [(0, "b", 0, 0, "Stop"), (0, "b", 1, 0, "01:00:00")]


def test_uploaded_workbooks(spark, sf_small):
    cells = timetables.timetable_workbooks(spark, sf_small)
    files = spark.read.parquet(f"{sf_small}/timetable_files.parquet").count()
    assert cells.select("file_id").distinct().count() + timetables.unreadable_timetable_files(spark, sf_small).count() == files
    repaired = timetables.timetable_workbook_repair(spark, sf_small)
    assert repaired.where("row_num > 0 and not cell rlike '^[0-2][0-9]:[0-5][0-9]:[0-5][0-9]$'").count() == 0
    assert repaired.where("row_num = 0").count() == cells.where("row_num = 1").count() > 0
