"""Timetable workbooks (.xlsx), read cell by cell and written on the executors.

A workbook is a zip archive of XML parts. Spark has no reader for it, so each task opens
the files it holds with the standard library; one file is one row and is read whole
before any of its cells is passed on.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farebox.sources.taps import spread_narrow_scan

SCHEMA = "file_id long, path string, tab int, sheet string, row_num int, col_num int, cell string, problem string"
#: Built-in number formats that show a part of a day as a clock time.
CLOCK_FORMATS = {18, 19, 20, 21}
#: What a damaged file can raise on the way from its bytes to its cells.
_DAMAGE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, KeyError, IndexError, ValueError, OSError, RuntimeError)
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
_PLACE = re.compile("([A-Z]+)([0-9]+)")


def _text(element: ElementTree.Element) -> str:
    """The text of a string item, its formatted pieces joined; phonetic hints don't count."""
    pieces = [p.text or "" for p in (*element.findall("{*}t"), *element.findall("{*}r/{*}t"))]
    return _unescaped("".join(pieces))


def _unescaped(text: str) -> str:
    """Characters that XML can't hold are stored as ``_x`` and four hex digits."""
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def _clock(number: str) -> str:
    seconds = round(float(number) * 86_400) % 86_400
    return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"


class Workbook:
    """The cells of a workbook; damage raises one of ``_DAMAGE``."""

    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        (self.main,) = (path for kind, path in self._related("").values() if kind == "officeDocument")
        self.related = self._related(self.main)
        parts = {kind: path for kind, path in self.related.values()}
        self.strings = [_text(s) for s in self._xml(parts["sharedStrings"])] if "sharedStrings" in parts else []
        styles = self._xml(parts["styles"]).findall("{*}cellXfs/{*}xf") if "styles" in parts else []
        self.clocks = {k for k, style in enumerate(styles) if int(style.get("numFmtId", 0)) in CLOCK_FORMATS}

    def _xml(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(path))

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Kind and path of the parts that ``part`` refers to, by reference id."""
        folder, name = posixpath.split(part)
        links = self._xml(posixpath.join(folder, "_rels", f"{name}.rels"))
        paths = {x.get("Id"): (x.get("Type", ""), x.get("Target", "")) for x in links if x.get("TargetMode") != "External"}
        return {k: (posixpath.basename(kind), posixpath.normpath(posixpath.join("/", folder, path))[1:]) for k, (kind, path) in paths.items()}

    def _value(self, cell: ElementTree.Element) -> str:
        kind, value = cell.get("t", "n"), cell.findtext("{*}v") or ""
        if kind == "inlineStr":
            inline = cell.find("{*}is")
            return "" if inline is None else _text(inline)
        if kind == "s":
            return self.strings[int(value)] if value else ""
        if kind == "n":
            return _clock(value) if value and int(cell.get("s", 0)) in self.clocks else value
        return _unescaped(value)

    def cells(self) -> Iterator[tuple[int, str, int, int, str]]:
        """Number and name of the tab, zero-based row and column, and text of all cells with a value."""
        for tab, sheet in enumerate(self._xml(self.main).findall("{*}sheets/{*}sheet")):
            reference = next(value for key, value in sheet.attrib.items() if key.endswith("}id"))
            kind, path = self.related[reference]
            if kind != "worksheet":
                continue
            row = -1
            for line in self._xml(path).findall("{*}sheetData/{*}row"):
                row, column = int(line.get("r", row + 2)) - 1, -1
                for cell in line.findall("{*}c"):
                    # A cell without a place follows the one before.
                    column += 1
                    if place := _PLACE.fullmatch(cell.get("r", "")):
                        column = -1
                        for letter in place[1]:
                            column = (column + 1) * 26 + ord(letter) - ord("A")
                    if value := self._value(cell):
                        yield tab, sheet.get("name"), row, column, value


def workbook_cells(files: DataFrame) -> DataFrame:
    """The cells of the workbooks in ``files`` (file_id, path, content), and the files that can't be read.

    One row per cell with a value: file_id, path, tab (from 0), sheet, row_num and col_num (from 0), cell.
    Text is kept exactly, a formula counts by its stored result, a number in a clock format
    gives ``HH:mm:ss`` and any other its stored digits. A file that is cut off, empty, null or
    no workbook has no cells but one row with the reason in ``problem``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, path, content in zip(*(batch.column(c).to_pylist() for c in ("file_id", "path", "content"))):
                try:
                    rows = [(file_id, path, *cell, None) for cell in Workbook(content or b"").cells()]
                except _DAMAGE as error:
                    rows = [(file_id, path, None, None, None, None, None, f"{type(error).__name__}: {error}")]
                columns = list(zip(*rows)) or [()] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = [part.split()[0] for part in SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string()]
    return files.select("file_id", "path", "content").mapInArrow(run, SCHEMA)


_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_TYPES = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_UNSTORABLE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")


def _letters(column: int) -> str:
    name = ""
    while column >= 0:
        name, column = chr(ord("A") + column % 26) + name, column // 26 - 1
    return name


def _cell_xml(row: int, column: int, text: str | None, seconds: int | None) -> str:
    place = f'r="{_letters(column)}{row + 1}"'
    if seconds is not None:
        return f'<c {place} s="1"><v>{seconds / 86_400!r}</v></c>'
    stored = escape(_UNSTORABLE.sub(lambda m: f"_x{ord(m[0]):04X}_", text or ""))
    return f'<c {place} t="inlineStr"><is><t xml:space="preserve">{stored}</t></is></c>'


def write_workbook(sheets: dict[str, list[tuple[int, int, str | None, int | None]]]) -> bytes:
    """A workbook with a tab per sheet. Cells are row, column, and a text or the seconds of a clock time."""
    tabs, links, kinds, parts = [], [], [], {}
    for k, (name, cells) in enumerate(sheets.items(), 1):
        lines: dict[int, list[str]] = {}
        for cell in sorted(cells, key=lambda c: c[:2]):
            lines.setdefault(cell[0], []).append(_cell_xml(*cell))
        rows = "".join(f'<row r="{row + 1}">{"".join(found)}</row>' for row, found in lines.items())
        parts[f"xl/worksheets/sheet{k}.xml"] = f'<worksheet xmlns="{_MAIN}"><sheetData>{rows}</sheetData></worksheet>'
        tabs.append(f'<sheet name={quoteattr(name)} sheetId="{k}" r:id="rId{k}"/>')
        links.append(f'<Relationship Id="rId{k}" Type="{_LINKS}/worksheet" Target="worksheets/sheet{k}.xml"/>')
        kinds.append(f'<Override PartName="/xl/worksheets/sheet{k}.xml" ContentType="{_TYPES}.worksheet+xml"/>')
    links.append(f'<Relationship Id="styles" Type="{_LINKS}/styles" Target="styles.xml"/>')
    kinds.append(f'<Override PartName="/xl/styles.xml" ContentType="{_TYPES}.styles+xml"/>')
    kinds.append(f'<Override PartName="/xl/workbook.xml" ContentType="{_TYPES}.sheet.main+xml"/>')
    kinds.append('<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>')
    start = f'<Relationship Id="rId1" Type="{_LINKS}/officeDocument" Target="xl/workbook.xml"/>'
    parts |= {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE}/content-types">{"".join(kinds)}</Types>',
        "_rels/.rels": f'<Relationships xmlns="{_PACKAGE}/relationships">{start}</Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets>{"".join(tabs)}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE}/relationships">{"".join(links)}</Relationships>',
        # Style 1 shows hours, minutes and seconds.
        "xl/styles.xml": f'<styleSheet xmlns="{_MAIN}"><fonts><font/></fonts><fills><fill/></fills><borders><border/></borders>'
        '<cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="21" applyNumberFormat="1"/></cellXfs></styleSheet>',
    }
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>{xml}'.encode())
    return target.getvalue()


def cells_to_workbooks(cells: DataFrame) -> DataFrame:
    """One workbook per file_id: file_id, path, content.

    ``cells`` has file_id, path, tab, sheet, row_num, col_num and either ``cell``, a text, or
    ``clock_sec``, the seconds of a clock time. Tabs keep their order."""

    def build(cells: pa.Table) -> pa.Table:
        sheets: dict[str, list] = {}
        for row in sorted(cells.to_pylist(), key=lambda r: r["tab"]):
            sheets.setdefault(row["sheet"], []).append((row["row_num"], row["col_num"], row["cell"], row["clock_sec"]))
        first = cells.slice(0, 1)
        return pa.table({"file_id": first["file_id"], "path": first["path"], "content": [write_workbook(sheets)]})

    columns = ["file_id", "path", "tab", "sheet", "row_num", "col_num", "cell", "clock_sec"]
    return cells.select(*columns).groupBy("file_id").applyInArrow(build, "file_id long, path string, content binary")


def read_timetable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded timetable workbooks: file_id, path, content."""
    return spread_narrow_scan(spark.read.parquet(f"{data_dir.rstrip('/')}/timetable_files.parquet"))
