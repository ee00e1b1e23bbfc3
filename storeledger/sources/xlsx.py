"""``.xlsx`` reading inside Spark tasks (standard library only).

Every worksheet is read in workbook order. Row 1 holds the headers, and each
later row becomes ``{header, value}`` cells in column order, blanks as ``""``.
The result depends on what the cells hold, not on how a program stored them:
shared or inline text, cells with or without references, any number notation.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd

SHEET_ROWS_SCHEMA = ("file_name string, sheet_name string, sheet_index int, row_num int, "
                     "cells array<struct<header:string,value:string>>")
PARSED_SCHEMA = SHEET_ROWS_SCHEMA + ", error string"
ROWS_PER_BATCH = 10_000
# Built-in number formats that show a day, month or year.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22, 27, 28, 29, 30, 31, 36, 50, 51, 52, 53, 54, 57, 58}
_EPOCH_1900, _EPOCH_1904 = dt.datetime(1899, 12, 30), dt.datetime(1904, 1, 1)


class _Parts:
    """The XML parts of a workbook by name, whatever their case or slashes."""

    def __init__(self, data: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(data))
        self.names = {n.replace("\\", "/").lower(): n for n in self.zip.namelist()}

    def xml(self, name: str):
        """The root element of a part, or None if the workbook has no such part."""
        found = self.names.get(name.lower())
        return None if found is None else ET.fromstring(self.zip.read(found))

    def related(self, name: str) -> dict[str, tuple[str, str]]:
        """Relationship id -> (kind, part name) of a part."""
        folder, file = posixpath.split(name)
        links = self.xml(posixpath.join(folder, "_rels", f"{file}.rels"))
        return {} if links is None else {
            r.get("Id"): (r.get("Type").rsplit("/", 1)[-1],
                          posixpath.normpath(posixpath.join("/", folder, r.get("Target"))).lstrip("/"))
            for r in links}


def _text(node) -> str:
    """Text of a string item: its formatted parts joined, reading aids left out."""
    parts = node.findall("{*}t") + node.findall("{*}r/{*}t")
    joined = "".join(t.text or "" for t in parts)
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), joined)


def _shows_date(format_code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", format_code.lower())
    return bool(re.search("[dy]", code)) or ("m" in code and not re.search("[hs]", code))


def _date_styles(styles) -> set[int]:
    """Cell style numbers whose number format is a date format."""
    if styles is None:
        return set()
    own = {int(f.get("numFmtId")): _shows_date(f.get("formatCode", "")) for f in styles.iterfind("{*}numFmts/{*}numFmt")}
    ids = [int(xf.get("numFmtId", "0")) for xf in styles.iterfind("{*}cellXfs/{*}xf")]
    return {i for i, n in enumerate(ids) if own.get(n, n in _DATE_FORMAT_IDS)}


def _date_text(when: dt.datetime) -> str:
    """``dd/MM/yyyy``, and the time to the nearest minute unless it is midnight."""
    when = (when + dt.timedelta(seconds=30)).replace(second=0, microsecond=0)
    day = f"{when.day:02d}/{when.month:02d}/{when.year:04d}"
    return day if when.time() == dt.time() else f"{day} {when:%H:%M}"


def _number_text(value: str) -> str:
    plain = format(Decimal(repr(float(value))), "f")
    plain = plain.rstrip("0").rstrip(".") if "." in plain else plain
    return "0" if plain == "-0" else plain


def _serial_text(value: str, epoch: dt.datetime) -> str:
    """A day number as a date; numbers outside the calendar stay numbers."""
    serial = float(value)
    if epoch == _EPOCH_1900 and serial < 60:
        serial += 1  # this calendar counts a 29 February 1900
    try:
        return _date_text(epoch + dt.timedelta(seconds=round(serial * 86_400))) if serial >= 0 else _number_text(value)
    except OverflowError:
        return _number_text(value)


def _cell_text(cell, shared: list[str], date_styles: set[int], epoch: dt.datetime) -> str:
    kind, stored = cell.get("t", "n"), cell.findtext("{*}v") or ""
    if kind == "inlineStr":
        inline = cell.find("{*}is")
        return "" if inline is None else _text(inline)
    if stored == "":
        return ""
    if kind == "s":
        return shared[int(stored)]
    if kind == "b":
        return "TRUE" if stored.strip() == "1" else "FALSE"
    if kind == "d":
        return _date_text(dt.datetime.fromisoformat(stored).replace(tzinfo=None))
    if kind == "n":
        return _serial_text(stored, epoch) if int(cell.get("s", "0")) in date_styles else _number_text(stored)
    return stored


def _column_index(ref: str) -> int:
    n = 0
    for ch in re.match("[A-Z]+", ref.upper())[0]:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _sheet_rows(sheet, read_cell) -> dict[int, dict[int, str]]:
    """Row number -> column index -> text. Rows and cells without a reference
    follow the one before them."""
    rows, row_num = {}, 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_num = int(row.get("r", row_num + 1))
        values, column = rows.setdefault(row_num, {}), -1
        for cell in row.iterfind("{*}c"):
            column = _column_index(cell.get("r")) if cell.get("r") else column + 1
            values[column] = read_cell(cell)
    return rows


def parse_workbook(data: bytes):
    """Yield ``(sheet_name, sheet_index, row_num, cells)`` for every data row.

    ``cells`` has one entry per column with a header. Rows that are empty under
    all headers are left out. Raises when ``data`` is not a readable workbook.
    """
    parts = _Parts(data)
    book_name = next(name for kind, name in parts.related("").values() if kind == "officeDocument")
    book, links = parts.xml(book_name), parts.related(book_name)
    by_kind = dict(links.values())
    strings = parts.xml(by_kind.get("sharedStrings", ""))
    shared = [] if strings is None else [_text(si) for si in strings.iterfind("{*}si")]
    date_styles = _date_styles(parts.xml(by_kind.get("styles", "")))
    settings = book.find("{*}workbookPr")
    in_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    epoch = _EPOCH_1904 if in_1904 else _EPOCH_1900
    for index, entry in enumerate(book.iterfind("{*}sheets/{*}sheet")):
        kind, name = links[next(v for k, v in entry.attrib.items() if k.endswith("}id"))]
        if kind != "worksheet":
            continue
        rows = _sheet_rows(parts.xml(name), lambda cell: _cell_text(cell, shared, date_styles, epoch))
        headers = [(column, header) for column, header in sorted(rows.pop(1, {}).items()) if header != ""]
        for row_num, values in sorted(rows.items()):
            cells = [{"header": header, "value": values.get(column, "")} for column, header in headers]
            if any(cell["value"] != "" for cell in cells):
                yield entry.get("name"), index, row_num, cells


def rows_of_batches(batches):
    """``mapInPandas`` body: ``(file_name, content)`` batches to sheet rows. A file
    that is not a readable workbook gives one row with only its name and the error."""
    columns = ["file_name", "sheet_name", "sheet_index", "row_num", "cells", "error"]
    for files in batches:
        for name, content in zip(files["file_name"], files["content"]):
            try:
                rows = [(name, *row, None) for row in parse_workbook(bytes(content))]
            except Exception as exc:  # damaged files fail in many ways, all of which are reported
                rows = [(name, None, None, None, None, f"{type(exc).__name__}: {exc}")]
            for start in range(0, len(rows), ROWS_PER_BATCH):
                batch = pd.DataFrame(rows[start:start + ROWS_PER_BATCH], columns=columns)
                yield batch.astype({"sheet_index": "Int32", "row_num": "Int32"})
