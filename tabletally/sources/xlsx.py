"""Minimal reader for one sheet of an XLSX workbook, used inside Spark tasks.

An XLSX file is a zip package of XML parts.  This module finds a sheet by its
name, resolves shared and inline strings, and yields each data row's cells as
``(text, number)`` pairs keyed by the header text of row 1.  All typing
(dates, money, phone keys) happens afterwards in Spark expressions.

It is deliberately small: no styles, formulas or writing.  A cell's cached
value is read as stored; a number cell's ``<v>`` text is a decimal literal,
possibly inside a type wrapper such as ``float64(...)``.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# A number written inside a type wrapper, such as ``float64(45667.5)``, which
# some exporters leave in ``<v>`` instead of the bare literal.
_WRAPPED = re.compile(r"^[A-Za-z_][\w.]*\((.*)\)$")
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


class UnreadableWorkbook(Exception):
    """The content is not a readable XLSX package; the message is the reason."""


class MissingSheet(Exception):
    """The workbook has no sheet with the requested name."""


class MissingHeaders(ValueError):
    """A sheet lacks required header cells; the message names them."""


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def parse_number(text: str | None) -> float | None:
    """The value of a number cell, or None when its text holds no number."""
    if text is None:
        return None
    text = text.strip()
    m = _WRAPPED.match(text)
    if m:
        text = m.group(1).strip()
    try:
        return float(text)
    except ValueError:
        return None


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    found = _CELL_REF.match(ref)
    if not found:
        raise UnreadableWorkbook(f"odd cell reference {ref!r}")
    letters = found.group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(si: ET.Element) -> str:
    """Concatenated text of a shared-string item or inline string (rich runs included)."""
    return "".join(t.text or "" for t in si.iter(_q("t")))


class Workbook:
    """An opened XLSX package."""

    def __init__(self, content: bytes):
        try:
            self._zip = zipfile.ZipFile(io.BytesIO(content))
            names = set(self._zip.namelist())
        except (zipfile.BadZipFile, zlib.error, EOFError, ValueError, OSError) as e:
            raise UnreadableWorkbook(f"not a readable zip package: {e}") from None
        if "xl/workbook.xml" not in names:
            raise UnreadableWorkbook("zip package without xl/workbook.xml")
        self._names = names
        book = self._xml("xl/workbook.xml")
        pr = book.find(_q("workbookPr"))
        self.date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
        rels = self._rels("xl/_rels/workbook.xml.rels")
        self.sheets: dict[str, str] = {}
        sheets = book.find(_q("sheets"))
        for s in sheets if sheets is not None else []:
            rid = s.get(f"{{{REL_NS}}}id")
            if rid in rels:
                self.sheets[s.get("name")] = rels[rid]
        self._shared: list[str] | None = None

    def _read(self, name: str) -> bytes:
        try:
            return self._zip.read(name)
        except (zipfile.BadZipFile, zlib.error, EOFError, KeyError, OSError, RuntimeError) as e:
            raise UnreadableWorkbook(f"cannot read part {name}: {e}") from None

    def _xml(self, name: str) -> ET.Element:
        try:
            return ET.fromstring(self._read(name))
        except ET.ParseError as e:
            raise UnreadableWorkbook(f"malformed XML in {name}: {e}") from None

    def _rels(self, name: str) -> dict[str, str]:
        if name not in self._names:
            return {}
        out = {}
        for r in self._xml(name).iter(f"{{{PKG_REL_NS}}}Relationship"):
            target = r.get("Target", "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            out[r.get("Id")] = path
        return out

    def shared_strings(self) -> list[str]:
        if self._shared is None:
            name = "xl/sharedStrings.xml"
            self._shared = [_text_of(si) for si in self._xml(name).iter(_q("si"))] if name in self._names else []
        return self._shared

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, tuple[str | None, float | None]]]]:
        """Rows of a sheet as ``(row_number, {column: (text, number)})``; blank cells absent."""
        if sheet not in self.sheets:
            raise MissingSheet(f"no sheet named {sheet!r}")
        root = self._xml(self.sheets[sheet])
        data = root.find(_q("sheetData"))
        next_row = 1
        for row in data if data is not None else []:
            r = int(row.get("r", next_row))
            next_row = r + 1
            cells: dict[int, tuple[str | None, float | None]] = {}
            next_col = 0
            for c in row.iter(_q("c")):
                ref = c.get("r")
                col = column_index(ref) if ref else next_col
                next_col = col + 1
                kind = c.get("t", "n")
                v = c.find(_q("v"))
                vtext = v.text if v is not None else None
                if kind == "s":
                    if vtext is None:
                        continue
                    try:
                        cells[col] = (self.shared_strings()[int(vtext)], None)
                    except (IndexError, ValueError):
                        raise UnreadableWorkbook(f"bad shared-string index {vtext!r} in {sheet!r}") from None
                elif kind == "inlineStr":
                    is_ = c.find(_q("is"))
                    if is_ is None:
                        continue
                    cells[col] = (_text_of(is_), None)
                elif kind in ("str", "e"):
                    if vtext is None:
                        continue
                    cells[col] = (vtext, None)
                else:
                    num = parse_number(vtext)
                    if num is None:
                        continue
                    cells[col] = (None, num)
            yield r, cells


def sheet_records(
    content: bytes | Workbook, sheet: str, headers: tuple[str, ...]
) -> tuple[bool, Iterator[tuple[int, list[tuple[str | None, float | None]]]]]:
    """``(date1904, rows)`` of a sheet, each row's cells in ``headers`` order.

    ``content`` is the file's bytes or an opened :class:`Workbook`.  Row 1 is
    the header row; columns are found by header text.  Rows without any
    non-blank cell are skipped.  Raises :class:`MissingHeaders` naming every
    required header the sheet lacks.
    """
    book = content if isinstance(content, Workbook) else Workbook(content)
    rows = book.rows(sheet)
    first = next(rows, None)
    found: dict[str, int] = {}
    if first is not None and first[0] == 1:
        for col, (text, num) in first[1].items():
            name = text if text is not None else (None if num is None else repr(num))
            if name is not None and name not in found:
                found[name] = col
    else:
        rows = iter(([first] if first is not None else []) + list(rows))
    missing = [h for h in headers if h not in found]
    if missing:
        raise MissingHeaders(f"sheet {sheet!r} lacks header(s): {', '.join(missing)}")
    cols = [found[h] for h in headers]

    def records():
        for r, cells in rows:
            if cells:
                yield r, [cells.get(c, (None, None)) for c in cols]

    return book.date1904, records()
