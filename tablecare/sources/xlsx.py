"""Cell decoding for one Office Open XML workbook (the part that runs inside a task).

Only what the ingestion needs: find a sheet by name, read shared and inline strings,
cached formula values, error cells, and numbers with date styles (1900 or 1904 system).
The standard library does the unzipping and XML streaming; no spreadsheet library is used.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))

# Spellings of a number. Python's float also takes 1_000, inf and nan, which are none.
PLAIN_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
NUMERIC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

TEXT, NUMBER, DATE, BOOL, ERROR, EMPTY = "text", "number", "date", "bool", "error", "empty"


class UnreadableWorkbook(Exception):
    pass


class SheetMissing(Exception):
    pass


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + ord(ch) - 64
        else:
            break
    return n


def _row_number(ref: str) -> int | None:
    m = re.search(r"[0-9]+$", ref or "")
    return int(m.group()) if m else None


def _text_of(el) -> str:
    """Text of a shared-string item or inline string: plain or rich-text runs, without
    phonetic runs."""
    t = el.find(f"{NS}t")
    if t is not None:
        return t.text or ""
    return "".join((r.findtext(f"{NS}t") or "") for r in el.findall(f"{NS}r"))


def _is_date_code(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", code, re.IGNORECASE))


def serial_to_date(serial: float, date1904: bool) -> dt.date:
    """The calendar date of a spreadsheet serial number (its time of day is dropped)."""
    days = int(serial // 1)
    if date1904:
        return dt.date(1904, 1, 1) + dt.timedelta(days=days)
    if days < 60:  # the 1900 system counts a 29 February 1900 that never was
        return dt.date(1899, 12, 31) + dt.timedelta(days=days)
    return dt.date(1899, 12, 30) + dt.timedelta(days=days)


# What decoding a damaged file can raise, depending on the part and place of the damage.
DAMAGE = (zipfile.BadZipFile, zlib.error, ET.ParseError, ValueError, LookupError, TypeError,
          AttributeError, ArithmeticError, OSError, EOFError, RuntimeError)


class Workbook:
    def __init__(self, content: bytes):
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(content))
            root = ET.fromstring(self.zip.read("xl/workbook.xml"))
        except (zipfile.BadZipFile, KeyError, ET.ParseError, OSError, EOFError) as e:
            raise UnreadableWorkbook(str(e)) from e
        pr = root.find(f"{NS}workbookPr")
        self.date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
        self.sheets = [(s.get("name"), s.get(f"{REL_NS}id"))
                       for s in root.iter(f"{NS}sheet")]
        self._strings: list[str] | None = None
        self._date_styles: set[int] | None = None

    def _read(self, name: str) -> bytes | None:
        try:
            return self.zip.read(name)
        except KeyError:
            return None
        except (zipfile.BadZipFile, OSError, EOFError) as e:
            raise UnreadableWorkbook(str(e)) from e

    def sheet_path(self, name: str) -> str:
        rid = next((r for n, r in self.sheets if n == name), None)
        if rid is None:
            raise SheetMissing(name)
        rels = self._read("xl/_rels/workbook.xml.rels")
        if rels is None:
            raise UnreadableWorkbook("no workbook relationships")
        for rel in ET.fromstring(rels).iter(f"{PKG_REL_NS}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                return target.lstrip("/") if target.startswith("/") else \
                    posixpath.normpath(posixpath.join("xl", target))
        raise UnreadableWorkbook(f"sheet {name} has no part")

    @property
    def strings(self) -> list[str]:
        if self._strings is None:
            data = self._read("xl/sharedStrings.xml")
            self._strings = [] if data is None else \
                [_text_of(si) for si in ET.fromstring(data).iter(f"{NS}si")]
        return self._strings

    @property
    def date_styles(self) -> set[int]:
        if self._date_styles is None:
            styles: set[int] = set()
            data = self._read("xl/styles.xml")
            if data is not None:
                root = ET.fromstring(data)
                custom = {int(f.get("numFmtId")): f.get("formatCode", "")
                          for f in root.iter(f"{NS}numFmt")}
                xfs = root.find(f"{NS}cellXfs")
                for i, xf in enumerate([] if xfs is None else xfs.findall(f"{NS}xf")):
                    fid = int(xf.get("numFmtId", "0"))
                    if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
                        styles.add(i)
            self._date_styles = styles
        return self._date_styles

    def _cell(self, c) -> tuple[str, object]:
        t = c.get("t", "n")
        v = c.findtext(f"{NS}v")
        if t == "s":
            return (TEXT, self.strings[int(v)]) if v is not None else (EMPTY, None)
        if t == "inlineStr":
            is_ = c.find(f"{NS}is")
            return (TEXT, _text_of(is_)) if is_ is not None else (EMPTY, None)
        if t == "str":
            return (TEXT, v or "") if v is not None else (EMPTY, None)
        if t == "e":
            return ERROR, v
        if t == "b":
            return (BOOL, v == "1") if v is not None else (EMPTY, None)
        if t == "d":
            return (DATE, v[:10]) if v else (EMPTY, None)
        if v is None or v == "":
            return EMPTY, None
        if not NUMERIC.fullmatch(v.strip()):
            return NUMBER, v  # a number cell holding something that is not a number
        num = float(v)
        if int(c.get("s", "0")) in self.date_styles:
            try:
                return DATE, serial_to_date(num, self.date1904).isoformat()
            except (OverflowError, ValueError):
                return NUMBER, num
        return NUMBER, num

    def rows(self, sheet: str):
        """Yield ``(row_number, {column_index: (kind, value)})`` for rows with cells."""
        data = self._read(self.sheet_path(sheet))
        if data is None:
            raise UnreadableWorkbook(f"sheet {sheet} part missing")
        try:
            row_no = 0
            for _, el in ET.iterparse(io.BytesIO(data)):
                if el.tag != f"{NS}row":
                    continue
                row_no = int(el.get("r")) if el.get("r") else row_no + 1
                cells, col = {}, 0
                for c in el.findall(f"{NS}c"):
                    col = _col_index(c.get("r")) if c.get("r") else col + 1
                    cells[col] = self._cell(c)
                yield row_no, cells
                el.clear()
        except ET.ParseError as e:
            raise UnreadableWorkbook(str(e)) from e


def holds_value(cells: dict) -> bool:
    """Whether a row holds any cell with content, an empty text or an error included."""
    return any(k != EMPTY for k, _ in cells.values())
