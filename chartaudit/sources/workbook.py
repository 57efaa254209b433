"""Minimal Office Open XML workbook codec for rule sheets and reports.

Only what rule sheets and finding reports use: sheet names and order, shared
or inline string cells, numbers and booleans as text, and writing inline
string sheets. Used inside Spark tasks, one workbook per call.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

#: Most data rows one sheet can hold (the format's row limit minus a header).
MAX_SHEET_ROWS = 1_048_575

_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def column_index(letters: str) -> int:
    """0-based index of a column name such as ``A`` or ``AB``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_letters(index: int) -> str:
    """Column name of a 0-based index."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def sheet_names(content: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
    return [s.get("name") for s in wb.find("m:sheets", NS)]


def read_sheet(content: bytes, sheet: str | None = None) -> list[tuple[int, dict[int, str]]] | None:
    """Rows of one sheet (the first by default) as (row number, {column
    index: text}); empty cells are absent. None when the sheet is missing."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = list(wb.find("m:sheets", NS))
        chosen = sheets[0] if sheet is None and sheets else next(
            (s for s in sheets if s.get("name") == sheet), None)
        if chosen is None:
            return None
        rel_id = chosen.get(f"{{{NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == rel_id)
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", NS)]
        data = ET.fromstring(z.read(path))
    rows = []
    for row in data.iter(f"{{{NS['m']}}}row"):
        number = int(row.get("r"))
        cells: dict[int, str] = {}
        for position, c in enumerate(row.findall("m:c", NS)):
            ref = _CELL_REF.match(c.get("r") or "")
            col = column_index(ref.group(1)) if ref else position
            kind = c.get("t")
            if kind == "inlineStr":
                value = _text(c.find("m:is", NS)) if c.find("m:is", NS) is not None else None
            else:
                v = c.find("m:v", NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            if value is not None and value != "":
                cells[col] = value
        rows.append((number, cells))
    return rows


def _row_xml(r: int, values) -> str:
    cells = []
    for c, value in enumerate(values):
        if value is None:
            continue
        cells.append(f'<c r="{column_letters(c)}{r}" t="inlineStr"><is><t xml:space="preserve">'
                     f'{escape(str(value))}</t></is></c>')
    return f'<row r="{r}">{"".join(cells)}</row>'


def render_rows(rows, first: int) -> bytes:
    """Rows of values as a piece of a sheet, numbered from ``first``."""
    return "".join(_row_xml(r, values) for r, values in enumerate(rows, start=first)).encode("utf-8")


def _write_sheet(handle, header: list[str], rows) -> None:
    """Stream one sheet: header row, then rows, or pieces of rendered rows, as they come."""
    handle.write((f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{NS["m"]}"><sheetData>'
                  + _row_xml(1, header)).encode("utf-8"))
    for r, values in enumerate(rows, start=2):
        handle.write(values if isinstance(values, bytes) else render_rows([values], r))
    handle.write(b"</sheetData></worksheet>")


def write_workbook(path: str, sheets: list[tuple[str, list[str], object]]) -> None:
    """Write a workbook of inline-string sheets given as (name, header,
    rows), where rows is an iterable, of :func:`render_rows` pieces if it has
    bytes, or a function returning one; each sheet is streamed into the file."""
    names = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>'
                    for i, (n, _h, _r) in enumerate(sheets, start=1))
    rels = "".join(f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                   f'relationships/worksheet" Target="worksheets/sheet{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    overrides = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="application/'
                        f'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
                        for i in range(1, len(sheets) + 1))
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml",
                   '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/'
                   'package/2006/content-types"><Default Extension="rels" ContentType="application/'
                   'vnd.openxmlformats-package.relationships+xml"/><Default Extension="xml" '
                   'ContentType="application/xml"/><Override PartName="/xl/workbook.xml" ContentType='
                   '"application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                   f'{overrides}</Types>')
        z.writestr("_rels/.rels",
                   f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{NS["p"]}"><Relationship '
                   'Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
                   'officeDocument" Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml",
                   f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{NS["m"]}" '
                   f'xmlns:r="{NS["r"]}"><sheets>{names}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{NS["p"]}">{rels}'
                   '</Relationships>')
        for i, (_name, header, rows) in enumerate(sheets, start=1):
            with z.open(f"xl/worksheets/sheet{i}.xml", "w", force_zip64=True) as handle:
                _write_sheet(handle, header, rows() if callable(rows) else rows)
