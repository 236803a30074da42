"""Minimal Office Open XML spreadsheet (.xlsx) encoding and decoding.

Used inside Spark tasks: decoding turns one uploaded workbook into its sheet
rows as text, encoding turns one group of report rows into a workbook. The
decoder streams each sheet with ``iterparse`` so memory stays bounded by the
row being read, not by the sheet.

Covered: sheet order and names, shared and inline strings (rich text
included), numbers, booleans, errors, cached formula results, and
date-formatted numbers in both the 1900 and the 1904 date systems. Text that
XML cannot carry is escaped as ``_xHHHH_`` as spreadsheet programs do.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

MAX_SHEET_ROWS = 1_048_576

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
_M = "{%s}" % _MAIN

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_NOT_XML = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]|_x[0-9A-Fa-f]{4}_")


# ------------------------------------------------------------------ decoding

def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text_of(element) -> str:
    """All <t> text below an element (plain or rich text)."""
    return "".join(t.text or "" for t in element.iter(f"{_M}t"))


def _read_xml(archive: zipfile.ZipFile, name: str):
    try:
        return ET.fromstring(archive.read(name))
    except KeyError:
        return None


def _resolve(target: str) -> str:
    target = target.lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    styles = _read_xml(archive, "xl/styles.xml")
    if styles is None:
        return set()
    custom = {}
    for fmt in styles.iter(f"{_M}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code))
    result = set()
    xfs = styles.find(f"{_M}cellXfs")
    for i, xf in enumerate(xfs.findall(f"{_M}xf") if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            result.add(i)
    return result


#: What decoding raises for a file that is damaged or not a workbook.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, KeyError, ValueError, IndexError,
              AttributeError, NotImplementedError, OverflowError)


def _serial_to_text(value: str, date1904: bool) -> str:
    serial = float(value)
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    moment = base + dt.timedelta(days=serial)
    moment = moment.replace(microsecond=0) + dt.timedelta(
        seconds=round(moment.microsecond / 1_000_000))
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def decode_workbook(content: bytes) -> Iterator[tuple[int, str, int, list]]:
    """Yield ``(sheet_idx, sheet_name, row_idx, cells)`` for every row of every
    sheet; ``cells`` holds text or None, padded to the sheet's width."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = _read_xml(archive, "xl/workbook.xml")
        rels = _read_xml(archive, "xl/_rels/workbook.xml.rels")
        targets = {r.get("Id"): r.get("Target") for r in rels} if rels is not None else {}
        pr = workbook.find(f"{_M}workbookPr")
        date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        shared_root = _read_xml(archive, "xl/sharedStrings.xml")
        shared = [_unescape(_text_of(si)) for si in shared_root.findall(f"{_M}si")] \
            if shared_root is not None else []
        date_styles = _date_styles(archive)
        sheets = workbook.find(f"{_M}sheets")
        for sheet_idx, sheet in enumerate(sheets.findall(f"{_M}sheet")):
            target = targets.get(sheet.get("{%s}id" % _REL))
            if target is None:
                continue
            yield from _decode_sheet(archive.open(_resolve(target)), sheet_idx, sheet.get("name"),
                                     shared, date_styles, date1904)


def _cell_text(cell, shared, date_styles, date1904):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_M}is")
        return _unescape(_text_of(inline)) if inline is not None else None
    v = cell.find(f"{_M}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind in ("str", "e"):
        return _unescape(v.text)
    if int(cell.get("s", "0")) in date_styles:
        return _serial_to_text(v.text, date1904)
    return _plain_number(v.text)


def _plain_number(text: str) -> str:
    """A stored number without exponent, and without decimals when it is whole."""
    try:
        number = Decimal(text)
    except InvalidOperation:
        return text
    if not number.is_finite() or abs(number.adjusted()) > 40:
        return text
    return str(int(number)) if number == number.to_integral_value() else f"{number:f}"


def _decode_sheet(stream, sheet_idx, sheet_name, shared, date_styles, date1904):
    width, row_idx = 0, -1
    for event, element in ET.iterparse(stream, events=("end",)):
        tag = element.tag
        if tag == f"{_M}dimension":
            ref = element.get("ref", "A1").split(":")[-1]
            width = _column_index(ref) + 1
        elif tag == f"{_M}row":
            # Without a reference, a row or cell follows the one before it.
            row_idx = int(element.get("r", row_idx + 2)) - 1
            values: dict[int, str | None] = {}
            col = -1
            for cell in element.findall(f"{_M}c"):
                ref = cell.get("r")
                col = _column_index(ref) if ref else col + 1
                values[col] = _cell_text(cell, shared, date_styles, date1904)
            size = max(width, max(values) + 1 if values else 0)
            yield sheet_idx, sheet_name, row_idx, [values.get(i) for i in range(size)]
            element.clear()


# ------------------------------------------------------------------ encoding

def _column_name(index: int) -> str:
    name = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        name = chr(65 + rem) + name
    return name


def _xml_text(text: str) -> str:
    safe = _NOT_XML.sub(lambda m: "_x%04X_" % ord(m.group(0)) if len(m.group(0)) == 1
                        else "_x005F_" + m.group(0)[1:], text)
    return escape(safe)


_EPOCH = dt.datetime(1899, 12, 30)


def _cell_xml(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float, Decimal)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, dt.datetime):
        serial = (value.replace(tzinfo=None) - _EPOCH).total_seconds() / 86400
        return f'<c r="{ref}" s="2"><v>{serial!r}</v></c>'
    if isinstance(value, dt.date):
        serial = (dt.datetime(value.year, value.month, value.day) - _EPOCH).days
        return f'<c r="{ref}" s="1"><v>{serial}</v></c>'
    return (f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_xml_text(str(value))}'
            f'</t></is></c>')


def _sheet_xml(rows: Sequence[Sequence]) -> bytes:
    width = max((len(r) for r in rows), default=1) or 1
    parts = ['<?xml version="1.0" encoding="UTF-8" standalone="yes"?>',
             f'<worksheet xmlns="{_MAIN}">',
             f'<dimension ref="A1:{_column_name(width - 1)}{max(len(rows), 1)}"/>', "<sheetData>"]
    names = [_column_name(c) for c in range(width)]
    for r, row in enumerate(rows, start=1):
        cells = "".join(_cell_xml(f"{name}{r}", v) for name, v in zip(names, row))
        parts.append(f'<row r="{r}">{cells}</row>')
    parts.append("</sheetData></worksheet>")
    return "".join(parts).encode("utf-8")


_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<styleSheet xmlns="{_MAIN}">'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="1"><fill><patternFill patternType="none"/></fill></fills>'
    '<borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="3"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="14" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '<xf numFmtId="22" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '</cellXfs></styleSheet>')


def encode_workbook(sheets: Sequence[tuple[str, Sequence[Sequence]]]) -> bytes:
    """A workbook with the given ``(name, rows)`` sheets. Cell values may be
    None, text, numbers (int, float, Decimal), booleans, dates or datetimes."""
    for name, rows in sheets:
        if len(rows) > MAX_SHEET_ROWS:
            raise ValueError(f"sheet {name!r} has {len(rows)} rows; a sheet holds {MAX_SHEET_ROWS}")
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="application/'
            'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(1, len(sheets) + 1))
        z.writestr("[Content_Types].xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                   '<Default Extension="rels" ContentType="application/'
                   'vnd.openxmlformats-package.relationships+xml"/>'
                   '<Default Extension="xml" ContentType="application/xml"/>'
                   '<Override PartName="/xl/workbook.xml" ContentType="application/'
                   'vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                   '<Override PartName="/xl/styles.xml" ContentType="application/'
                   'vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
                   f'{overrides}</Types>')
        z.writestr("_rels/.rels",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships '
                   f'xmlns="{_PKG_REL}"><Relationship Id="rId1" Type="{_REL}/officeDocument" '
                   'Target="xl/workbook.xml"/></Relationships>')
        sheet_entries = "".join(
            f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>'
            for i, (name, _) in enumerate(sheets, start=1))
        z.writestr("xl/workbook.xml",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook '
                   f'xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>{sheet_entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="{_REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1))
        styles_id = len(sheets) + 1
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships '
                   f'xmlns="{_PKG_REL}">{rels}<Relationship Id="rId{styles_id}" '
                   f'Type="{_REL}/styles" Target="styles.xml"/></Relationships>')
        z.writestr("xl/styles.xml", _STYLES)
        for i, (_, rows) in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", _sheet_xml(rows))
    return buffer.getvalue()
