"""Decode a single XLSX workbook inside executor tasks, since Spark has no built-in XLSX reader."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

# Exceptions that a corrupt archive, or malformed XML inside it, can raise.
WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Maximum sheet dimensions allowed by the XLSX format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# IDs of the built-in date and time number formats.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# The parts of a format code that are not placeholders: quoted text, conditions and colours, and escapes.
_FORMAT_LITERALS = r'"[^"]*"|\[[^\]]*\]|[\\_*].'

SheetRow = tuple[int, list[str | None], list[bool], list[bool]]


def iter_first_sheet_rows(content: bytes) -> Iterator[SheetRow]:
    """Yield the rows of the first sheet, skipping fully blank ones.

    Each is a tuple of the row number, cell text values, numeric flags, and flags for numeric cells formatted as dates.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        relationships = [
            dict(rel.attrib)
            for rel in _iter_elements(
                archive, "xl/_rels/workbook.xml.rels", "Relationship"
            )
        ]
        part_paths = {
            rel["Id"]: posixpath.normpath(posixpath.join("/xl", rel["Target"]))[1:]
            for rel in relationships
        }
        sheet_rel_ids = [
            value
            for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
            for name, value in sheet.attrib.items()
            if name.endswith("}id")
        ]
        shared_strings = [
            _extract_rich_text(item)
            for rel in relationships
            if rel["Type"].endswith("/sharedStrings")
            for item in _iter_elements(archive, part_paths[rel["Id"]], "si")
        ]
        style_paths = (
            part_paths[rel["Id"]]
            for rel in relationships
            if rel["Type"].endswith("/styles")
        )
        date_styles = {
            style
            for path in style_paths
            if path in archive.NameToInfo
            for style in _read_date_styles(archive, path)
        }
        row_no = 0
        for row in _iter_elements(archive, part_paths[sheet_rel_ids[0]], "row"):
            row_no = int(row.get("r") or row_no + 1)
            if not 1 <= row_no <= MAX_ROWS:
                raise ValueError(f"row {row_no} lies outside the sheet")
            if cells := _cells(row, shared_strings, date_styles):
                yield row_no, *map(list, zip(*cells))


def _read_date_styles(archive: zipfile.ZipFile, part_path: str) -> set[str]:
    """Return the indices of the cell styles that use a date or time format."""
    styles = ElementTree.fromstring(archive.read(part_path))
    is_date_format = dict.fromkeys(map(str, _DATE_FORMATS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = re.sub(_FORMAT_LITERALS, "", custom_format.get("formatCode", ""))
        is_date_format[custom_format.get("numFmtId")] = bool(
            re.search("[ymdhs]", placeholders, re.IGNORECASE)
        )
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given local name, clearing each after use to free memory."""
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            element.tag = element.tag.rpartition("}")[2]
            if element.tag == name:
                yield element
                element.clear()


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    return "".join(
        (child.text if child.tag == "t" else child.findtext("t")) or ""
        for child in item
        if child.tag != "rPh"
    )


def _cells(
    row: ElementTree.Element, shared_strings: list[str], date_styles: set[str]
) -> list[tuple[str | None, bool, bool]]:
    cells_by_column, column_no = {}, 0
    for cell in row.findall("c"):
        column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext("v")
        if cell_type == "inlineStr":
            text = "".join(map(_extract_rich_text, cell.findall("is")))
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        if text:
            cells_by_column[column_no] = (
                text,
                cell_type == "n",
                cell_type == "n" and cell.get("s", "0") in date_styles,
            )
    return [
        cells_by_column.get(number, (None, False, False))
        for number in range(1, max(cells_by_column, default=0) + 1)
    ]


def _parse_column_number(address: str) -> int:
    """Return the 1-based column number of an address such as ``AB12``, or 0 if the address is empty."""
    column_no = 0
    for letter in address.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    if not 0 <= column_no <= MAX_COLUMNS:
        raise ValueError(f"cell {address} lies outside the sheet")
    return column_no
