"""Convert an `.xlsx` workbook to semicolon-delimited text, so that it can be parsed like any other ledger file."""

import csv
import io
import math
import posixpath
import zipfile
from collections.abc import Iterator
from datetime import date
from decimal import Decimal
from typing import BinaryIO
from xml.etree import ElementTree

from balancete.distributed.tasks import register_pickle_by_value
from balancete.functions.text import header_key_from_str
from balancete.sources.archives import decoding

register_pickle_by_value(__name__)

_EXCEL_EPOCH = date(1899, 12, 30).toordinal()
_MAX_EXPONENT = 400


def first_sheet_as_text(content: bytes, block_chars: int) -> Iterator[bytes]:
    """Stream the first sheet's named columns as delimited text, header included, in blocks of complete records."""
    with decoding("workbook", ElementTree.ParseError, LookupError, ArithmeticError):
        yield from _to_text_blocks(
            _iter_rows(zipfile.ZipFile(io.BytesIO(content))), block_chars
        )


def _to_text_blocks(
    rows: Iterator[dict[int, str | Decimal]], block_chars: int
) -> Iterator[bytes]:
    header = {
        column: _format_number(cell) for column, cell in sorted(next(rows, {}).items())
    }
    formatters = {
        column: _format_date if header_key_from_str(name) == "data" else _format_number
        for column, name in header.items()
    }
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=";", lineterminator="\r\n")
    writer.writerow(header.values())
    for row in rows:
        if buffer.tell() >= block_chars:
            yield buffer.getvalue().encode()
            buffer.truncate(buffer.seek(0))
        writer.writerow(
            [formatter(row.get(column, "")) for column, formatter in formatters.items()]
        )
    yield buffer.getvalue().encode()


def _format_number(cell: str | Decimal) -> str:
    """Format a number in fixed-point notation with a decimal comma. Strings are returned unchanged."""
    if isinstance(cell, str):
        return cell
    if abs(cell.adjusted()) > _MAX_EXPONENT:
        raise ValueError(f"{cell} is not a spreadsheet number")
    integer_part, _, fraction = f"{cell:f}".partition(".")
    return f"{integer_part},{fraction.rstrip('0')}".rstrip(",")


def _format_date(cell: str | Decimal) -> str:
    """Format an Excel serial date as an ISO date, falling back to `_format_number` for any other value."""
    ordinal = 0 if isinstance(cell, str) else _EXCEL_EPOCH + math.floor(float(cell))
    return (
        date.fromordinal(ordinal).isoformat()
        if 0 < ordinal <= date.max.toordinal()
        else _format_number(cell)
    )


def _iter_rows(workbook: zipfile.ZipFile) -> Iterator[dict[int, str | Decimal]]:
    """Yield the non-empty rows of the first sheet (in tab order) as dicts keyed by column number."""
    rels = ElementTree.parse(workbook.open("xl/_rels/workbook.xml.rels")).getroot()
    part_paths = {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        for rel in rels
    }
    shared_strings = [
        _parse_rich_text(item)
        for rel in rels
        if rel.attrib["Type"].endswith("/sharedStrings")
        for item in _iter_elements(workbook.open(part_paths[rel.attrib["Id"]]), "si")
    ]
    sheet = ElementTree.parse(workbook.open("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    [sheet_rel_id] = [value for name, value in sheet.items() if name.endswith("}id")]

    for row in _iter_elements(workbook.open(part_paths[sheet_rel_id]), "row"):
        values, column = {}, 0
        for cell in row.iterfind("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            if (value := _parse_cell(cell, shared_strings)) != "":
                values[column] = value
        if values:
            yield values


def _iter_elements(xml_file: BinaryIO, tag_name: str) -> Iterator[ElementTree.Element]:
    for _, element in ElementTree.iterparse(xml_file):
        if element.tag.rpartition("}")[2] == tag_name:
            yield element
            element.clear()


def _column_number(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789").upper()
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _parse_cell(cell: ElementTree.Element, shared_strings: list[str]) -> str | Decimal:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v", "")
    if cell_type == "inlineStr":
        return "".join(map(_parse_rich_text, cell.iterfind("{*}is")))
    if cell_type == "s" and raw_value:
        return shared_strings[int(raw_value)]
    return Decimal(raw_value) if cell_type == "n" and raw_value else raw_value


def _parse_rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for path in ("{*}t", "{*}r/{*}t") for run in item.iterfind(path)
    )
