"""Standard library reference parsers for landing files and listing pages, used to verify the Spark jobs."""

import csv
import hashlib
import io
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from html.parser import HTMLParser
from pathlib import Path
from xml.dom import minidom

from balancete.schemas import LEDGER_FIELDS
from tests.support import odd_tables
from tests.support.compare import read_table_rows

_FIELD_KEYS = [field.replace("_", "") for field in LEDGER_FIELDS]


def read_landing_files(data_dir: str) -> dict[str, bytes]:
    return {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(data_dir, "landing_files")
    }


def _key(name: str) -> str:
    return name.strip().lower().replace("_", "")


def _extract_archives(files: dict[str, bytes]) -> dict[str, list[tuple] | None]:
    archives = {}
    for path in sorted(files):
        if (
            path.startswith("Trimestres/")
            and path.count("/") == 3
            and path.lower().endswith(".zip")
        ):
            try:
                archive = zipfile.ZipFile(io.BytesIO(files[path]))
                archives[path] = [
                    (
                        name,
                        "/".join(
                            path.split("/")[:3] + re.findall("[^/]*[^/.][^/]*", name)
                        ),
                        archive.read(name),
                    )
                    for name in dict.fromkeys(archive.namelist())
                    if not name.endswith("/")
                ]
            except zipfile.BadZipFile:
                archives[path] = None
    return archives


def list_archive_members(files: dict[str, bytes]) -> list[tuple]:
    rows = []
    for path, members in _extract_archives(files).items():
        rows += [(path, None, None, None, None)] if members is None else []
        rows += [
            (path, name, target, len(data), hashlib.sha256(data).hexdigest())
            for name, target, data in members or []
        ]
    return rows


def extract_files(files: dict[str, bytes]) -> dict[str, bytes]:
    return {
        target: data
        for members in _extract_archives(files).values()
        for _, target, data in members or []
    }


def select_quarterly_ledgers(files: dict[str, bytes]) -> dict[str, bytes]:
    tree = files | extract_files(files)
    return {
        path: tree[path]
        for path in tree
        if re.fullmatch(r"Trimestres/\d{4}/[1-4]T/[^/]*\.(csv|txt|xlsx)", path)
    }


def _parse_delimited_file(path: str, content: bytes) -> list[list[str]]:
    stream = io.StringIO(content.decode("utf-8-sig"), newline="")
    header, *rows = filter(
        None,
        csv.reader(
            stream, delimiter=";" if path.endswith(".csv") else "\t", strict=True
        ),
    )
    return [header, *(row for row in rows if len(row) <= len(header))]


def _parse_xlsx_file(content: bytes) -> list[list[str]]:
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(workbook.read(part)).getElementsByTagName(tag)
            if part in workbook.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_cell(cell) -> str | Decimal:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        return (
            Decimal(raw_value)
            if cell_type in ("", "n") and raw_value
            else raw_value or get_text(cell, "t")
        )

    def format_value(value: str | Decimal, name: str) -> str:
        if isinstance(value, str):
            return value
        if _key(name) == "data":
            return str(date(1899, 12, 30) + timedelta(days=int(value)))
        return format(value.normalize(), "f").replace(".", ",")

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ].removeprefix("/xl/")
    parsed_rows = (
        {
            re.sub(r"\d", "", c.getAttribute("r")): parse_cell(c)
            for c in row.getElementsByTagName("c")
            if parse_cell(c) != ""
        }
        for row in find_elements(f"xl/{sheet_path}", "row")
    )
    header, *rows = filter(None, parsed_rows)
    return [
        list(header.values()),
        *(
            [format_value(row.get(column, ""), name) for column, name in header.items()]
            for row in rows
        ),
    ]


def _parse_readable_tables(
    files: dict[str, bytes], extensions: tuple[str, ...]
) -> dict[str, list[list[str]]]:
    tables = {}
    for path in (path for path in files if path.endswith(extensions)):
        try:
            tables[path] = (
                _parse_xlsx_file(files[path])
                if path.endswith(".xlsx")
                else _parse_delimited_file(path, files[path])
            )
        except (ValueError, csv.Error, zipfile.BadZipFile):
            continue
    return {
        path: table
        for path, table in tables.items()
        if len(set(map(_key, table[0]))) == len(table[0])
    }


def parse_records(
    files: dict[str, bytes], extensions: tuple[str, ...] = (".csv", ".txt", ".xlsx")
) -> list[tuple]:
    return [
        (
            path,
            *(
                dict(zip(map(_key, header), row)).get(key) or None
                for key in _FIELD_KEYS
            ),
        )
        for path, (header, *rows) in _parse_readable_tables(files, extensions).items()
        for row in rows
    ]


def parse_landing_tree(files: dict[str, bytes]) -> list[tuple]:
    return [
        (path, *path.split("/")[1:3], *fields)
        for path, *fields in parse_records(select_quarterly_ledgers(files))
    ]


def header_profile(files: dict[str, bytes]) -> list[tuple]:
    raw_names_by_key = defaultdict(list)
    n_values = defaultdict(int)
    for header, *rows in _parse_readable_tables(files, (".csv", ".txt")).values():
        for i, name in enumerate(header):
            raw_names_by_key[_key(name)].append(name)
            n_values[_key(name)] += sum(any(row[i : i + 1]) for row in rows)
    return [
        (
            key,
            len(raw_names),
            len(set(raw_names)),
            n_values[key],
            key in _FIELD_KEYS,
            not (n_values[key] or key in _FIELD_KEYS),
        )
        for key, raw_names in raw_names_by_key.items()
    ]


def write_delivery_tables(
    data_dir: str, output_dir: Path, n_quarters: int | None = None
) -> str:
    """Write a data directory with the parsed landing records as its ledger lines, so the SQL statements can query them."""
    ledgers = select_quarterly_ledgers(read_landing_files(data_dir))
    latest_quarter_dirs = sorted(
        {path.rpartition("/")[0] for path in ledgers}, reverse=True
    )[:n_quarters]
    lines = [
        {
            "file_path": path,
            "landed_at": datetime(2025, 1, 1),
            **dict(zip(LEDGER_FIELDS, fields)),
        }
        for path, *fields in parse_records(ledgers)
        if path.startswith(tuple(latest_quarter_dirs))
    ]
    registry = read_table_rows(data_dir, "insurer_registry")
    return odd_tables.write(
        output_dir, {"ledger_lines": lines, "insurer_registry": registry}
    )


class _AnchorParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.hrefs = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs += [value or "" for name, value in attrs if name == "href"][:1]


def extract_links_by_url(pages: list[dict]) -> dict[str, list[str]]:
    successful_pages = [page for page in pages if page["http_status"] == 200]
    successful_pages.sort(key=lambda page: (page["fetched_at"], page["fetch_id"]))
    return {
        page["url"]: _AnchorParser(page["html"] or "").hrefs
        for page in successful_pages
    }


def build_download_plan(pages: list[dict]) -> list[tuple]:
    links, rows = extract_links_by_url(pages), []
    for root_url, hrefs in links.items():
        for latest_year in sorted(
            int(href[:4]) for href in hrefs if re.fullmatch("[0-9]{4}/", href)
        )[-1:]:
            years = range(latest_year - 10, latest_year + 1)
            candidates = [
                (year, href)
                for year in years
                for href in links.get(f"{root_url}{year}/", [])
            ]
            for rank, (year, href) in enumerate(
                [pair for pair in candidates if pair[1].endswith(".zip")][:-4:-1], 1
            ):
                name = href.rpartition("/")[2]
                landing_path = f"Trimestres/{year}/{name[:2]}/{name}"
                rows.append(
                    (
                        root_url,
                        rank,
                        latest_year,
                        str(year),
                        name[:2],
                        f"{root_url}{year}/{href}",
                        name,
                        landing_path,
                    )
                )
    return rows
