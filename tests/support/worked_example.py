"""A sample delivery of 13 ledger lines and 6 synthetic insurers, with hand-calculated expected results."""

import csv
import io
from decimal import Decimal

from balancete.schemas import RAW_REGISTRY_COLUMNS
from tests.support.builders import (
    CLAIMS_DESCRIPTION,
    LEDGER_CSV_HEADER,
    make_zip_archive,
    make_insurer,
    make_sheet_xml,
    make_workbook,
)

REGISTRY = [
    make_insurer(
        "100001", "ALFA", "SP", cnpj="11222333000181", data_registro_ans="2010-01-15"
    ),
    make_insurer(
        "100002",
        "BETA",
        "RJ",
        cnpj="01.234.567/0001-95",
        data_registro_ans="2012-03-01",
    ),
    make_insurer(
        "100003", "GAMA", "SP", cnpj="11222333000180", data_registro_ans="2015-06-30"
    ),
    make_insurer(
        "100004",
        "DELTA ANTIGA",
        "MG",
        cnpj="11444777000161",
        data_registro_ans="2001-01-01",
    ),
    make_insurer(
        "100005",
        "DELTA NOVA",
        "MG",
        cnpj="11444777000161",
        data_registro_ans="2020-01-01",
    ),
    make_insurer(
        "100006", "EPSILON", None, cnpj="00000000000000", data_registro_ans="2018-01-01"
    ),
]

LEDGERS = {
    "2024/4T": [
        ["2024-10-01", "100001", "411", CLAIMS_DESCRIPTION, "1.500,00", "500,00"],
        [
            "2024-10-01",
            "100002",
            "411",
            "DESPESAS COM EVENTOS/SINISTROS",
            "R$ 300,00",
            "100,00",
        ],
        ["2024-10-01", "100003", "461", "Outras Despesas", "50,00", "150,00"],
        ["2024-10-01", "100004", "461", "Outras Despesas", "400,00", "0,00"],
    ],
    "2025/1T": [
        [
            "2025-01-01",
            "100001",
            "411",
            "Despesas com Eventos/Sinistros",
            "1.000,00",
            "0,00",
        ],
        ["2025-01-01", "100001", "461", 'Taxas; "outras"', "200,50", "0,00"],
        ["2025-01-01", "100002", "461", "Outras Despesas", "300,00", None],
        ["2025-01-01", "999999", "461", "Outras Despesas", "2.000,00", "0,00"],
        ["2025-01-01", "100006", "461", "Outras Despesas", "10,00", "0,00"],
    ],
    "2025/2T": [
        [
            "2025-04-01",
            "100001",
            "411",
            "despesas  com  eventos /sinistros",
            "1.500,00",
            "0,00",
        ],
        ["2025-04-01", "100002", "461", "Outras Despesas", "500,00", "0,00"],
        ["2025-04-01", "100003", "461", "Outras Despesas", "700,00", "0,00"],
        ["2025-04-01", "100005", "461", "Outras Despesas", "80,00", "0,00"],
    ],
}

EXPECTED_SUMMARY = [
    ("ALFA", "SP", Decimal("3700.50"), Decimal("925.12"), 537.52, 4),
    ("BETA", "RJ", Decimal("1000.00"), Decimal("333.33"), 152.75, 3),
    ("GAMA", "SP", Decimal("600.00"), Decimal("300.00"), 565.69, 2),
    ("DELTA NOVA", "MG", Decimal("80.00"), Decimal("80.00"), None, 1),
]
EXPECTED_GROWTH = [
    ("BETA", 150.0),
    ("ALFA", 50.0),
    ("DELTA NOVA", 0.0),
    ("EPSILON", 0.0),
]
EXPECTED_STATE_TOTALS = [
    ("SP", Decimal("4300.50"), 2150.25),
    (None, Decimal("2410.00"), 1205.0),
    ("RJ", Decimal("1000.00"), 1000.0),
    ("MG", Decimal("80.00"), 80.0),
]
EXPECTED_N_ABOVE_MEAN = 2


def _to_delimited_text(rows: list[list], separator: str = ";") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(rows)
    return buffer.getvalue()


_WRITERS = {
    "csv": _to_delimited_text,
    "txt": lambda rows: _to_delimited_text([row[::-1] for row in rows], "\t"),
    "xlsx": lambda rows: make_workbook(make_sheet_xml(rows)),
    "zip": lambda rows: make_zip_archive({"member.csv": _to_delimited_text(rows)}),
}


def build_landing_tree(*formats: str) -> dict[str, str | bytes]:
    """Build landing files for the three quarters, one format per quarter. Tab-separated files have their columns reversed."""
    return {
        f"Trimestres/{quarter}/ledger.{extension}": _WRITERS[extension](
            [LEDGER_CSV_HEADER.split(";"), *rows]
        )
        for (quarter, rows), extension in zip(LEDGERS.items(), formats, strict=True)
    }


def build_registry_csv() -> str:
    rows = [[row.get(name) for name in RAW_REGISTRY_COLUMNS] for row in REGISTRY]
    return _to_delimited_text([[name.upper() for name in RAW_REGISTRY_COLUMNS], *rows])
