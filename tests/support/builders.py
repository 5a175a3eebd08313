"""Builders for small test inputs. All companies, tax IDs and amounts in the tests are synthetic."""

import io
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from balancete import schemas

CLAIMS_DESCRIPTION = "Despesas com Eventos / Sinistros"
LEDGER_CSV_HEADER = (
    "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"
)


def make_tax_id(root: int, branch: int = 1) -> str:
    """Build a tax ID (CNPJ) with valid check digits."""
    digits = f"{root:08d}{branch:04d}"
    for _ in range(2):
        weighted_sum = sum(
            int(digit) * (2 + position % 8)
            for position, digit in enumerate(reversed(digits))
        )
        digits += str(weighted_sum * 10 % 11 % 10)
    return digits


def line(
    reg_ans="1", expense="1,00", quarter="2024/1T", file="a.csv", **fields
) -> dict:
    """Build a raw ledger line that passes the claims filter unless its description is overridden."""
    return {
        "file_path": f"Trimestres/{quarter}/{file}",
        "landed_at": datetime(2024, 5, 1),
        "data": "2024-01-01",
        "reg_ans": reg_ans,
        "cd_conta_contabil": "41",
        "descricao": CLAIMS_DESCRIPTION,
        "vl_saldo_inicial": expense,
    } | fields


def refiled(filing_id, line_no, reg_ans="1", expense="1,00", day=1, **fields) -> dict:
    """Build a refiling line for 2024 1T, filed and received on the given day of June 2024."""
    filed_at = datetime(2024, 6, day)
    filing = {
        "filing_id": filing_id,
        "line_no": line_no,
        "filed_at": filed_at,
        "received_at": filed_at,
    }
    return line(reg_ans, expense) | filing | {"ano": "2024", "trimestre": "1T"} | fields


def make_insurer(registration_number="1", name="ALFA", uf="SP", **fields) -> dict:
    """Build a raw registry row with a valid tax ID derived from its registration number."""
    cnpj = (
        make_tax_id(int(registration_number))
        if registration_number and registration_number.isdigit()
        else None
    )
    return {
        "registro_operadora": registration_number,
        "cnpj": cnpj,
        "razao_social": name,
        "uf": uf,
    } | fields


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [{"line_no": line_no, **row} for line_no, row in enumerate(rows, 1)],
        to_arrow_schema(schema),
    )


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_lines_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.LEDGER_LINES)


def make_refilings_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.LEDGER_REFILINGS)


def make_registry_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.INSURER_REGISTRY)


def make_snapshots_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.REGISTRY_SNAPSHOTS)


def as_bytes(content: str | bytes) -> bytes:
    return content.encode() if isinstance(content, str) else content


def write_tree(root: Path, files: dict[str, str | bytes]) -> str:
    root.mkdir(exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(as_bytes(content))
    return str(root)


def make_zip_archive(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as writer:
        for name, content in members.items():
            writer.writestr(name, content)
    return buffer.getvalue()


def make_sheet_xml(rows: list[list]) -> str:
    """Build worksheet row XML, writing numbers as numeric cells and text as inline strings, and omitting None cells."""

    def make_cell_xml(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        "<row>"
        + "".join(
            make_cell_xml(f"{chr(ord('A') + i)}{row_number}", value)
            for i, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, 1)
    )


def make_workbook(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook whose first tab is stored as sheet2.xml. Readers must ignore sheet1.xml."""
    main_namespace = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    relationships = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    relationships.append(("sharedStrings", "sharedStrings.xml"))
    ignored_rows_xml = make_sheet_xml([["data"], [1]])
    return make_zip_archive(
        {
            "xl/workbook.xml": f'<workbook {main_namespace} xmlns:r="{rels_namespace}"><sheets>'
            '<sheet name="b" r:id="rId2"/><sheet name="a" r:id="rId1"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": "<Relationships>"
            + "".join(
                f'<Relationship Id="rId{rel_id}" Type="{rels_namespace}/{rel_type}" Target="{target}"/>'
                for rel_id, (rel_type, target) in enumerate(relationships, 1)
            )
            + "</Relationships>",
            "xl/sharedStrings.xml": f"<sst {main_namespace}>{shared_strings}</sst>",
            "xl/worksheets/sheet1.xml": f"<worksheet {main_namespace}><sheetData>{ignored_rows_xml}</sheetData></worksheet>",
            "xl/worksheets/sheet2.xml": f"<worksheet {main_namespace}><sheetData>{rows_xml}</sheetData></worksheet>",
        }
    )
