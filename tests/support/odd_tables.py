"""A full set of small input tables covering edge cases. All data is synthetic and deliberately corrupted."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from balancete import schemas
from tests.support.builders import (
    CLAIMS_DESCRIPTION,
    LEDGER_CSV_HEADER,
    make_zip_archive,
    make_arrow_table,
    as_bytes,
    make_sheet_xml,
    make_tax_id,
    make_workbook,
)

SCHEMAS = {
    "ledger_lines": schemas.LEDGER_LINES,
    "ledger_refilings": schemas.LEDGER_REFILINGS,
    "insurer_registry": schemas.INSURER_REGISTRY,
    "registry_snapshots": schemas.REGISTRY_SNAPSHOTS,
    "landing_files": schemas.LANDING_FILES,
    "delivery_files": schemas.LANDING_FILES,
    "listing_pages": schemas.LISTING_PAGES,
}

_QUARTERS = ["2022/4T", "2023/1T", "2023/2T", "2023/4T", "2024/1T", "2024/2T"]
_REGISTRATION_NUMBERS = [
    *map(str, range(1, 25)),
    "01",
    " 2 ",
    "999",
    "12345678901",
    "",
    None,
]
_ACCOUNT_CODES = [
    "4",
    "41",
    "411",
    "41102",
    "412",
    "46",
    "4611",
    "3",
    "31",
    "4.1",
    "41" * 12,
    "",
    None,
]
_DESCRIPTIONS = [
    CLAIMS_DESCRIPTION,
    "DESPESAS\u00a0COM\u2003EVENTOS/SINISTROS - exames",
    "Despesas comEventos / Sinistros",
    "Despesas\u00a0com\u2003Eventos\u00a0/ Sinistros",
    "Depo\u0301sitos",
    "Depósitos",
    " Depo\u0301sitos\t",
    'Taxas; "outras"\r\nsegunda linha\\',
    "x" * 201,
    " ",
    "",
    None,
]
_INVALID_AMOUNTS = [
    "n/d",
    "(5,00)",
    "1e3",
    "NaN",
    "1,",
    ",5",
    " ",
    "R$",
    "1,2,3",
    "5\n",
    "10.000.000.000.000,00",
]
_EDGE_CASE_AMOUNTS = [
    None,
    "",
    "0,005",
    "-0,005",
    " +R$ 1.234,5 ",
    "1234.5",
    "9.999.999.999.999,99",
    "-9999999999999,99",
]
_DATES = [
    "2024-01-01",
    "01/10/2022",
    " 2023-04-01 ",
    "2024-02-29",
    "2023-02-29",
    "1/1/2024",
    "0000-01-01",
    "",
    None,
]
_SHARED_CONTACTS = ["Pessoa Um", " PESSOA UM", "x@a.example", " ", None]
_LEGAL_NAMES = [
    "ALFA SAÚDE S.A.",
    "Alfa Saude S/A",
    "ALFA SAÚDE SA",
    'BETA; "B"',
    "GAMA ",
    "Ω",
    "N" * 151,
    "",
    None,
]


def _random_amount(rng: random.Random) -> str | None:
    typical_amount = f"{round(rng.lognormvariate(6, 2))},{rng.randrange(100):02d}"
    return rng.choices(
        [typical_amount, rng.choice(_EDGE_CASE_AMOUNTS), rng.choice(_INVALID_AMOUNTS)],
        [90, 6, 4],
    )[0]


def _fields(rng: random.Random) -> dict:
    is_hot_key = rng.random() < 1 / 3
    return {
        "data": rng.choice(_DATES),
        "reg_ans": "7" if is_hot_key else rng.choice(_REGISTRATION_NUMBERS),
        "cd_conta_contabil": "411" if is_hot_key else rng.choice(_ACCOUNT_CODES),
        "descricao": rng.choice(_DESCRIPTIONS),
        "vl_saldo_inicial": _random_amount(rng),
        "vl_saldo_final": rng.choice([None, _random_amount(rng)]),
    }


def _generate_ledger_lines(rng: random.Random) -> list[dict]:
    paths = [
        f"Trimestres/{quarter}/{name}"
        for quarter in _QUARTERS
        for name in ("a.csv", "b é.txt", "no_claims.csv")
    ]
    paths += [
        "Trimestres/2023_old/1T/a.csv",
        "Trimestres/2023/5T/a.csv",
        "Trimestres/2023/1T/copia/a.csv",
        "a.csv",
    ]
    paths += ["Trimestres/2025/1T/no_claims.csv"]
    rows = []
    for path in paths:
        landed_at = datetime(2024, 1, 1) + timedelta(days=rng.randrange(200))
        for line_no in range(1, rng.randrange(60, 120)):
            row = (
                dict(rng.choice(rows[-150:]))
                if rows and rng.random() < 0.1
                else _fields(rng)
            )
            row |= {"descricao": "Outras"} if "no_claims" in path else {}
            rows.append(
                row | {"file_path": path, "line_no": line_no, "landed_at": landed_at}
            )
    return rows


def _generate_ledger_refilings(rng: random.Random) -> list[dict]:
    rows = []
    for filing_id in rng.sample(range(1000), 60):
        year, quarter = rng.choice([*_QUARTERS[2:], "2026/1T"]).split("/")
        filed_at = datetime(2024, 3, 1) + timedelta(days=10 * rng.randrange(15))
        received_at = filed_at + timedelta(hours=rng.choice([0, 5, 168, 169, 900]))
        filing = {
            "filing_id": filing_id,
            "filed_at": filed_at,
            "received_at": received_at,
        }
        filing |= {"ano": year, "trimestre": quarter} | rng.choice(
            [{}, {"reg_ans": rng.choice(_REGISTRATION_NUMBERS)}]
        )
        rows += [
            _fields(rng) | filing | {"line_no": line_no}
            for line_no in range(1, rng.randrange(2, 7))
        ]
    return rows + rng.sample(rows, 40)


def _generate_registry(rng: random.Random) -> list[dict]:
    rows = []
    for i, registration_number in enumerate(
        [*_REGISTRATION_NUMBERS[:22], "01", "", None, "3", "7", "30", "31", "32"]
    ):
        edge_case_tax_ids = [
            make_tax_id(1),
            make_tax_id(2, i),
            f" {make_tax_id(3)}/",
            make_tax_id(i)[1:],
            "1" * 14,
            "9" * 31,
            "",
            None,
        ]
        row = {
            "registro_operadora": registration_number,
            "cnpj": (
                rng.choice(edge_case_tax_ids)
                if rng.random() < 0.4
                else make_tax_id(100 + i)
            ),
            "razao_social": (
                rng.choice(_LEGAL_NAMES)
                if rng.random() < 0.5
                else f"EMPRESA DE SAÚDE {i}"
            ),
            "modalidade": rng.choice(["Cooperativa", "Seguro", None]),
            "logradouro": rng.choice(["Rua A", ' Rua "B"\nfundos ', "#1", "\\", None]),
            "uf": rng.choice(
                ["SP", "SP", "SP", "RJ", "MG", "BA", "sp", "SP/BR", "", None]
            ),
            "representante": rng.choice(_SHARED_CONTACTS + [f"Pessoa {i // 2}"] * 9),
            "endereco_eletronico": rng.choice(
                ["x@a.example", "", None, *[f"{(i + 1) // 2}@a.example"] * 5]
            ),
            "data_registro_ans": rng.choice(_DATES),
        }
        rows.append(row)
    return rows + rows[:3]


def _generate_snapshots(rng: random.Random, registry: list[dict]) -> list[dict]:
    snapshot_dates = [
        date(2024, 4, 1),
        date(2023, 3, 31),
        date(2023, 7, 1),
        date(2023, 12, 31),
    ]
    changes = [{}] * 6 + [
        {"uf": "AC"},
        {"razao_social": None},
        {"fax": "1"},
        {"registro_operadora": "999"},
    ]
    sampled_rows = (
        (day, row) for day in snapshot_dates for row in registry if rng.random() < 0.85
    )
    return [
        row | rng.choice(changes) | {"downloaded_on": day} for day, row in sampled_rows
    ]


def build_landing_tree() -> dict[str, bytes]:
    ledger = f'{LEDGER_CSV_HEADER}\n2024-04-01;1;41;{CLAIMS_DESCRIPTION};1.500,00;500,00\n;01;4;"a;\n""b""";2,5;\n;7;4;x;n/d;1\n;7;41;x;9;2\n'
    sheet_rows = [
        LEDGER_CSV_HEADER.split(";"),
        [45383.75, 7, 411, CLAIMS_DESCRIPTION, 1234.5, "1e3"],
        [None] * 6,
        ["x", "02", None, " y ", 1e-2, None, 5],
    ]
    nonstandard_header = " Vl_Saldo_Final \tDescricao\tRegAns\tNota Útil\tvazio"
    workbook = make_workbook(make_sheet_xml(sheet_rows))
    files = {
        "2023/4T/older.csv": ledger,
        "2024/2T/plain.csv": ledger,
        "2024/2T/_marked.csv": "\ufeff" + ledger.replace("\n", "\r\n"),
        "2024/2T/tabs.txt": f'\n{nonstandard_header}\n\n1\t{CLAIMS_DESCRIPTION}\t2\ta;b\t""\n2\t5" x\n1\t2\t3\t4\t5\t6',
        "2024/2T/no_claims.csv": ledger.replace("Eventos", "Outros"),
        "2024/2T/header_only.csv": LEDGER_CSV_HEADER,
        "2024/2T/latin.csv": (ledger + ";1;4;saúde;1;1").encode("latin-1"),
        "2024/2T/open_quote.csv": ledger + ';1;4;"never closed\n;1;4;x;1;1\n',
        "2024/2T/collision.csv": "reg_ans;REGANS\n1;2\n",
        "2024/2T/upper.CSV": ledger,
        "2024/2T/copia/deeper.csv": ledger,
        "2024/2T/copia/deeper.zip": make_zip_archive({"a.csv": ledger}),
        "2024/2T/book.xlsx": workbook,
        "2024/2T/cut.xlsx": workbook[:-40],
        "2024/2T/half.csv": ledger[:-11],
        "2024/2T/a.zip": make_zip_archive(
            {
                "half.csv": ledger,
                "shared.csv": ledger,
                "notas/": "",
                "notas/revisão.txt": "x",
            }
        ),
        "2024/2T/b.ZIP": make_zip_archive(
            {
                "../shared.csv": ledger + ";2;4;x;7;0",
                "in.xlsx": workbook,
                "in.zip": make_zip_archive({"z.csv": ledger}),
            }
        ),
        "2024/3T/only_packed.zip": make_zip_archive({"./packed.csv": ledger}),
        "2024/4T/empty.csv": "",
        "2025/1T/cut.zip": make_zip_archive({"a.csv": ledger})[:-30],
        "2025/1T/no_ledger.zip": make_zip_archive({"a.pdf": "x"}),
        "2027_old/1T/stray.zip": make_zip_archive({"a.csv": ledger}),
    }
    return {f"Trimestres/{name}": as_bytes(content) for name, content in files.items()}


def _generate_listing_pages() -> list[dict]:
    root_url = "https://a.example/"
    other_url = "https://b.example/"
    fetches = [
        (root_url, 1, 200, '<a href="2030/">'),
        (
            root_url,
            2,
            200,
            "<A class=x HREF = '2025/'><a href=2024/><a href=2026><a href='2027_old/'><a href=\"../\">",
        ),
        (root_url, 3, 500, '<a href="2031/">'),
        (root_url + "2025/", 1, 200, '<a href="9T.zip">'),
        (
            root_url + "2025/",
            1,
            200,
            '<!-- <a href="x.zip"> --><a title="a>b" href="v2/1T&eacute;.zip"><a href="2T.ZIP">',
        ),
        (root_url + "2024/", 1, 200, None),
        (root_url + "2023/", 1, None, None),
        (
            root_url + "2015/",
            1,
            200,
            '<a href="3T.zip"><a href="4T.zip"><a data-href="x.zip" name=y><a href="4T.zip"/>',
        ),
        (root_url + "2014/", 1, 200, '<a href="1T.zip">'),
        (
            other_url,
            1,
            200,
            '<script>"<a href=x>"</script><style><a href=y></style><a href=""><a href=2020/>',
        ),
        (
            other_url + "2009/",
            1,
            200,
            '<img alt="<a href=x>"><abbr href=z><a href=" ?a=1&amp;b=&#50; "><a href=1T.zip>',
        ),
    ]
    return [
        {
            "fetch_id": fetch_id,
            "url": url,
            "fetched_at": datetime(2025, 1, day),
            "http_status": status,
            "html": html,
        }
        for fetch_id, (url, day, status, html) in enumerate(fetches)
    ]


def build_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    registry = _generate_registry(rng)
    return {
        "ledger_lines": _generate_ledger_lines(rng),
        "ledger_refilings": _generate_ledger_refilings(rng),
        "insurer_registry": registry,
        "registry_snapshots": _generate_snapshots(rng, registry),
        "landing_files": [
            {
                "file_path": path,
                "modified_at": datetime(2025, 1, 1),
                "file_bytes": content,
            }
            for path, content in build_landing_tree().items()
        ],
        "listing_pages": _generate_listing_pages(),
    }


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
