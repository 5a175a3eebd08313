"""Schemas, keys and column length limits for the input, intermediate and published tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(15, 2)
TOTAL = DecimalType(25, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _text_columns(names) -> dict[str, DataType]:
    return dict.fromkeys(names, TEXT)


QUARTER_KEY = ["ano", "trimestre"]
FILING_KEY = ["reg_ans", *QUARTER_KEY]
LINE_KEY = ["file_path", "line_no"]
REFILING_KEY = ["filing_id", "line_no"]

LEDGER_FIELDS = [
    "data",
    "reg_ans",
    "cd_conta_contabil",
    "descricao",
    "vl_saldo_inicial",
    "vl_saldo_final",
]

# The registry's text columns in file order, with their maximum length (in code points) in the published table.
REGISTRY_MAX_LENGTHS = {
    "reg_op": 50,
    "cnpj": 30,
    "razao_social": 150,
    "nome_fantasia": 150,
    "modalidade": 100,
    "logradouro": 250,
    "numero": 20,
    "complemento": 100,
    "bairro": 100,
    "cidade": 100,
    "uf": 2,
    "cep": 20,
    "ddd": 5,
    "telefone": 50,
    "fax": 50,
    "endereco_eletronico": 150,
    "representante": 200,
    "cargo_representante": 200,
    "regiao_comercializacao": 15,
}
REGISTRY_COLUMNS = [*REGISTRY_MAX_LENGTHS, "data_registro_ans"]

# Maps published name to raw name for the two registry columns that are renamed from the source file.
RAW_COLUMN_NAMES = {
    "reg_op": "registro_operadora",
    "regiao_comercializacao": "regiao_de_comercializacao",
}
RAW_REGISTRY_COLUMNS = [RAW_COLUMN_NAMES.get(name, name) for name in REGISTRY_COLUMNS]

_INSURER_MAX_LENGTHS = {
    name: limit for name, limit in REGISTRY_MAX_LENGTHS.items() if name != "reg_op"
}
INSURER_COLUMNS = [*_INSURER_MAX_LENGTHS, "data_registro_ans", "cnpj_invalido"]

# Maximum lengths (in code points) of the text columns in the published fact and summary tables.
FACT_MAX_LENGTHS = {
    "reg_ans": 10,
    "cd_conta_contabil": 20,
    "descricao_gastos": 200,
    **_INSURER_MAX_LENGTHS,
    "cnpj": 14,
}
SUMMARY_MAX_LENGTHS = {"razao_social": 150, "uf": 2}

_LEDGER_TYPES = {
    "data": DateType(),
    "reg_ans": TEXT,
    "cd_conta_contabil": TEXT,
    "descricao_gastos": TEXT,
    "vl_saldo_inicial": MONEY,
    "vl_saldo_final": MONEY,
    "valor_despesas": MONEY,
    "valor_suspeito": BooleanType(),
    "ano": TEXT,
    "trimestre": TEXT,
}
LEDGER_COLUMNS = list(_LEDGER_TYPES)

FACT = _build_schema(
    **_LEDGER_TYPES,
    **_text_columns(_INSURER_MAX_LENGTHS),
    data_registro_ans=DateType(),
    cnpj_invalido=BooleanType(),
)
SUMMARY = _build_schema(
    razao_social=TEXT,
    uf=TEXT,
    total_despesas=MONEY,
    media_trimestral=MONEY,
    desvio_padrao=MONEY,
)

LEDGER_LINES = _build_schema(
    file_path=TEXT,
    line_no=LongType(),
    landed_at=TimestampNTZType(),
    **_text_columns(LEDGER_FIELDS),
)
LEDGER_REFILINGS = _build_schema(
    filing_id=LongType(),
    line_no=LongType(),
    filed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    **_text_columns(QUARTER_KEY),
    **_text_columns(LEDGER_FIELDS),
)
INSURER_REGISTRY = _build_schema(**_text_columns(RAW_REGISTRY_COLUMNS))
REGISTRY_SNAPSHOTS = _build_schema(
    downloaded_on=DateType(), **_text_columns(RAW_REGISTRY_COLUMNS)
)
LANDING_FILES = _build_schema(
    file_path=TEXT, modified_at=TimestampNTZType(), file_bytes=BinaryType()
)
LISTING_PAGES = _build_schema(
    fetch_id=LongType(),
    url=TEXT,
    fetched_at=TimestampNTZType(),
    http_status=IntegerType(),
    html=TEXT,
)
