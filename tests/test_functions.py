"""Tests for the column expressions. All malformed values are synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from balancete.functions import delimited, markup, periods, text
from balancete.functions.dates import parse_date
from balancete.functions.money import parse_amount
from balancete.functions.tax_ids import extract_digits, tax_id_verdict
from tests.support.builders import make_tax_id

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, values) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), pa.string())}))
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps_values(spark, column_fn, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, column_fn, expected))) == expected


def test_parse_amount_handles_brazilian_format(spark):
    expected = {
        "1.234,56": "1234.56",
        "R$ 1.234,56": "1234.56",
        "R$1,5": "1.50",
        "-R$ 10,00": "-10.00",
        "R$-10": "-10.00",
        " +R$ 7 ": "7.00",
        "R$  7": "7.00",
        "1.200": "1200.00",
        "1234.5": "12345.00",
        "0,005": "0.01",
        "-0,005": "-0.01",
        "0," + "4" * 60: "0.44",
        "0" * 60 + "1": "1.00",
        "9.999.999.999.999,994": "9999999999999.99",
        "": "0.00",
        None: "0.00",
    }
    assert_maps_values(
        spark, parse_amount, {raw: Decimal(value) for raw, value in expected.items()}
    )


def test_parse_amount_returns_null_for_malformed_or_overflowing_values(spark):
    malformed = [
        "abc",
        "(5,00)",
        "1e3",
        "NaN",
        "1,",
        ",5",
        "1,2,3",
        " ",
        "R$",
        "-",
        "- 5",
        "5\n",
        "\t5",
        "RR$ $5",
        "٣",
    ]
    too_large = ["10.000.000.000.000", "9.999.999.999.999,995", "9" * 50]
    assert_maps_values(spark, parse_amount, dict.fromkeys(malformed + too_large))


@fast_hypothesis_settings
@given(st.lists(st.integers(1 - 10**15, 10**15 - 1), min_size=50))
def test_parse_amount_round_trips_formatted_values(spark, cents):
    amounts = [Decimal(value) / 100 for value in cents]
    formatted = [
        f"R$ {amount:,.2f}".translate(str.maketrans(",.", ".,")) for amount in amounts
    ]
    assert evaluate(spark, parse_amount, formatted) == amounts


def test_parse_date_accepts_only_iso_and_brazilian_formats(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "29/02/2024", " 2024-02-29  "], date(2024, 2, 29)
    )
    invalid = [
        "2023-02-29",
        "00/00/0000",
        "0000-01-01",
        "2024-2-9",
        "9/2/2024",
        "2024-02",
        "2024-02-29\n",
        "",
        None,
    ]
    assert_maps_values(
        spark, parse_date, valid | dict.fromkeys([*invalid, "2024-02-29 10:00"])
    )


def test_tax_id_validation_statuses(spark):
    tax_ids_by_status = {
        "valid": [
            "11222333000181",
            "11.222.333/0001-81",
            "01234567000195",
            "11222333000505",
            "11222333001820",
        ],
        "wrong_check_digits": ["11222333000180", "11222333000171"],
        "repeated_digit": ["00000000000000", "11111111111111"],
        "wrong_length": ["1234567000195", "112223330001810"],
        "empty": ["", "n/d", None],
    }
    expected = {
        raw: status for status, tax_ids in tax_ids_by_status.items() for raw in tax_ids
    }
    assert_maps_values(spark, lambda raw: tax_id_verdict(extract_digits(raw)), expected)


@fast_hypothesis_settings
@given(st.integers(1, 10**8 - 2), st.integers(1, 1000))
def test_exactly_one_pair_of_check_digits_is_valid(spark, root, branch):
    candidates = [
        f"{root:08d}{branch:04d}{check_digits:02d}" for check_digits in range(100)
    ]
    statuses = evaluate(spark, tax_id_verdict, candidates)
    assert [
        cnpj for cnpj, status in zip(candidates, statuses) if status == "valid"
    ] == [make_tax_id(root, branch)]


def test_mentions_claims_ignores_case_and_whitespace_type(spark):
    matching = [
        "x DESPESAS COM EVENTOS/SINISTROS y",
        "despesas\u00a0com\teventos \n/\u2003sinistros",
    ]
    non_matching = [
        "Despesascom Eventos / Sinistros",
        "Despesas com Eventos Sinistros",
        "",
        None,
    ]
    assert_maps_values(
        spark,
        text.mentions_claims,
        dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False),
    )


def test_header_key_preserves_inner_spaces_and_accents(spark):
    assert_maps_values(
        spark,
        text.header_key,
        {" VL_Saldo_Final\t": "vlsaldofinal", "A B": "a b", "Observação": "observação"},
    )


def test_name_normalization_and_trigrams(spark):
    assert_maps_values(
        spark,
        text.fold,
        {" SAÚDE S/A.": "saude s a", "Sau\u0301de": "saude", "Ω": "", None: None},
    )
    assert_maps_values(
        spark, text.trigrams, {"ababa c": ["aba", "bab", "ba ", "a c"], "ab": []}
    )


def test_period_parsing_and_quarter_arithmetic(spark):
    paths = [
        "Trimestres/2024/3T/a.csv",
        "Trimestres/2024/5T/a",
        "Trimestres/2024/3T/x/a",
        "x/Trimestres/2024/3T/a",
    ]
    df = spark.createDataFrame([(path,) for path in paths], "file_path string").where(
        periods.is_in_quarter_folder()
    )
    quarter_index = periods.quarter_index()
    periods_df = df.withColumns(periods.parse_period_from_path()).select(
        "ano",
        "trimestre",
        periods.period_key(),
        periods.quarter_index_to_period_key(quarter_index + 2),
    )
    assert periods_df.collect() == [("2024", "3T", 20243, 20251)]
    assert periods.Quarter.containing(date(2024, 9, 30)).folder == "Trimestres/2024/3T/"


@pytest.mark.parametrize(
    ("page", "hrefs"),
    [
        ("<A\nHREF = 'a' ><a href=b/><a x href=\"c>d\" href=e>", ["a", "b/", "c>d"]),
        (
            '<a href=""><a href><a name=x><a data-href=x><abbr href=x><link href=x>',
            ["", ""],
        ),
        ('<a title=" href=x " hreflang=pt href=" y ">', [" y "]),
        (
            "<!-- <a href=x> --><script a='>'>'<a href=x>'</SCRIPT ><style><a href=x></style><a href=y>",
            ["y"],
        ),
        ('<p title="<!-- <a href=x>">1 < 2 <a href=y><!-- <a href=x>', ["y"]),
        (
            '<a href="&#49;T&eacute;&amp;amp;&copy=2&unknown;">',
            ["1Té&amp;&copy=2&unknown;"],
        ),
        ('<a href="never closed>', []),
    ],
)
def test_extracts_hrefs_from_html(spark, page, hrefs):
    attributes_df = spark.range(1).select(
        F.explode(markup.extract_href_attributes(F.lit(page))).alias("attribute")
    )
    assert [
        row[0]
        for row in attributes_df.select(
            markup.parse_href_value(F.col("attribute"))
        ).collect()
    ] == hrefs


def split_table(content, tabs=False):
    tabs = F.lit(tabs)
    return F.transform(
        delimited.split_records(content, tabs),
        lambda record: delimited.split_fields(record, tabs),
    )


@fast_hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a;\t"\\\r\n é', max_size=5), min_size=1, max_size=4),
        min_size=40,
    ),
    st.sampled_from(";\t"),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_delimited_parser_round_trips_csv_writer_output(
    spark, rows, delimiter, quoting
):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, quoting=quoting).writerows(rows)
    assert evaluate(
        spark,
        lambda content: split_table(content, delimiter == "\t"),
        [buffer.getvalue()],
    ) == [rows]


def test_quoting_applies_only_at_start_of_field(spark):
    assert_maps_values(
        spark, split_table, {'5" x; "a;b"\n\r\nc\rd': [['5" x', ' "a', 'b"'], ["c\rd"]]}
    )
    expected = {
        'a;"b\n': True,
        'a;"b""\n': True,
        'a;b"\n': False,
        'a;"b\n"': False,
        "": False,
    }
    assert_maps_values(
        spark,
        lambda content: delimited.ends_inside_quotes(content, F.lit(False)),
        expected,
    )


def test_very_long_field_is_not_truncated(spark):
    assert evaluate(spark, split_table, ['"' + 'a""\n' * 200_000 + '";b']) == [
        [['a"\n' * 200_000, "b"]]
    ]
