"""Tests for the ledger, registry, enrichment and summary rules, using synthetic rows for each rule."""

import statistics
from decimal import Decimal

import pytest

from balancete.audits import completeness, notation
from balancete.operators import enrichment, ledger, registry, summary
from balancete.reports import quarters
from tests.support.builders import (
    make_insurer,
    line,
    make_lines_df,
    make_registry_df,
    make_tax_id,
)
from tests.support.compare import assert_rows_equal


def test_keeps_only_files_containing_a_claims_line(spark):
    lines_df = make_lines_df(
        spark,
        line("1", descricao="Outras"),
        line("2", expense="n/d"),
        line("3", file="b.csv", descricao=None),
        line("4", quarter="2024_old/1T"),
    )
    assert_rows_equal(
        ledger.classify_files(lines_df).select("verdict", "n_lines"),
        [("kept", 2), ("rejected", 1), ("stray", 1)],
    )
    assert_rows_equal(ledger.consolidate(lines_df).select("reg_ans"), [("1",)])
    quarantined_df = ledger.get_invalid_lines(ledger.kept_lines(lines_df))
    assert_rows_equal(
        quarantined_df.select("vl_saldo_inicial", "problem"), [("n/d", "bad_opening")]
    )


def test_derives_period_from_path_and_flags_only_negative_expenses(spark):
    lines_df = make_lines_df(
        spark,
        line(expense="0", data="2001-12-31"),
        line(expense="1", vl_saldo_final="1,01"),
    )
    result = ledger.consolidate(lines_df).select(
        "ano", "trimestre", "valor_despesas", "valor_suspeito"
    )
    assert_rows_equal(
        result,
        [
            ("2024", "1T", Decimal("0.00"), False),
            ("2024", "1T", Decimal("-0.01"), True),
        ],
    )


@pytest.mark.parametrize(
    "fault",
    [{"vl_saldo_inicial": "n/d"}, {"vl_saldo_final": "1e3"}, {"data": "31/02/2024"}],
)
def test_strict_parsing_raises_with_invalid_value_in_message(spark, fault):
    with pytest.raises(Exception, match=f"Unreadable.*{[*fault.values()][0]}"):
        ledger.parse_values(
            make_lines_df(spark, line(), line(**fault)), strict=True
        ).count()


def test_strict_parsing_accepts_missing_values(spark):
    lines_df = make_lines_df(
        spark, line(expense=None, data=None), line(expense="", data="")
    )
    assert ledger.parse_values(lines_df, strict=True).count() == 2


def test_deduplicates_registry_by_latest_date_then_lowest_registration_number(spark):
    shared_cnpj = make_tax_id(9)
    rows = [
        make_insurer("1", cnpj=shared_cnpj),
        make_insurer("2", cnpj=shared_cnpj, data_registro_ans="2001-01-01"),
        make_insurer("4", cnpj=shared_cnpj, data_registro_ans="2020-01-01"),
        make_insurer(
            "3",
            cnpj=f"{shared_cnpj[:2]}.{shared_cnpj[2:]}",
            data_registro_ans="01/01/2020",
        ),
        make_insurer("6", cnpj=None),
        make_insurer("5", cnpj="n/d"),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        assert_rows_equal(
            registry.clean_registry(make_registry_df(spark, *input_rows)).select(
                "reg_op", "cnpj"
            ),
            [("3", shared_cnpj), ("5", "")],
        )


def test_enrich_matches_join_keys_as_exact_strings_and_keeps_unmatched_rows(spark):
    registry_df = make_registry_df(
        spark,
        make_insurer("1"),
        make_insurer("1", cnpj="12"),
        make_insurer(None, cnpj=make_tax_id(2)),
    )
    ledger_df = ledger.consolidate(
        make_lines_df(spark, line("1"), line("01"), line(None))
    )
    facts_df = enrichment.enrich(
        ledger_df,
        enrichment.select_insurer_details(registry.clean_registry(registry_df)),
    )
    expected = [
        ("1", make_tax_id(1), False),
        ("1", "12", True),
        ("01", "", True),
        (None, "", True),
    ]
    assert_rows_equal(facts_df.select("reg_ans", "cnpj", "cnpj_invalido"), expected)


def test_summary_rounds_half_to_even_and_keeps_stddev_precision_for_large_amounts(
    spark,
):
    amounts = {
        "1": ["0", "0", "0", "0,10"],
        "2": ["0", "0", "0", "0,03"],
        "3": ["0", "0", "0", "-0,05"],
        "4": ["9999999999999,01", "9999999999999,02", "9999999999999,09"],
    }
    ledger_df = ledger.consolidate(
        make_lines_df(
            spark, *(line(key, amount) for key in amounts for amount in amounts[key])
        )
    )
    registry_df = registry.clean_registry(
        make_registry_df(spark, *(make_insurer(key, name=key) for key in amounts))
    )
    expected = [
        ("1", Decimal("0.02"), 0.05),
        ("2", Decimal("0.01"), 0.02),
        ("3", Decimal("-0.01"), 0.02),
        (
            "4",
            Decimal("9999999999999.04"),
            round(statistics.stdev([0.01, 0.02, 0.09]), 2),
        ),
    ]
    facts_df = enrichment.enrich(
        ledger_df, enrichment.select_insurer_details(registry_df)
    )
    for result in (
        summary.summarize_ledger(ledger_df, registry_df),
        summary.summarize_facts(facts_df),
    ):
        assert_rows_equal(
            result.select("razao_social", "media_trimestral", "desvio_padrao"), expected
        )


def test_above_mean_count_is_zero_when_all_totals_are_equal(spark):
    rows = [
        (name, "2024", quarter, Decimal("0.10"))
        for name in "ABC"
        for quarter in ("1T", "2T")
    ]
    facts_df = spark.createDataFrame(
        rows,
        "razao_social string, ano string, trimestre string, valor_despesas dec(15,2)",
    )
    comparison_df = quarters.compare_to_quarter_mean(
        quarters.compute_quarterly_totals(facts_df)
    )
    assert quarters.count_above_mean(comparison_df).collect() == [(0,)]


def test_restores_left_truncated_tax_ids_from_check_digits(spark):
    zero_padded_cnpj = make_tax_id(123456)
    full_cnpj = make_tax_id(71234567)
    rows = [
        make_insurer(str(reg_op), cnpj=cnpj)
        for reg_op, cnpj in enumerate(
            [zero_padded_cnpj[2:], full_cnpj[1:], full_cnpj, "1"], 1
        )
    ]
    restored_df = notation.find_truncated_tax_ids(
        registry.clean_registry(make_registry_df(spark, *rows))
    )
    assert_rows_equal(
        restored_df.select("reg_op", "restored_cnpj", "also_held_by"),
        [("1", zero_padded_cnpj, None), ("2", full_cnpj, "3")],
    )


def test_reconciliation_fails_when_a_stage_drops_a_line(spark):
    lines_df = make_lines_df(spark, line("1"), line("2"))
    ledger_df = ledger.consolidate(lines_df).where("reg_ans = '1'")
    facts_df = enrichment.enrich(
        ledger_df,
        enrichment.select_insurer_details(
            registry.clean_registry(make_registry_df(spark, make_insurer()))
        ),
    )
    quarantined_df = ledger.get_invalid_lines(ledger.kept_lines(lines_df))
    with pytest.raises(Exception, match="do not balance"):
        completeness.reconcile(
            ledger.classify_files(lines_df), quarantined_df, ledger_df, facts_df
        ).count()
