"""Tests for reports and audits on small synthetic inputs with hand-computed expected results."""

from decimal import Decimal

import pytest

from balancete.audits import lines as line_audits
from balancete.audits import queries as audits
from balancete.operators import ledger
from balancete.reports import queries as reports
from tests.support import odd_tables
from tests.support.builders import make_insurer, line, make_lines_df
from tests.support.compare import assert_rows_equal

REGISTRY = [
    make_insurer("1", "A", "SP", modalidade="X"),
    make_insurer("2", "B", "SP", modalidade="Y"),
    make_insurer("3", "C", "SP", modalidade="X"),
    make_insurer("4", "D", "RJ", modalidade="X"),
]


@pytest.fixture
def folder_with(tmp_path):
    return lambda *lines: odd_tables.write(
        tmp_path, {"ledger_lines": list(lines), "insurer_registry": REGISTRY}
    )


def test_state_concentration_computes_hhi_and_gini(spark, folder_with):
    data_dir = folder_with(
        line("1", "10"),
        line("2", "20"),
        line("3", "30"),
        line("3", "40"),
        line("4", "-5"),
    )
    # For totals of 10, 20 and 70: HHI = 0.01 + 0.04 + 0.49; Gini = 2 * (10 + 60 + 50) / (2 * 3 * 100).
    assert_rows_equal(
        reports.state_concentration(spark, data_dir),
        [("SP", "2024", "1T", 3, 0.54, 0.4, 2, 20.0)],
    )


def test_expense_cube_aggregates_by_state_and_modality(spark, folder_with):
    cube = reports.expense_cube(
        spark,
        folder_with(line("1", "10"), line("1", "20"), line("2", "6"), line("4", "3")),
    )
    groups = {
        (0, "SP", "X"): (2, 1, 30),
        (0, "SP", "Y"): (1, 1, 6),
        (0, "RJ", "X"): (1, 1, 3),
        (2, "SP", None): (3, 2, 36),
        (2, "RJ", None): (1, 1, 3),
        (4, None, "X"): (3, 2, 33),
        (4, None, "Y"): (1, 1, 6),
        (6, None, None): (4, 3, 39),
    }
    expected = [
        (
            grouping_id + (period is None),
            uf,
            modality,
            period,
            n_rows,
            n_insurers,
            Decimal(f"{total}.00"),
            total / n_insurers,
        )
        for (grouping_id, uf, modality), (n_rows, n_insurers, total) in groups.items()
        for period in (20241, None)
    ]
    assert_rows_equal(cube, expected)


def test_trend_windows_use_calendar_quarters_when_a_quarter_is_missing(
    spark, folder_with
):
    amounts = {"2023/1T": "100", "2023/2T": "150", "2023/4T": "-10", "2024/1T": "120"}
    trends = reports.expense_trends(
        spark,
        folder_with(*(line("1", amounts[quarter], quarter) for quarter in amounts)),
    )
    assert trends.orderBy("periodo").drop("razao_social").collect() == [
        (20231, 100, None, None, 100, 100, 1),
        (20232, 150, 50.0, None, 250, 250, 2),
        (20234, -10, None, None, 240, 240, 3),
        (20241, 120, None, 20.0, 120, 260, 3),
    ]


def test_rollup_check_compares_parent_with_nearest_descendants(spark, folder_with):
    totals = {"4": "100", "41": "60", "411": "25", "412": "35", "4611": "30", "3": "9"}
    data_dir = folder_with(
        *(line("1", amount, cd_conta_contabil=code) for code, amount in totals.items())
    )
    assert audits.account_rollup_check(spark, data_dir).collect() == [
        ("1", "2024", "1T", "4", 2, 100, 90, 10)
    ]


@pytest.mark.parametrize(
    "rows_per_history", [100, 5], ids=["in one window", "across tasks"]
)
def test_outliers_are_scored_by_median_absolute_deviation(spark, rows_per_history):
    histories = {
        "1": [8, 9, 10, 12, 14, 111],
        "2": [1, 1, 1, 1, 500],
        "3": [1, 2, 3, 900],
    }
    ledger_df = ledger.consolidate(
        make_lines_df(
            spark,
            *(line(key, str(value)) for key in histories for value in histories[key]),
        )
    )
    outliers = line_audits.find_history_outliers(
        ledger_df, rows_per_history=rows_per_history
    )
    # The median is 11, and the absolute deviations are 1, 1, 2, 3, 3 and 100.
    assert outliers.drop("file_path").collect() == [
        (6, "1", "41", 111, 11.0, 2.5, 40.0)
    ]
