"""Test iterative, pairwise, sampled and approximate analyses against brute-force reference results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from balancete.audits import lines
from balancete.audits import queries as audits
from balancete.reports import clipping
from balancete.reports import queries as reports
from balancete.sources.tables import Tables
from tests.support import plain_analyses
from tests.support.compare import (
    STATEMENTS,
    assert_rows_equal,
    run_sql,
    read_table_rows,
)


def group_expenses_by(data_dir: str, *keys: str) -> dict[tuple, list[Decimal]]:
    groups = defaultdict(list)
    for row in run_sql(
        data_dir, STATEMENTS["enrich_expenses"] + " ORDER BY valor_despesas"
    ):
        groups[tuple(row[key] for key in keys)].append(row["valor_despesas"])
    return groups


def test_business_groups_and_distances_match_reference(spark, data_dir):
    registry = read_table_rows(data_dir, "insurer_registry")
    ledger = run_sql(data_dir, STATEMENTS["consolidate_expenses"])
    assert_rows_equal(
        audits.insurer_groups(spark, data_dir),
        plain_analyses.business_groups(registry, ledger),
    )
    assert_rows_equal(
        audits.invalid_tax_id_distance(spark, data_dir),
        plain_analyses.invalid_tax_id_distances(registry),
    )


def test_similar_names_match_reference(spark, data_dir):
    names = {
        row["cnpj"]: row["razao_social"]
        for row in run_sql(data_dir, STATEMENTS["clean_registry"])
    }
    assert_rows_equal(
        audits.similar_legal_names(spark, data_dir),
        plain_analyses.find_similar_pairs(names),
    )


def test_clipped_means_match_reference(spark, data_dir):
    totals = run_sql(data_dir, STATEMENTS["insurer_quarter_totals"])
    assert_rows_equal(
        reports.clipped_quarter_means(spark, data_dir),
        plain_analyses.clipped_means(totals),
    )


def test_clipping_is_exact_at_three_sigma_boundary_and_for_extreme_totals(spark):
    totals_by_quarter = {
        1: [0] * 17 + [-7, 7],
        2: [0] * 18 + [-7, 7],
        3: [5],
        4: [*range(30), 10**6, 1 - 10**23],
    }
    rows = [
        ("2024", f"{quarter}T", 20240 + quarter, Decimal(value))
        for quarter in totals_by_quarter
        for value in totals_by_quarter[quarter]
    ]
    totals_df = spark.createDataFrame(
        rows, "ano string, trimestre string, periodo int, total_trimestre decimal(25,2)"
    )
    result = clipping.compute_clipped_means(totals_df).orderBy("trimestre").collect()
    assert [row.n_kept for row in result] == [19, 18, 1, 30]
    assert_rows_equal(result, plain_analyses.clipped_means(totals_df.collect()))


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = group_expenses_by(data_dir, "uf", "ano", "trimestre")
    estimates = reports.approx_expense_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(groups)
    for row in estimates:
        values = groups[row[:3]]
        rank = row.pct / 100 * row.n_rows
        tolerance = row.n_rows / 1000 + 1
        assert row.n_rows == len(values) and row.estimate in values
        assert (
            bisect_left(values, row.estimate) - tolerance
            <= rank
            <= bisect_right(values, row.estimate) + tolerance
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    pairs_by_period = defaultdict(list)
    for row in run_sql(data_dir, STATEMENTS["consolidate_expenses"]):
        if row["reg_ans"] and row["cd_conta_contabil"]:
            for period in [
                (row["ano"], row["trimestre"]),
                (row["ano"], None),
                (None, None),
            ]:
                pairs_by_period[period].append(
                    (row["reg_ans"], row["cd_conta_contabil"])
                )
    estimates = {
        row[:2]: row[2:]
        for row in reports.approx_distinct_coverage(spark, data_dir).collect()
    }
    assert set(estimates) == set(pairs_by_period)
    for period, pairs in pairs_by_period.items():
        assert estimates[period][0] == len(pairs)
        assert estimates[period][1:] == pytest.approx(
            (len(dict(pairs)), len(set(pairs))), rel=0.05, abs=2
        )


def test_sample_is_unbiased_and_independent_of_row_order(spark, data_dir):
    strata = group_expenses_by(data_dir, "uf", "valor_suspeito")
    sample = audits.audit_sample(spark, data_dir).collect()
    sample_counts = defaultdict(int)
    percentile_ranks = []
    for row in sample:
        values = strata[row.uf, row.valor_suspeito]
        sample_counts[row.uf, row.valor_suspeito] += 1
        assert (row.stratum_rows, row.weight) == (
            len(values),
            len(values) / min(len(values), 50),
        )
        if len(values) > 50:
            lower_rank = bisect_left(values, row.valor_despesas)
            upper_rank = bisect_right(values, row.valor_despesas)
            percentile_ranks.append((lower_rank + upper_rank) / 2 / len(values))
    assert sample_counts == {
        stratum: min(len(values), 50) for stratum, values in strata.items()
    }
    assert (
        abs(sum(percentile_ranks) / len(percentile_ranks) - 0.5)
        <= 1.5 / len(percentile_ranks) ** 0.5
    )
    assert_rows_equal(
        lines.draw_stratified_sample(
            Tables(spark, data_dir).facts().repartition(7, "data")
        ),
        sample,
    )
