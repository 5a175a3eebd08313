"""Entry points that run the reports on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from balancete.reports import (
    claims,
    clipping,
    growth,
    quarters,
    sketches,
    states,
    windows,
)
from balancete.sinks.store import create_scratch_store
from balancete.sources.tables import Tables


def _quarterly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarters.compute_quarterly_totals(
        Tables(spark, data_dir).fact_subtotals(["razao_social"])
    )


def _subtotals_by_name_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).fact_subtotals(["razao_social", "uf"])


def top_growth_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five insurers by expense growth from their first quarter to their last."""
    return growth.top_growth(_quarterly_totals(spark, data_dir))


def top_states_by_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by total expenses, with the mean per insurer in each."""
    return states.top_states(_subtotals_by_name_and_state(spark, data_dir))


def count_insurers_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the insurers whose expenses exceeded the quarter's mean in two or more quarters."""
    return quarters.count_above_mean(insurer_quarter_totals(spark, data_dir))


def insurer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the growth report's underlying data: each named insurer's first and last quarter."""
    return growth.compute_first_to_last_growth(
        _quarterly_totals(spark, data_dir).dropna(subset="razao_social"),
        ["razao_social"],
    )


def insurer_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state report's underlying data: total expenses per insurer and state."""
    return states.insurer_state_totals(_subtotals_by_name_and_state(spark, data_dir))


def insurer_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insurer's quarterly total along with the quarter's mean."""
    return quarters.compare_to_quarter_mean(_quarterly_totals(spark, data_dir))


def above_mean_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insurers above the mean in two or more quarters, with their longest streak."""
    return quarters.above_mean_streaks(insurer_quarter_totals(spark, data_dir))


def expense_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter-over-quarter and year-over-year changes and running totals per insurer."""
    return quarters.compute_trends(_quarterly_totals(spark, data_dir))


def yearly_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insurer's yearly expenses with quarters pivoted into columns."""
    return quarters.pivot_by_quarter(_subtotals_by_name_and_state(spark, data_dir))


def clipped_quarter_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's mean after removing outliers by sigma clipping."""
    return clipping.compute_clipped_means(_quarterly_totals(spark, data_dir))


def growth_across_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growth per tax ID, including lines filed under its earlier registration numbers."""
    tables = Tables(spark, data_dir)
    return growth.growth_by_tax_id(tables.ledger(), tables.insurer_registry())


def rolling_window_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three headline reports for every rolling three-quarter window."""
    return windows.build_rolling_reports(_subtotals_by_name_and_state(spark, data_dir))


def trusted_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states with and without the rows flagged by data quality checks."""
    facts = Tables(spark, data_dir).fact_subtotals(
        ["razao_social", "uf", "cnpj_invalido"], by=["valor_suspeito"]
    )
    return states.compare_state_rankings(facts)


def top_insurers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five insurers by expenses per state and quarter."""
    return states.top_insurers(_subtotals_by_name_and_state(spark, data_dir))


def state_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Herfindahl index, Gini coefficient and related metrics per state and quarter."""
    return states.compute_concentration(_subtotals_by_name_and_state(spark, data_dir))


def expense_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of state, insurer type and quarter."""
    return states.cube(
        Tables(spark, data_dir).fact_subtotals(["razao_social", "modalidade", "uf"])
    )


def claims_expense_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insurer's quarterly claims expenses and their share of its total expenses."""
    return claims.claims_by_insurer(Tables(spark, data_dir).ledger())


def approx_expense_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of line expenses per state and quarter, for setting review thresholds."""
    return sketches.compute_expense_quantiles(Tables(spark, data_dir).facts(["uf"]))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct insurers and accounts per quarter, per year and overall from persisted sketches."""
    quarterly_sketches = sketches.build_coverage_sketches(
        Tables(spark, data_dir).ledger()
    )
    return sketches.estimate_coverage(
        create_scratch_store(spark).save("coverage_sketches", quarterly_sketches)
    )


def frequent_ledger_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registration numbers, accounts and descriptions that occur in at least 1% of raw lines."""
    return sketches.find_frequent_values(Tables(spark, data_dir).ledger_lines())
