"""Check that each query with a reference SQL statement matches DuckDB's result, including column types."""

import pytest

from balancete.catalog import QUERIES
from tests.support.compare import STATEMENTS, assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_rows(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "enrich_expenses",
        "summarize_expenses",
        "top_growth_insurers",
        "top_states_by_expense",
        "above_mean_streaks",
    ],
)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_matches_sql(QUERIES[name](spark, small_dir), small_dir, STATEMENTS[name])


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "enrich_expenses",
        "enrich_as_of_quarter",
        "refiling_impact",
        "repeated_ledger_lines",
        "state_concentration",
        "trusted_state_ranking",
        "latest_landing_files",
    ],
)
def test_matches_sql_without_broadcast_joins(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "count_insurers_above_mean",
        "registry_constraint_violations",
        "publish_warehouse",
        "lookup_expenses",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), empty_dir, STATEMENTS[name])
