"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest

from balancete.functions.periods import Quarter, is_under_quarter_folders
from balancete.plans import fact_history
from balancete.reports import queries as reports
from balancete.sources.tables import Tables
from tests.support.compare import get_physical_plan


@pytest.fixture
def tables(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    yield Tables(spark, small_dir)
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_facts_plan_has_no_shuffle_or_python_udf(tables):
    plan = get_physical_plan(tables.facts())
    assert not re.search(r"Exchange \w+partitioning|Python|Arrow|Pandas", plan)


def test_each_balance_is_parsed_once(tables):
    assert get_physical_plan(tables.ledger()).count("regexp_extract(") == 2


def test_reports_prune_ledger_columns_and_aggregate_before_registry_join(spark, tables):
    plan = get_physical_plan(reports.top_states_by_expense(spark, tables.data_dir))
    assert (
        "struct<file_path:string,reg_ans:string,vl_saldo_inicial:string,vl_saldo_final:string>"
        in plan
    )
    assert (
        plan.index("TakeOrderedAndProject")
        < plan.index("LeftOuter")
        < plan.index("HashAggregate(keys=[reg_ans")
    )


def test_registry_is_partially_deduplicated_before_shuffle(tables):
    plan = get_physical_plan(tables.registry())
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "row_number(), 1, Partial"
    )


def test_backfill_quarter_filter_is_pushed_down_to_scan(tables):
    plan = get_physical_plan(
        tables.facts().where(is_under_quarter_folders([Quarter("2024", "1T")]))
    )
    assert "StringStartsWith(file_path,Trimestres/2024/1T/)" in plan


def test_lookup_uses_partition_pruning_and_predicate_pushdown(tables, store):
    stored_df = fact_history.load(store, tables.facts())
    plan = get_physical_plan(
        fact_history.lookup_facts(
            stored_df, ano="2024", trimestre="1T", reg_ans="699001"
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*\(ano#\d+ = 2024\), \(trimestre#\d+ = 1T\)", plan
    )
    assert "EqualTo(reg_ans,699001)" in plan
