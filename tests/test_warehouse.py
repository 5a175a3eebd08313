"""Tests for loading and publishing the registry, fact and summary tables."""

import re
from decimal import Decimal

import pytest

from balancete.plans import queries, warehouse
from balancete.plans.warehouse import FACT_TABLE, REGISTRY_TABLE, SUMMARY_TABLE
from balancete.schemas import FACT
from tests.support.builders import make_insurer, make_registry_df, make_tax_id
from tests.support.compare import (
    STATEMENTS,
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
)
from tests.support.outputs import local_path, stopped_before_publishing


def make_summary_df(spark, *rows):
    typed_rows = [
        (name, uf, Decimal(amount), Decimal(1), None) for name, uf, amount in rows
    ]
    return spark.createDataFrame(typed_rows, warehouse.STAGING_SCHEMAS[SUMMARY_TABLE])


@pytest.mark.parametrize(
    ("load", "statement"),
    [
        (queries.load_registry_table, "stored_registry_rows"),
        (queries.load_expense_table, "stored_fact_rows"),
        (queries.load_summary_table, "stored_summary_rows"),
    ],
)
def test_stored_rows_match_sql_and_have_unique_positive_ids(
    spark, odd_dir, load, statement
):
    stored = load(spark, odd_dir)
    assert_matches_sql(stored.drop("id"), odd_dir, STATEMENTS[statement])
    ids = [row.id for row in stored.select("id").collect()]
    assert len(set(ids)) == len(ids) and min(ids) > 0


def test_rejected_rows_are_quarantined_with_violated_constraint(spark, store):
    registry = make_registry_df(
        spark,
        make_insurer("1", name=None),
        make_insurer("1", cnpj=make_tax_id(11), uf="SP "),
        make_insurer("2"),
        make_insurer("2", cnpj=make_tax_id(22)),
        make_insurer("3", cnpj="-"),
        make_insurer(None, cnpj=make_tax_id(4)),
    )
    summary = make_summary_df(
        spark, ("𝔸" * 150, "SP", "9999999999999.99"), ("B", "SP", "-1e13")
    )
    published = warehouse.publish(
        store, {REGISTRY_TABLE: registry, SUMMARY_TABLE: summary}
    )

    assert_rows_equal(
        spark.sql("SELECT reg_op, razao_social FROM dados_cadastrais"),
        [("1", "SEM NOME")],
    )
    violations = [
        ("1", "length:uf"),
        *[("2", "unique:reg_op")] * 2,
        ("3", "required:cnpj"),
        (None, "required:reg_op"),
    ]
    assert_rows_equal(
        spark.sql("SELECT reg_op, broken_rule FROM dados_cadastrais_refused"),
        violations,
    )
    out_of_range = spark.sql(
        "SELECT total_despesas, broken_rule FROM despesas_agregadas_refused"
    )
    assert out_of_range.collect() == [(Decimal("-1e13"), "range:total_despesas")]
    expected = [
        (REGISTRY_TABLE, 6, 1, 5, None),
        (SUMMARY_TABLE, 2, 1, 1, Decimal("9999999999999.99")),
    ]
    assert_rows_equal(published.read(warehouse.CONTROL_TOTALS), expected)


def test_interrupted_publish_preserves_previous_tables_and_cleans_up_staging(
    spark, store
):
    def publish(name: str) -> None:
        registry = make_registry_df(spark, make_insurer(name=name))
        summary = make_summary_df(spark, (name, "SP", 1))
        sources = {REGISTRY_TABLE: registry, SUMMARY_TABLE: summary}
        warehouse.publish(store, sources)

    def read_stored_names() -> list[str]:
        from_store, from_catalog = (
            [
                row.razao_social
                for table in (REGISTRY_TABLE, SUMMARY_TABLE)
                for row in read(table).collect()
            ]
            for read in (store.read, spark.newSession().table)
        )
        assert from_catalog == from_store
        return from_store

    publish("OLD")
    with stopped_before_publishing(2):
        publish("NEW")
    assert read_stored_names() == ["OLD", "OLD"]
    publish("NEW")
    assert read_stored_names() == ["NEW", "NEW"]
    assert sorted(path.name for path in local_path(store.root.uri).iterdir()) == [
        "data",
        "manifests",
    ]


def test_new_session_reads_all_three_tables_with_partition_pruning(spark, odd_dir):
    queries.publish_warehouse(spark, odd_dir)
    session = spark.newSession()
    assert_matches_sql(
        warehouse.compare_tables(session), odd_dir, STATEMENTS["query_published_tables"]
    )
    assert_matches_sql(
        session.table(FACT_TABLE).drop("id"), odd_dir, STATEMENTS["stored_fact_rows"]
    )
    plan = get_physical_plan(
        session.sql(f"SELECT uf FROM {FACT_TABLE} WHERE ano = '2024'")
    )
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<uf:string>" in plan
    assert re.search(r"PartitionFilters: \[[^\]]*\(ano#\d+ = 2024\)", plan)


def test_type_mismatch_fails_load_and_preserves_input_file(store, tmp_path):
    export_path = tmp_path / "facts.csv"
    export_path.write_text(";".join(FACT.names) + "\n;1;41;x;1,5" + ";" * 25 + "\n")
    with pytest.raises(Exception, match="Unreadable vl_saldo_inicial: 1,5"):
        warehouse.publish_files(store, {FACT_TABLE: str(export_path)})
    assert store.version() == 0 and export_path.exists()
