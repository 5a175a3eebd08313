"""Idempotency and failure recovery tests for backfills, refreshes, corrected filings and registry upserts."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from balancete.operators import enrichment, ledger, registry
from balancete.plans import corrections, fact_history, queries, registry_updates
from balancete.plans.fact_history import FACTS
from balancete.schemas import LEDGER_LINES
from balancete.sources.tables import Tables
from tests.support import plain_files
from tests.support.builders import (
    make_insurer,
    line,
    make_lines_df,
    refiled,
    make_refilings_df,
    make_registry_df,
    make_tax_id,
)
from tests.support.compare import (
    STATEMENTS,
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
)
from tests.support.outputs import count_rows_written, stopped_before_publishing


def make_facts_df(spark, *lines):
    insurers_df = enrichment.select_insurer_details(
        registry.clean_registry(make_registry_df(spark, make_insurer()))
    )
    return enrichment.enrich(
        ledger.consolidate(make_lines_df(spark, *lines)), insurers_df
    )


def test_interrupted_backfill_reprocesses_only_unfinished_quarters(
    spark, odd_dir, store
):
    tables = Tables(spark, odd_dir)

    def backfill() -> list:
        return fact_history.backfill(store, tables.ledger_lines(), tables.registry())

    with stopped_before_publishing(6):
        backfill()
    committed_files = set(store.read(FACTS).inputFiles())
    assert backfill() == [("2024", "2T")]
    assert backfill() == []
    stored_df = store.read(FACTS)
    assert committed_files < set(stored_df.inputFiles())
    assert_matches_sql(stored_df.drop("id"), odd_dir, STATEMENTS["enrich_expenses"])
    assert stored_df.select("id").distinct().count() == stored_df.count()


def test_task_retries_do_not_lose_or_duplicate_rows_or_ids(spark, odd_dir, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    tables = Tables(spark, odd_dir)
    lines_df = (
        tables.ledger_lines()
        .repartition(3, "line_no")
        .mapInArrow(fail_on_first_attempt, LEDGER_LINES)
    )
    stored_df = fact_history.load(
        store, enrichment.enrich(ledger.consolidate(lines_df), tables.insurers())
    )
    assert_matches_sql(stored_df.drop("id"), odd_dir, STATEMENTS["enrich_expenses"])
    assert stored_df.select("id").distinct().count() == stored_df.count()


def test_load_modes_match_reference_sql(spark, odd_dir, tmp_path):
    stored_rows = run_sql(odd_dir, STATEMENTS["enrich_expenses"])
    incoming_rows = run_sql(
        plain_files.write_delivery_tables(odd_dir, tmp_path, 3),
        STATEMENTS["enrich_expenses"],
    )
    overwritten_quarters = {(row["ano"], row["trimestre"]) for row in incoming_rows}
    retained_rows = [
        row
        for row in stored_rows
        if (row["ano"], row["trimestre"]) not in overwritten_quarters
    ]
    n_rows, totals = Counter(), Counter()
    for mode, rows in {
        "skip": stored_rows,
        "append": stored_rows + incoming_rows,
        "overwrite": retained_rows + incoming_rows,
    }.items():
        for row in rows:
            n_rows[mode, row["ano"], row["trimestre"]] += 1
            totals[mode, row["ano"], row["trimestre"]] += row["valor_despesas"]
    assert overwritten_quarters
    assert_rows_equal(
        queries.refresh_loaded_quarters(spark, odd_dir),
        [(*key, n_rows[key], totals[key]) for key in n_rows],
    )


def test_skip_loads_only_if_table_is_missing_and_overwrite_is_idempotent(spark, store):
    first_df = make_facts_df(spark, line("1"))
    second_df = make_facts_df(spark, line("2"))
    for facts_df, mode, expected in [
        (first_df, "skip", "1"),
        (second_df, "skip", "1"),
        *[(second_df, "overwrite", "2")] * 2,
    ]:
        assert fact_history.load(store, facts_df, mode).select("reg_ans").collect() == [
            (expected,)
        ]
    with pytest.raises(ValueError, match="mode"):
        fact_history.load(store, first_df, "merge")


def test_defaults_apply_only_to_missing_flag_columns(spark, store):
    facts_df = make_facts_df(spark, line("unknown", "-1"))
    fact_history.load(store, facts_df)
    batch_df = facts_df.drop("valor_suspeito").withColumn(
        "cnpj_invalido", F.lit(None).cast("boolean")
    )
    stored_df = fact_history.load(
        store, batch_df.select(*sorted(batch_df.columns)), "append"
    )
    assert stored_df.orderBy("id").select(
        "valor_suspeito", "cnpj_invalido"
    ).collect() == [(True, True), (False, None)]
    assert fact_history.compute_id_control_totals(stored_df).collect() == [
        ("2024", "1T", 2, 2, 1, 1, Decimal(-2))
    ]
    with pytest.raises(ValueError, match="reg_ans"):
        fact_history.load(store, facts_df.drop("reg_ans"), "append")


@pytest.mark.parametrize("step", [1, -1], ids=["in order", "reversed"])
def test_corrections_handle_split_out_of_order_and_duplicate_filings(
    spark, store, step
):
    lines_df = make_lines_df(
        spark,
        line("1", "1"),
        line("2", "2"),
        line("1", "4", "2023/4T"),
        line(None, "8"),
    )
    ledger_df = ledger.consolidate(lines_df)
    registry_df = registry.clean_registry(
        make_registry_df(
            spark,
            make_insurer("1", "A"),
            make_insurer("2", "B"),
            make_insurer("3", "C"),
        )
    )
    early_batch = [
        refiled(9, 1, "1", "100"),
        refiled(5, 1, "1", "16", day=2),
        refiled(6, 1, "2", "200"),
        refiled(3, 1, ""),
    ]
    late_batch = [
        early_batch[1],
        refiled(5, 2, "1", "32", day=2),
        refiled(7, 1, "2", "n/d"),
        refiled(8, 1, "3", "64"),
    ]
    corrections.initialize_ledger(store, ledger_df)
    corrections.initialize_summary(store, ledger_df, registry_df)
    for batch in [early_batch, late_batch][::step]:
        merged_df = corrections.merge_into_ledger(
            store, make_refilings_df(spark, *batch)
        )
        corrections.update_summary(store, make_refilings_df(spark, *batch), registry_df)
    summary_df = corrections.read_summary(store)

    expected = [
        (None, "1", 4),
        (None, None, 8),
        (5, "1", 16),
        (5, "1", 32),
        (8, "3", 64),
    ]
    assert_rows_equal(
        merged_df.select("filing_id", "reg_ans", F.col("valor_despesas").cast("int")),
        expected,
    )
    assert_rows_equal(
        store.read(corrections.INVALID_LINES).select("filing_id", "problem"),
        [(7, "bad_opening")],
    )
    totals_df = summary_df.select(
        "razao_social", F.col("total_despesas").cast("int"), "n_rows"
    )
    assert_rows_equal(totals_df, [("A", 52, 3), ("C", 64, 1)])
    corrections.update_summary(
        store, make_refilings_df(spark, *early_batch), registry_df
    )
    assert_rows_equal(corrections.read_summary(store), summary_df)
    assert_rows_equal(
        corrections.merge_into_ledger(store, make_refilings_df(spark, *early_batch)),
        merged_df,
    )


def test_single_correction_rewrites_only_affected_summary_buckets(spark, store):
    insurer_ids = [str(i) for i in range(2000)]
    registry_df = registry.clean_registry(
        make_registry_df(
            spark, *(make_insurer(insurer_id, insurer_id) for insurer_id in insurer_ids)
        )
    )
    corrections.initialize_summary(
        store,
        ledger.consolidate(make_lines_df(spark, *map(line, insurer_ids))),
        registry_df,
    )
    corrections.update_summary(
        store, make_refilings_df(spark, refiled(1, 1, "7", "5")), registry_df
    )
    assert (
        count_rows_written(store)
        < 1.25 * 2 * len(insurer_ids) / store.latest().notes["n_buckets"]
    )
    totals_df = corrections.read_summary(store).select(
        "razao_social", F.col("total_despesas").cast("int")
    )
    assert dict(totals_df.collect()) == dict.fromkeys(insurer_ids, 1) | {"7": 5}


def test_reenrich_applies_registry_changes_exactly_once(spark, store):
    lines = [
        line("1"),
        line("1"),
        line("2"),
        line("3"),
        line(None),
        line("4", quarter="2023/4T"),
    ]
    ledger_df = ledger.consolidate(make_lines_df(spark, *lines))
    old_registry_df = registry.clean_registry(
        make_registry_df(spark, make_insurer("1"), make_insurer("2"), make_insurer("4"))
    )
    new_registry_df = registry.clean_registry(
        make_registry_df(
            spark,
            make_insurer("1", "NOVA"),
            make_insurer("1", cnpj=make_tax_id(9)),
            make_insurer("4"),
        )
    )
    before_df = fact_history.load(
        store,
        enrichment.enrich(
            ledger_df, enrichment.select_insurer_details(old_registry_df)
        ),
    )
    with stopped_before_publishing(2):
        fact_history.reenrich(store, new_registry_df)
    assert_rows_equal(store.read(FACTS), before_df)

    changes_df = fact_history.reenrich(store, new_registry_df).select(
        "line_no", "outcome", "old_name", "new_name"
    )
    first_insurer_changes = [
        (line_no, *change)
        for line_no in (1, 2)
        for change in [("updated", "ALFA", "NOVA"), ("inserted", None, "ALFA")]
    ]
    assert_rows_equal(
        changes_df,
        [
            *first_insurer_changes,
            (3, "deleted", "ALFA", None),
            (3, "inserted", None, None),
        ],
    )
    after_df = store.read(FACTS)
    assert_rows_equal(
        after_df.drop("id"),
        enrichment.enrich(
            ledger_df, enrichment.select_insurer_details(new_registry_df)
        ),
    )
    assert (
        after_df.select("id").distinct().count() == 8
        and after_df.join(before_df, ["id", "line_no", "cnpj"]).count() == 5
    )
    assert any(
        "ano=2023" in file
        for file in set(before_df.inputFiles()) & set(after_df.inputFiles())
    )
    assert fact_history.reenrich(store, new_registry_df).isEmpty()


def test_registry_upsert_is_idempotent(spark, store):
    def upsert(*rows: dict) -> list:
        merged_df = registry_updates.upsert(store, make_registry_df(spark, *rows))
        return (
            merged_df.orderBy("reg_op").select("uf", "outcome", "n_changed").collect()
        )

    upsert(make_insurer("1"), make_insurer("2"))
    incoming_rows = [make_insurer("2", "BETA", None), make_insurer("3")]
    with stopped_before_publishing(2):
        upsert(*incoming_rows)
    assert upsert(*incoming_rows) == [
        ("SP", "absent", None),
        (None, "updated", 2),
        ("SP", "inserted", None),
    ]
    assert upsert(*incoming_rows) == [
        ("SP", "absent", None),
        (None, "unchanged", 0),
        ("SP", "unchanged", 0),
    ]
