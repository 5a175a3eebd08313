"""End-to-end tests of the quarterly pipeline, from landing directory to exports, using the worked example."""

from decimal import Decimal

import pytest

from balancete.distributed.scratch import new_scratch_path
from balancete.plans import delivery, exports, intake, quarterly
from balancete.schemas import FACT, LEDGER_COLUMNS
from tests.support import plain_files
from tests.support import worked_example as example
from tests.support.builders import (
    CLAIMS_DESCRIPTION,
    LEDGER_CSV_HEADER,
    make_insurer,
    line,
    make_lines_df,
    make_registry_df,
    write_tree,
)
from tests.support.compare import STATEMENTS, assert_rows_equal, run_sql
from tests.support.outputs import read_export, local_path, stopped_before_publishing


@pytest.fixture
def run(spark, tmp_path, store):
    def run_pipeline(files: dict, registry_rows: list[dict] = example.REGISTRY):
        landing_dir = write_tree(tmp_path / "landing", files)
        return quarterly.run(
            spark, landing_dir, make_registry_df(spark, *registry_rows), store.root.uri
        )

    return run_pipeline


def test_exports_match_worked_example(run, store):
    assert_rows_equal(
        run(example.build_landing_tree("csv", "csv", "csv")), example.EXPECTED_SUMMARY
    )

    facts = read_export(store.latest(), exports.FACT_EXPORT)
    assert (len(facts), list(facts[0])) == (13, FACT.names)
    assert sum(Decimal(fact["valor_despesas"]) for fact in facts) == Decimal("7790.50")
    assert [
        sum(fact[flag] == "true" for fact in facts)
        for flag in ("valor_suspeito", "cnpj_invalido")
    ] == [1, 5]
    assert [
        ";".join(row.values())
        for row in read_export(store.latest(), exports.SUMMARY_EXPORT)
    ] == [
        "ALFA;SP;3700.50;925.12;537.52",
        "BETA;RJ;1000.00;333.33;152.75",
        "GAMA;SP;600.00;300.00;565.69",
        "DELTA NOVA;MG;80.00;80.00;",
    ]


def test_resumes_interrupted_run_and_skips_completed_run(run, store):
    with stopped_before_publishing(1):
        run(example.build_landing_tree("zip", "xlsx", "txt"))
    with stopped_before_publishing(2):
        run({})
    ledger_folders = store.latest().folders(quarterly.LEDGER)
    for _ in range(2):
        assert_rows_equal(run({}), example.EXPECTED_SUMMARY)
        assert store.version() == 2
    assert len(read_export(store.latest(), exports.FACT_EXPORT)) == 13

    assert (
        run({}, [*example.REGISTRY, make_insurer("999999", "ZETA")]).count()
        == len(example.EXPECTED_SUMMARY) + 1
    )
    assert store.latest().folders(quarterly.LEDGER) == ledger_folders


def test_new_quarter_evicts_oldest_even_if_its_files_are_rejected(run, store, tmp_path):
    run(example.build_landing_tree("csv", "csv", "csv"))
    rejected_path = "Trimestres/2025/3T/a.csv"
    run({rejected_path: f"{LEDGER_CSV_HEADER}\n;100001;461;Outras;1;0"})
    assert_rows_equal(
        store.read(quarterly.LEDGER).select("ano", "trimestre").distinct(),
        [("2025", "1T"), ("2025", "2T")],
    )
    assert_rows_equal(
        store.read(intake.FILES).where("status = 'rejected'").select("file_path"),
        [(rejected_path,)],
    )
    assert (tmp_path / "landing" / rejected_path).exists()


def test_raises_and_publishes_nothing_without_ledger_files(run, store):
    with pytest.raises(FileNotFoundError, match="holds no ledger file"):
        run({"2025/1T/a.csv": LEDGER_CSV_HEADER})
    assert store.version() == 0


def test_summary_matches_sql_over_reference_parser_output(
    spark, data_dir, tmp_path, store
):
    tables_dir = plain_files.write_delivery_tables(data_dir, tmp_path, n_quarters=3)
    landing_dir = write_tree(
        tmp_path / "landing", plain_files.read_landing_files(data_dir)
    )
    registry_df = spark.read.parquet(f"{data_dir}/insurer_registry.parquet")
    summary_df = quarterly.run(spark, landing_dir, registry_df, store.root.uri)
    assert_rows_equal(
        summary_df.drop("n_rows"), run_sql(tables_dir, STATEMENTS["summarize_expenses"])
    )
    assert store.read(exports.INVALID_LINES).count() == len(
        run_sql(tables_dir, STATEMENTS["quarantined_ledger_lines"])
    )


def test_export_ledger_writes_valid_lines_and_quarantines_invalid_lines(spark, store):
    exports.export_ledger(
        make_lines_df(spark, line("01", "1.000,5"), line("2", "n/d")), store
    )
    expected_values = "2024-01-01;01;41;despesas com eventos / sinistros;1000.50;0.00;1000.50;false;2024;1T".split(
        ";"
    )
    assert read_export(store.latest(), exports.LEDGER_EXPORT) == [
        dict(zip(LEDGER_COLUMNS, expected_values))
    ]
    assert_rows_equal(
        store.read(exports.INVALID_LINES).select("vl_saldo_inicial", "problem"),
        [("n/d", "bad_opening")],
    )


def test_export_ledger_scans_raw_lines_twice(spark, store):
    lines_df = make_lines_df(spark, line("1"), line("2", "n/d"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        exports.export_ledger(
            lines_df.mapInArrow(count_rows, lines_df.schema), store
        ).count()
        == 1
    )
    assert rows_read.value == 2 * lines_df.count()


def test_run_cleans_up_scratch_data_and_ignores_changes_to_older_quarters(
    spark, run, store
):
    scratch_dir = local_path(new_scratch_path(spark, "any")).parent
    paths_before = set(scratch_dir.iterdir())
    run(
        example.build_landing_tree("csv", "zip", "csv")
        | {
            "Trimestres/2025/2T/b.csv": f"{LEDGER_CSV_HEADER}\n;1;4;{CLAIMS_DESCRIPTION};x\n;;;;;;7"
        }
    )
    assert set(scratch_dir.iterdir()) <= paths_before
    assert_rows_equal(
        store.read(intake.OVERLONG_RECORDS).select("overlong_record"), [(";;;;;;7",)]
    )
    assert_rows_equal(
        store.read(exports.INVALID_LINES).select("vl_saldo_inicial"), [("x",)]
    )
    run({"Trimestres/2020/1T/old.csv": LEDGER_CSV_HEADER})
    assert store.version() == 2


def test_end_to_end_run_builds_reports_using_registry_from_landing_dir(
    spark, tmp_path, store
):
    header, *records = example.build_registry_csv().splitlines()
    registry_files = {
        "Trimestres/Relatorio_cadop.csv": "\n".join([header, *records[:2]]),
        "Trimestres/Relatorio_cadop_01.csv": "\n".join(
            [header.lower(), *records[2:], ";" * 20]
        ),
        "Trimestres/Relatorio_cadop_02.csv": "",
        "Trimestres/relatorio_cadop.csv": f"{header}\n999999;1;IGNORED",
    }
    landing_dir = write_tree(
        tmp_path / "landing",
        example.build_landing_tree("zip", "txt", "csv") | registry_files,
    )
    with stopped_before_publishing(4):
        delivery.run_end_to_end(spark, landing_dir, store.root.uri)
    row_counts = {
        "dados_cadastrais": 5,
        "consolidado_despesas": 13,
        "despesas_agregadas": 4,
    }
    reports = {
        "growth": example.EXPECTED_GROWTH,
        "states": [state[:2] for state in example.EXPECTED_STATE_TOTALS],
        "above_mean": [(None, example.EXPECTED_N_ABOVE_MEAN)],
        "stored": row_counts.items(),
        "refused": dict.fromkeys(row_counts, 0).items(),
    }
    expected = [
        (name, position, row[0], float(row[1]))
        for name in reports
        for position, row in enumerate(reports[name], 1)
    ]
    for _ in range(2):
        assert_rows_equal(
            delivery.run_end_to_end(spark, landing_dir, store.root.uri), expected
        )
        assert store.version() == 4
    assert store.read(quarterly.OVERLONG_REGISTRY_RECORDS).count() == 1


def test_missing_registry_is_logged(spark, tmp_path, store, caplog):
    landing_dir = write_tree(
        tmp_path / "landing", example.build_landing_tree("csv", "csv", "csv")
    )
    assert quarterly.run(spark, landing_dir, None, store.root.uri).isEmpty()
    assert "no readable registry" in caplog.text
