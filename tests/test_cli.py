"""End-to-end tests for the CLI commands."""

import pytest

from balancete import cli
from balancete.plans import warehouse
from balancete.reports import growth, quarters, states
from balancete.sinks.store import Store
from tests.support import odd_tables
from tests.support import worked_example as example
from tests.support.builders import line, write_tree


@pytest.fixture
def command(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


@pytest.fixture
def landing_dir(tmp_path) -> str:
    tree = example.build_landing_tree("txt", "zip", "xlsx") | {
        "registry.csv": example.build_registry_csv()
    }
    return write_tree(tmp_path / "landing", tree | {"Trimestres/2025/2T/cut.zip": "PK"})


def test_end_to_end_from_landing_folder_to_reports(
    spark, command, landing_dir, tmp_path
):
    registry_path = f"{landing_dir}/registry.csv"
    output_dir = tmp_path / "out"
    warehouse_dir = tmp_path / "warehouse"
    command("run", landing_dir, registry_path, output_dir)
    command("publish", output_dir, registry_path, warehouse_dir)
    assert "2150.25" in command("report", warehouse_dir)
    assert "7790.50" in command(
        "sql", warehouse_dir, "SELECT sum(valor_despesas) FROM consolidado_despesas"
    )

    facts_df = Store(spark, warehouse_dir).read(warehouse.FACT_TABLE)
    totals_df = quarters.compute_quarterly_totals(facts_df)
    assert growth.top_growth(totals_df).collect() == example.EXPECTED_GROWTH
    assert states.top_states(facts_df).collect() == example.EXPECTED_STATE_TOTALS
    assert quarters.count_above_mean(
        quarters.compare_to_quarter_mean(totals_df)
    ).collect() == [(example.EXPECTED_N_ABOVE_MEAN,)]


def test_unpack_and_ingest_commands(command, landing_dir, tmp_path):
    assert "cut.zip" in command(
        "unpack", landing_dir, tmp_path / "unpacked", tmp_path / "report"
    )
    assert (tmp_path / "unpacked/Trimestres/2025/1T/member.csv").exists()
    command("ingest", landing_dir, tmp_path / "out")
    assert "7790.50" in command(
        "sql", tmp_path / "out", "SELECT sum(valor_despesas) FROM ledger"
    )


def test_plan_query_and_unused_commands(command, odd_dir, tmp_path):
    assert "Trimestres/2015/4T/4T.zip" in command("plan", odd_dir, tmp_path)
    assert "wrong_length" in command("query", odd_dir, tmp_path, "validate_tax_ids")
    assert command("unused", tmp_path) == ""
    assert "4T.zip" not in command("plan", odd_dir, tmp_path, "--quarters", 1)
    assert len(command("unused", tmp_path).splitlines()) == 1


def test_backfill_command(command, tmp_path):
    data_dir = odd_tables.write(
        tmp_path, {"ledger_lines": [line(), line(quarter="2023/4T")]}
    )
    assert "2023 4T, 2024 1T" in command("backfill", data_dir, tmp_path / "out")
    assert "nothing" in command("backfill", data_dir, tmp_path / "out")


def test_missing_table_exits_with_clear_error_message(command, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        command("report", tmp_path)
    assert "No table consolidado_despesas has been published" in capsys.readouterr().err


def test_sql_command_prints_or_writes_full_result(spark, command, tmp_path):
    Store(spark, tmp_path / "out").save("numbers", spark.range(50))
    statement = "SELECT * FROM numbers ORDER BY id"
    assert command("sql", tmp_path / "out", statement).split() == [
        "id",
        *map(str, range(50)),
    ]
    command("sql", tmp_path / "out", statement, "--parquet", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 50
