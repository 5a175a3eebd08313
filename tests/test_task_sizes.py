"""Tests for output size, shuffles and per-task row counts in the large jobs."""

import gzip
import random
import re
from collections import Counter
from contextlib import contextmanager
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from balancete.audits import queries as audits
from balancete.distributed.joins import BROADCAST_LIMIT_SETTING
from balancete.distributed.neighbours import find_nearest_neighbours
from balancete.distributed.sizing import ROWS_PER_TASK_SETTING
from balancete.operators import enrichment
from balancete.operators.queries import enrich_as_of_quarter
from balancete.plans import fact_history, queries, warehouse
from balancete.plans.warehouse import FACT_TABLE
from balancete.sources.tables import Tables
from tests.support import odd_tables
from tests.support.builders import make_insurer, line
from tests.support.compare import (
    STATEMENTS,
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
)
from tests.support.outputs import local_path

N_LINES = 6000
ROWS_PER_TASK = 400
QUARTERS = ["2024/1T", "2024/2T", "2024/3T", "2024/4T"]


@contextmanager
def settings(spark, values: dict):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory) -> str:
    """Write 300 synthetic insurers with five lines in each of four quarters, sorted by quarter in small row groups."""
    insurer_ids = [str(insurer_id) for insurer_id in range(1, 301)]
    lines = [
        line(insurer_id, quarter=quarter)
        for quarter in QUARTERS
        for insurer_id in insurer_ids
        for _ in range(5)
    ]
    insurers = [
        make_insurer(insurer_id, f"SAUDE {insurer_id}") for insurer_id in insurer_ids
    ]
    snapshots = [insurer | {"downloaded_on": date(2024, 1, 1)} for insurer in insurers]
    tables = {
        "ledger_lines": lines,
        "insurer_registry": insurers,
        "registry_snapshots": snapshots,
    }
    data_dir = odd_tables.write(tmp_path_factory.mktemp("even"), tables)
    path = f"{data_dir}/ledger_lines.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=100)
    return data_dir


@pytest.fixture(scope="module")
def deep_dir(tmp_path_factory) -> str:
    """Write skewed synthetic data: one large filing, one hot account, skipped hierarchy levels and invalid lines."""
    rng = random.Random(0)

    def make_random_line(insurer_id: str) -> dict:
        code = "".join(rng.choices("14é", k=rng.randint(1, 8)))
        return line(
            insurer_id, rng.choice(["0", "0", "1", "-1", "n/d"]), cd_conta_contabil=code
        )

    lines = [
        make_random_line(key)
        for key in ["1"] * 2000 + [str(i % 50) for i in range(1000)]
    ] + [line("1")] * 1000
    return odd_tables.write(tmp_path_factory.mktemp("deep"), {"ledger_lines": lines})


@pytest.fixture
def staged(monkeypatch) -> dict[str, list[bytes]]:
    """Capture the contents of each table's staging files when they are read back."""
    files_by_table = {}
    read_export = warehouse.read_export

    def capture_and_read(spark, table, path):
        files_by_table[table] = [
            file.read_bytes() for file in local_path(path).glob("part-*")
        ]
        return read_export(spark, table, path)

    monkeypatch.setattr(warehouse, "read_export", capture_and_read)
    return files_by_table


@pytest.fixture
def small_tasks(spark):
    """Disable broadcasting and lower the rows-per-task target so the test tables need more tasks than cores."""
    with settings(
        spark, {ROWS_PER_TASK_SETTING: ROWS_PER_TASK, BROADCAST_LIMIT_SETTING: 0}
    ):
        yield


def get_compression_ratio(files: list[bytes]) -> float:
    return sum(len(gzip.decompress(file)) for file in files) / sum(map(len, files))


def count_rows_per_write_task(files) -> list[int]:
    """Return the number of rows each task wrote. File names start with the task number and job ID."""
    counts = Counter()
    for file in map(local_path, files):
        counts[file.name.partition(".")[0]] += pq.read_metadata(file).num_rows
    return list(counts.values())


def get_fixed_shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each shuffle that adaptive query execution cannot coalesce."""
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))
    ]


def test_fact_staging_files_are_compressed(spark, even_dir, staged):
    assert queries.load_expense_table(spark, even_dir).count() == N_LINES
    assert get_compression_ratio(staged[FACT_TABLE]) > 5


def test_staged_files_are_not_packed_into_few_tasks(spark, even_dir, store):
    facts = Tables(spark, even_dir).facts().repartition(20)
    task_sizes = count_rows_per_write_task(
        warehouse.publish(store, {FACT_TABLE: facts}).read(FACT_TABLE).inputFiles()
    )
    assert sum(task_sizes) == N_LINES and max(task_sizes) < 3 * N_LINES / 20


def test_query_published_tables_compresses_staging_files(spark, even_dir, staged):
    comparison = queries.query_published_tables(spark, even_dir).select(
        "n_registrations", "n_rows", "difference"
    )
    assert comparison.collect() == [(1, 20, 0)] * 300
    assert get_compression_ratio(staged[FACT_TABLE]) > 5


def test_publish_compresses_staging_files_for_all_three_tables(spark, even_dir, staged):
    totals = queries.publish_warehouse(spark, even_dir).select("n_offered", "n_stored")
    assert sorted(totals.collect()) == [(300, 300), (300, 300), (N_LINES, N_LINES)]
    assert len(staged) == 3 and all(
        get_compression_ratio(files) > 2 for files in staged.values()
    )


def test_nearest_neighbour_partition_count_scales_with_matches(spark):
    vectors = np.random.default_rng(0).random((400, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points = spark.createDataFrame(
        [(str(i), v) for i, v in enumerate(vectors.tolist())], ["id", "vector"]
    )
    nearest = np.argsort(-vectors @ vectors.T)[:, 1:4]
    with settings(spark, {ROWS_PER_TASK_SETTING: 200}):
        neighbours = find_nearest_neighbours(points, 3)
    assert get_fixed_shuffle_partition_counts(neighbours) == [8, 8]
    assert_rows_equal(
        neighbours.select("id", "neighbour"),
        [(str(i), str(j)) for i in range(400) for j in nearest[i]],
    )


@pytest.mark.usefixtures("small_tasks")
def test_as_of_join_limits_task_size(spark, even_dir):
    enriched = enrich_as_of_quarter(spark, even_dir)
    task_sizes = Counter(
        row.task
        for row in enriched.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(task_sizes.values()) < 2 * ROWS_PER_TASK
    assert_matches_sql(enriched, even_dir, STATEMENTS["enrich_as_of_quarter"])


@pytest.mark.parametrize("rows_per_task", [80, ROWS_PER_TASK])
def test_rollup_check_finds_parents_across_partitions_without_shuffling_prefixes(
    spark, deep_dir, rows_per_task
):
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        mismatches = audits.account_rollup_check(spark, deep_dir)
    assert not re.search(
        r"Exchange hashpartitioning\(.*prefix", get_physical_plan(mismatches)
    )
    assert_matches_sql(mismatches, deep_dir, STATEMENTS["account_rollup_check"])


@pytest.mark.parametrize("rows_per_task", [80, ROWS_PER_TASK])
def test_leaf_summary_finds_leaves_across_partitions_sized_by_row_count(
    spark, deep_dir, rows_per_task
):
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        summary = audits.leaf_expense_summary(spark, deep_dir)
    assert get_fixed_shuffle_partition_counts(summary) == [
        pytest.approx(4000 / rows_per_task, rel=0.35)
    ]
    assert_matches_sql(summary, deep_dir, STATEMENTS["leaf_expense_summary"])


@pytest.mark.usefixtures("small_tasks")
def test_lookup_sort_limits_task_size(spark, even_dir):
    results = queries.lookup_expenses(spark, even_dir)
    task_sizes = count_rows_per_write_task(results.inputFiles())
    assert sum(task_sizes) == N_LINES and max(task_sizes) < 2 * ROWS_PER_TASK
    assert sorted(row.n_rows for row in results.collect()) == [
        0,
        5,
        20,
        20,
        20,
        1500,
        N_LINES,
        N_LINES,
    ]


@pytest.mark.usefixtures("small_tasks")
def test_history_refresh_limits_write_task_size(spark, even_dir):
    totals = queries.refresh_loaded_quarters(spark, even_dir)
    assert max(count_rows_per_write_task(totals.inputFiles())) < 2 * ROWS_PER_TASK
    assert [row.n_rows for row in totals.collect()] == [1500] * len(QUARTERS) * len(
        fact_history.LOAD_MODES
    )


@pytest.mark.parametrize(
    "broadcast_limit", [1 << 20, 100], ids=["entries fit", "only their keys fit"]
)
def test_reenrich_limits_write_task_size(spark, even_dir, store, broadcast_limit):
    tables = Tables(spark, even_dir)
    fact_history.load(store, tables.facts().repartition(5))
    new_registry = tables.registry().replace("SAUDE 7", "NOVA", "razao_social")
    with settings(
        spark,
        {
            ROWS_PER_TASK_SETTING: ROWS_PER_TASK,
            BROADCAST_LIMIT_SETTING: broadcast_limit,
        },
    ):
        changes = fact_history.reenrich(store, new_registry)
    stored = store.read(fact_history.FACTS)
    assert max(count_rows_per_write_task(stored.inputFiles())) < 2 * ROWS_PER_TASK
    assert (
        changes.select("reg_ans", "outcome", "new_name").collect()
        == [("7", "updated", "NOVA")] * 20
    )
    assert_rows_equal(
        stored.drop("id"),
        enrichment.enrich(
            tables.ledger(), enrichment.select_insurer_details(new_registry)
        ),
    )


def test_backfill_parallelizes_each_quarter_across_cores(spark, even_dir, store):
    tables = Tables(spark, even_dir)
    with settings(spark, {"spark.sql.files.openCostInBytes": 1}):
        fact_history.backfill(store, tables.ledger_lines(), tables.registry())
    task_sizes = count_rows_per_write_task(store.read(fact_history.FACTS).inputFiles())
    assert sum(task_sizes) == N_LINES and max(task_sizes) < N_LINES / len(QUARTERS) / 2
    assert (
        store.version() == len(QUARTERS)
        and spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    )


def test_facts_to_store_matches_facts_without_shuffling_expense_column(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    facts_to_store = tables.facts_to_store()
    facts = tables.facts()
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(_salt.*\n(.*)", get_physical_plan(facts_to_store)
    )
    assert "vl_saldo_final" in shuffle_inputs[0] and "valor_" not in shuffle_inputs[0]
    assert facts_to_store.schema == facts.schema
    assert_rows_equal(facts_to_store, facts)


def test_query_published_tables_limits_staging_file_size_with_broadcast_registry(
    spark, even_dir, staged
):
    with settings(spark, {ROWS_PER_TASK_SETTING: ROWS_PER_TASK}):
        comparison = queries.query_published_tables(spark, even_dir).select(
            "n_registrations", "n_rows", "difference"
        )
    assert comparison.collect() == [(1, 20, 0)] * 300
    rows_per_file = [
        gzip.decompress(file).count(b"\n") - 1 for file in staged[FACT_TABLE]
    ]
    assert sum(rows_per_file) == N_LINES and max(rows_per_file) < 2 * ROWS_PER_TASK


def test_publish_compresses_staged_and_stored_facts(spark, even_dir, staged):
    queries.publish_warehouse(spark, even_dir)
    fast_gzip_files = [
        gzip.compress(gzip.decompress(file), compresslevel=1)
        for file in staged[FACT_TABLE]
    ]
    assert get_compression_ratio(staged[FACT_TABLE]) > 1.1 * get_compression_ratio(
        fast_gzip_files
    )
    id_chunks = [
        pq.read_metadata(local_path(file)).row_group(0).column(0)
        for file in spark.table(FACT_TABLE).inputFiles()
    ]
    assert {(chunk.path_in_schema, chunk.compression) for chunk in id_chunks} == {
        ("id", "ZSTD")
    }
    assert sum(chunk.num_values for chunk in id_chunks) == N_LINES
    assert all("DELTA_BINARY_PACKED" in chunk.encodings for chunk in id_chunks)


def test_lookup_sort_limits_task_size_with_broadcast_registry(spark, even_dir):
    with settings(spark, {ROWS_PER_TASK_SETTING: ROWS_PER_TASK}):
        results = queries.lookup_expenses(spark, even_dir)
    task_sizes = count_rows_per_write_task(results.inputFiles())
    assert sum(task_sizes) == N_LINES and max(task_sizes) < 2 * ROWS_PER_TASK
    assert sorted(row.n_rows for row in results.collect()) == [
        0,
        5,
        20,
        20,
        20,
        1500,
        N_LINES,
        N_LINES,
    ]


def test_history_refresh_limits_write_task_size_with_broadcast_registry(
    spark, even_dir
):
    with settings(spark, {ROWS_PER_TASK_SETTING: ROWS_PER_TASK}):
        totals = queries.refresh_loaded_quarters(spark, even_dir)
    assert max(count_rows_per_write_task(totals.inputFiles())) < 2 * ROWS_PER_TASK
    assert [row.n_rows for row in totals.collect()] == [1500] * len(QUARTERS) * len(
        fact_history.LOAD_MODES
    )
