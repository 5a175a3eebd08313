"""Jobs that run on the raw tables in a data folder. Each publishes to a new store in the checkpoint folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.distributed.joins import materialize_lookup
from balancete.distributed.scratch import (
    materialize,
    new_scratch_path,
    materialize_as_parquet,
)
from balancete.operators import enrichment, summary
from balancete.operators.registry import clean_registry, get_latest_snapshot
from balancete.plans import (
    corrections,
    exports,
    fact_history,
    intake,
    quarterly,
    registry_updates,
    warehouse,
)
from balancete.plans.warehouse import FACT_TABLE, REGISTRY_TABLE, SUMMARY_TABLE
from balancete.schemas import QUARTER_KEY
from balancete.sinks.store import create_scratch_store
from balancete.sources import landing
from balancete.sources.tables import Tables


def plan_archive_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's three latest archives and their destination paths."""
    return intake.plan_downloads(
        Tables(spark, data_dir).listing_pages(), create_scratch_store(spark)
    )


def extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the landed archives and list their members; a damaged archive has one row without a member."""
    files = Tables(spark, data_dir).landing_files()
    return intake.unpack_archives(
        files, new_scratch_path(spark, "unpacked"), create_scratch_store(spark)
    ).drop("damage")


def profile_ledger_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header names of the text ledgers, flagging columns that are empty in every file."""
    return intake.profile_headers(
        Tables(spark, data_dir).landing_files(), create_scratch_store(spark)
    )


def gate_claims_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ledger file as kept or excluded, with the reason for any exclusion."""
    return exports.classify_and_record_files(
        Tables(spark, data_dir).ledger_lines(), create_scratch_store(spark)
    )


def consolidate_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the typed ledger of all kept files."""
    return exports.export_ledger(
        Tables(spark, data_dir).ledger_lines(), create_scratch_store(spark)
    )


def enrich_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the ledger enriched with insurer details from the registry."""
    tables = Tables(spark, data_dir)
    return exports.export_facts(
        tables.ledger_lines(), tables.registry(), create_scratch_store(spark)
    )


def summarize_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the total, mean and standard deviation per legal name and state."""
    tables = Tables(spark, data_dir)
    return exports.export_summary(
        tables.ledger(), tables.registry(), create_scratch_store(spark)
    ).drop("n_rows")


def _load_table(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    return warehouse.publish(create_scratch_store(spark), {table: rows}).read(table)


def load_registry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the registry table."""
    return _load_table(
        spark, REGISTRY_TABLE, Tables(spark, data_dir).insurer_registry()
    )


def load_expense_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table."""
    return _load_table(spark, FACT_TABLE, Tables(spark, data_dir).facts_to_store())


def load_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the summary table."""
    tables = Tables(spark, data_dir)
    return _load_table(
        spark,
        SUMMARY_TABLE,
        materialize(summary.summarize_ledger(tables.ledger(), tables.registry())),
    )


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three tables atomically, and return their control totals."""
    tables = Tables(spark, data_dir)
    ledger_rows = tables.ledger()
    registry = tables.registry()
    sources = {
        REGISTRY_TABLE: tables.insurer_registry(),
        FACT_TABLE: enrichment.enrich_for_write(
            ledger_rows,
            enrichment.select_insurer_details(registry),
            tables.ledger_lines(),
        ),
        SUMMARY_TABLE: materialize(summary.summarize_ledger(ledger_rows, registry)),
    }
    return warehouse.publish(create_scratch_store(spark), sources).read(
        warehouse.CONTROL_TOTALS
    )


def query_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three tables, query them by name from a new SQL session, and save the full comparison."""
    publish_warehouse(spark, data_dir)
    return create_scratch_store(spark).save(
        "comparison", warehouse.compare_tables(spark.newSession())
    )


def reenrich_stored_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fact rows that change when the current registry replaces the previous snapshot."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(spark)
    previous_insurers = enrichment.select_insurer_details(
        clean_registry(get_latest_snapshot(tables.registry_snapshots()))
    )
    fact_history.load(
        store,
        enrichment.enrich_for_write(
            tables.ledger(), previous_insurers, tables.ledger_lines()
        ),
    )
    return fact_history.reenrich(store, tables.registry())


def refresh_loaded_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed delivery in each mode from the same base version, and return the fact totals per quarter."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(spark)
    insurers = materialize_lookup(tables.insurers())
    fact_history.load(
        store,
        enrichment.enrich_for_write(tables.ledger(), insurers, tables.ledger_lines()),
    )
    base_version = store.version()
    files = tables.landing_files()
    delivery = quarterly.read_quarter_delivery(
        files, landing.find_latest_quarters(files, 3)
    )
    incoming = enrichment.enrich_for_write(
        materialize_as_parquet(delivery.ledger_rows()), insurers
    )

    results = []
    for mode in fact_history.LOAD_MODES:
        store.restore(base_version)
        totals = fact_history.compute_control_totals(
            fact_history.load(store, incoming, mode)
        )
        results.append(
            totals.select(
                F.lit(mode).alias("load_mode"), *QUARTER_KEY, "n_rows", "total_despesas"
            )
        )
    return reduce(DataFrame.unionByName, results)


def lookup_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the facts in a lookup-optimized layout, and run one lookup of each type."""
    stored = fact_history.load(
        create_scratch_store(spark), Tables(spark, data_dir).facts_to_store()
    )
    return fact_history.lookup_by_largest_expense(stored)


def apply_refilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrected filings into the stored ledger, and return it."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(spark)
    corrections.initialize_ledger(store, tables.ledger())
    return corrections.merge_into_ledger(store, tables.ledger_refilings()).drop(
        "line_no"
    )


def maintain_summary_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrected filings to the stored summary in batches, and return it."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(spark)
    registry = materialize(tables.registry().select("reg_op", *summary.SUMMARY_KEY))
    corrections.initialize_summary(store, tables.ledger(), registry)
    return corrections.apply_refiling_backlog(
        store, tables.ledger_refilings(), registry
    )


def upsert_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current registry into the previous snapshot, and return the result."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(spark)
    registry_updates.upsert(store, get_latest_snapshot(tables.registry_snapshots()))
    return registry_updates.upsert(store, tables.insurer_registry())


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each company's registration number, name, type and state."""
    return registry_updates.rebuild_history(
        create_scratch_store(spark), Tables(spark, data_dir).registry_snapshots()
    )
