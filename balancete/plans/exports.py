"""The three CSV exports: the consolidated ledger, the enriched expenses and the summary.

Each export replaces the previous one only after it has been fully written.
"""

from pyspark.sql import DataFrame

from balancete.distributed.jobs import run_concurrently
from balancete.distributed.joins import materialize_lookup
from balancete.distributed.scratch import (
    materialize,
    scratch_scope,
    materialize_as_parquet,
)
from balancete.operators import enrichment, ledger, summary
from balancete.schemas import FACT, LEDGER_COLUMNS
from balancete.sinks.store import Store

LEDGER = "ledger"
LEDGER_EXPORT = "ledger"
FACT_EXPORT = "consolidado_despesas"
SUMMARY_EXPORT = "despesas_agregadas"
EXCLUDED_FILES = "files_not_kept"
INVALID_LINES = "unusable_lines"


def classify_and_record_files(lines: DataFrame, store: Store) -> DataFrame:
    """Classify every file, save the excluded ones, and return all classifications."""
    classified_files = materialize(ledger.classify_files(lines))
    store.save(EXCLUDED_FILES, ledger.filter_excluded_files(classified_files))
    return classified_files


def export_ledger(lines: DataFrame, store: Store) -> DataFrame:
    """Store and export the ledger, quarantine invalid lines, and return the stored ledger.

    The input is scanned twice: two columns for the claims filter, then all columns to convert and write them.
    """
    with scratch_scope(store.spark), store.publication() as publication:
        converted = ledger.convert_lines(ledger.kept_lines(lines))
        publication.replace_with_quarantine(
            LEDGER, INVALID_LINES, converted, ledger.QUARANTINE_COLUMN
        )
        publication.export(
            LEDGER_EXPORT,
            publication.read(LEDGER).select(*LEDGER_COLUMNS),
            compressed=True,
        )
        publication.replace(
            INVALID_LINES, ledger.get_quarantined_lines(publication.read(INVALID_LINES))
        )
    return publication.read(LEDGER)


def export_facts(lines: DataFrame, registry: DataFrame, store: Store) -> DataFrame:
    """Export the 30 columns of the enriched ledger, and return the facts.

    If the join needs a shuffle, its output is materialized and reused by the export and the returned DataFrame.
    """
    ledger_rows, insurers = run_concurrently(
        store.spark,
        lambda: ledger.consolidate(lines),
        lambda: materialize_lookup(enrichment.select_insurer_details(registry)),
    )
    facts = enrichment.enrich(ledger_rows, insurers, lines)
    facts = facts if insurers.fits_broadcast else materialize_as_parquet(facts)
    with store.publication() as publication:
        publication.export(FACT_EXPORT, facts.select(*FACT.names), compressed=True)
    return facts


def export_summary(
    ledger_rows: DataFrame, registry: DataFrame, store: Store
) -> DataFrame:
    """Export the summary sorted by total descending, and return the summary rows."""
    summary_rows = materialize(summary.summarize_ledger(ledger_rows, registry))
    with store.publication() as publication:
        publication.export(SUMMARY_EXPORT, summary.format_for_export(summary_rows))
    return summary_rows
