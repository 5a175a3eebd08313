"""Audit queries over the raw tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from balancete.audits import accounts, completeness, groups, lines, names, notation
from balancete.distributed.scratch import materialize
from balancete.operators import enrichment, ledger
from balancete.sources.tables import Tables


def reconcile_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line accounted for from landing to summary; fails if the counts do not balance."""
    tables = Tables(spark, data_dir)
    file_statuses = materialize(ledger.classify_files(tables.ledger_lines()))
    accepted_lines = ledger.kept_lines(tables.ledger_lines(), file_statuses)
    subtotals = materialize(
        enrichment.aggregate_filing_subtotals(ledger.to_ledger(accepted_lines))
    )
    facts = enrichment.enrich_subtotals(
        subtotals, tables.insurers(["razao_social", "uf"])
    )
    return completeness.reconcile(
        file_statuses, ledger.get_invalid_lines(accepted_lines), subtotals, facts
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts and amounts for each quality flag by state and quarter."""
    flags = ["valor_suspeito", completeness.is_undated()]
    return completeness.build_scorecard(
        Tables(spark, data_dir).fact_subtotals(["uf", "cnpj_invalido"], by=flags)
    )


def unmatched_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger registration numbers with no registry match, with the likely cause."""
    tables = Tables(spark, data_dir)
    return completeness.find_unmatched_registrations(
        tables.ledger(), tables.insurer_registry(), tables.registry_snapshots()
    )


def missing_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarters that each insurer skipped or stopped filing."""
    return completeness.find_filing_gaps(Tables(spark, data_dir).ledger())


def late_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each quarter's ledger is dated in another quarter."""
    return completeness.compute_date_lags(Tables(spark, data_dir).ledger())


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay from quarter end until all of each insurer's lines have landed."""
    return completeness.compute_landing_delays(
        ledger.kept_lines(Tables(spark, data_dir).ledger_lines())
    )


def misread_decimal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose expense is wrong because a decimal point was parsed as a thousands separator."""
    return notation.find_decimal_point_lines(
        ledger.kept_lines(Tables(spark, data_dir).ledger_lines())
    )


def shortened_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax ids with missing leading digits and restore them using their check digits."""
    return notation.find_truncated_tax_ids(Tables(spark, data_dir).registry())


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose opening balance differs from the previous quarter's closing balance."""
    return accounts.find_continuity_breaks(Tables(spark, data_dir).ledger())


def account_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent accounts that differ from the sum of their children."""
    tables = Tables(spark, data_dir)
    return accounts.find_rollup_mismatches(tables.ledger(), tables.ledger_lines())


def leaf_expense_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filing's total over its leaf accounts."""
    tables = Tables(spark, data_dir)
    return accounts.compute_leaf_totals(tables.ledger(), tables.ledger_lines())


def account_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a chart of accounts from the ledger."""
    return accounts.build_account_dictionary(Tables(spark, data_dir).ledger())


def repeated_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ledger lines, which inflate the totals."""
    return lines.find_duplicate_lines(Tables(spark, data_dir).ledger())


def account_history_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that are outliers relative to the insurer's median for the account."""
    return lines.find_history_outliers(Tables(spark, data_dir).ledger())


def first_digit_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each insurer's leading-digit distribution with Benford's law."""
    return lines.compute_benford_deviation(Tables(spark, data_dir).ledger())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 50 fact rows per state and suspicious flag."""
    return lines.draw_stratified_sample(Tables(spark, data_dir).facts(["cnpj", "uf"]))


def ambiguous_legal_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legal names under which the reports aggregate multiple tax ids."""
    return names.find_ambiguous_names(
        Tables(spark, data_dir).fact_subtotals(["cnpj", "razao_social", "uf"])
    )


def similar_legal_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry entries with near-duplicate legal names."""
    return names.find_similar_names(Tables(spark, data_dir).registry())


def insurer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registrations into business groups, with each group's total expense."""
    tables = Tables(spark, data_dir)
    return groups.find_business_groups(tables.insurer_registry(), tables.ledger())


def invalid_tax_id_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from each registration to the nearest one with an invalid tax id."""
    return groups.compute_distance_to_invalid_tax_id(
        Tables(spark, data_dir).insurer_registry()
    )
