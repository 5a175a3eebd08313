"""Entry points that run the operators on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from balancete.distributed.joins import materialize_lookup
from balancete.operators import constraints, enrichment, ledger, refilings, registry
from balancete.schemas import LINE_KEY, QUARTER_KEY
from balancete.sources.tables import Tables


def parse_ledger_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date and amounts of every raw line, with the error reason for invalid lines."""
    parsed = ledger.parse_values(Tables(spark, data_dir).ledger_lines())
    return parsed.select(
        *LINE_KEY,
        "data",
        "vl_saldo_inicial",
        "vl_saldo_final",
        "valor_despesas",
        "problem"
    )


def quarantined_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid raw lines of `kept` files with their error reason, for reporting back to the insurers."""
    return ledger.get_invalid_lines(
        ledger.kept_lines(Tables(spark, data_dir).ledger_lines())
    )


def clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent registration for each tax id."""
    return Tables(spark, data_dir).registry()


def validate_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax id validation result for every raw registry row."""
    return registry.tax_id_verdicts(Tables(spark, data_dir).insurer_registry())


def registry_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw registry rows that violate each registry constraint."""
    return constraints.count_registry_violations(
        Tables(spark, data_dir).insurer_registry()
    )


def enrich_as_of_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ledger line with its insurer's tax id, name and state as of the end of the quarter."""
    tables = Tables(spark, data_dir)
    insurer_columns = ["cnpj", "razao_social", "uf"]
    enriched = enrichment.enrich_as_of(
        tables.ledger(),
        tables.registry_snapshots(),
        insurer_columns,
        tables.ledger_lines(),
    )
    return enriched.select(
        *LINE_KEY,
        *QUARTER_KEY,
        "reg_ans",
        "valor_despesas",
        "downloaded_on",
        *insurer_columns
    )


def refiling_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of the latest refiling for each insurer and quarter."""
    tables = Tables(spark, data_dir)
    refiling_lines = tables.ledger_refilings()
    return refilings.compute_refiling_impact(
        tables.ledger(),
        refiling_lines,
        materialize_lookup(refilings.get_latest_filings(refiling_lines)),
    )
