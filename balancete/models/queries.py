"""Entry points that run the models on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from balancete.models import (
    account_groups,
    filings,
    forecast,
    identities,
    profiles,
    refiling_risk,
)
from balancete.sources.tables import Tables


def insurer_expense_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered insurer's expense profile by account group."""
    tables = Tables(spark, data_dir)
    return profiles.build_expense_profiles(tables.ledger(), tables.registry())


def nearest_peer_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insurer's five nearest peers by expense profile similarity."""
    return profiles.find_nearest_peers(insurer_expense_profiles(spark, data_dir))


def segment_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster insurers into six segments by expense profile."""
    return profiles.cluster_insurers(insurer_expense_profiles(spark, data_dir))


def classify_insurer_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insurer's type as predicted from its expense profile, alongside its registered type."""
    return profiles.classify_insurer_types(
        insurer_expense_profiles(spark, data_dir), Tables(spark, data_dir).registry()
    )


def forecast_quarter_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insurer's forecast and actual expense for the latest quarter."""
    return forecast.forecast_latest_quarter(
        Tables(spark, data_dir).fact_subtotals(["razao_social", "modalidade"])
    )


def infer_account_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict account groups from descriptions."""
    return account_groups.infer_groups(Tables(spark, data_dir).ledger())


def predict_refilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent filing will be refiled."""
    tables = Tables(spark, data_dir)
    return refiling_risk.predict_refiling_risk(
        tables.ledger(), tables.ledger_refilings(), tables.registry()
    )


def score_filing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all filings by anomaly score."""
    tables = Tables(spark, data_dir)
    return filings.score_anomalies(tables.ledger(), tables.registry())


def resolve_insurer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve company identities across the current registry and all historical snapshots."""
    tables = Tables(spark, data_dir)
    return identities.resolve_identities(
        tables.insurer_registry(), tables.registry_snapshots()
    )
