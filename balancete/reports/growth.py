"""Expense growth between each insurer's first and last reported quarter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.distributed.scratch import materialize
from balancete.functions.money import growth_percent, total
from balancete.functions.periods import period_key
from balancete.operators.enrichment import aggregate_filing_subtotals
from balancete.operators.registry import tax_id_verdicts


def compute_first_to_last_growth(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's first and last quarter, their totals and the percentage growth between them."""
    first_last_df = totals.groupBy(*keys).agg(
        F.min("periodo").alias("first_period"),
        F.max("periodo").alias("last_period"),
        F.min_by("total_trimestre", "periodo").alias("despesa_inicial"),
        F.max_by("total_trimestre", "periodo").alias("despesa_final"),
    )
    return first_last_df.withColumn(
        "crescimento_percentual",
        growth_percent(F.col("despesa_inicial"), F.col("despesa_final")),
    )


def growth_by_name(totals: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute growth for each insurer with a non-null name and a positive total in its first quarter."""
    growth = compute_first_to_last_growth(
        totals.where(F.col("razao_social").isNotNull()), [*per, "razao_social"]
    )
    return growth.where(F.col("despesa_inicial") > 0).select(
        *per, "razao_social", "crescimento_percentual"
    )


def growth_sort_order() -> list[Column]:
    """Return the growth report's sort order: growth descending, with ties broken by name ascending."""
    return [F.desc("crescimento_percentual"), F.asc("razao_social")]


def top_growth(totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` insurers by percentage expense growth."""
    return growth_by_name(totals).orderBy(*growth_sort_order()).limit(k)


def growth_by_tax_id(ledger: DataFrame, raw_registry: DataFrame) -> DataFrame:
    """Compute growth per valid tax ID across all the registration numbers it has filed under.

    The cleaned registry keeps only a company's latest registration number, so the standard join drops its earlier lines.
    """
    tax_id_lookup = (
        tax_id_verdicts(raw_registry)
        .where(~F.col("cnpj_invalido"))
        .select(F.col("reg_op").alias("reg_ans"), "cnpj")
        .distinct()
    )
    filings = materialize(
        aggregate_filing_subtotals(ledger).join(tax_id_lookup, "reg_ans")
    )
    totals = filings.groupBy("cnpj", period_key().alias("periodo")).agg(
        total().alias("total_trimestre")
    )
    registration_counts = filings.groupBy("cnpj").agg(
        F.count_distinct("reg_ans").alias("n_registrations")
    )
    return registration_counts.join(
        compute_first_to_last_growth(totals, ["cnpj"]), "cnpj"
    )
