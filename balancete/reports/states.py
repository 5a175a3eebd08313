"""Expenses by state. Insurers are heavily skewed toward one state, so no step shuffles a whole state into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.distributed.ranking import (
    add_running_sums,
    get_top_k_per_group,
    add_global_rank,
)
from balancete.distributed.scratch import materialize
from balancete.functions.money import zero_if_null, share, total
from balancete.functions.periods import period_key
from balancete.operators.enrichment import count_facts
from balancete.schemas import QUARTER_KEY

STATE_QUARTER = ["uf", *QUARTER_KEY]


def insurer_state_totals(facts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate facts by state, the `per` columns and legal name. Null states and names form their own groups."""
    return facts.groupBy("uf", *per, "razao_social").agg(
        count_facts(facts).alias("n_rows"), total().alias("valor_despesas")
    )


def state_totals(facts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute each state's row count, insurer count, total and mean per insurer. Null names count as one insurer."""
    return (
        insurer_state_totals(facts, per)
        .groupBy("uf", *per)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_insurers"),
            total().alias("total_despesas_uf"),
        )
        .withColumn(
            "media_por_operadora",
            share(F.col("total_despesas_uf"), F.col("n_insurers")),
        )
    )


def state_sort_order() -> list[Column]:
    """Return the state report's sort order: total descending, with ties broken by state ascending (null state last)."""
    return [F.desc_nulls_first("total_despesas_uf"), F.asc_nulls_last("uf")]


def top_states(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` states by total expenses. The null state is included in the ranking."""
    ranked = state_totals(facts).orderBy(*state_sort_order()).limit(k)
    return ranked.select("uf", "total_despesas_uf", "media_por_operadora")


def compare_state_rankings(facts: DataFrame) -> DataFrame:
    """Rank all states twice: using all rows, and using only rows with neither data quality flag set."""
    is_trusted = ~F.col("valor_suspeito") & ~F.col("cnpj_invalido")
    totals_by_insurer = facts.groupBy("uf", "razao_social").agg(
        total().alias("all"), total(where=is_trusted).alias("trusted")
    )
    totals_by_state = materialize(
        totals_by_insurer.groupBy("uf").agg(
            total("all").alias("total_all"),
            zero_if_null(total("trusted")).alias("total_trusted"),
            share(total("trusted"), F.count("trusted")).alias("mean_trusted"),
        )
    )
    return add_global_rank(
        add_global_rank(totals_by_state, "total_all", "rank_all"),
        "total_trusted",
        "rank_trusted",
    )


def _named_insurer_totals(facts: DataFrame) -> DataFrame:
    return insurer_state_totals(
        facts.dropna(subset=["razao_social", "uf"]), QUARTER_KEY
    ).drop("n_rows")


def top_insurers(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` named insurers per state and quarter, with their share of the state's expenses."""
    totals = materialize(_named_insurer_totals(facts))
    top_k_df = get_top_k_per_group(
        totals, STATE_QUARTER, [F.desc("valor_despesas"), "razao_social"], k
    )
    totals_by_state = totals.groupBy(*STATE_QUARTER).agg(total().alias("state_total"))
    return top_k_df.join(totals_by_state, STATE_QUARTER).select(
        *STATE_QUARTER,
        "place",
        "razao_social",
        F.col("valor_despesas").alias("total_despesas"),
        share(F.col("valor_despesas"), F.col("state_total")).alias("state_share"),
    )


def compute_concentration(facts: DataFrame) -> DataFrame:
    """Compute concentration metrics per state and quarter over named insurers with positive totals.

    The Gini coefficient is defined over all pairs, but the equivalent rank-based formula weights each
    total by the number of totals ranked below it minus the number ranked above it.
    """
    amount = F.col("valor_despesas")
    positive_totals = _named_insurer_totals(facts).where(amount > 0)
    ranked = add_running_sums(
        positive_totals,
        STATE_QUARTER,
        [amount.desc(), "razao_social"],
        rows=F.lit(1),
        amount=amount,
    )
    rank = F.col("running_rows")
    n = F.col("group_rows")
    expense_share = share(amount, F.col("group_amount"))
    return ranked.groupBy(*STATE_QUARTER).agg(
        F.count("*").alias("n_insurers"),
        F.sum(expense_share * expense_share).alias("herfindahl"),
        share(F.sum((n + 1 - 2 * rank) * amount), F.count("*") * F.sum(amount)).alias(
            "gini"
        ),
        F.count_if(
            (F.col("running_amount") - amount) * 5 < F.col("group_amount") * 4
        ).alias("n_for_80_percent"),
        F.avg(F.when(F.abs(2 * rank - n - 1) <= 1, amount))
        .cast("double")
        .alias("median_total"),
    )


def cube(facts: DataFrame) -> DataFrame:
    """Cube expenses by state, insurer type and quarter. `rolled_up` is the grouping ID, one bit per omitted dimension."""
    dimensions = ["uf", "modalidade", "periodo"]
    return (
        facts.withColumn("periodo", period_key())
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            count_facts(facts).alias("n_rows"),
            # Wrap the name in a struct so that null counts as a distinct value.
            F.count_distinct(F.struct("razao_social")).alias("n_insurers"),
            total().alias("total_despesas"),
        )
        .select("rolled_up", *dimensions, "n_rows", "n_insurers", "total_despesas")
        .withColumn(
            "media_por_operadora", share(F.col("total_despesas"), F.col("n_insurers"))
        )
    )
