"""Total, mean and standard deviation of expenses per legal name and state.

The statistics derive from three exact moments: the count, the sum and the sum of squares. Moments
are additive, so they can be pre-aggregated before the registry join and updated incrementally as
rows are replaced, and the result never depends on how the rows were partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.money import total
from balancete.operators.enrichment import enrich_subtotals, select_insurer_details
from balancete.schemas import MONEY, SUMMARY, TOTAL

SUMMARY_KEY = ["razao_social", "uf"]
MOMENT_COLUMNS = ["n_rows", "total_despesas", "sum_squares"]


def compute_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, sum and sum of squares of `valor_despesas` per group."""
    expense = F.col("valor_despesas")
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        total().alias("total_despesas"),
        F.sum(expense * expense).alias("sum_squares"),
    )


def merge_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial moments per group, dropping groups whose rows have all been subtracted."""
    merged = moments.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        total("total_despesas").alias("total_despesas"),
        F.sum("sum_squares").alias("sum_squares"),
    )
    return merged.where(F.col("n_rows") > 0)


def negate_moments(moments: DataFrame) -> DataFrame:
    """Negate moments so that merging them subtracts their rows from a group."""
    return moments.withColumns({name: F.col(name) * -1 for name in MOMENT_COLUMNS})


def rekey_by_name_and_state(moments: DataFrame, registry: DataFrame) -> DataFrame:
    """Rekey moments from registration number to legal name and state, dropping rows where either is null."""
    enriched = enrich_subtotals(moments, select_insurer_details(registry, SUMMARY_KEY))
    return enriched.dropna(subset=SUMMARY_KEY).select(*SUMMARY_KEY, *MOMENT_COLUMNS)


def statistics_from_moments(group_moments: DataFrame) -> DataFrame:
    """Derive the summary columns from moments, rounded half-even to the cent.

    Despite its name, `media_trimestral` is the mean over rows. `desvio_padrao` is the sample standard deviation.
    """
    n = F.col("n_rows")
    amount = F.col("total_despesas")
    mean = F.bround(amount / n, 2).cast(MONEY)
    # Centre the sum of squares in exact decimal arithmetic; floating point would cause catastrophic cancellation.
    remainder = (amount - (mean * n).cast(TOTAL)).cast(TOTAL)
    centred_sum_squares = F.col("sum_squares") - mean * (amount + remainder)
    sum_sq_dev_cents = (
        F.rint(centred_sum_squares.cast("double") * 1e4) - F.pow(remainder * 100, 2) / n
    )
    stddev = F.rint(F.sqrt(F.greatest(sum_sq_dev_cents, F.lit(0.0)) / (n - 1))) / 100
    return group_moments.select(
        *SUMMARY_KEY,
        "total_despesas",
        mean.alias("media_trimestral"),
        F.when(n > 1, stddev).alias("desvio_padrao"),
        "n_rows",
    )


def summarize_facts(facts: DataFrame) -> DataFrame:
    """Aggregate fact rows into the summary, including `n_rows`."""
    return statistics_from_moments(
        compute_moments(facts.dropna(subset=SUMMARY_KEY), SUMMARY_KEY)
    )


def summarize_ledger(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the summary directly from the ledger, pre-aggregating to one row per insurer before the join."""
    return statistics_from_moments(
        merge_moments(
            rekey_by_name_and_state(compute_moments(ledger, ["reg_ans"]), registry),
            SUMMARY_KEY,
        )
    )


def format_for_export(summary: DataFrame) -> DataFrame:
    """Select the five export columns, avoiding scientific notation, and sort by total descending."""
    exported = summary.withColumn(
        "desvio_padrao", F.col("desvio_padrao").cast(TOTAL)
    ).select(*SUMMARY.names)
    return exported.orderBy(F.desc("total_despesas"), *SUMMARY_KEY)
