"""Insurers' quarterly totals, and how they compare with the quarter's mean.

As in all reports, insurers are identified by legal name, and rows with a null name count as one insurer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.joins import broadcast_join_by_quarter
from balancete.distributed.scratch import materialize
from balancete.functions.money import growth_percent, share, total
from balancete.functions.periods import period_key, quarter_index
from balancete.operators.enrichment import count_facts
from balancete.schemas import QUARTER_KEY, TOTAL

_QUARTER_NAMES = ["1T", "2T", "3T", "4T"]


def compute_quarterly_totals(facts: DataFrame) -> DataFrame:
    """Compute the row count and total expenses per insurer and quarter."""
    return (
        facts.groupBy("razao_social", *QUARTER_KEY)
        .agg(count_facts(facts).alias("n_rows"), total().alias("total_trimestre"))
        .select(
            "razao_social",
            *QUARTER_KEY,
            period_key().alias("periodo"),
            "n_rows",
            "total_trimestre",
        )
    )


def compute_quarter_means(totals: DataFrame) -> DataFrame:
    """Compute the insurer count, total expenses and mean per insurer for each quarter."""
    sums = totals.groupBy(*QUARTER_KEY).agg(
        F.count("*").alias("n_insurers"), total("total_trimestre").alias("total_geral")
    )
    return sums.withColumn(
        "media_geral", share(F.col("total_geral"), F.col("n_insurers"))
    )


def compare_to_quarter_mean(totals: DataFrame) -> DataFrame:
    """Add the quarter's mean and an above-mean flag. The comparison cross-multiplies to avoid rounding error."""
    totals = materialize(totals)
    is_above_mean = F.col("total_trimestre") * F.col("n_insurers") > F.col(
        "total_geral"
    )
    return broadcast_join_by_quarter(totals, compute_quarter_means(totals)).select(
        *totals.columns, "media_geral", is_above_mean.alias("acima_media")
    )


def count_above_mean(
    flagged_totals: DataFrame, min_quarters: int = 2, per: Sequence[str] = ()
) -> DataFrame:
    """Count insurers flagged by `compare_to_quarter_mean` in at least `min_quarters` quarters, consecutive or not."""
    above_mean_counts = flagged_totals.groupBy(*per, "razao_social").agg(
        F.count_if("acima_media").alias("n_above")
    )
    return above_mean_counts.groupBy(*per).agg(
        F.count_if(F.col("n_above") >= min_quarters).alias("qtd_operadoras")
    )


def above_mean_streaks(flagged_totals: DataFrame, min_quarters: int = 2) -> DataFrame:
    """Return the longest above-mean streak (the latest on ties) of each insurer counted by `count_above_mean`."""
    # Gaps and islands: quarter index minus row number is constant across consecutive quarters.
    streak_window = Window.partitionBy("razao_social").orderBy("acima_media", "periodo")
    streaks = (
        flagged_totals.withColumn(
            "run", quarter_index() - F.row_number().over(streak_window)
        )
        .groupBy("razao_social", "acima_media", "run")
        .agg(
            F.count("*").alias("longest_streak"),
            F.min("periodo").alias("streak_from"),
            F.max("periodo").alias("streak_to"),
        )
    )
    is_above_mean = F.col("acima_media")
    return (
        streaks.groupBy("razao_social")
        .agg(
            F.sum("longest_streak").alias("n_quarters"),
            F.sum(F.when(is_above_mean, F.col("longest_streak"))).alias("n_above"),
            F.max(
                F.when(
                    is_above_mean,
                    F.struct("longest_streak", "streak_from", "streak_to"),
                )
            ).alias("best"),
        )
        .where(F.col("n_above") >= min_quarters)
        .select("razao_social", "n_quarters", "n_above", "best.*")
    )


def compute_trends(totals: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year change, plus YTD and trailing totals, per named insurer.

    Window frames range over calendar quarters, so a missing quarter is a gap rather than the previous row.
    """
    insurer_window = Window.partitionBy("razao_social").orderBy("quarter_index")
    amount = F.col("total_trimestre")

    def sum_over_range(start: int, end: int):
        return F.sum(amount).over(insurer_window.rangeBetween(start, end)).cast(TOTAL)

    year_to_date = F.array(*(sum_over_range(-offset, 0) for offset in range(4)))[
        F.col("quarter_index") % 4
    ]
    return (
        totals.where(F.col("razao_social").isNotNull())
        .withColumn("quarter_index", quarter_index())
        .select(
            "razao_social",
            "periodo",
            "total_trimestre",
            growth_percent(sum_over_range(-1, -1), amount).alias("quarter_change_pct"),
            growth_percent(sum_over_range(-4, -4), amount).alias("year_change_pct"),
            year_to_date.alias("year_to_date"),
            sum_over_range(-3, 0).alias("trailing_total"),
            F.count("*")
            .over(insurer_window.rangeBetween(-3, 0))
            .cast("int")
            .alias("n_trailing"),
        )
    )


def pivot_by_quarter(facts: DataFrame) -> DataFrame:
    """Pivot quarterly totals into columns per legal name, state and year, with their mean and standard deviation."""
    keys = ["razao_social", "uf", "ano"]
    quarterly_totals = (
        facts.dropna(subset=keys)
        .groupBy(*keys, "trimestre")
        .agg(total().alias("valor_despesas"))
    )
    return quarterly_totals.groupBy(*keys).agg(
        *(
            total(where=F.col("trimestre") == quarter).alias(f"total_{quarter.lower()}")
            for quarter in _QUARTER_NAMES
        ),
        total().alias("total_year"),
        share(total(), F.count("*")).alias("quarter_mean"),
        F.stddev_samp("valor_despesas").alias("quarter_stddev"),
    )
