"""The three headline reports as one table, either for a single run or backfilled over rolling windows of quarters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.distributed.ranking import get_top_k_per_group
from balancete.distributed.scratch import materialize
from balancete.functions.periods import period_key
from balancete.reports import growth, quarters, states
from balancete.schemas import QUARTER_KEY


def _explode_windows(df: DataFrame, periods: list[int], n_quarters: int) -> DataFrame:
    """Replicate each row for every window that contains it, keyed by the window's last quarter."""
    all_periods = F.lit(periods).cast("array<int>")
    end_periods = F.slice(
        all_periods, F.array_position(all_periods, period_key()).cast("int"), n_quarters
    )
    return df.withColumn("end_period", F.explode(end_periods))


def _to_report_rows(
    flagged_totals: DataFrame, subtotals: DataFrame, k: int, per: Sequence[str] = ()
) -> DataFrame:
    def format_report(
        df: DataFrame, report_name: str, rank: Column, subject: Column, measure_col: str
    ) -> DataFrame:
        return df.select(
            *per,
            F.lit(report_name).alias("report"),
            rank.alias("place"),
            subject.cast("string").alias("subject"),
            F.col(measure_col).cast("double").alias("measure"),
        )

    top_growth_df = get_top_k_per_group(
        growth.growth_by_name(flagged_totals, per=per),
        per,
        growth.growth_sort_order(),
        k,
    )
    top_states_df = get_top_k_per_group(
        states.state_totals(subtotals, per=per), per, states.state_sort_order(), k
    )
    above_mean_df = quarters.count_above_mean(flagged_totals, per=per)
    return (
        format_report(
            top_growth_df,
            "growth",
            F.col("place"),
            F.col("razao_social"),
            "crescimento_percentual",
        )
        .unionByName(
            format_report(
                top_states_df,
                "states",
                F.col("place"),
                F.col("uf"),
                "total_despesas_uf",
            )
        )
        .unionByName(
            format_report(
                above_mean_df, "above_mean", F.lit(1), F.lit(None), "qtd_operadoras"
            )
        )
    )


def build_headline_reports(facts: DataFrame, k: int = 5) -> DataFrame:
    """Build the growth, state and above-mean reports from a single scan of all the facts."""
    subtotals = materialize(states.insurer_state_totals(facts, QUARTER_KEY))
    return _to_report_rows(
        quarters.compare_to_quarter_mean(quarters.compute_quarterly_totals(subtotals)),
        subtotals,
        k,
    )


def build_rolling_reports(
    facts: DataFrame, n_quarters: int = 3, k: int = 5
) -> DataFrame:
    """Build the growth, state and above-mean reports for every rolling window of `n_quarters` non-empty quarters.

    The facts are scanned once, and all windows are computed together from their subtotals.
    """
    subtotals = materialize(states.insurer_state_totals(facts, QUARTER_KEY))
    periods = sorted(
        row[0] for row in subtotals.select(period_key()).distinct().collect()
    )
    flagged_totals = quarters.compare_to_quarter_mean(
        quarters.compute_quarterly_totals(subtotals)
    )
    return _to_report_rows(
        *(
            _explode_windows(df, periods, n_quarters)
            for df in (flagged_totals, subtotals)
        ),
        k,
        ["end_period"],
    )
