"""Completeness and timeliness checks for missing, late, unmatched and flagged rows."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.scratch import materialize
from balancete.functions.money import zero_if_null, total
from balancete.functions.periods import (
    period_key,
    quarter_index_to_period_key,
    quarter_index,
    date_to_quarter_index,
)
from balancete.operators import registry as registry_ops
from balancete.operators.enrichment import count_facts, aggregate_filing_subtotals
from balancete.schemas import QUARTER_KEY


def reconcile(
    file_statuses: DataFrame,
    quarantined: DataFrame,
    ledger: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Reconcile row counts and amounts per quarter across stages, measuring each from its own output.

    The job fails if a line is unaccounted for or the registry join dropped rows. Files without a quarter are
    grouped into one row with a null quarter. `ledger` and `facts` may be detail rows or subtotals.
    """
    is_summarized = F.col("razao_social").isNotNull() & F.col("uf").isNotNull()
    stage_metrics = [
        file_statuses.groupBy(*QUARTER_KEY).agg(
            F.sum("n_lines").alias("n_landed"),
            F.sum(F.when(F.col("verdict") != "kept", F.col("n_lines"))).alias(
                "n_gated_out"
            ),
        ),
        quarantined.groupBy(*QUARTER_KEY).agg(F.count("*").alias("n_quarantined")),
        ledger.groupBy(*QUARTER_KEY).agg(
            count_facts(ledger).alias("n_ledger"), total().alias("ledger_total")
        ),
        facts.groupBy(*QUARTER_KEY).agg(
            count_facts(facts).alias("n_fact"),
            total().alias("fact_total"),
            count_facts(facts, is_summarized).alias("n_summarised"),
            total(where=is_summarized).alias("summarised_total"),
        ),
    ]
    all_metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stage_metrics
    )
    metric_aggs = (
        zero_if_null(F.max(name)).alias(name)
        for name in all_metrics.columns
        if name not in QUARTER_KEY
    )
    n_accounted = F.col("n_gated_out") + F.col("n_quarantined") + F.col("n_ledger")
    is_reconciled = (F.col("n_landed") == n_accounted) & (
        F.col("n_fact") >= F.col("n_ledger")
    )
    error_message = F.concat(
        F.lit("Stage counts do not balance: "), F.to_json(F.struct("*"))
    )
    return (
        all_metrics.groupBy(*QUARTER_KEY)
        .agg(*metric_aggs)
        .where(F.assert_true(is_reconciled, error_message).isNull())
    )


def is_undated() -> Column:
    """Flag rows with a null date. Group subtotals by this and `valor_suspeito` for use in `build_scorecard`."""
    return F.col("data").isNull().alias("undated")


def build_scorecard(facts: DataFrame) -> DataFrame:
    """Aggregate flagged row counts, amounts and insurer counts by state and quarter."""
    facts = facts if "undated" in facts.columns else facts.select("*", is_undated())
    is_suspicious = F.col("valor_suspeito")
    is_invalid = F.col("cnpj_invalido")
    return facts.groupBy("uf", *QUARTER_KEY).agg(
        count_facts(facts).alias("n_rows"),
        count_facts(facts, is_suspicious).alias("n_suspicious"),
        count_facts(facts, is_invalid).alias("n_invalid"),
        count_facts(facts, F.col("undated")).alias("n_undated"),
        zero_if_null(total(where=is_suspicious)).alias("suspicious_total"),
        zero_if_null(total(where=is_invalid)).alias("invalid_total"),
        F.count_distinct(F.when(is_suspicious | is_invalid, F.col("reg_ans"))).alias(
            "n_flagged_insurers"
        ),
        (count_facts(facts, ~is_suspicious & ~is_invalid) / count_facts(facts)).alias(
            "clean_share"
        ),
    )


def find_unmatched_registrations(
    ledger: DataFrame, raw_registry: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find ledger registration numbers with no registry match, with the likely cause and the affected expense."""
    registration_totals = (
        aggregate_filing_subtotals(ledger)
        .groupBy("reg_ans")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            total().alias("total_despesas"),
            F.min(period_key()).alias("first_period"),
            F.max(period_key()).alias("last_period"),
        )
    )
    current_registrations = (
        registry_ops.clean_registry(raw_registry).select("reg_op").distinct()
    )
    unmatched = registration_totals.join(
        current_registrations, F.col("reg_ans") == F.col("reg_op"), "anti"
    )
    lookups_by_cause = {
        "superseded": (
            raw_registry.select("registro_operadora").distinct(),
            F.col("reg_ans"),
        ),
        "padded": (current_registrations, F.trim("reg_ans")),
        "delisted": (
            snapshots.select("registro_operadora").distinct(),
            F.col("reg_ans"),
        ),
    }
    cause = F.when(F.col("reg_ans").isNull(), "missing")
    for name, (lookup, join_key) in lookups_by_cause.items():
        unmatched = unmatched.join(lookup.toDF(name), join_key == F.col(name), "left")
        cause = cause.when(F.col(name).isNotNull(), name)
    return unmatched.select(
        "reg_ans",
        cause.otherwise("unknown").alias("cause"),
        *registration_totals.columns[1:]
    )


def find_filing_gaps(ledger: DataFrame) -> DataFrame:
    """Find each registration's ranges of missing quarters, from its first filing to the ledger's latest quarter."""
    filings = materialize(
        ledger.select("reg_ans", *QUARTER_KEY)
        .distinct()
        .select("reg_ans", quarter_index().alias("filed"))
    )
    latest_quarter = F.lit(filings.agg(F.max("filed")).first()[0]).cast("int")
    gap_start = F.col("filed") + 1
    gap_end = F.coalesce(F.col("next_filed") - 1, latest_quarter)
    return (
        filings.where(F.col("reg_ans").isNotNull())
        .withColumn(
            "next_filed",
            F.lead("filed").over(Window.partitionBy("reg_ans").orderBy("filed")),
        )
        .where(gap_start <= gap_end)
        .select(
            "reg_ans",
            quarter_index_to_period_key(gap_start).alias("from_period"),
            quarter_index_to_period_key(gap_end).alias("to_period"),
            (gap_end - gap_start + 1).alias("n_quarters"),
            F.col("next_filed").isNotNull().alias("resumed"),
        )
    )


def compute_landing_delays(lines: DataFrame, due_days: int = 90) -> DataFrame:
    """Summarize, per registration, the delay in days from quarter end until the quarter's last raw line landed.

    A pipeline run before that point understates the insurer's total.
    """
    quarter_end = F.last_day(
        F.add_months(F.make_date(F.lit(0), F.lit(3), F.lit(1)), quarter_index() * 3)
    )
    delay = F.col("delay")
    return (
        lines.where(F.col("reg_ans") != "")
        .groupBy("reg_ans", *QUARTER_KEY)
        .agg(F.date_diff(F.max("landed_at").cast("date"), quarter_end).alias("delay"))
        .groupBy("reg_ans")
        .agg(
            F.count("*").alias("n_quarters"),
            F.count_if(delay > due_days).alias("n_overdue"),
            F.avg(delay).alias("mean_days"),
            F.max(delay).alias("longest_days"),
        )
    )


def compute_date_lags(ledger: DataFrame) -> DataFrame:
    """Aggregate each quarter's rows by how many quarters their date lags the quarter of their source folder."""
    lag = (quarter_index() - date_to_quarter_index(F.col("data"))).alias("lag_quarters")
    return (
        aggregate_filing_subtotals(ledger, by=["data"])
        .groupBy(*QUARTER_KEY, lag)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("reg_ans").alias("n_insurers"),
            total().alias("total_despesas"),
        )
    )
