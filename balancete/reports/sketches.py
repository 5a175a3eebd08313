"""Data profiling for the full ledger: sketch-based percentiles and distinct counts, and frequent values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.schemas import QUARTER_KEY

PERCENTILES = (1, 25, 50, 75, 99)

# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2500

# 2^14 registers: 8 KiB per sketch and a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def compute_expense_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of line expenses per state and quarter. Values are observed, not interpolated."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = facts.groupBy("uf", *QUARTER_KEY).agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("valor_despesas", probabilities, _RANK_ACCURACY).alias(
            "estimate"
        ),
    )
    return (
        quantiles.withColumn("pct", F.lit(list(percentiles)))
        .select("uf", *QUARTER_KEY, "n_rows", F.inline(F.arrays_zip("pct", "estimate")))
        .select("uf", *QUARTER_KEY, "pct", "n_rows", "estimate")
    )


def build_coverage_sketches(ledger: DataFrame) -> DataFrame:
    """Build per-quarter HyperLogLog sketches of the reported insurers and (insurer, account) pairs."""
    account_key = ["reg_ans", "cd_conta_contabil"]
    return (
        ledger.dropna(subset=account_key)
        .groupBy(*QUARTER_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("reg_ans"), _HLL_LG_CONFIG_K).alias("insurers"),
            F.hll_sketch_agg(F.xxhash64(*account_key), _HLL_LG_CONFIG_K).alias(
                "accounts"
            ),
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per quarter, per year and overall using only the `build_coverage_sketches` output."""
    return sketches.rollup(*QUARTER_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("insurers")).alias("est_insurers"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("est_accounts"),
    )


def find_frequent_values(
    lines: DataFrame,
    columns: Sequence[str] = ("reg_ans", "cd_conta_contabil", "descricao"),
    support_divisor: int = 100,
) -> DataFrame:
    """Return the raw values in each column that occur in at least `1 / support_divisor` of all lines.

    Cardinality is low enough that partial aggregation keeps the shuffle small, so the counts
    are computed exactly.
    """
    counts = (
        lines.unpivot([], list(columns), "column_name", "raw_value")
        .where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("est_lines"))
    )
    n_total = lines.agg(F.count("*")).scalar()
    return counts.withColumn("n_total", n_total).where(
        F.col("est_lines") * support_divisor >= F.col("n_total")
    )
