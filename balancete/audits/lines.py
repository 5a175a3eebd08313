"""Line-level ledger audits: duplicates, outliers, Benford's law and stratified sampling."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join, materialize_lookup
from balancete.distributed.ranking import compute_exact_medians, get_top_k_per_group
from balancete.distributed.scratch import materialize
from balancete.schemas import LINE_KEY, QUARTER_KEY, TOTAL

MAX_ROWS_PER_HISTORY = 100_000

_ACCOUNT_KEYS = ["reg_ans", "cd_conta_contabil"]
_DUPLICATE_KEYS = [
    *QUARTER_KEY,
    *_ACCOUNT_KEYS,
    "data",
    "descricao_gastos",
    "vl_saldo_inicial",
    "vl_saldo_final",
]


def find_duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Find lines duplicated within a quarter, with their first occurrence and the overstated expense.

    Duplicates are rare, so the first pass shuffles only a hash of each line's account and balances. The
    few lines that share a hash are then compared in full.
    """
    hashed = ledger.withColumn(
        "digest",
        F.xxhash64(*QUARTER_KEY, *_ACCOUNT_KEYS, "vl_saldo_inicial", "vl_saldo_final"),
    )
    duplicate_hashes = (
        hashed.groupBy("digest").count().where(F.col("count") > 1).select("digest")
    )
    counts_per_file = (
        lookup_join(hashed, duplicate_hashes, ["digest"], spread_by=LINE_KEY)
        .groupBy(*_DUPLICATE_KEYS, "file_path")
        .agg(F.count("*").alias("n_copies"), F.min("line_no").alias("line_no"))
    )
    first_occurrence = F.min(F.struct(*LINE_KEY))
    expense = F.col("vl_saldo_inicial") - F.col("vl_saldo_final")
    return (
        counts_per_file.groupBy(*_DUPLICATE_KEYS)
        .agg(
            F.sum("n_copies").alias("n_copies"),
            F.count("*").alias("n_files"),
            first_occurrence["file_path"].alias("first_file"),
            first_occurrence["line_no"].alias("first_line"),
        )
        .where(F.col("n_copies") > 1)
        .withColumn("excess", (expense * (F.col("n_copies") - 1)).cast(TOTAL))
    )


def find_history_outliers(
    ledger: DataFrame,
    mad_threshold: int = 20,
    min_rows: int = 5,
    rows_per_history: int = MAX_ROWS_PER_HISTORY,
) -> DataFrame:
    """Find lines more than `mad_threshold` median absolute deviations (MAD) from their insurer's account median.

    Medians are exact: amounts are integer cents below 2^50, so a double represents their halves and quarters exactly.
    Histories of up to `rows_per_history` rows use a window function; longer ones are distributed across tasks.
    """
    cents = (F.col("valor_despesas") * 100).cast("long")
    lines = materialize(
        ledger.dropna(subset=_ACCOUNT_KEYS).select(
            *LINE_KEY, *_ACCOUNT_KEYS, "valor_despesas", cents.alias("cents")
        )
    )
    long_histories = materialize_lookup(
        lines.groupBy(*_ACCOUNT_KEYS).count().where(F.col("count") > rows_per_history)
    )
    with_stats = _add_short_history_stats(
        lookup_join(lines, long_histories, _ACCOUNT_KEYS, "anti", spread_by=LINE_KEY)
    )
    if long_histories.n_rows:
        long_history_lines = lookup_join(
            lines, long_histories, _ACCOUNT_KEYS, spread_by=LINE_KEY
        )
        with_stats = with_stats.unionByName(_add_long_history_stats(long_history_lines))
    deviation = F.col("cents") - F.col("median")
    mad = F.col("spread")
    return with_stats.where(
        (F.col("count") >= min_rows)
        & (mad > 0)
        & (F.abs(deviation) > mad_threshold * mad)
    ).select(
        *LINE_KEY,
        *_ACCOUNT_KEYS,
        "valor_despesas",
        (F.col("median") / 100).alias("usual_value"),
        (mad / 100).alias("usual_spread"),
        (deviation / mad).alias("score"),
    )


def _add_short_history_stats(df: DataFrame) -> DataFrame:
    account_window = Window.partitionBy(*_ACCOUNT_KEYS)
    with_median = df.withColumns(
        {
            "count": F.count("*").over(account_window),
            "median": F.median("cents").over(account_window),
        }
    )
    return with_median.withColumn(
        "spread", F.median(F.abs(F.col("cents") - F.col("median"))).over(account_window)
    )


def _add_long_history_stats(df: DataFrame) -> DataFrame:
    for name, value in {
        "median": F.col("cents"),
        "spread": F.abs(F.col("cents") - F.col("median")),
    }.items():
        df = lookup_join(
            df,
            compute_exact_medians(df, _ACCOUNT_KEYS, value, name),
            _ACCOUNT_KEYS,
            spread_by=LINE_KEY,
        )
    return df


def compute_benford_deviation(ledger: DataFrame, min_rows: int = 100) -> DataFrame:
    """Measure how far each insurer's leading digits deviate from Benford's law, which fabricated data often violates."""
    leading_digit = F.ascii(
        (F.abs("valor_despesas") * 100).cast("long").cast("string")
    ) - ord("0")
    expected = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}
    counts = (
        ledger.where(F.col("reg_ans").isNotNull() & (F.col("valor_despesas") != 0))
        .select("reg_ans", leading_digit.alias("digit"))
        .groupBy("reg_ans")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(F.col("digit") == d).alias(f"n_{d}") for d in expected),
        )
    )
    n_rows = F.col("n_rows")
    deviations = {d: F.col(f"n_{d}") / n_rows - expected[d] for d in expected}
    return counts.where(n_rows >= min_rows).select(
        "reg_ans",
        "n_rows",
        (
            n_rows
            * sum(
                deviation * deviation / expected[d]
                for d, deviation in deviations.items()
            )
        ).alias("chi_square"),
        (sum(map(F.abs, deviations.values())) / len(deviations)).alias("mean_gap"),
    )


def draw_stratified_sample(
    facts: DataFrame, rows_per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample stratified by state and suspicious flag, with a sampling weight for each row.

    The rows with the lowest hashes are selected, so the sample is independent of input order and partitioning.
    """
    row_keys = [*LINE_KEY, "cnpj"]
    stratum_keys = ["uf", "valor_suspeito"]
    sample = get_top_k_per_group(
        facts,
        stratum_keys,
        [F.xxhash64(F.lit(seed), *row_keys), *row_keys],
        rows_per_stratum,
    )
    stratum_sizes = (
        facts.groupBy(*stratum_keys).count().toDF("state", "flag", "stratum_rows")
    )
    same_stratum = F.col("uf").eqNullSafe(F.col("state")) & F.col(
        "valor_suspeito"
    ).eqNullSafe(F.col("flag"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(rows_per_stratum))
    return sample.join(stratum_sizes, same_stratum).select(
        *row_keys,
        *stratum_keys,
        "valor_despesas",
        "stratum_rows",
        weight.alias("weight"),
    )
