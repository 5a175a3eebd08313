"""Audits of the chart of accounts: hierarchy, descriptions and balance continuity.

An account's ancestors are the other accounts in the same filing whose codes are a prefix of its code. A single
filing can hold much of the ledger, so filings are range-partitioned into sections and the hierarchy is
resolved within each section.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.joins import materialize_lookup
from balancete.distributed.sizing import (
    ensure_min_partitions,
    rows_per_task,
    estimate_task_count,
)
from balancete.functions.money import total
from balancete.functions.periods import parse_period_from_path, quarter_index
from balancete.functions.text import (
    collapse_whitespace,
    null_if_empty,
    unicode_normalize,
)
from balancete.schemas import FILING_KEY, QUARTER_KEY, TOTAL

ACCOUNT_CODE_COL = "cd_conta_contabil"
_ACCOUNT_KEYS = [*FILING_KEY, ACCOUNT_CODE_COL]
_SECTION_KEYS = [*FILING_KEY, "section"]

# Sections vary in size and are hash-partitioned across tasks. Keep them small so that each task can handle several.
_SECTIONS_PER_TASK = 8


def _pre_aggregate_hot_accounts(lines: DataFrame, hot_accounts: DataFrame) -> DataFrame:
    """Pre-aggregate the lines of `hot_accounts` to avoid shuffle skew, leaving other lines unchanged."""
    if hot_accounts.isEmpty():
        return lines
    hot_lines, other_lines = (
        lines.join(F.broadcast(hot_accounts), _ACCOUNT_KEYS, how)
        for how in ("semi", "anti")
    )
    return other_lines.unionByName(
        hot_lines.groupBy(*_ACCOUNT_KEYS).agg(total().alias("valor_despesas"))
    )


def _partition_account_totals(
    ledger: DataFrame, raw_lines: DataFrame | None
) -> DataFrame:
    """Return each filing's account totals, partitioned by `section` so that per-section work needs no further shuffle.

    Sections are ranges of account codes with randomly sampled boundaries; a filing without boundaries has a
    null section. An account whose code is a prefix of a later boundary is flagged `spans` and replicated to every
    section that may contain its descendants, with `is_home` set in the first. Every account is therefore
    co-located with all its ancestors, regardless of the boundaries.
    """
    spark = ledger.sparkSession
    lines = ledger.dropna(subset=["reg_ans", ACCOUNT_CODE_COL]).select(
        *_ACCOUNT_KEYS, "valor_despesas"
    )
    keys = (
        (
            lines
            if raw_lines is None
            else raw_lines.withColumns(parse_period_from_path())
        )
        .select(*_ACCOUNT_KEYS)
        .dropna()
    )
    fraction = min(_SECTIONS_PER_TASK / rows_per_task(spark), 1.0)
    # Sample only a few rows per task, which bounds the size of both broadcasts.
    sample = materialize_lookup(keys.sample(fraction=fraction, seed=0))
    boundaries = sample.rows.groupBy(*FILING_KEY).agg(
        F.collect_set(ACCOUNT_CODE_COL).alias("cuts")
    )
    hot_accounts = sample.rows.groupBy(*_ACCOUNT_KEYS).count().where(F.col("count") > 1)

    code = F.col(ACCOUNT_CODE_COL)
    first_section = F.array_size(F.filter("cuts", lambda boundary: boundary <= code))
    last_section = F.array_size(
        F.filter(
            "cuts", lambda boundary: (boundary <= code) | boundary.startswith(code)
        )
    )
    with_sections = (
        _pre_aggregate_hot_accounts(lines, hot_accounts)
        .join(F.broadcast(boundaries), FILING_KEY, "left")
        .withColumns({"first": first_section, "last": last_section})
        .withColumn("section", F.explode_outer(F.sequence("first", "last")))
        .withColumns(
            {
                "is_home": F.col("section").eqNullSafe(F.col("first")),
                "spans": F.col("first") < F.col("last"),
            }
        )
    )
    by_section = ensure_min_partitions(
        with_sections.repartition(*_SECTION_KEYS),
        estimate_task_count(spark, sample.n_rows / fraction),
        *_SECTION_KEYS
    )
    return by_section.groupBy(*_SECTION_KEYS, ACCOUNT_CODE_COL, "is_home", "spans").agg(
        total().alias("total")
    )


def _explode_code_prefixes(df: DataFrame, lengths: Column) -> DataFrame:
    """Return one row per account code `prefix` with a length in `lengths`, including the full code."""
    prefix_lengths = F.filter(
        lengths, lambda length: length <= F.length(ACCOUNT_CODE_COL)
    )
    return df.withColumn("length", F.explode(prefix_lengths)).withColumn(
        "prefix", F.left(ACCOUNT_CODE_COL, "length")
    )


def compute_leaf_totals(
    ledger: DataFrame, raw_lines: DataFrame | None = None
) -> DataFrame:
    """Compute each filing's total over all accounts and over leaf accounts only, which avoids double counting.

    See `find_rollup_mismatches` for `raw_lines`.
    """
    # When sorted by code, an account's descendants immediately follow it.
    next_code = F.lead(ACCOUNT_CODE_COL).over(
        Window.partitionBy(*_SECTION_KEYS).orderBy(ACCOUNT_CODE_COL)
    )
    is_home = F.col("is_home")
    is_leaf = F.col("is_leaf")
    # An account that spans sections is aggregated separately, since it is a leaf only if it is a leaf in every section.
    include_in_leaf_totals = F.col("spanning").isNull() | F.col("leaf_throughout")
    return (
        _partition_account_totals(ledger, raw_lines)
        .withColumn(
            "is_leaf", ~next_code.startswith(F.col(ACCOUNT_CODE_COL)).eqNullSafe(True)
        )
        .groupBy(
            *FILING_KEY,
            F.when(F.col("spans"), F.col(ACCOUNT_CODE_COL)).alias("spanning")
        )
        .agg(
            F.count_if(is_home).alias("n_accounts"),
            F.count_if(is_home & is_leaf).alias("n_leaves"),
            total("total", where=is_home).alias("total"),
            total("total", where=is_home & is_leaf).alias("leaf_total"),
            F.bool_and(is_leaf).alias("leaf_throughout"),
        )
        .groupBy(*FILING_KEY)
        .agg(
            F.sum("n_accounts").alias("n_accounts"),
            F.sum(F.when(include_in_leaf_totals, F.col("n_leaves")).otherwise(0)).alias(
                "n_leaves"
            ),
            total("total").alias("total_despesas"),
            total("leaf_total", where=include_in_leaf_totals).alias("leaf_total"),
        )
    )


def find_rollup_mismatches(
    ledger: DataFrame, raw_lines: DataFrame | None = None
) -> DataFrame:
    """Find parent accounts whose total differs from the sum of their direct children. Levels may be skipped.

    If the ledger is not materialized, pass its `raw_lines` to sample section boundaries without computing it twice.
    """
    lengths = F.collect_set(F.length(ACCOUNT_CODE_COL)).over(
        Window.partitionBy(*_SECTION_KEYS)
    )
    accounts = _partition_account_totals(ledger, raw_lines).withColumn(
        "lengths", lengths
    )
    is_full_code = F.col("prefix") == F.col(ACCOUNT_CODE_COL)
    children = (
        _explode_code_prefixes(accounts, F.col("lengths"))
        .withColumn(
            "parent_total",
            F.max(F.when(is_full_code, F.col("total"))).over(
                Window.partitionBy(*_SECTION_KEYS, "prefix")
            ),
        )
        .where(F.col("is_home") & ~is_full_code & F.col("parent_total").isNotNull())
        .groupBy(*_SECTION_KEYS, ACCOUNT_CODE_COL, "total")
        .agg(
            F.max("length").alias("nearest"),
            F.max_by("parent_total", "length").alias("parent_total"),
        )
    )
    parent_total = F.max("parent_total").alias("parent_total")
    difference = (F.col("parent_total") - F.col("children_total")).cast(TOTAL)
    rollups = (
        children.groupBy(
            *_SECTION_KEYS, F.left(ACCOUNT_CODE_COL, "nearest").alias(ACCOUNT_CODE_COL)
        )
        .agg(
            F.count("*").alias("n_children"),
            parent_total,
            total("total").alias("children_total"),
        )
        # Rollups are already complete in a filing without boundaries, so drop the matching ones before the shuffle.
        .where(F.col("section").isNotNull() | (difference != 0))
        .groupBy(*_ACCOUNT_KEYS)
        .agg(
            F.sum("n_children").alias("n_children"),
            parent_total,
            total("children_total").alias("children_total"),
        )
    )
    return rollups.withColumn("difference", difference).where(F.col("difference") != 0)


def find_continuity_breaks(ledger: DataFrame) -> DataFrame:
    """Find accounts whose opening balance differs from the immediately preceding quarter's closing balance."""
    balances = (
        ledger.dropna(subset=["reg_ans", ACCOUNT_CODE_COL])
        .groupBy("reg_ans", ACCOUNT_CODE_COL, *QUARTER_KEY)
        .agg(
            total("vl_saldo_inicial").alias("opening"),
            total("vl_saldo_final").alias("closing"),
        )
        .withColumn("quarter_index", quarter_index())
    )
    account_window = Window.partitionBy("reg_ans", ACCOUNT_CODE_COL).orderBy(
        "quarter_index"
    )
    is_consecutive = (
        F.lag("quarter_index").over(account_window) == F.col("quarter_index") - 1
    )
    return (
        balances.withColumn(
            "previous_closing",
            F.when(is_consecutive, F.lag("closing").over(account_window)),
        )
        .where(F.col("opening") != F.col("previous_closing"))
        .select(
            "reg_ans", ACCOUNT_CODE_COL, *QUARTER_KEY, "previous_closing", "opening"
        )
        .withColumn(
            "difference", (F.col("opening") - F.col("previous_closing")).cast(TOTAL)
        )
    )


def build_account_dictionary(ledger: DataFrame) -> DataFrame:
    """Return each account code with its most frequent description, ignoring case, spacing and Unicode composition.

    A single scan counts each code's descriptions and insurers; only distinct descriptions are normalized.
    """
    counts = (
        ledger.where(F.col(ACCOUNT_CODE_COL).isNotNull())
        .groupingSets(
            [[ACCOUNT_CODE_COL, "descricao_gastos"], [ACCOUNT_CODE_COL, "reg_ans"]],
            ACCOUNT_CODE_COL,
            "descricao_gastos",
            "reg_ans",
        )
        .agg((F.count("*") * F.grouping("reg_ans")).alias("n_rows"))
    )
    normalized_description = null_if_empty(
        collapse_whitespace(unicode_normalize(F.col("descricao_gastos"), "NFC"))
    )
    description_counts = (
        counts.withColumn("wording", normalized_description)
        .groupBy(ACCOUNT_CODE_COL, "wording")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("reg_ans").alias("n_insurers"))
    )
    frequency_sort_key = F.when(
        F.col("wording").isNotNull(), F.struct(-F.col("n_rows"), "wording")
    )
    return description_counts.groupBy(ACCOUNT_CODE_COL).agg(
        F.min(frequency_sort_key)["wording"].alias("wording"),
        F.count("wording").alias("n_wordings"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_insurers").alias("n_insurers"),
    )
