"""Join the ledger to the registry to build the fact rows that all reports read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import Lookup, lookup_join, materialize_lookup
from balancete.distributed.scratch import materialize
from balancete.functions.evaluation import cached_expression
from balancete.functions.money import total
from balancete.functions.periods import Quarter, parse_period_from_path
from balancete.functions.tax_ids import is_valid_tax_id
from balancete.operators import registry as registry_ops
from balancete.operators.ledger import add_expense_columns
from balancete.schemas import FILING_KEY, INSURER_COLUMNS, LINE_KEY, QUARTER_KEY

# Defaults for rows with no registry match. The other insurer columns stay null.
_UNMATCHED_DEFAULTS = {"cnpj": "", "cnpj_invalido": True}

# Ledger columns that cannot be recomputed. Filing-level columns are kept adjacent so that they compress together.
_FILING_COLUMNS = ["file_path", *FILING_KEY, "data"]
_LINE_COLUMNS = [
    "line_no",
    "vl_saldo_inicial",
    "vl_saldo_final",
    "cd_conta_contabil",
    "descricao_gastos",
]


@cached_expression
def _has_invalid_tax_id() -> Column:
    return ~is_valid_tax_id(F.col("cnpj"))


def select_insurer_details(
    registry: DataFrame, columns: Sequence[str] = INSURER_COLUMNS
) -> DataFrame:
    """Select `columns` from a cleaned registry, along with the ledger's join key, `reg_ans`.

    Tax ids are validated here, once per company rather than once per ledger row.
    """
    if "cnpj_invalido" in columns:
        registry = registry.withColumn("cnpj_invalido", _has_invalid_tax_id())
    return registry.where(F.col("reg_op").isNotNull()).select(
        F.col("reg_op").alias("reg_ans"), *columns
    )


def _fill_unmatched(left_df: DataFrame, joined: DataFrame) -> DataFrame:
    added_columns = (name for name in joined.columns if name not in left_df.columns)
    filled_columns = (
        (
            F.coalesce(name, F.lit(_UNMATCHED_DEFAULTS[name])).alias(name)
            if name in _UNMATCHED_DEFAULTS
            else name
        )
        for name in added_columns
    )
    return joined.select(*left_df.columns, *filled_columns)


def enrich(
    ledger: DataFrame,
    insurers: DataFrame | Lookup,
    raw_lines: DataFrame | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Left join the ledger to the output of `select_insurer_details` on the exact registration number string.

    Unmatched rows get an empty tax id, flagged as invalid. A registration number shared by two companies
    yields one row for each. If the ledger is not materialized, pass its `raw_lines`: a shuffle join can
    then detect skewed keys from that single column instead of recomputing the ledger.
    `gathered` is passed through to `lookup_join`.
    """
    joined = lookup_join(
        ledger,
        insurers,
        ["reg_ans"],
        "left",
        spread_by=LINE_KEY,
        keys_like=raw_lines,
        gathered=gathered,
    )
    return _fill_unmatched(ledger, joined)


def enrich_for_write(
    ledger: DataFrame, insurers: DataFrame | Lookup, raw_lines: DataFrame | None = None
) -> DataFrame:
    """Apply `enrich` to `to_ledger` output that will be sorted and written in full.

    Rows are repartitioned by insurer before the join widens them, regardless of registry size. This keeps each task
    small enough to sort, whatever the input splits, and confines an insurer's details to a few files per quarter.
    The expense and its flag are dropped before the shuffle and recomputed afterwards.
    """
    facts = add_expense_columns(
        enrich(
            ledger.select(*_FILING_COLUMNS, *_LINE_COLUMNS),
            insurers,
            raw_lines,
            gathered=True,
        )
    )
    return facts.select(
        *ledger.columns, *(name for name in facts.columns if name not in ledger.columns)
    )


def enrich_subtotals(subtotals: DataFrame, insurers: DataFrame | Lookup) -> DataFrame:
    """Enrich rows pre-aggregated by registration number. A shuffle join reads them twice, so it materializes them first."""
    insurers = materialize_lookup(insurers)
    left_df = subtotals if insurers.fits_broadcast else materialize(subtotals)
    return _fill_unmatched(
        left_df,
        lookup_join(left_df, insurers, ["reg_ans"], "left", spread_by=left_df.columns),
    )


def diff_insurer_details(facts: DataFrame, insurers: DataFrame) -> DataFrame:
    """Diff the facts' insurer details against `insurers`: `outcome`, `old` and `new` per changed `reg_ans` and `cnpj`.

    An insert is keyed by the registration number's lowest existing tax id, which has one fact row per ledger line.
    """
    old_details = materialize(
        facts.where(F.col("reg_ans").isNotNull())
        .select("reg_ans", *INSURER_COLUMNS)
        .distinct()
    )
    new_details = enrich_subtotals(
        old_details.groupBy("reg_ans").agg(F.min("cnpj").alias("lowest")), insurers
    )
    details = F.struct(*INSURER_COLUMNS)
    old = F.col("old")
    new = F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        old_details.select("reg_ans", "cnpj", details.alias("old"))
        .join(
            new_details.select("reg_ans", "cnpj", "lowest", details.alias("new")),
            ["reg_ans", "cnpj"],
            "full",
        )
        .where(~old.eqNullSafe(new))
        .withColumn(
            "cnpj", F.when(old.isNull(), F.col("lowest")).otherwise(F.col("cnpj"))
        )
        .select("reg_ans", "cnpj", outcome.alias("outcome"), old, new)
    )


def aggregate_filing_subtotals(
    ledger: DataFrame, by: Sequence[str | Column] = ()
) -> DataFrame:
    """Sum `valor_despesas` and count rows as `n_rows`, grouped by registration number, quarter and `by`."""
    return ledger.groupBy(*FILING_KEY, *by).agg(
        F.count("*").alias("n_rows"), total().alias("valor_despesas")
    )


def fact_subtotals(
    ledger: DataFrame, insurers: DataFrame | Lookup, by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return pre-aggregated facts for reports that only need sums and counts.

    The ledger is aggregated before the join, so only a few rows per insurer are shuffled or joined.
    """
    return enrich_subtotals(aggregate_filing_subtotals(ledger, by), insurers)


def count_facts(facts: DataFrame, where: Column | None = None) -> Column:
    """Count the fact rows in a group, whether `facts` holds individual rows or subtotals."""
    weight = F.col("n_rows") if "n_rows" in facts.columns else F.lit(1)
    return F.sum(weight if where is None else F.when(where, weight).otherwise(0))


def enrich_as_of(
    ledger: DataFrame,
    snapshots: DataFrame,
    columns: Sequence[str] = INSURER_COLUMNS,
    raw_lines: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest registry snapshot as of the end of its quarter.

    Each quarter's snapshot is resolved from the list of snapshot dates, which turns the range join into an equi-join.
    See `enrich` for `raw_lines`.
    """
    snapshot_by_quarter = {
        Quarter.containing(day): day
        for day in registry_ops.list_snapshot_dates(snapshots)
    }
    period = F.concat(*QUARTER_KEY)
    candidate_dates = (
        F.when(period >= "".join(quarter), day)
        for quarter, day in reversed(snapshot_by_quarter.items())
    )
    snapshot_date = F.coalesce(*candidate_dates, F.lit(None).cast("date"))
    dated_ledger = ledger.withColumn("downloaded_on", snapshot_date)
    join_keys_df = (
        None
        if raw_lines is None
        else raw_lines.withColumns(parse_period_from_path()).withColumn(
            "downloaded_on", snapshot_date
        )
    )
    insurers = select_insurer_details(
        registry_ops.clean_registry(snapshots, per=["downloaded_on"]),
        ["downloaded_on", *columns],
    )
    joined = lookup_join(
        dated_ledger,
        insurers,
        ["downloaded_on", "reg_ans"],
        "left",
        spread_by=LINE_KEY,
        keys_like=join_keys_df,
    )
    return _fill_unmatched(dated_ledger, joined)
