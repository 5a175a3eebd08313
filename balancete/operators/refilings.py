"""Refilings (corrected filings). The latest filing for a registration number and quarter replaces all earlier rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import Lookup, lookup_join
from balancete.functions.money import zero_if_null, total
from balancete.operators.ledger import to_ledger
from balancete.schemas import FILING_KEY, LEDGER_COLUMNS, TOTAL


def get_latest_filings(refilings: DataFrame) -> DataFrame:
    """Return the latest filing and the filing count per registration number and quarter.

    Ties on `filed_at` go to the highest id. Lines without a registration number restate nothing and are ignored.
    """
    filings = (
        refilings.where(F.col("reg_ans") != "")
        .groupBy(*FILING_KEY, "filing_id")
        .agg(F.max("filed_at").alias("filed_at"))
    )
    latest = filings.groupBy(*FILING_KEY).agg(
        F.max(F.struct("filed_at", "filing_id")).alias("newest"),
        F.count("*").alias("n_filings"),
    )
    return latest.select(
        *FILING_KEY, "newest.filing_id", "newest.filed_at", "n_filings"
    )


def get_latest_filing_lines(refilings: DataFrame, latest_filings: Lookup) -> DataFrame:
    """Return the raw lines of the latest filings, deduplicating lines that were delivered more than once."""
    return lookup_join(
        refilings,
        latest_filings,
        [*FILING_KEY, "filing_id"],
        "semi",
        spread_by=["line_no"],
    ).distinct()


def to_restated_rows(lines: DataFrame) -> DataFrame:
    """Convert the latest filings' lines to ledger rows. A filing with only invalid lines still clears its quarter."""
    return to_ledger(lines, keep=["filing_id", "line_no"])


def to_original_rows(ledger: DataFrame) -> DataFrame:
    """Project ledger rows to the schema of restated rows, with a null `filing_id`."""
    return ledger.select(
        F.lit(None).cast("long").alias("filing_id"), "line_no", *LEDGER_COLUMNS
    )


def compute_refiling_impact(
    ledger: DataFrame, refilings: DataFrame, latest_filings: Lookup
) -> DataFrame:
    """Compute the totals before and after each of the latest filings, and the number of accounts it changed."""
    columns = [*FILING_KEY, "cd_conta_contabil", "valor_despesas"]
    original = lookup_join(
        ledger, latest_filings, FILING_KEY, "semi", spread_by=["line_no"]
    ).select(*columns)
    restated = to_restated_rows(
        get_latest_filing_lines(refilings, latest_filings)
    ).select(*columns)
    combined = original.withColumn("restated", F.lit(False)).unionByName(
        restated.withColumn("restated", F.lit(True))
    )
    account_totals = combined.groupBy(*FILING_KEY, "cd_conta_contabil").agg(
        total(where=~F.col("restated")).alias("before"),
        total(where=F.col("restated")).alias("after"),
    )
    changes = account_totals.groupBy(*FILING_KEY).agg(
        total("before").alias("total_before"),
        total("after").alias("total_after"),
        F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias(
            "n_accounts_changed"
        ),
    )
    return latest_filings.rows.join(changes, FILING_KEY, "left").select(
        *FILING_KEY,
        "filing_id",
        "n_filings",
        "total_before",
        "total_after",
        (zero_if_null("total_after") - zero_if_null("total_before"))
        .cast(TOTAL)
        .alias("difference"),
        zero_if_null("n_accounts_changed").alias("n_accounts_changed"),
    )
