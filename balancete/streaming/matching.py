"""Incrementally join corrected lines to the original lines they change.

Either side may arrive arbitrarily late, so no watermark could evict rows from the state of a
stream-stream join, and that state would grow to the whole ledger. Instead, both sides are stored in
tables partitioned by quarter, and each micro-batch reads only the partitions that it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.distributed.joins import lookup_join
from balancete.distributed.scratch import materialize
from balancete.functions.periods import (
    parse_period_from_path,
    is_in_quarter_folder,
    collect_quarters,
)
from balancete.operators.ledger import parse_values
from balancete.schemas import FILING_KEY, LINE_KEY, TOTAL
from balancete.sinks.layout import BY_QUARTER
from balancete.sinks.store import Publication, Store
from balancete.streaming.batches import publish_batches

ORIGINALS = "originals"
CORRECTIONS = "corrections"
PAIRS = "pairs"

CORRECTION_WINDOW_DAYS = 90

_ACCOUNT_KEY = [*FILING_KEY, "cd_conta_contabil"]
_CORRECTION_KEY = ["filing_id", "filing_line_no"]
_ORIGINAL_COLUMNS = [*_ACCOUNT_KEY, *LINE_KEY, "landed_at", "original"]
_CORRECTION_COLUMNS = [*_ACCOUNT_KEY, *_CORRECTION_KEY, "filed_at", "corrected"]


def _parse_valid_lines(lines: DataFrame, expense_column: str) -> DataFrame:
    keyed_lines = lines.where(
        (F.col("reg_ans") != "") & (F.col("cd_conta_contabil") != "")
    )
    return (
        parse_values(keyed_lines)
        .where(F.col("problem").isNull())
        .withColumnRenamed("valor_despesas", expense_column)
    )


def _join_corrections(originals: DataFrame, corrections: DataFrame) -> DataFrame:
    landed_at = F.col("landed_at")
    difference = F.col("corrected") - F.col("original")
    is_in_window = F.col("filed_at").between(
        landed_at, landed_at + F.make_dt_interval(F.lit(CORRECTION_WINDOW_DAYS))
    )
    return (
        lookup_join(originals, corrections, _ACCOUNT_KEY, spread_by=LINE_KEY)
        .where(is_in_window & (difference != 0))
        .select(*LINE_KEY, *_CORRECTION_KEY, difference.cast(TOTAL).alias("difference"))
    )


def _match_batch(batch: DataFrame, publication: Publication) -> None:
    """Join new originals to all corrections and new corrections to stored originals, so each pair is emitted once."""
    batch = materialize(batch)
    originals = batch.where(F.col("original").isNotNull()).select(*_ORIGINAL_COLUMNS)
    corrections = (
        batch.where(F.col("corrected").isNotNull())
        .select(*_CORRECTION_COLUMNS)
        .distinct()
    )
    corrected_quarters = collect_quarters(corrections)
    corrections = publication.unseen(
        CORRECTIONS, corrections, _CORRECTION_KEY, corrected_quarters
    )

    pairs = _join_corrections(
        originals,
        publication.read_with(CORRECTIONS, corrections, collect_quarters(originals)),
    )
    if ORIGINALS in publication.tables:
        pairs = pairs.unionByName(
            _join_corrections(
                publication.read(ORIGINALS, corrected_quarters), corrections
            )
        )
    publication.append(PAIRS, pairs)
    publication.append(ORIGINALS, originals, BY_QUARTER)
    publication.append(CORRECTIONS, corrections, BY_QUARTER)


def match_corrections(
    lines: DataFrame, refilings: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append one row per matching pair of original line and correction.

    A correction matches if it has the same account key and a different expense, and was filed within 90 days
    after the original landed.
    """
    originals = _parse_valid_lines(
        lines.where(is_in_quarter_folder()).withColumns(parse_period_from_path()),
        "original",
    )
    corrections = _parse_valid_lines(refilings, "corrected").withColumnRenamed(
        "line_no", "filing_line_no"
    )
    combined = originals.select(*_ORIGINAL_COLUMNS).unionByName(
        corrections.select(*_CORRECTION_COLUMNS), allowMissingColumns=True
    )
    return publish_batches(combined, store, _match_batch, interval)
