"""Incrementally apply corrected filings to the stored ledger and summary.

Every received line is logged once, and the latest filing is always selected from that log. The result
is therefore independent of arrival order and batch boundaries, and applying a batch is idempotent.
Only the filings that a batch restates are recomputed, and only their buckets are read or rewritten.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import materialize_lookup
from balancete.distributed.scratch import materialize, scratch_scope
from balancete.operators import ledger, refilings, summary
from balancete.operators.summary import SUMMARY_KEY
from balancete.schemas import FILING_KEY, REFILING_KEY
from balancete.sinks.buckets import KeyedUpdate, overwrite_bucketed, drop_bucket_column
from balancete.sinks.store import Publication, Store

RECEIVED_LINES = "received_lines"
LEDGER = "ledger"
INVALID_LINES = "unusable_filing_lines"
FILING_MOMENTS = "filing_moments"
SUMMARY_MOMENTS = "summary_moments"


@dataclass(frozen=True)
class Restatement:
    """The (registration number, quarter) keys a batch restates, and the raw lines of each key's latest filing."""

    update: KeyedUpdate
    lines: DataFrame


def ingest_batch(publication: Publication, batch: DataFrame) -> Restatement:
    """Append a batch's new lines to the log and resolve the latest filing for each restated key."""
    batch = materialize(batch.where(F.col("reg_ans") != "").distinct())
    update = KeyedUpdate(publication, batch, FILING_KEY)
    received = update.stored_with(RECEIVED_LINES, batch)
    update.append_unseen(RECEIVED_LINES, batch, REFILING_KEY)
    return Restatement(
        update,
        materialize(
            refilings.get_latest_filing_lines(
                received, materialize_lookup(refilings.get_latest_filings(received))
            )
        ),
    )


def initialize_ledger(store: Store, ledger_rows: DataFrame) -> None:
    """Initialize a store with the ledger as originally filed."""
    with store.publication() as publication:
        overwrite_bucketed(
            publication, LEDGER, refilings.to_original_rows(ledger_rows), FILING_KEY
        )


def merge_into_ledger(store: Store, batch: DataFrame) -> DataFrame:
    """Atomically replace the stored rows of each restated insurer and quarter, and return the ledger."""
    with scratch_scope(store.spark), store.publication() as publication:
        restatement = ingest_batch(publication, batch)
        restatement.update.replace(
            LEDGER, refilings.to_restated_rows(restatement.lines)
        )
        restatement.update.replace(
            INVALID_LINES, ledger.get_invalid_lines(restatement.lines)
        )
    return drop_bucket_column(publication.read(LEDGER))


def initialize_summary(
    store: Store, ledger_rows: DataFrame, registry: DataFrame
) -> None:
    """Initialize a store with the summary moments and the per-filing moments that corrections later subtract."""
    with store.publication() as publication:
        overwrite_bucketed(
            publication,
            FILING_MOMENTS,
            summary.compute_moments(ledger_rows, FILING_KEY),
            FILING_KEY,
        )
        rekeyed_moments = summary.rekey_by_name_and_state(
            publication.read(FILING_MOMENTS), registry
        )
        overwrite_bucketed(
            publication,
            SUMMARY_MOMENTS,
            summary.merge_moments(rekeyed_moments, SUMMARY_KEY),
            SUMMARY_KEY,
        )


def update_summary(store: Store, batch: DataFrame, registry: DataFrame) -> None:
    """Update the stored summary by subtracting the old moments of restated filings and adding the new ones.

    Does not read the ledger. `registry` must be the one used to initialize the summary.
    """
    with scratch_scope(store.spark), store.publication() as publication:
        restatement = ingest_batch(publication, batch)
        restated_moments = materialize(
            summary.compute_moments(
                refilings.to_restated_rows(restatement.lines), FILING_KEY
            )
        )
        filing_deltas = restated_moments.unionByName(
            summary.negate_moments(restatement.update.stored(FILING_MOMENTS))
        )
        restatement.update.replace(FILING_MOMENTS, restated_moments)
        summary_deltas = materialize(
            summary.rekey_by_name_and_state(filing_deltas, registry)
        )
        summary_update = KeyedUpdate(publication, summary_deltas, SUMMARY_KEY)
        summary_update.replace(
            SUMMARY_MOMENTS,
            summary.merge_moments(
                summary_update.stored_with(SUMMARY_MOMENTS, summary_deltas), SUMMARY_KEY
            ),
        )


def read_summary(store: Store) -> DataFrame:
    """Return the total, mean and standard deviation derived from the stored summary moments."""
    return summary.statistics_from_moments(store.read(SUMMARY_MOMENTS))


def assign_batch_by_arrival(df: DataFrame, arrival_col: str, n_batches: int) -> Column:
    """Return a zero-based batch number that splits rows into similarly sized batches by `arrival_col`."""
    arrival_seconds = F.unix_seconds(F.col(arrival_col).cast("timestamp"))
    probabilities = [batch / n_batches for batch in range(1, n_batches)]
    boundaries = df.select(arrival_seconds.alias("moment")).approxQuantile(
        "moment", probabilities, 0.01
    )
    return sum(
        ((arrival_seconds > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


def apply_refiling_backlog(
    store: Store, backlog: DataFrame, registry: DataFrame, n_batches: int = 2
) -> DataFrame:
    """Apply a backlog of filings in order of arrival, publishing the summary after each batch."""
    batch_no = assign_batch_by_arrival(backlog, "received_at", n_batches)
    for batch in range(n_batches):
        update_summary(store, backlog.where(batch_no == batch), registry)
    return read_summary(store)
