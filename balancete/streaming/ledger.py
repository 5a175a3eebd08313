"""Streaming jobs over raw ledger lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.distributed.joins import lookup_join, materialize_lookup
from balancete.distributed.scratch import materialize
from balancete.functions.periods import (
    parse_period_from_path,
    is_in_quarter_folder,
    collect_quarters,
)
from balancete.operators import enrichment, ledger
from balancete.plans.exports import INVALID_LINES
from balancete.plans.quarterly import LEDGER
from balancete.reports import states
from balancete.schemas import QUARTER_KEY
from balancete.sinks.layout import BY_QUARTER, Layout
from balancete.sinks.store import Publication, Snapshot, Store
from balancete.streaming.batches import publish_batches

QUALIFIED_FILES = "kept_files"
PENDING_FILES = "waiting_files"
PENDING_LINES = "lines_set_aside"
INSURER_TOTALS = "insurer_totals"
STATE_TOTALS = "state_totals"


def consolidate(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append a file's lines to the ledger once the file mentions claims, backfilling its earlier lines.

    Pending lines are written once, partitioned by batch, and a partition is reread only when one of its
    files qualifies. Keyed state would put all of a large file's lines in one task. Lines from files outside
    the quarter folders can never qualify and are dropped.
    """
    return publish_batches(lines, store, _consolidate_batch, interval)


def read_pending_lines(snapshot: Snapshot) -> DataFrame:
    """Return the lines of files that have not qualified yet."""
    lines = lookup_join(
        snapshot.read(PENDING_LINES),
        snapshot.read(QUALIFIED_FILES),
        ["file_path"],
        "anti",
        spread_by=["line_no"],
    )
    return lines.drop("batch")


def _consolidate_batch(batch: DataFrame, publication: Publication) -> None:
    classified_files = (
        ledger.classify_files(batch)
        .where(F.col("verdict") != "stray")
        .select("file_path", "verdict")
    )
    candidate_files = materialize(
        publication.unseen(QUALIFIED_FILES, classified_files, ["file_path"])
    )
    newly_qualified = candidate_files.where(F.col("verdict") == "kept").select(
        "file_path"
    )
    pending_files = materialize_lookup(
        candidate_files.where(F.col("verdict") != "kept").select("file_path")
    )

    new_lines = batch.where(is_in_quarter_folder()).withColumns(
        parse_period_from_path()
    )
    qualified_lines = lookup_join(
        new_lines, pending_files, ["file_path"], "anti", spread_by=["line_no"]
    )
    if PENDING_FILES in publication.tables:
        backfill_batches = (
            publication.read(PENDING_FILES)
            .join(newly_qualified, "file_path", "semi")
            .select("batch")
            .distinct()
        )
        buffered_lines = publication.read(
            PENDING_LINES, {tuple(row) for row in backfill_batches.collect()}
        ).drop("batch")
        qualified_lines = qualified_lines.unionByName(
            lookup_join(
                buffered_lines,
                newly_qualified,
                ["file_path"],
                "semi",
                spread_by=["line_no"],
            )
        )
    publication.append(LEDGER, ledger.to_ledger(qualified_lines), BY_QUARTER)
    publication.append(INVALID_LINES, ledger.get_invalid_lines(qualified_lines))

    batch_version = F.lit(str(publication.version))
    pending_lines = lookup_join(
        new_lines, pending_files, ["file_path"], "semi", spread_by=["line_no"]
    )
    publication.append(
        PENDING_LINES,
        pending_lines.withColumn("batch", batch_version),
        Layout(folders=["batch"]),
    )
    publication.append(
        PENDING_FILES, pending_files.rows.withColumn("batch", batch_version)
    )
    publication.append(QUALIFIED_FILES, newly_qualified)


def maintain_state_totals(
    lines: DataFrame, registry: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update each state's quarterly total and mean per insurer. Each batch must contain complete files.

    Totals are also stored per legal name, so that a name that spans several batches is counted only once.
    """
    insurers = materialize_lookup(
        enrichment.select_insurer_details(registry, ["razao_social", "uf"])
    )

    def update_totals(batch: DataFrame, publication: Publication) -> None:
        facts = enrichment.fact_subtotals(ledger.consolidate(batch), insurers)
        batch_totals = materialize(states.insurer_state_totals(facts, QUARTER_KEY))
        combined_totals = publication.read_with(
            INSURER_TOTALS, batch_totals, collect_quarters(batch_totals)
        )
        publication.replace_parts(
            INSURER_TOTALS, states.insurer_state_totals(combined_totals, QUARTER_KEY)
        )
        publication.replace_parts(
            STATE_TOTALS, states.state_totals(combined_totals, QUARTER_KEY)
        )

    return publish_batches(lines, store, update_totals, interval)
