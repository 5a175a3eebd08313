"""Incrementally ingest archives, text files and workbooks from a landing folder.

An archive member supersedes a standalone file with the same path, but may arrive after it. Rows are
therefore stored with the key of their source copy, and `read_current_ledger` filters out the few
superseded copies at read time. Existing data never has to be rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.distributed.joins import lookup_join, materialize_lookup
from balancete.distributed.ranking import get_first_per_group
from balancete.distributed.scratch import materialize_as_parquet
from balancete.functions.money import zero_if_null, total
from balancete.functions.periods import parse_period_from_path
from balancete.operators import ledger
from balancete.plans.exports import INVALID_LINES
from balancete.plans.intake import FILES
from balancete.plans.quarterly import LEDGER, apply_claims_filter, get_quarantine_tables
from balancete.schemas import QUARTER_KEY
from balancete.sinks.layout import BY_QUARTER
from balancete.sinks.store import Publication, Snapshot, Store
from balancete.sources import landing
from balancete.sources.blocks import COPY_KEY
from balancete.sources.folders import list_files
from balancete.streaming.batches import publish_batches

LANDED_FILES = "landed_files"

_FILE_TOTALS_SCHEMA = "file_path string, ano string, trimestre string, n_rows long, n_quarantined long, total_despesas decimal(25,2)"


def ingest(
    landing_dir: str, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Watch a landing folder and ingest each new file once. Files must be added atomically, by a rename.

    On every trigger, the folders are listed in Spark tasks and the listing is anti-joined to the table of
    landed files. Spark's built-in file source would list them in a single process, and would skip empty
    files and names that start with `_` or `.`, which a batch run ingests.
    """
    trigger_stream = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return publish_batches(
        trigger_stream,
        store,
        lambda _, publication: _ingest_batch(landing_dir, publication),
        interval,
    )


def _ingest_batch(landing_dir: str, publication: Publication) -> None:
    listed_files = list_files(publication.root.spark, landing_dir)
    new_files = materialize_lookup(
        publication.unseen(LANDED_FILES, listed_files, ["file_path"])
    )
    if new_files.n_rows == 0:
        return
    publication.append(LANDED_FILES, new_files.rows)
    delivery = apply_claims_filter(landing.open_quarter_folders(new_files.rows))
    parsed_lines = materialize_as_parquet(
        ledger.convert_lines(
            delivery.kept_lines, [*COPY_KEY, "line_no"], landing.OVERLONG_COLUMN
        )
    )
    publication.append(
        LEDGER,
        parsed_lines.where(F.isnull(ledger.QUARANTINE_COLUMN)).drop(
            ledger.QUARANTINE_COLUMN
        ),
        BY_QUARTER,
    )
    for table_name, df in get_quarantine_tables(parsed_lines).items():
        publication.append(table_name, df)
    publication.append(FILES, delivery.files)


def read_current_files(snapshot: Snapshot) -> DataFrame:
    """Return the file report row for the highest-precedence copy of each path."""
    return get_first_per_group(
        snapshot.read(FILES), ["file_path"], [F.desc("archive_path")]
    )


def read_current_ledger(snapshot: Snapshot) -> DataFrame:
    """Return the stored ledger rows, excluding those from superseded file copies."""
    superseded_copies = (
        snapshot.read(FILES)
        .select(*COPY_KEY)
        .join(read_current_files(snapshot), COPY_KEY, "anti")
    )
    return lookup_join(
        snapshot.read(LEDGER),
        superseded_copies,
        COPY_KEY,
        "anti",
        spread_by=["line_no"],
    )


def compute_file_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count, quarantined line count and total expense per `kept` file. Empty until a file has landed."""
    if FILES not in snapshot.tables:
        return snapshot.root.spark.createDataFrame([], _FILE_TOTALS_SCHEMA)
    ledger_totals = (
        snapshot.read(LEDGER)
        .groupBy(*COPY_KEY)
        .agg(F.count("*").alias("n_rows"), total().alias("total_despesas"))
    )
    quarantine_counts = (
        snapshot.read(INVALID_LINES)
        .groupBy(*COPY_KEY)
        .agg(F.count("*").alias("n_quarantined"))
    )
    metrics = (
        zero_if_null(name).alias(name)
        for name in ("n_rows", "n_quarantined", "total_despesas")
    )
    return (
        read_current_files(snapshot)
        .where(F.col("status") == "kept")
        .join(ledger_totals, COPY_KEY, "left")
        .join(quarantine_counts, COPY_KEY, "left")
        .withColumns(parse_period_from_path())
        .select("file_path", *QUARTER_KEY, *metrics)
    )
