"""Ingest a delivery: plan downloads, extract archives and store the ledgers as raw text."""

from pyspark.sql import DataFrame

from balancete.distributed.scratch import scratch_scope
from balancete.filesystem import Folder
from balancete.functions.periods import parse_period_from_path
from balancete.schemas import LEDGER_FIELDS, QUARTER_KEY
from balancete.sinks.layout import BY_QUARTER, UNPARTITIONED, Layout
from balancete.sinks.store import Store
from balancete.sources import archives, landing, listings
from balancete.sources.folders import is_listing_root

MANIFEST = "download_manifest"
ARCHIVE_MEMBERS = "archive_members"
RAW_LEDGER = "raw_ledger"
FILES = "files"
OVERLONG_RECORDS = "overlong_records"
HEADER_PROFILE = "header_profile"
ALL_COLUMNS = "all_columns"


def plan_downloads(pages: DataFrame, store: Store, n_archives: int = 3) -> DataFrame:
    """Save a manifest of each site's latest archives without downloading them."""
    return store.save(
        MANIFEST,
        listings.find_latest_archives(listings.extract_links(pages), n_archives),
    )


def unpack_archives(files: DataFrame, out_dir: str, store: Store) -> DataFrame:
    """Extract every archive into `out_dir`, and record the extracted members and any corrupt archives.

    `out_dir` must not be the landing folder: members would overwrite landed files, and nested
    archives would be picked up as input on the next run.
    """
    out_uri = Folder(store.spark, out_dir).uri
    if is_listing_root(files, out_uri):
        raise ValueError(f"{out_dir} is the landing folder. Unpack into another one.")
    return store.save(ARCHIVE_MEMBERS, archives.extract(files, out_uri))


def _write_delivery(
    delivery: landing.Delivery,
    lines: DataFrame,
    store: Store,
    layout: Layout = UNPARTITIONED,
) -> DataFrame:
    with store.publication() as publication:
        publication.replace_with_quarantine(
            RAW_LEDGER, OVERLONG_RECORDS, lines, landing.OVERLONG_COLUMN, layout
        )
        publication.replace(FILES, delivery.report())
    return publication.read(RAW_LEDGER)


def ingest_quarter_folders(files: DataFrame, store: Store) -> DataFrame:
    """Ingest all ledgers in quarter folders, whether archived or not, and save a per-file status report."""
    delivery = landing.open_quarter_folders(files)
    lines_with_period = delivery.lines().withColumns(parse_period_from_path())
    lines = lines_with_period.select(
        "file_path", *QUARTER_KEY, *LEDGER_FIELDS, landing.OVERLONG_COLUMN
    )
    return _write_delivery(delivery, lines, store, BY_QUARTER)


def ingest_loose_files(files: DataFrame, pattern: str, store: Store) -> DataFrame:
    """Ingest the non-archived files matching `pattern` in any folder, and save a per-file status report."""
    delivery = landing.open_files(files, pattern)
    return _write_delivery(
        delivery,
        delivery.lines().select("file_path", *LEDGER_FIELDS, landing.OVERLONG_COLUMN),
        store,
    )


def profile_headers(files: DataFrame, store: Store) -> DataFrame:
    """Save a schema drift profile of the text ledgers' headers, and all their records unioned by column name."""
    with scratch_scope(store.spark), store.publication() as publication:
        delivery = landing.open_files(files, landing.TEXT_FILE_PATTERN)
        publication.replace(HEADER_PROFILE, delivery.header_profile())
        publication.replace(ALL_COLUMNS, delivery.combined())
    return publication.read(HEADER_PROFILE)
