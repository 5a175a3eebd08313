"""Quarterly pipeline from a landing folder and the registry to the expense export and the summary.

The pipeline has two stages, consolidation and export, each published with a fingerprint of its input.
A rerun skips stages whose input is unchanged: both after a completed run, and only the first after an
interruption between them or a registry change. Previous exports remain readable during a run.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join
from balancete.distributed.scratch import materialize, scratch_scope
from balancete.functions.periods import (
    LANDING_FOLDER,
    Quarter,
    parse_period_from_path,
    path_matches,
    is_under_quarter_folders,
)
from balancete.operators import enrichment, ledger, summary
from balancete.operators import registry as registry_ops
from balancete.plans.exports import FACT_EXPORT, LEDGER, SUMMARY_EXPORT, INVALID_LINES
from balancete.plans.intake import FILES, OVERLONG_RECORDS
from balancete.schemas import FACT, RAW_REGISTRY_COLUMNS
from balancete.sinks.layout import BY_QUARTER
from balancete.sinks.store import Publication, Store
from balancete.sources import landing
from balancete.sources.folders import list_files

SUMMARY = "summary"
LANDED_REGISTRY = "landed_registry"
REGISTRY_FILES = "registry_files"
OVERLONG_REGISTRY_RECORDS = "overlong_registry_records"


@dataclass(frozen=True)
class FilteredDelivery:
    """A delivery after the claims filter: the kept files' records, including overlong ones, and the file report."""

    kept_lines: DataFrame
    files: DataFrame

    def ledger_rows(self) -> DataFrame:
        return ledger.to_ledger(
            self.kept_lines.where(F.isnull(landing.OVERLONG_COLUMN))
        )


def apply_claims_filter(delivery: landing.Delivery) -> FilteredDelivery:
    """Keep only files that contain claims. In the file report, status `read` becomes `kept` or `rejected`."""
    report = delivery.report()
    claims_files = delivery.files_with_claims().withColumn("verdict", F.lit("kept"))
    status = F.when(
        F.col("status") == "read", F.coalesce("verdict", F.lit("rejected"))
    ).otherwise(F.col("status"))
    files = materialize(
        report.join(claims_files, "file_path", "left")
        .withColumn("status", status)
        .select(*report.columns)
    )
    rejected_files = files.where(F.col("status") == "rejected").select("file_path")
    lines = lookup_join(
        delivery.lines(), rejected_files, ["file_path"], "anti", spread_by=["line_no"]
    )
    return FilteredDelivery(lines.withColumns(parse_period_from_path()), files)


def read_quarter_delivery(
    files: DataFrame, quarters: list[Quarter]
) -> FilteredDelivery:
    """Read only the files of the given quarters and apply the claims filter."""
    return apply_claims_filter(
        landing.open_quarter_folders(files.where(is_under_quarter_folders(quarters)))
    )


def get_quarantine_tables(converted: DataFrame) -> dict[str, DataFrame]:
    """Return the records quarantined during conversion, keyed by target table name."""
    lines = ledger.get_quarantined_lines(converted)
    is_overlong = F.col(landing.OVERLONG_COLUMN).isNotNull()
    return {
        INVALID_LINES: lines.where(~is_overlong).drop(landing.OVERLONG_COLUMN),
        OVERLONG_RECORDS: lines.where(is_overlong).drop("problem"),
    }


def _fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows for change detection."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
    return "{}:{}".format(
        *df.drop("location").agg(F.count("*"), F.sum(row_hash)).first()
    )


def _load_landed_registry(store: Store, files: DataFrame) -> DataFrame:
    """Return the records of the registry files in `files`, re-ingesting them only if they have changed."""
    files = files.where(path_matches(landing.REGISTRY_FILE_PATTERN))
    if store.latest().notes.get("registry_files") != (
        fingerprint := _fingerprint(files)
    ):
        delivery = landing.open_files(files, landing.REGISTRY_FILE_PATTERN)
        with store.publication() as publication:
            records = delivery.columns(RAW_REGISTRY_COLUMNS)
            publication.replace_with_quarantine(
                LANDED_REGISTRY,
                OVERLONG_REGISTRY_RECORDS,
                records,
                landing.OVERLONG_COLUMN,
            )
            publication.replace(REGISTRY_FILES, delivery.report())
            publication.notes["registry_files"] = fingerprint
    if store.read(REGISTRY_FILES).where(F.col("status") == "read").isEmpty():
        logging.getLogger(__name__).warning(
            "The landing folder holds no readable registry, so no line finds an insurer."
        )
    return store.read(LANDED_REGISTRY).drop("file_path")


def _consolidate(publication: Publication, delivery: FilteredDelivery) -> None:
    converted = ledger.convert_lines(delivery.kept_lines, fault=landing.OVERLONG_COLUMN)
    publication.replace_with_quarantine(
        LEDGER, INVALID_LINES, converted, ledger.QUARANTINE_COLUMN, BY_QUARTER
    )
    publication.replace(FILES, delivery.files)
    for table_name, rows in get_quarantine_tables(
        publication.read(INVALID_LINES)
    ).items():
        publication.replace(table_name, rows)


def _export(publication: Publication, registry: DataFrame) -> None:
    ledger_rows = publication.read(LEDGER)
    facts = enrichment.enrich(ledger_rows, enrichment.select_insurer_details(registry))
    publication.export(FACT_EXPORT, facts.select(*FACT.names), compressed=True)
    publication.replace(SUMMARY, summary.summarize_ledger(ledger_rows, registry))
    publication.export(
        SUMMARY_EXPORT, summary.format_for_export(publication.read(SUMMARY))
    )


def run(
    spark: SparkSession,
    landing_dir: str,
    raw_registry: DataFrame | None,
    out_dir: str,
    n_quarters: int = 3,
    allow_empty: bool = False,
) -> DataFrame:
    """Process the latest quarters under `landing_dir` into the store at `out_dir`, and return the summary.

    If `raw_registry` is None, the registry is read from `Trimestres/Relatorio_cadop*.csv` in the landing folder.
    A quarter counts toward `n_quarters` even if all its files are rejected; there is no fallback to an older one.
    A folder with no ledger files is most likely the wrong path, and fails the run unless `allow_empty` is set.
    One copy of the delivery's raw text is kept in the checkpoint folder until the run ends.
    """
    store = Store(spark, out_dir)
    with scratch_scope(spark):
        files = list_files(spark, landing_dir)
        quarters = landing.find_latest_quarters(files, n_quarters)
        if not quarters and not allow_empty:
            raise FileNotFoundError(
                f"{landing_dir} holds no ledger file under {LANDING_FOLDER}/<year>/<quarter>/."
            )
        registry = materialize(
            registry_ops.clean_registry(
                _load_landed_registry(store, files)
                if raw_registry is None
                else raw_registry
            )
        )
        delivery_fingerprint = _fingerprint(
            files.where(is_under_quarter_folders(quarters))
        )
        export_fingerprint = f"{delivery_fingerprint}/{_fingerprint(registry)}"
        previous_fingerprints = store.latest().notes

        if previous_fingerprints.get("consolidated") != delivery_fingerprint:
            with store.publication() as publication:
                _consolidate(publication, read_quarter_delivery(files, quarters))
                publication.notes["consolidated"] = delivery_fingerprint
        if previous_fingerprints.get("exported") != export_fingerprint:
            with store.publication() as publication:
                _export(publication, registry)
                publication.notes["exported"] = export_fingerprint
    return store.read(SUMMARY)
