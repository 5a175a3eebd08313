"""Readers for the raw Parquet tables of a data folder, and for the two derived tables that most queries use."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancete import schemas
from balancete.distributed.jobs import run_concurrently
from balancete.distributed.joins import Lookup, materialize_lookup
from balancete.operators import enrichment, ledger, registry


@dataclass(frozen=True)
class Tables:
    """Reader for a data folder with one `<name>.parquet` file or folder per input table."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")

    def ledger_lines(self) -> DataFrame:
        """Read the raw lines of all ledger files received so far, as strings."""
        return self._read("ledger_lines", schemas.LEDGER_LINES)

    def ledger_refilings(self) -> DataFrame:
        """Read all delivered lines of the corrected filings, including duplicates."""
        return self._read("ledger_refilings", schemas.LEDGER_REFILINGS)

    def insurer_registry(self) -> DataFrame:
        """Read the current registry download, as strings."""
        return self._read("insurer_registry", schemas.INSURER_REGISTRY)

    def registry_snapshots(self) -> DataFrame:
        """Read the historical registry snapshots, each with its download date."""
        return self._read("registry_snapshots", schemas.REGISTRY_SNAPSHOTS)

    def landing_files(self, name: str = "landing_files") -> DataFrame:
        """Read a table of landing files with their binary content, and add each file's size."""
        return self._read(name, schemas.LANDING_FILES).withColumn(
            "n_bytes", F.octet_length("file_bytes").cast("long")
        )

    def listing_pages(self) -> DataFrame:
        """Read every fetch of the sites' directory listings."""
        return self._read("listing_pages", schemas.LISTING_PAGES)

    def ledger(self) -> DataFrame:
        """Return the typed ledger consolidated from all qualifying files."""
        return ledger.consolidate(self.ledger_lines())

    def registry(self) -> DataFrame:
        """Return the cleaned current registry."""
        return registry.clean_registry(self.insurer_registry())

    def insurers(self, columns: Sequence[str] = schemas.INSURER_COLUMNS) -> DataFrame:
        """Return the given columns of the cleaned registry, with the ledger's join key."""
        return enrichment.select_insurer_details(self.registry(), columns)

    def _join_sides(self, columns: Sequence[str]) -> tuple[DataFrame, Lookup]:
        return run_concurrently(
            self.spark, self.ledger, lambda: materialize_lookup(self.insurers(columns))
        )

    def facts(self, columns: Sequence[str] = schemas.INSURER_COLUMNS) -> DataFrame:
        """Return the ledger enriched with the given insurer columns."""
        return enrichment.enrich(*self._join_sides(columns), self.ledger_lines())

    def facts_to_store(self) -> DataFrame:
        """Return the full fact table, clustered by insurer for a sorted write."""
        return enrichment.enrich_for_write(
            *self._join_sides(schemas.INSURER_COLUMNS), self.ledger_lines()
        )

    def fact_subtotals(
        self, columns: Sequence[str], by: Sequence[str | Column] = ()
    ) -> DataFrame:
        """Aggregate the facts by registry entry, quarter and the `by` columns."""
        return enrichment.fact_subtotals(*self._join_sides(columns), by)
