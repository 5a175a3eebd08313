"""Parquet file layouts: partitioning, sorting and bloom filters, which serve the purpose of database indexes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from balancete.schemas import QUARTER_KEY

# Expected number of distinct insurers per row group, used to size the bloom filters.
_BLOOM_FILTER_NDV = 100_000

# Parquet v2 pages delta-encode ids and amounts instead of using eight bytes per value.
_COMPACT_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class Layout:
    """Parquet write settings for a table.

    Attributes:
        folders: Partition columns, which let readers prune whole files.
        sort_by: Sort columns, which let readers skip row groups and pages.
        bloom_filters: Clustered but unsorted columns, whose bloom filters let readers skip row groups.
        gathered: Rebalance by the partition columns first, so that not every task writes to every
            partition. Use when the input is not already clustered by those columns.
        compact: Use stronger compression than Spark's default. Intended for large tables.
    """

    folders: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    bloom_filters: Sequence[str] = ()
    gathered: bool = False
    compact: bool = False

    def write(
        self, df: DataFrame, path: str, outer_folders: Sequence[str] = ()
    ) -> None:
        """Write Parquet to a new directory. Only `gathered` layouts shuffle, which also splits large partitions."""
        partition_cols = [*outer_folders, *self.folders]
        df = df.hint("rebalance", *partition_cols) if self.gathered else df
        writer = (
            df.sortWithinPartitions(*partition_cols, *self.sort_by)
            if self.sort_by
            else df
        ).write
        if self.compact:
            writer.options(**_COMPACT_OPTIONS)
        for column in self.bloom_filters:
            writer.option(f"parquet.bloom.filter.enabled#{column}", True)
            writer.option(
                f"parquet.bloom.filter.expected.ndv#{column}", _BLOOM_FILTER_NDV
            )
        writer.parquet(path, partitionBy=partition_cols)


UNPARTITIONED = Layout()
BY_QUARTER = Layout(folders=QUARTER_KEY)

# A row's date nearly always falls within its quarter, so partitioning by quarter also helps date lookups.
LOOKUP_OPTIMIZED = Layout(
    folders=QUARTER_KEY,
    sort_by=["valor_suspeito", "uf", "reg_ans"],
    bloom_filters=["reg_ans", "cnpj", "razao_social"],
    compact=True,
)
