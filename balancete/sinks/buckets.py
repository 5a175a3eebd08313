"""Hash-bucketed tables for upserts by key. An update rewrites only the buckets that contain its keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join, materialize_lookup
from balancete.sinks.layout import Layout
from balancete.sinks.store import Publication

BUCKETS_SETTING = "spark.balancete.buckets"

_BUCKET_COLUMN = "key_bucket"
_LAYOUT = Layout(folders=[_BUCKET_COLUMN], gathered=True)


def _bucketed(publication: Publication, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the bucket column. A store's bucket count is fixed on first use: `BUCKETS_SETTING`, or else two per core."""
    spark = publication.root.spark
    configured_buckets = int(
        spark.conf.get(BUCKETS_SETTING, str(2 * spark.sparkContext.defaultParallelism))
    )
    n_buckets = publication.notes.setdefault("n_buckets", configured_buckets)
    return df.withColumn(
        _BUCKET_COLUMN, F.pmod(F.xxhash64(*key), n_buckets).cast("string")
    )


def overwrite_bucketed(
    publication: Publication, table: str, df: DataFrame, key: Sequence[str]
) -> None:
    """Overwrite a table with `df`, bucketed by `key` for later upserts."""
    publication.replace(table, _bucketed(publication, df, key), _LAYOUT)


def drop_bucket_column(df: DataFrame) -> DataFrame:
    return df.drop(_BUCKET_COLUMN)


class KeyedUpdate:
    """Reads and writes scoped to the keys in a batch, for tables that share the same non-null `key`."""

    def __init__(self, publication: Publication, batch: DataFrame, key: Sequence[str]):
        self._publication = publication
        self._key = list(key)
        self._keys = materialize_lookup(self._bucketed(batch.select(*key).distinct()))
        self._buckets = {
            tuple(row)
            for row in self._keys.rows.select(_BUCKET_COLUMN).distinct().collect()
        }

    def stored(self, table: str) -> DataFrame:
        """Return the table's existing rows that match the batch's keys."""
        return drop_bucket_column(self._by_keys(table, "semi"))

    def stored_with(self, table: str, df: DataFrame) -> DataFrame:
        """Union `df` with the rows from `stored`, or return it unchanged if the table does not exist yet."""
        return (
            df.unionByName(self.stored(table))
            if table in self._publication.tables
            else df
        )

    def append_unseen(self, table: str, df: DataFrame, id_columns: list[str]) -> None:
        """Append the rows of `df` whose `id_columns` values are not in the table yet, without rewriting existing data."""
        new_df = self._publication.unseen(table, df, id_columns, self._buckets)
        self._publication.append(table, self._bucketed(new_df), _LAYOUT)

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace all rows that match the batch's keys with `df`, creating the table if it does not exist."""
        df = self._bucketed(df)
        if table in self._publication.tables:
            df = df.unionByName(self._by_keys(table, "anti"))
        self._publication.replace_parts(table, df, self._buckets, _LAYOUT)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return _bucketed(self._publication, df, self._key)

    def _by_keys(self, table: str, how: str) -> DataFrame:
        pruned_df = self._publication.read(table, self._buckets)
        return lookup_join(
            pruned_df, self._keys, self._key, how, spread_by=pruned_df.columns
        )
