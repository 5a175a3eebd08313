"""Joins between a large, skewed table and a smaller lookup table whose size also grows with the data."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.distributed.scratch import materialize
from balancete.distributed.sizing import (
    ensure_min_partitions,
    get_shuffle_partitions,
    estimate_task_count,
)

BROADCAST_LIMIT_SETTING = "spark.balancete.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# Upper bound on the overhead (slot and padding) that Spark adds to each value in a row.
_BYTES_PER_VALUE = 16

# Fraction of rows sampled to detect skewed keys.
_SIZE_ESTIMATE_FRACTION = 0.02

# Splits of a skewed key are assigned to tasks at random, so keep them small enough for a task to handle several.
_SPLITS_PER_TASK = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized table and its measured size, reusable across joins."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast size limit."""
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.n_bytes <= int(limit)

    def renamed(self, *column_names: str) -> "Lookup":
        return Lookup(self.rows.toDF(*column_names), self.n_rows, self.n_bytes)


def materialize_lookup(table: DataFrame | Lookup) -> Lookup:
    """Materialize a table and measure its row count and byte size. An existing `Lookup` is returned unchanged."""
    if isinstance(table, Lookup):
        return table
    row_text = F.concat_ws("", *(table[name].cast("string") for name in table.columns))
    # Use named metrics, because in Spark 4.1 an `Observation` makes the session unusable by fitted ML models.
    observed = table.observe(
        "size",
        F.count("*").alias("n_rows"),
        F.sum(F.octet_length(row_text)).alias("n_bytes"),
    )
    rows = materialize(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().apply("size")
    n_rows = metrics.get(0)
    n_bytes = metrics.get(1) or 0
    return Lookup(rows, n_rows, n_bytes + n_rows * len(rows.columns) * _BYTES_PER_VALUE)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Lookup,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str | Column],
    keys_like: DataFrame | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates key skew on either side.

    The lookup is broadcast if its measured size allows, which avoids shuffling `rows`. Otherwise
    both sides are shuffled and skewed keys are salted. `spread_by` lists columns that vary within a join
    key; hashing them, rather than using a random salt, sends a recomputed row to the same partition.
    If `rows` is expensive to compute, pass `keys_like` (such as its raw input) to detect skew from that instead.
    `gathered` forces a shuffle, for downstream steps that need a key's rows co-located in partitions of bounded size.
    """
    lookup = materialize_lookup(lookup)
    if lookup.fits_broadcast and not gathered:
        return rows.join(F.broadcast(lookup.rows), list(on), how)
    return salted_join(
        rows, lookup.rows, on, how, spread_by=spread_by, keys_like=keys_like
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str | Column],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform the shuffle variant of `lookup_join`, for a lookup known to be large. Scans the join keys twice.

    Each skewed key is salted over a 2D grid: `rows` is split along the height and `lookup` along the
    width, and each side is replicated along the other axis. Other keys are not replicated. A key containing
    a null never matches, so its rows are distributed evenly across all tasks. The task count grows with the
    data while task size stays bounded, so neither the join's sort nor a subsequent one has to spill.
    """
    on = list(on)
    if rows.select(*on).dtypes != lookup.select(*on).dtypes:
        raise TypeError(
            f"The join keys {', '.join(on)} must have the same types on both sides."
        )
    is_filter_join = how in ("semi", "anti")
    lookup = lookup.dropna(subset=on)
    lookup = (
        lookup.select(*on).distinct()
        if is_filter_join
        else lookup.withColumn("_found", F.lit(True))
    )
    left_keys = (rows if keys_like is None else keys_like).select(*on).dropna()
    salt_grids, n_tasks = _find_skewed_keys(
        left_keys, lookup, on, split_lookup=not is_filter_join
    )

    def add_salt(
        df: DataFrame, split_axis: str, hash_columns: Sequence[str | Column]
    ) -> DataFrame:
        bucketed = df.join(F.broadcast(salt_grids), on, "left").fillna(
            1, ["_height", "_width"]
        )
        for axis in ("_height", "_width"):
            hash_bucket = F.pmod(F.xxhash64(*hash_columns), axis)
            all_buckets = F.explode(F.sequence(F.lit(0), F.col(axis) - 1))
            bucketed = bucketed.withColumn(
                f"{axis}_lane", hash_bucket if axis == split_axis else all_buckets
            )
        has_null_key = reduce(operator.or_, (F.isnull(name) for name in on))
        # Hash the join key into the salt, so the join sorts on one number instead of several strings.
        salt = F.when(has_null_key, F.xxhash64(*hash_columns)).otherwise(
            F.xxhash64(*on, "_height_lane", "_width_lane")
        )
        return bucketed.select(salt.alias("_salt"), "_width", *df.columns)

    salted_rows = ensure_min_partitions(
        add_salt(rows, "_height", spread_by), n_tasks, "_salt", *on
    )
    salted_lookup = ensure_min_partitions(
        add_salt(lookup, "_width", lookup.columns).drop("_width"), n_tasks, "_salt", *on
    )
    joined = salted_rows.join(salted_lookup.hint("merge"), ["_salt", *on], how)
    if how == "left":
        # A key whose lookup rows were split always has matches, so an empty bucket must not emit unmatched rows.
        joined = joined.where(F.col("_found") | (F.col("_width") == 1))
    return joined.drop("_salt", "_width", "_found")


def _find_skewed_keys(
    left_keys: DataFrame, lookup: DataFrame, on: list[str], split_lookup: bool
) -> tuple[DataFrame, int]:
    """Return the skewed keys with their salt grid dimensions, and the number of tasks for the join.

    A key is skewed if it exceeds one split of a task's share of the output or lookup, so there are fewer than
    2 * `_SPLITS_PER_TASK` per task at any data size. Sampling error affects only load balance: every row is joined.
    """
    all_keys = left_keys.withColumn("_left", F.lit(True)).unionByName(
        lookup.select(*on, F.lit(False).alias("_left"))
    )
    n_rows, n_lookup = (
        F.count_if(F.col("_left") == is_left) for is_left in (True, False)
    )
    # Don't extrapolate from a single sampled lookup row, since most keys have only one.
    n_matches = F.when(n_lookup > 1, n_lookup / _SIZE_ESTIMATE_FRACTION).otherwise(1)
    # PySpark ignores the seed unless the fraction is also passed by keyword.
    key_counts = materialize(
        all_keys.sample(fraction=_SIZE_ESTIMATE_FRACTION, seed=0)
        .groupBy(*on)
        .agg(
            n_rows.alias("n_rows"),
            (n_rows * n_matches).alias("n_output"),
            n_lookup.alias("n_lookup"),
        )
    )
    totals = (
        key_counts.agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_output", "n_lookup"))
        )
        .fillna(0)
        .first()
    )
    n_tasks = estimate_task_count(
        left_keys.sparkSession,
        max(totals.n_rows, totals.n_lookup) / _SIZE_ESTIMATE_FRACTION,
    )

    def count_splits(count_column: str) -> Column:
        split_size = max(
            totals[count_column]
            / (
                _SPLITS_PER_TASK
                * max(n_tasks, get_shuffle_partitions(left_keys.sparkSession))
            ),
            1,
        )
        return F.greatest(F.ceil(F.col(count_column) / split_size), F.lit(1))

    width = count_splits("n_lookup") if split_lookup else F.lit(1).cast("long")
    salt_grids = key_counts.select(
        *on,
        F.ceil(count_splits("n_output") / width).alias("_height"),
        width.alias("_width"),
    )
    return salt_grids.where(F.col("_height") * F.col("_width") > 1), n_tasks


def broadcast_join_by_quarter(rows: DataFrame, quarterly_df: DataFrame) -> DataFrame:
    """Broadcast join a table with one row per quarter. Four-digit years limit it to 40,000 rows."""
    return rows.join(F.broadcast(quarterly_df), ["ano", "trimestre"])
