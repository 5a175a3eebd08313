"""Range-partition documents into shards of nearly equal size, using a size-weighted sample of the keys.

The key space is split into many more ranges than there are shards. Range sizes are then computed exactly,
oversized ranges are resampled and split again, and each shard is assigned consecutive ranges. Row numbers
are computed per range rather than per shard, so shard size is not limited by what one task can process.
"""

import math
from bisect import bisect_right
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.scratch import materialize_as_parquet
from balancete.llm.arrays import sizes_to_offsets
from balancete.llm.frames import search_sorted, hash_to_uniform, unpack_struct

RECORD_OVERHEAD_BYTES = 8
RANGES_PER_SHARD = 64
RANGE_BYTES = 256 << 20
SAMPLES_PER_RANGE = 8

# Limits the sample size and the number of boundaries. Above about 16 TB, ranges grow in size rather than number.
MAX_RANGES = 1 << 16

# How far a boundary may move, as a fraction of the shard size, to keep rows with the same key together.
GROUP_SLACK = 0.02

_MIN_DOC_ID = -(1 << 63)


class _RangeBoundary(NamedTuple):
    """Inclusive lower bound of a range. The id breaks ties between rows with the same key."""

    key: str
    id: int


def assign_shards(
    docs: DataFrame, n_shards: int, key: Column | None = None
) -> DataFrame:
    """Add `size` (UTF-8 bytes of the text plus 8), `shard`, and `slot` (the zero-based row index in the shard).

    Shards and slots are ordered by `key`, as a string, and then by `doc_id`. The default key is a hash of
    the text, which randomises the corpus order and makes identical texts adjacent. Rows with the same key
    go to the same shard unless they are large enough to cause skew.

    A null text has size 8, a null key is treated as an empty string, and null ids sort first. Duplicate rows
    get separate slots in the same shard. Texts are never split, so a text larger than a shard, or too few
    rows, can leave some shards small or empty. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    key = (
        F.hex(F.xxhash64("text"))
        if key is None
        else F.coalesce(key.cast("string"), F.lit(""))
    )
    sort_key = F.struct(
        key.alias("key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MIN_DOC_ID)).alias("id"),
    )
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )
    records = docs.select(
        sort_key.alias("place"), size.alias("size"), F.struct("*").alias("row")
    )

    boundaries, n_rows, n_bytes = _compute_balanced_ranges(
        materialize_as_parquet(records.drop("row")), n_shards
    )
    range_to_shard = _assign_ranges_to_shards(boundaries, n_bytes, n_shards)
    row_offsets = sizes_to_offsets(n_rows)[:-1]
    first_slots = (
        row_offsets - row_offsets[np.searchsorted(range_to_shard, range_to_shard)]
    )
    ranges = pa.table(
        {
            "range": np.arange(len(n_rows), dtype=np.int32),
            "shard": range_to_shard,
            "first_slot": first_slots,
        }
    )

    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("range").orderBy("place"))
        - 1
    )
    sharded_df = records.withColumn("range", _find_range_index(boundaries)).join(
        F.broadcast(docs.sparkSession.createDataFrame(ranges)), "range"
    )
    return unpack_struct(
        sharded_df.withColumn("slot", slot), "row", ["size", "shard", "slot"]
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned by shard, each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_range_index(boundaries: list[_RangeBoundary]) -> Column:
    return search_sorted(
        [boundary._asdict() for boundary in boundaries],
        F.col("place"),
        "struct<key:string,id:long>",
    )


def _compute_balanced_ranges(
    records: DataFrame, n_shards: int
) -> tuple[list[_RangeBoundary], np.ndarray, np.ndarray]:
    """Return range boundaries and per-range row and byte counts. No splittable range exceeds twice the target size."""
    total_bytes = records.agg(F.sum("size")).first()[0] or 1
    target_bytes = total_bytes / max(
        n_shards,
        min(MAX_RANGES, max(n_shards * RANGES_PER_SHARD, total_bytes // RANGE_BYTES)),
    )
    boundaries, oversized_ranges, attempt = [], [0], 0
    while oversized_ranges:
        attempt += 1
        is_sampled = hash_to_uniform("place", F.lit(attempt)) < F.col("size") * (
            SAMPLES_PER_RANGE / target_bytes
        )
        candidates = records.where(
            F.array_contains(
                F.lit(np.array(oversized_ranges, np.int32)),
                _find_range_index(boundaries),
            )
        )
        if attempt > 1:
            # Duplicate rows are always sampled together, so weight them by their combined size when resampling.
            candidates = candidates.groupBy("place").agg(F.sum("size").alias("size"))
        sample = (
            candidates.where(is_sampled).select("place.*", "size").distinct().collect()
        )
        boundaries = _subdivide_ranges(
            boundaries, sorted(map(tuple, sample)), target_bytes
        )
        range_stats = (
            records.groupBy(_find_range_index(boundaries).alias("range"))
            .agg(
                F.count("*").alias("n_rows"),
                F.sum("size").alias("n_bytes"),
                (F.min(F.xxhash64("place")) != F.max(F.xxhash64("place"))).alias(
                    "divisible"
                ),
            )
            .collect()
        )
        oversized_ranges = [
            row.range
            for row in range_stats
            if row.divisible and row.n_bytes > 2 * target_bytes
        ]

    n_rows, n_bytes = np.zeros((2, len(boundaries) + 1), np.int64)
    for row in range_stats:
        n_rows[row.range], n_bytes[row.range] = row.n_rows, row.n_bytes
    return boundaries, n_rows, n_bytes


def _subdivide_ranges(
    boundaries: list[_RangeBoundary],
    sample: list[tuple[str, int, int]],
    target_bytes: float,
) -> list[_RangeBoundary]:
    """Add boundaries at the weighted quantiles of each sampled range.

    A quantile splits a key by id only if there is already a boundary at the start of that key.
    """
    updated_boundaries = set(boundaries)

    def add_boundary(key: str, doc_id: int) -> None:
        key_start = _RangeBoundary(key, _MIN_DOC_ID)
        updated_boundaries.add(
            _RangeBoundary(key, doc_id)
            if key_start in updated_boundaries
            else key_start
        )

    for _, range_sample in groupby(
        sample, lambda record: bisect_right(boundaries, record[:2])
    ):
        running_bytes = 0.0
        for key, doc_id, size in range_sample:
            sample_weight = max(size, target_bytes / SAMPLES_PER_RANGE)
            if running_bytes + sample_weight > target_bytes and not math.isclose(
                running_bytes + sample_weight, target_bytes
            ):
                add_boundary(key, doc_id)
                running_bytes = 0.0
            running_bytes += sample_weight
            if size > target_bytes:
                updated_boundaries.add(_next_boundary(key, doc_id))
    return sorted(updated_boundaries)


def _next_boundary(key: str, doc_id: int) -> _RangeBoundary:
    """Return the smallest boundary that sorts after (`key`, `doc_id`)."""
    return (
        _RangeBoundary(key, doc_id + 1)
        if doc_id < ~_MIN_DOC_ID
        else _RangeBoundary(key + "\0", _MIN_DOC_ID)
    )


def _assign_ranges_to_shards(
    boundaries: list[_RangeBoundary], n_bytes: np.ndarray, n_shards: int
) -> np.ndarray:
    """Return the shard of each range.

    Each shard starts at the boundary nearest its ideal byte offset, preferring one that does not split a key.
    """
    byte_offsets = sizes_to_offsets(n_bytes)
    shard_bytes = n_bytes.sum() / n_shards
    splits_key = np.array(
        [False, *(boundary.id != _MIN_DOC_ID for boundary in boundaries), False]
    )
    penalty = splits_key * GROUP_SLACK * shard_bytes
    first_ranges = sorted(
        np.argmin(np.abs(byte_offsets - shard * shard_bytes) + penalty)
        for shard in range(1, n_shards)
    )
    return np.searchsorted(first_ranges, np.arange(len(n_bytes)), side="right").astype(
        np.int32
    )
