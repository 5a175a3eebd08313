"""DataFrame helpers shared by the text operators."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import Lookup, lookup_join


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    docs: DataFrame, join_key: Column, results: DataFrame | Lookup, how: str = "left"
) -> DataFrame:
    """Join documents on `join_key` to the `key` column of `results`, adding the remaining result columns.

    The input columns are packed into a struct during the join to avoid name collisions with temporary columns.
    """
    packed = docs.select(join_key.alias("key"), F.struct("*").alias("_row"))
    joined = lookup_join(packed, results, ["key"], how, spread_by=["_row.text"])
    return unpack_struct(
        joined, "_row", [name for name in joined.columns if name not in packed.columns]
    )


def unpack_struct(
    df: DataFrame, struct_col: str, extra_cols: Sequence[str]
) -> DataFrame:
    """Expand a struct into top-level columns and add `extra_cols`, which overwrite fields of the same name."""
    merged_struct = reduce(
        lambda struct, name: struct.withField(name, F.col(name)),
        extra_cols,
        F.col(struct_col),
    )
    return df.select(merged_struct.alias(struct_col)).select(f"{struct_col}.*")


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a uniform number in [0, 1). Deterministic, so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def search_sorted(boundaries: Sequence, value: Column, value_type: str) -> Column:
    """Count the sorted `boundaries` that are at most `value`, using binary search over a constant array."""
    boundary_array = F.from_json(
        F.lit(json.dumps(list(boundaries))), f"array<{value_type}>"
    )
    strides = F.lit(
        [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(boundary_array, index + stride) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
