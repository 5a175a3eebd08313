"""Rankings and running sums that avoid shuffling an entire group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join
from balancete.distributed.scratch import materialize


def get_top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    Spark applies a row number limit both before and after the shuffle, so each input task
    shuffles at most `k` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).where(F.col(rank) <= k)


def get_first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group."""
    return get_top_k_per_group(rows, keys, order_by, 1, rank="_place").drop("_place")


def add_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    /,
    **amounts: Column,
) -> DataFrame:
    """Add the running sum (`running_<name>`) and group total (`group_<name>`) of each amount.

    Rows are range-partitioned into similar sizes, so a large group spans many tasks. Each task sums
    its own partition and adds the subtotals of the preceding ones. With no keys the whole table is
    one group, and an amount of 1 gives row numbers.
    """
    # Range boundaries come from a sample, so checkpoint to keep them consistent across both reads.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    # Struct comparison is null-safe, which lets null keys form groups.
    join_key = F.struct(*keys, "_slice").alias("_piece")

    # A group has one subtotal per partition, so this window's size is bounded by the partition count.
    subtotal_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = subtotal_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = subtotal_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*keys, "_slice").agg(
        *(F.sum(value).alias(name) for name, value in amounts.items())
    )
    offsets = subtotals.select(
        join_key,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"running_{name}"
            )
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"group_{name}") for name in amounts),
    )

    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(value).over(running_window)
        for name, value in amounts.items()
    }
    return (
        lookup_join(
            partitioned.select(*rows.columns, join_key),
            offsets,
            ["_piece"],
            spread_by=rows.columns,
        )
        .withColumns(running_sums)
        .drop("_piece")
    )


def add_global_rank(
    rows: DataFrame, value_column: str, output_column: str
) -> DataFrame:
    """Add a global descending rank on a non-null column: 1 plus the number of larger values, so ties share a rank."""
    value_counts = rows.groupBy(value_column).agg(F.count("*").alias("_copies"))
    rank = (F.col("running_rows") - F.col("_copies") + 1).cast("int")
    ranks = add_running_sums(
        value_counts, [], [F.desc(value_column)], rows=F.col("_copies")
    ).select(value_column, rank.alias(output_column))
    return rows.join(ranks, value_column).select(*rows.columns, output_column)


def compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], value: Column, output_column: str
) -> DataFrame:
    """Return the exact median of a non-null value per group, for groups too large for one task."""
    value_counts = rows.groupBy(*keys, value.alias("_value")).agg(
        F.count("*").alias("_copies")
    )
    ranked = add_running_sums(value_counts, keys, ["_value"], rows=F.col("_copies"))
    running_count = F.col("running_rows")
    group_size = F.col("group_rows")
    middle_values = ranked.where(
        (2 * running_count >= group_size)
        & (2 * (running_count - F.col("_copies")) <= group_size)
    )
    return middle_values.groupBy(*keys).agg(F.avg("_value").alias(output_column))
