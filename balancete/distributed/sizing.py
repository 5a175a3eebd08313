"""Partition sizing that scales the task count with the data, keeping per-task sorts and aggregations bounded."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from balancete.session import defaults

ROWS_PER_TASK_SETTING = "spark.balancete.rowsPerTask"

# Sorting this many of the widest rows (the facts) takes about 300 MB.
DEFAULT_ROWS_PER_TASK = 400_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_task_count(spark: SparkSession, n_rows: float) -> int:
    return math.ceil(n_rows / rows_per_task(spark))


def ensure_min_partitions(df: DataFrame, n_tasks: int, *keys: str) -> DataFrame:
    """Repartition `df` if needed, so that a join or aggregation on `keys` runs in at least `n_tasks` tasks.

    Spark's own shuffle keeps one task per core, up to `spark.sql.shuffle.partitions`, so lower counts are left to it.
    """
    spark = df.sparkSession
    if n_tasks <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df
    return df.repartition(max(n_tasks, get_shuffle_partitions(spark)), *keys)


def scan_parallelism(spark: SparkSession, n_tasks: int) -> AbstractContextManager[None]:
    """Make jobs started in the block scan each table in roughly `n_tasks` tasks or more, where its files allow."""
    n_tasks = max(n_tasks, spark.sparkContext.defaultParallelism)
    return defaults(spark, {"spark.sql.files.minPartitionNum": str(n_tasks)})


def shuffle_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Stop AQE from coalescing even small shuffles below one task per core, for jobs started in the block."""
    return defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    )
