"""Intermediate results stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from balancete.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's subfolder of `spark.checkpoint.dir`. Only a local session may do without."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="balancete-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` so that multiple downstream steps can read it without recomputing it."""
    _get_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    if (scratch_paths := _scoped_scratch_paths.get(None)) is not None:
        scratch_paths.append(
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet and read it back.

    Unlike a checkpoint, Parquet allows column pruning and gives the planner accurate size statistics,
    which matters in loops, where size estimates compound across iterations.
    """
    path = new_scratch_path(df.sparkSession, "table")
    _scoped_scratch_paths.get([]).append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files `materialize` and `materialize_as_parquet` wrote in the block. Save results first."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            Folder(spark, path).discard()
