"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Main = TypeVar("Main")
Side = TypeVar("Side")


def run_concurrently(
    spark: SparkSession, main_job: Callable[[], Main], side_job: Callable[[], Side]
) -> tuple[Main, Side]:
    """Run two independent jobs concurrently, so the cluster is not idle while the smaller one runs a few tasks.

    Both inherit the caller's job group and `scratch_scope`. Exceptions propagate only after both have finished,
    so nothing is still writing when that scope is cleaned up.
    """
    with ThreadPoolExecutor(1) as pool:
        side_future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(side_job)
        )
        return main_job(), side_future.result()
