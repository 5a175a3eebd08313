"""Tests that concurrent steps inherit the caller's job properties and scratch scope."""

from threading import Barrier

import pytest

from balancete.distributed.jobs import run_concurrently
from balancete.distributed.scratch import (
    new_scratch_path,
    scratch_scope,
    materialize_as_parquet,
)
from tests.support.outputs import local_path


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=60)

    def wait_and_return(result: str) -> str:
        barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: wait_and_return("main"), lambda: wait_and_return("side")
    ) == ("main", "side")


def test_background_step_inherits_caller_job_properties(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly load")
    try:
        _, job_description = run_concurrently(
            spark, lambda: None, lambda: sc.getLocalProperty("spark.job.description")
        )
    finally:
        sc.setJobDescription(None)
    assert job_description == "nightly load"


@pytest.mark.parametrize("side_fails", [False, True])
def test_failure_in_either_step_propagates_and_cleans_up_scratch_data(
    spark, side_fails
):
    def fail():
        raise LookupError("no such table")

    def materialize():
        return materialize_as_parquet(spark.range(10))

    scratch_dir = local_path(new_scratch_path(spark, "any")).parent
    paths_before = set(scratch_dir.iterdir())
    with pytest.raises(LookupError, match="no such table"), scratch_scope(spark):
        run_concurrently(
            spark, *((materialize, fail) if side_fails else (fail, materialize))
        )
    assert set(scratch_dir.iterdir()) <= paths_before
